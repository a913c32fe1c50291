"""Process each payment exactly once, regardless of late or duplicate messages.

Lateness is unbounded, so these streams have no watermark. They keep one small state entry per payment
ID, partitioned by that ID, so a suspense loan's many payments do not cause skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.money import zero_amount
from loanloom.operators import ledger, payments, schedules
from loanloom.operators.frames import union_by_name
from loanloom.operators.payments import PAYMENT_ID
from loanloom.policy import SUCCESSFUL
from loanloom.runtime import materialize
from loanloom.sources.folders import Folder, read_table
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    LEDGER,
    PAYMENT_FEED,
    SCHEDULE,
)
from loanloom.streaming.running import TriggerConfig
from loanloom.streaming.tables import MicroBatchTable, UpsertTable

_DAILY_SCHEMA = (
    "transaction_date date, attempt_count bigint, successful_count bigint, failed_count bigint,"
    " late_count bigint, collected_amount decimal(25,2), failure_rate double"
)


def _get_schedule_table(output: Folder) -> UpsertTable:
    return UpsertTable(
        MicroBatchTable(output, "schedule_upserts", SCHEDULE.schema), key="loan_id"
    )


def _get_daily_table(output: Folder) -> UpsertTable:
    return UpsertTable(
        MicroBatchTable(output, "daily_collection_upserts", _DAILY_SCHEMA),
        key="transaction_date",
    )


def deduplicate_locally(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by payment ID within each Arrow record batch, without a shuffle.

    Spark's streaming deduplication has no map-side combine. Without this pass, a producer that keeps resending one
    message would have all of its duplicates shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch[PAYMENT_ID]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    return messages_df.mapInArrow(deduplicate_batches, messages_df.schema)


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    return deduplicate_locally(messages_df).dropDuplicates([PAYMENT_ID])


def start_repayment_ledger(
    spark: SparkSession,
    feed_path: str,
    accounts_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Post each successful payment to a ledger, or quarantine it with the reason if it cannot be posted."""
    output = Folder(spark, output_dir)
    reason = (
        when(isnull("loan_id"), "loan_id is null")
        .when(payments.is_applicable(), None)
        .otherwise("an amount is null or out of range")
    )
    successful_df = pace.read(spark, feed_path, PAYMENT_FEED).filter(
        payments.has_status(SUCCESSFUL)
    )
    valid_df = _deduplicate_messages(successful_df.filter(reason.isNull()))
    quarantined_df = _deduplicate_messages(
        successful_df.withColumn("reason", reason).dropna(subset="reason")
    )
    entries_df = ledger.entries(
        ledger.repayment_transactions(valid_df),
        read_table(spark, accounts_path, ACCOUNTS),
    )
    return [
        pace.append(entries_df, output, LEDGER.name),
        pace.append(quarantined_df, output, "quarantine"),
    ]


def start_schedule_updates(
    spark: SparkSession,
    feed_path: str,
    loans_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Update repayment schedules as payments arrive. Read the results with :func:`read_current_schedule`.

    Each loan's state holds its terms and two running totals. A micro-batch rebuilds and upserts schedules only for
    the loans whose state it updated, without reading other loans. Loans are streamed too, as zero-amount payments that
    carry the terms. A loan therefore gets its schedule as soon as its file arrives, with any earlier payments
    applied. If a loan is boarded twice, the terms with the later booking date take precedence.
    """
    output = Folder(spark, output_dir)
    amount_cols = ("repayment_principal", "repayment_interest")

    def upsert_schedules(batch_df: DataFrame, batch_id: int) -> None:
        funded_df = materialize(
            batch_df.filter(isnotnull("terms")).select("*", "terms.*").drop("terms")
        )
        _get_schedule_table(output).upsert(schedules.build_paid(funded_df), batch_id)

    applicable_df = pace.read(spark, feed_path, PAYMENT_FEED).filter(
        payments.is_applicable() & isnotnull("loan_id")
    )
    amounts_df = _deduplicate_messages(
        applicable_df.select(PAYMENT_ID, "loan_id", *amount_cols)
    ).drop(PAYMENT_ID)
    loans_df = pace.read(spark, loans_path, BOARDED_LOANS).select(
        "loan_id",
        *[zero_amount().alias(c) for c in amount_cols],
        struct(*schedules.TERMS).alias("terms")
    )
    state_df = payments.aggregate_pools(
        union_by_name([amounts_df, loans_df]), F.max("terms").alias("terms")
    )
    return [pace.each_step(state_df, output, "schedule_updates", upsert_schedules)]


def read_current_schedule(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest repayment schedules written by :func:`start_schedule_updates`."""
    return _get_schedule_table(Folder(spark, output_dir)).current()


def start_daily_collections(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Upsert collections and failure rates by payment date. Read them with :func:`read_current_daily_collections`."""
    output = Folder(spark, output_dir)
    feed_df = pace.read(spark, feed_path, PAYMENT_FEED)
    attempts_df = feed_df.select(
        PAYMENT_ID,
        "transaction_date",
        "payment_status",
        "repayment_total_amount",
        "received_at",
    )
    daily_df = payments.daily_collections(_deduplicate_messages(attempts_df))
    return [
        pace.each_step(
            daily_df, output, "daily_collections", _get_daily_table(output).upsert
        )
    ]


def read_current_daily_collections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest daily collection metrics written by :func:`start_daily_collections`."""
    return _get_daily_table(Folder(spark, output_dir)).current()
