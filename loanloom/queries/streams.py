"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.queries.inputs import table_paths
from loanloom.runtime import new_scratch_path
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    ACCOUNTS,
    BOARDED_LOANS,
    INCOMING,
    LEDGER,
    LOANS,
    PAYMENT_FEED,
    SCORECARD,
    UPLOADS,
)
from loanloom.streaming import intake, loans, payments
from loanloom.streaming.running import await_queries


def stream_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming record, treating IDs already accepted in earlier batches as duplicates."""
    output = Folder(spark, new_scratch_path(spark))
    await_queries(
        intake.start_gate(
            spark, *table_paths(spark, data_dir, INCOMING, LOANS), output.path
        )
    )
    columns = (
        "row_index",
        "batch_date",
        "disbursement_id",
        "validation_status",
        "has_soft_warning",
        "in_history",
    )
    return intake.GateTables(output).verdicts().select(*columns)


def stream_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's ordered error log, treating IDs accepted from earlier files as duplicates."""
    output_dir = new_scratch_path(spark)
    await_queries(
        intake.start_delivery_log(
            spark, *table_paths(spark, data_dir, UPLOADS, LOANS), output_dir
        )
    )
    return intake.delivery_log(spark, output_dir)


def stream_loan_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book each boarded loan as it arrives and return the resulting ledger."""
    output = Folder(spark, new_scratch_path(spark))
    await_queries(
        loans.start_booking(
            spark, *table_paths(spark, data_dir, BOARDED_LOANS, ACCOUNTS), output.path
        )
    )
    return output.read(LEDGER)


def stream_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each boarded loan as it arrives and return its default probability and risk grade."""
    output = Folder(spark, new_scratch_path(spark))
    await_queries(
        loans.start_scoring(
            spark, *table_paths(spark, data_dir, BOARDED_LOANS, SCORECARD), output.path
        )
    )
    return output.read(loans.LOAN_SCORES)


def stream_repayment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each successful payment in the feed exactly once and return the resulting ledger."""
    output = Folder(spark, new_scratch_path(spark))
    await_queries(
        payments.start_repayment_ledger(
            spark, *table_paths(spark, data_dir, PAYMENT_FEED, ACCOUNTS), output.path
        )
    )
    return output.read(LEDGER)


def stream_schedule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each payment in the feed as it arrives and return the boarded loans' updated schedules."""
    output_dir = new_scratch_path(spark)
    await_queries(
        payments.start_schedule_updates(
            spark,
            *table_paths(spark, data_dir, PAYMENT_FEED, BOARDED_LOANS),
            output_dir
        )
    )
    return payments.read_current_schedule(spark, output_dir).select(
        "loan_id",
        "installment_no",
        "due_principal",
        "paid_principal",
        "due_interest",
        "paid_interest",
        "installment_settled_flag",
    )


def stream_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections and failure rates by payment date, handling late and duplicate messages."""
    output_dir = new_scratch_path(spark)
    await_queries(
        payments.start_daily_collections(
            spark, *table_paths(spark, data_dir, PAYMENT_FEED), output_dir
        )
    )
    return payments.read_current_daily_collections(spark, output_dir)
