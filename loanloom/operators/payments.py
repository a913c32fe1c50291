"""Payment filtering, per-loan aggregation, and upserts from the feed into the payments table.

Payments are delivered at least once. Rows that share an ID are exact duplicates, so a ``distinct``
over the ID and whichever columns a step needs is enough to deduplicate them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from loanloom.functions.money import coalesce_zero, safe_ratio, total
from loanloom.operators.constraints import violates_check
from loanloom.operators.frames import union_by_name
from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.policy import FAILED, SUCCESSFUL
from loanloom.sources.schemas import PAYMENT_FEED, PAYMENTS

PAYMENT_ID = "repayment_transaction_id"


def has_status(status: str) -> Column:
    """Return whether a payment has exactly this status."""
    return col("payment_status") == status


def is_applicable() -> Column:
    """Return whether a payment can be applied and posted: it succeeded and has valid, non-null amounts."""
    return has_status(SUCCESSFUL) & expr(
        "repayment_total_amount > 0 AND repayment_principal >= 0 AND repayment_interest >= 0"
    )


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Select the payment ID and the given columns, deduplicated to one row per payment."""
    return payments.select(PAYMENT_ID, *columns).distinct()


def select_applicable_amounts(payments: DataFrame) -> DataFrame:
    """Return the loan ID, principal and interest of each applicable payment."""
    return deduplicate_payments(
        payments.filter(is_applicable()),
        "loan_id",
        "repayment_principal",
        "repayment_interest",
    )


def unseen(payments: DataFrame, seen: DataFrame) -> DataFrame:
    """Return payments whose ID is not in ``seen``. A Bloom filter prunes ``seen`` before the shuffle."""
    candidates, _ = split_by_bloom_filter(seen.select(PAYMENT_ID), payments, PAYMENT_ID)
    return payments.join(deduplicate_payments(candidates), PAYMENT_ID, "left_anti")


def aggregate_pools(amounts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum already deduplicated payments into a ``principal_pool`` and an ``interest_pool`` per loan.

    Payments are allocated to installments in order, so only the totals matter, not the payment order. Partial
    aggregation before the shuffle keeps a suspense loan from causing skew. ``extra_aggregates`` become
    additional columns.
    """
    return amounts.groupBy("loan_id").agg(
        F.sum("repayment_principal").alias("principal_pool"),
        F.sum("repayment_interest").alias("interest_pool"),
        *extra_aggregates,
    )


def with_pools(df: DataFrame, loan_pools: DataFrame) -> DataFrame:
    """Left join the payment pools on ``loan_id``, defaulting to 0 for loans without payments."""
    pool_columns = {
        name: coalesce_zero(name) for name in ("principal_pool", "interest_pool")
    }
    return df.join(loan_pools, "loan_id", "left").withColumns(pool_columns)


def select_payments_for_loans(feed: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the feed's payment attempts for the given loans, deduplicated and conformed to the payments schema."""
    attempts = PAYMENTS.conform(feed).distinct()
    hot_keys = HotKeys.find(feed, "loan_id")
    return hot_keys.join(
        attempts, loans.select("loan_id"), "left_semi", [PAYMENT_ID]
    ).select(*PAYMENTS.columns)


def status_count(status: str) -> Column:
    """Return an aggregate that counts payments with the given status, aliased as ``<status>_count``."""
    return count_if(has_status(status)).alias(f"{status}_count")


def collected() -> Column:
    """Return an aggregate that sums the amounts of successful payments."""
    return total(when(has_status(SUCCESSFUL), col("repayment_total_amount")))


def failure_rate(successful_count: Column, failed_count: Column) -> Column:
    """Return failed payments as a share of successful plus failed payments, or null if there are none."""
    return safe_ratio(failed_count, successful_count + failed_count)


def daily_collections(attempts: DataFrame) -> DataFrame:
    """Aggregate outcomes, late arrivals and cash collected by transaction date. Expects deduplicated payments."""
    return (
        attempts.groupBy("transaction_date")
        .agg(
            count("*").alias("attempt_count"),
            *map(status_count, (SUCCESSFUL, FAILED)),
            count_if(to_date("received_at") > col("transaction_date")).alias(
                "late_count"
            ),
            collected().alias("collected_amount"),
        )
        .withColumn(
            "failure_rate", failure_rate(col("successful_count"), col("failed_count"))
        )
    )


def validate_feed(feed: DataFrame, known_loans: DataFrame) -> DataFrame:
    """Deduplicate the feed and add each message's first validation failure as ``reason``, or null if it is valid."""
    loan_lookup = known_loans.select("loan_id", lit(True).alias("is_known")).distinct()
    reason = coalesce(
        *[
            when(isnull(field.name), f"{field.name} is null")
            for field in PAYMENT_FEED.fields
        ],
        *[
            when(violates_check(field), f"{field.name} is not allowed")
            for field in PAYMENT_FEED.fields
            if field.check
        ],
        when(isnull("is_known"), "loan_id is unknown"),
    )
    messages = HotKeys.find(feed, "loan_id").join(
        feed.distinct(), loan_lookup, "left", [PAYMENT_ID]
    )
    return messages.select(*feed.columns, reason.alias("reason"))


def split_for_merge(
    stored: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into :func:`merge` candidates, which may be updated or duplicated, and unaffected rows."""
    duplicates = stored.groupBy(PAYMENT_ID).count().filter(col("count") > 1)
    return split_by_bloom_filter(
        stored,
        union_by_name([duplicates.select(PAYMENT_ID), updates.select(PAYMENT_ID)]),
        PAYMENT_ID,
    )


def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert valid, already deduplicated payments and record each row's outcome in ``merge_action``.

    A column missing from ``updates`` keeps its stored value, or takes its default in an inserted row.
    """
    update_columns = set(updates.columns)
    value_columns = [name for name in PAYMENTS.columns if name != PAYMENT_ID]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(PAYMENT_ID, struct(*value_columns).alias(name))

    old, new = col("old"), col("new")
    updated_row = struct(
        *[
            (new if name in update_columns else old)[name].alias(name)
            for name in value_columns
        ]
    )
    merged_row = when(old.isNull(), new).when(new.isNull(), old).otherwise(updated_row)
    action = (
        when(old.isNull(), "inserted")
        .when(col("row") == old, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_values(stored.dropDuplicates([PAYMENT_ID]), "old")
        .join(pack_values(PAYMENTS.conform(updates), "new"), PAYMENT_ID, "full")
        .withColumn("row", merged_row)
        .select(PAYMENT_ID, "row.*", action.alias("merge_action"))
    )
