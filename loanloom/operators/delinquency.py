"""Delinquency metrics: installment aging by days past due, and loan roll rates between aging buckets."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from loanloom.functions.dates import month_ends, month_label
from loanloom.functions.labels import band
from loanloom.functions.money import (
    clip_at_zero,
    coalesce_zero,
    safe_ratio,
    to_cents,
    total,
)
from loanloom.operators.payments import deduplicate_payments, has_status
from loanloom.operators.skew import HotKeys
from loanloom.policy import AGING_BUCKETS, SEVERE_BUCKET, SUCCESSFUL

CURRENT = "Current"
PAID = "Paid"


def compute_aging_buckets(schedule: DataFrame) -> DataFrame:
    """Bucket all installments by stored days past due, and sum their unpaid principal and overdue interest."""
    overdue_days = col("overdue_days")
    bucket = when(overdue_days == 0, CURRENT).otherwise(
        band(overdue_days, AGING_BUCKETS, f"{SEVERE_BUCKET} (Charge-off)")
    )
    return schedule.groupBy(bucket.alias("aging_bucket")).agg(
        count("*").alias("installment_count"),
        total(col("due_principal") - col("paid_principal")).alias("unpaid_principal"),
        total("overdue_interest_due").alias("total_overdue_interest"),
    )


def overdue_aging(schedule: DataFrame) -> DataFrame:
    """Summarize overdue installments in all five buckets, even empty ones, with each one's share of due principal."""
    bucket_totals = (
        schedule.filter("installment_overdue_flag")
        .groupBy(
            band(col("overdue_days"), AGING_BUCKETS, SEVERE_BUCKET).alias(
                "aging_bucket"
            )
        )
        .agg(
            count("*").alias("installment_count"),
            total("due_principal").alias("overdue_principal"),
            total("overdue_interest_due").alias("overdue_interest"),
        )
    )
    metric_names = bucket_totals.columns[1:]
    labels = [label for _, label in AGING_BUCKETS] + [SEVERE_BUCKET]
    bucket_metrics = try_element_at("found", "aging_bucket")
    total_principal = col("whole")
    share_pct = when(
        total_principal > 0, 100 * safe_ratio(col("overdue_principal"), total_principal)
    ).otherwise(0.0)
    return (
        bucket_totals.agg(
            map_from_entries(
                collect_list(struct("aging_bucket", struct(*metric_names)))
            ).alias("found"),
            F.sum("overdue_principal").alias("whole"),
        )
        .withColumn("aging_bucket", explode(lit(labels)))
        .select(
            "aging_bucket",
            *[coalesce_zero(bucket_metrics[name]).alias(name) for name in metric_names],
            total_principal,
        )
        .withColumn("principal_share_pct", share_pct)
        .drop("whole")
    )


def compute_roll_rates(
    loans: DataFrame,
    schedule: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute loan transition rates between delinquency buckets for consecutive month-ends.

    Allocation and aging are recomputed from the payments; stored paid and overdue values are ignored.
    Month-ends stay in wide format until the last step, so each table is read and shuffled once, not once per month.
    """
    month_end_dates = month_ends(start_date, end_date)
    if len(month_end_dates) < 2:
        raise ValueError("Roll rates need at least two month-ends.")
    transitions = [
        expr(
            f"struct(DATE '{previous_end}' AS start, DATE '{current_end}' AS end, days_{n} AS was, days_{n + 1} AS now)"
        )
        for n, (previous_end, current_end) in enumerate(pairwise(month_end_dates))
    ]

    def assign_bucket(days_column: str) -> Column:
        return coalesce(
            band(col(days_column), ((0, CURRENT), *AGING_BUCKETS), SEVERE_BUCKET),
            lit(PAID),
        )

    from_bucket_total = F.sum("loan_count").over(
        Window.partitionBy("month", "from_bucket")
    )
    return (
        _days_past_due_by_month_end(
            month_end_dates,
            schedule,
            _principal_repaid_by_month_end(month_end_dates, payments),
        )
        .join(loans.select("loan_id", "accounting_date"), "loan_id")
        .select("accounting_date", inline(array(*transitions)))
        .filter(col("accounting_date") <= col("start"))
        .groupBy(
            col("end").alias("month"),
            assign_bucket("was").alias("from_bucket"),
            assign_bucket("now").alias("to_bucket"),
        )
        .agg(count("*").alias("loan_count"))
        .withColumns(
            {
                "month": month_label("month"),
                "roll_rate": safe_ratio(col("loan_count"), from_bucket_total),
            }
        )
    )


def _principal_repaid_by_month_end(
    month_end_dates: Sequence[date], payments: DataFrame
) -> DataFrame:
    """Return each loan's cumulative principal repaid, in cents, as ``repaid_<n>`` for the n-th month-end."""
    principal = col("repayment_principal")
    principal_payments = payments.filter(
        has_status(SUCCESSFUL)
        & (principal > 0)
        & (col("transaction_date") <= month_end_dates[-1])
    )
    repaid_exprs = [
        f"sum(IF(transaction_date <= DATE '{month_end}', cents, 0)) AS repaid_{n}"
        for n, month_end in enumerate(month_end_dates)
    ]
    return (
        deduplicate_payments(
            principal_payments, "loan_id", "transaction_date", "repayment_principal"
        )
        .withColumn("cents", to_cents(principal))
        .groupBy("loan_id")
        .agg(*map(expr, repaid_exprs))
    )


def _days_past_due_by_month_end(
    month_end_dates: Sequence[date], schedule: DataFrame, repaid: DataFrame
) -> DataFrame:
    """Return the days past due of each loan's oldest open installment as ``days_<n>`` for the n-th month-end.

    An installment is open while its cumulative principal due exceeds the principal repaid. Null if none is open.
    """
    hot_keys = HotKeys.find(schedule, "loan_id")
    principal = col("due_principal")
    installments = schedule.select(
        "loan_id",
        "installment_no",
        when(principal > 0, col("due_date")).alias("due_date"),
        clip_at_zero(to_cents(principal)).alias("claim"),
    )
    cumulative_due = hot_keys.running_totals(
        installments, ["installment_no"], claimed=col("claim")
    )
    days_past_due_exprs = [
        f"datediff(DATE '{month_end}', min(IF(claimed > coalesce(repaid_{n}, 0), due_date, NULL))) AS days_{n}"
        for n, month_end in enumerate(month_end_dates)
    ]
    return (
        hot_keys.join(cumulative_due, repaid, "left", ["installment_no"])
        .groupBy("loan_id")
        .agg(*map(expr, days_past_due_exprs))
    )
