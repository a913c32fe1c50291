"""Composition and performance metrics for the loan portfolio.

Global aggregates, such as a total or the top-ranked group, are added to rows as scalar subqueries. Grouped
results compared in this way are materialized first, so that the loans are scanned only once.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from loanloom import policy
from loanloom.functions.dates import month_label, month_index
from loanloom.functions.labels import create_literal_df, literal_columns
from loanloom.functions.money import (
    MONEY_TOTAL,
    coalesce_zero,
    safe_ratio,
    rounded_percent,
    total,
)
from loanloom.operators import payments
from loanloom.operators.lifecycle import is_bad
from loanloom.runtime import materialize

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


class HistogramSpec(NamedTuple):
    """Defines ``bins`` equal-width bins over a decimal column. Edges are multiplied by ``unit`` for display."""

    measure: str
    column: str
    unit: Decimal
    bins: int


HISTOGRAMS = (
    HistogramSpec("amount_thousands", "disbursement_amount", Decimal("0.001"), 6),
    HistogramSpec("rate_pct", "interest_rate", Decimal(100), 20),
)


def _loan_count() -> Column:
    return count("*").alias("loan_count")


def _exposure() -> Column:
    return total("disbursement_amount").alias("total_exposure")


def _mean(column: str) -> Column:
    return safe_ratio(F.sum(column), count(column))


def _share(condition: Column) -> Column:
    return safe_ratio(count_if(condition), count("*"))


def _global_aggregates(df: DataFrame, *aggregates: Column) -> Column:
    """Return aggregates over all of ``df`` as a struct-valued scalar subquery, usable in any DataFrame."""
    return df.agg(struct(*aggregates)).scalar()


def _argmin(measure: Column, column: str) -> Column:
    """Return an aggregate that takes ``column`` from the row with the lowest measure, or its smallest value on a tie."""
    return F.min(struct(measure, column))[column]


def compute_histograms(
    loans: DataFrame, specs: Sequence[HistogramSpec] = HISTOGRAMS
) -> DataFrame:
    """Count loans per bin, including empty bins. Bins include their lower edge, and the last also includes the maximum.

    Bins are assigned by exact decimal division to avoid rounding errors at the edges.
    """
    ranges = loans.agg(
        *[struct(F.min(spec.column), F.max(spec.column)) for spec in specs]
    ).first()
    bins, bin_assignments = [], []
    for spec, (low, high) in zip(specs, ranges):
        num_bins = 0 if low is None else 1 if low == high else spec.bins
        bin_expr = lit(1)
        if num_bins > 1:
            bin_index = call_function(
                "div", (col(spec.column) - low) * num_bins, lit(high - low)
            )
            bin_expr = least(bin_index + 1, lit(num_bins)).cast("int")
        assigned_bin = when(isnotnull(spec.column), bin_expr)
        bin_assignments.append(
            struct(*literal_columns(measure=spec.measure), assigned_bin.alias("bin_no"))
        )
        for bin_no in range(1, num_bins + 1):
            lower, upper = (
                float((low + (high - low) * n / num_bins) * spec.unit)
                for n in (bin_no - 1, bin_no)
            )
            bins.append(
                {
                    "measure": spec.measure,
                    "bin_no": bin_no,
                    "lower_edge": lower,
                    "upper_edge": upper,
                }
            )
    counts = (
        loans.select(inline(array(*bin_assignments)))
        .groupBy("measure", "bin_no")
        .agg(_loan_count())
    )
    return (
        create_literal_df(
            loans.sparkSession,
            bins,
            "measure string, bin_no int, lower_edge double, upper_edge double",
        )
        .join(counts, ["measure", "bin_no"], "left")
        .fillna(0, "loan_count")
    )


def term_distribution(loans: DataFrame) -> DataFrame:
    """Count loans per term, excluding null terms."""
    return (
        loans.filter(isnotnull("term_months")).groupBy("term_months").agg(_loan_count())
    )


def status_distribution(loans: DataFrame) -> DataFrame:
    """Compute the loan count, exposure, mean interest rate and share of all loans per status."""
    mean_rate = rounded_percent(F.sum("interest_rate"), count("interest_rate"))
    statuses = loans.groupBy("loan_status").agg(
        _loan_count(), _exposure(), mean_rate.alias("avg_interest_rate_pct")
    )
    with_total = statuses.withColumn("all_loans", loans.agg(count("*")).scalar())
    share = rounded_percent(col("loan_count"), col("all_loans"))
    return with_total.select(*statuses.columns, share.alias("portfolio_share_pct"))


def approximate_quantiles(
    loans: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount and interest rate percentiles per status, using mergeable sketches to avoid a sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = ["disbursement_amount", "interest_rate"]
    aggregates = [
        percentile_approx(col(m).cast("double"), fractions, QUANTILE_ACCURACY).alias(m)
        for m in measures
    ]
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        loans.groupBy("loan_status")
        .agg(_loan_count(), *aggregates)
        .unpivot(["loan_status", "loan_count"], measures, "measure", "estimates")
        .select("*", explode(by_percentile).alias("percentile", "estimate"))
        .select("loan_status", "measure", "percentile", "loan_count", "estimate")
    )


def vintage_status(loans: DataFrame) -> DataFrame:
    """Count loans per origination month and status, filling missing combinations of observed values with 0."""
    counts = materialize(
        loans.filter(isnotnull("transaction_date"))
        .groupBy(month_label("transaction_date").alias("month"), "loan_status")
        .agg(_loan_count())
    )
    # The month array and each status's map stay small: at most one entry per calendar month.
    months = counts.agg(collect_set("month")).scalar()
    return (
        counts.groupBy("loan_status")
        .agg(
            map_from_entries(collect_list(struct("month", "loan_count"))).alias(
                "per_month"
            )
        )
        .withColumn("months", months)
        .withColumn("month", explode("months"))
        .select(
            "month",
            "loan_status",
            coalesce_zero(try_element_at("per_month", "month")).alias("loan_count"),
        )
    )


def vintage_loss_curves(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Compute cumulative charge-offs per origination month, for each month on book through ``as_of_date``."""
    vintage = trunc("transaction_date", "month").alias("vintage")
    age_at_loss = month_index("charge_off_date") - month_index("transaction_date")
    is_charged_off = (
        col("loan_status") == policy.WRITTEN_OFF
    ) & age_at_loss.isNotNull()
    max_age = month_index(lit(as_of_date)) - month_index("vintage")
    by_vintage_age = (
        loans.groupBy(
            vintage,
            when(is_charged_off, greatest(age_at_loss, lit(0))).alias("months_on_book"),
        )
        .agg(_loan_count(), _exposure(), total("charge_off_amount").alias("loss"))
        .filter(max_age >= 0)
    )
    # A vintage has at most one map entry and one output row per month on book, which bounds the map and window sizes.
    loss_entry = when(
        isnotnull("months_on_book"),
        struct("months_on_book", struct("loan_count", "loss")),
    )
    loss_at_age = try_element_at("losses", "months_on_book")
    cumulative_window = Window.partitionBy("vintage").orderBy("months_on_book")
    return (
        by_vintage_age.groupBy("vintage")
        .agg(
            total("total_exposure").alias("disbursed"),
            map_from_entries(collect_list(loss_entry)).alias("losses"),
        )
        .withColumn("months_on_book", explode(sequence(lit(0), max_age)))
        .select(
            month_label("vintage").alias("vintage"),
            "months_on_book",
            "disbursed",
            coalesce_zero(
                F.sum(loss_at_age["loan_count"]).over(cumulative_window)
            ).alias("charged_off_loans"),
            coalesce_zero(F.sum(loss_at_age["loss"]).over(cumulative_window))
            .cast(MONEY_TOTAL)
            .alias("charged_off_amount"),
        )
        .withColumn(
            "loss_pct", 100 * safe_ratio(col("charged_off_amount"), col("disbursed"))
        )
    )


def region_exposure(loans: DataFrame) -> DataFrame:
    """Compute exposure and bad-loan rate per region, flagging the largest exposure and the highest and lowest rates."""
    regions = materialize(
        loans.filter(isnotnull("region"))
        .groupBy("region")
        .agg(_loan_count(), _exposure(), _share(is_bad()).alias("bad_rate"))
    )
    sort_keys = {
        "is_largest": -col("total_exposure"),
        "is_worst": -col("bad_rate"),
        "is_best": col("bad_rate"),
    }
    top_regions = _global_aggregates(
        regions,
        *[
            _argmin(measure, "region").alias(flag)
            for flag, measure in sort_keys.items()
        ],
    )
    return regions.withColumn("winners", top_regions).select(
        *regions.columns,
        *[(col("winners")[flag] == col("region")).alias(flag) for flag in sort_keys],
    )


def source_comparison(loans: DataFrame) -> DataFrame:
    """Compute volume, mean amount and bad-loan rate per source system, and the partner vs. internal rate gap."""
    source = col("source_system")
    bad_rate = col("bad_rate")
    measures = [
        _loan_count(),
        _mean("disbursement_amount").alias("avg_amount"),
        _share(is_bad()).alias("bad_rate"),
    ]
    sources = materialize(loans.groupBy(source).agg(*measures))
    partner_rate, internal_rate = (
        F.max(when(source == name, bad_rate))
        for name in (policy.PARTNER, policy.INTERNAL)
    )
    overall = _global_aggregates(
        sources,
        _argmin(-bad_rate, "source_system").alias("riskiest"),
        _argmin(bad_rate, "source_system").alias("safest"),
        (100 * F.abs(partner_rate - internal_rate)).alias("partner_gap_pp"),
    )
    return sources.withColumn("overall", overall).select(
        *sources.columns,
        (source == col("overall.riskiest")).alias("is_riskiest"),
        (source == col("overall.safest")).alias("is_safest"),
        "overall.partner_gap_pp",
    )


def monthly_repayments(attempts: DataFrame) -> DataFrame:
    """Count payment attempts by outcome and sum the cash collected, per month."""
    return (
        payments.deduplicate_payments(
            attempts, "transaction_date", "payment_status", "repayment_total_amount"
        )
        .groupBy(trunc("transaction_date", "month").alias("month"))
        .agg(
            *map(payments.status_count, policy.PAYMENT_STATUSES),
            count_if(~col("payment_status").isin(*policy.PAYMENT_STATUSES)).alias(
                "other_count"
            ),
            payments.collected().alias("collected_amount"),
        )
        .withColumn("month", month_label("month"))
    )


def payment_failures_by_status(attempts: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate payment outcomes by loan status, which is null for unknown loans.

    Payments are pre-aggregated per loan so that a suspense loan does not skew the join.
    """
    per_loan = (
        payments.deduplicate_payments(
            attempts, "loan_id", "payment_status", "repayment_total_amount"
        )
        .groupBy("loan_id")
        .agg(
            *map(payments.status_count, (policy.SUCCESSFUL, policy.FAILED)),
            payments.collected().alias("collected"),
        )
    )
    successful_count = F.sum("successful_count")
    failed_count = F.sum("failed_count")
    return (
        per_loan.join(loans, "loan_id", "left")
        .groupBy("loan_status")
        .agg(
            _loan_count(),
            successful_count.alias("successful_count"),
            failed_count.alias("failed_count"),
            total("collected").alias("total_collected"),
            payments.failure_rate(successful_count, failed_count).alias("failure_rate"),
        )
    )


def collection_rate(schedule: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute principal and interest paid as a percentage of the total due over the full schedule, per loan status."""
    per_loan = schedule.groupBy("loan_id").agg(
        expr("sum(paid_principal + paid_interest) AS paid"),
        expr("sum(due_principal + due_interest) AS due"),
    )
    return (
        per_loan.join(loans, "loan_id")
        .groupBy("loan_status")
        .agg(
            _loan_count(),
            total("paid").alias("total_collected"),
            total("due").alias("total_due"),
        )
        .withColumn(
            "collection_rate_pct",
            rounded_percent(col("total_collected"), col("total_due")),
        )
    )


def transfer_summary(transfers: DataFrame) -> DataFrame:
    """Summarize face value, proceeds, mean discount and loss per transfer type, with a grand total (null type)."""
    return transfers.rollup("transfer_type").agg(
        count("*").alias("transfer_count"),
        total("face_value").alias("total_face_value"),
        total("transfer_price").alias("total_transfer_price"),
        rounded_percent(F.sum("discount_rate"), count("discount_rate")).alias(
            "avg_discount_rate_pct"
        ),
        total(col("face_value") - col("transfer_price")).alias(
            "total_loss_on_transfer"
        ),
    )


def headline(
    loans: DataFrame,
    terms: DataFrame,
    aging: DataFrame,
    repayments: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Build a single-row portfolio summary from the loans and four small aggregate tables.

    These are the results of :func:`term_distribution`, :func:`delinquency.overdue_aging`,
    :func:`monthly_repayments` and :func:`transfer_summary`, which avoids rescanning the large tables.
    """
    status = col("loan_status")
    written_off_amount = total(
        when(status == policy.WRITTEN_OFF, col("charge_off_amount"))
    )
    summary = loans.agg(
        _loan_count(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        _exposure(),
        _mean("disbursement_amount").alias("avg_amount"),
        (100 * _mean("interest_rate")).alias("avg_rate_pct"),
        terms.agg(_argmin(-col("loan_count"), "term_months"))
        .scalar()
        .alias("modal_term"),
        count_if(is_bad()).alias("bad_count"),
        (100 * _share(is_bad())).alias("bad_pct"),
        (100 * _share(status == policy.CLOSED)).alias("closed_pct"),
        written_off_amount.alias("written_off_amount"),
        (100 * safe_ratio(written_off_amount, F.sum("disbursement_amount"))).alias(
            "written_off_pct"
        ),
    )
    is_severe = col("aging_bucket") == policy.SEVERE_BUCKET
    overdue_metrics = _global_aggregates(
        aging,
        F.sum("installment_count").alias("overdue_installments"),
        *[
            total(name).alias(name)
            for name in ("overdue_principal", "overdue_interest")
        ],
        F.max(when(is_severe, col("principal_share_pct"))).alias("severe_pct"),
    )
    successful_count = coalesce_zero(F.sum("successful_count"))
    failed_count = coalesce_zero(F.sum("failed_count"))
    payment_metrics = _global_aggregates(
        repayments,
        successful_count.alias("successful_count"),
        failed_count.alias("failed_count"),
        total("collected_amount").alias("total_collected"),
        (100 * payments.failure_rate(successful_count, failed_count)).alias(
            "failure_pct"
        ),
    )
    transfer_metrics = _global_aggregates(
        transfers.filter(isnull("transfer_type")),
        total("total_loss_on_transfer").alias("transfer_loss"),
    )
    return summary.withColumns(
        {"overdue": overdue_metrics, "paid": payment_metrics, "sold": transfer_metrics}
    ).select(*summary.columns, "overdue.*", "paid.*", "sold.*")
