"""Data quality metrics derived from validation results, validation errors and reconciliation checks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    date_sub,
    datediff,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from loanloom.functions.dates import month_label
from loanloom.functions.money import (
    coalesce_zero,
    safe_ratio,
    rounded_percent,
    rounded_quotient,
)
from loanloom.functions.text import is_blank
from loanloom.operators import gate, reconciliation
from loanloom.operators.frames import union_by_name
from loanloom.policy import HIGH_REJECTION_RATE, SOFT, STRONG, IntakePolicy

TOP_ISSUE_COUNT = 3

# Data quality KPI targets, on a 0-100 scale.
SCORE_TARGET = 95.0
REJECTION_TARGET = 5.0
WARNING_TARGET = 10.0
RECONCILIATION_TARGET = 100.0


def _is_rejected() -> Column:
    return col("validation_status") == gate.REJECTED


def _total_score_points(
    record_count: Column,
    rejected_count: Column,
    warned_count: Column,
    policy: IntakePolicy,
) -> Column:
    """Return the quality score multiplied by the record count, which is always an integer."""
    return (
        100 * record_count
        - policy.rejection_weight * rejected_count
        - policy.warning_weight * warned_count
    )


def _metric_columns(policy: IntakePolicy) -> list[Column]:
    """Return aggregates over a batch's validation results and errors. An empty batch has rates of 0 and scores 100."""
    record_count = F.count("validation_status")
    rejected_count = count_if(_is_rejected())
    warned_count = count_if("has_soft_warning")
    score = rounded_quotient(
        _total_score_points(record_count, rejected_count, warned_count, policy),
        record_count,
    )

    def compute_rate(count: Column) -> Column:
        return coalesce_zero(rounded_quotient(count, record_count, places=4)).cast(
            "decimal(5,4)"
        )

    return [
        record_count.alias("total_records"),
        (record_count - rejected_count).alias("accepted_records"),
        rejected_count.alias("rejected_records"),
        compute_rate(record_count - rejected_count).alias("acceptance_rate"),
        compute_rate(rejected_count).alias("rejection_rate"),
        count_if(col("rule_type") == STRONG).alias("strong_error_count"),
        count_if(col("rule_type") == SOFT).alias("soft_warning_count"),
        compute_rate(warned_count).alias("soft_warning_rate"),
        coalesce(score, lit(100)).cast("decimal(5,2)").alias("overall_quality_score"),
    ]


def compute_batch_metrics(
    validation_results: DataFrame,
    errors: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Compute counts, rates and the quality score for each batch."""
    return (
        union_by_name([validation_results, errors])
        .groupBy("batch_date")
        .agg(*_metric_columns(policy))
    )


def compute_file_metrics(
    files: DataFrame,
    malformed: DataFrame,
    validation_results: DataFrame,
    errors: DataFrame,
    policy: IntakePolicy,
) -> DataFrame:
    """Compute the malformed line count and batch metrics for each file, including files with no records."""
    combined = union_by_name([files, malformed, validation_results, errors])
    return combined.groupBy("file_name").agg(
        F.count("line").alias("malformed_lines"), *_metric_columns(policy)
    )


def issue_summary(errors: DataFrame, batch_column: str = "batch_date") -> DataFrame:
    """Count each batch's errors by severity, field and code, and rank them by descending frequency."""
    issue_columns = ["rule_type", "field", "error_code"]
    rank_window = Window.partitionBy(batch_column).orderBy(
        desc("issue_count"), *issue_columns
    )
    counts = errors.groupBy(batch_column, *issue_columns).agg(
        F.count("*").alias("issue_count")
    )
    return counts.withColumn("issue_rank", row_number().over(rank_window))


def issues_by_code(errors: DataFrame) -> DataFrame:
    """Count each batch's errors by code, adding its strong error total and most frequent strong error code."""
    batch_window = Window.partitionBy("batch_date")
    is_strong = col("rule_type") == STRONG
    top_error = F.min(when(is_strong, struct(-col("issue_count"), "error_code"))).over(
        batch_window
    )
    counts = errors.groupBy("batch_date", "rule_type", "error_code").agg(
        F.count("*").alias("issue_count")
    )
    return counts.select(
        "*",
        coalesce_zero(
            F.sum(when(is_strong, col("issue_count"))).over(batch_window)
        ).alias("strong_total"),
        coalesce(top_error["error_code"], lit("N/A")).alias("top_strong_code"),
    )


def report_findings(
    metrics: DataFrame, issues: DataFrame, batch_column: str = "batch_date"
) -> DataFrame:
    """Return the findings for each batch's report: rejection band, top issues and risk flags."""
    code = col("error_code")
    rate = col("rejection_rate")
    ranked_issue = struct(
        "issue_rank", concat_ws(":", code, "field", "issue_count").alias("issue")
    )
    top_issues = sort_array(
        collect_list(when(col("issue_rank") <= TOP_ISSUE_COUNT, ranked_issue))
    )
    flags = {
        "has_issues": code.isNotNull(),
        "has_soft_warnings": col("rule_type") == SOFT,
        "idempotency_risk": code.contains("DUPLICATE"),
        "capture_gap": code == gate.MISSING_REQUIRED_FIELD,
    }
    band = (
        when(rate >= HIGH_REJECTION_RATE, "high")
        .when(rate > 0, "some")
        .otherwise("none")
    )
    return (
        metrics.join(issues, batch_column, "left")
        .groupBy(
            batch_column,
            "overall_quality_score",
            "rejection_rate",
            band.alias("rejection_band"),
        )
        .agg(
            top_issues["issue"].alias("top_issues"),
            *[
                (count_if(condition) > 0).alias(name)
                for name, condition in flags.items()
            ]
        )
    )


def rejection_by_source(validation_results: DataFrame) -> DataFrame:
    """Compute rejection counts and rates per raw source system value, with a grand total row."""
    record_count = col("total_records")
    rejected_count = col("rejected_records")
    per_source = validation_results.groupBy("source_system").agg(
        F.count("*").alias("total_records"),
        count_if(_is_rejected()).alias("rejected_records"),
    )
    totals = per_source.agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("total_records", "rejected_records")
        ]
    )
    return union_by_name(
        [
            per_source.withColumn("is_total", lit(False)),
            totals.withColumn("is_total", lit(True)),
        ]
    ).select(
        "is_total",
        "source_system",
        record_count,
        (record_count - rejected_count).alias("accepted_records"),
        rejected_count,
        rounded_percent(rejected_count, record_count).alias("rejection_rate_pct"),
    )


def track_resubmissions(validation_results: DataFrame) -> DataFrame:
    """Return the first rejection date and first later acceptance date, if any, of each loan that was ever rejected."""
    is_rejected = _is_rejected()
    batch_date = col("batch_date")
    first_rejected = col("first_rejected")
    # The set of acceptance dates is bounded by the number of batches, however many records a loan has.
    rejected_loans = (
        validation_results.filter(~is_blank(col("loan_id")))
        .groupBy("loan_id")
        .agg(
            F.min(when(is_rejected, batch_date)).alias("first_rejected"),
            count_if(is_rejected).alias("rejected_rows"),
            collect_set(when(~is_rejected, batch_date)).alias("accepted_days"),
        )
        .filter(col("rejected_rows") > 0)
    )
    accepted_on = array_min(
        F.filter("accepted_days", lambda accepted_date: accepted_date > first_rejected)
    )
    return rejected_loans.select(
        "loan_id", first_rejected, "rejected_rows", accepted_on.alias("accepted_on")
    ).withColumn("days_to_fix", datediff("accepted_on", first_rejected))


def _reconciliation_flags(
    loans: DataFrame, schedule: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per ledger transaction with an ``unbalanced`` flag and one per loan with a ``mismatched`` flag."""
    transaction_balances = reconciliation.compute_transaction_balances(ledger)
    principal_balances = reconciliation.compute_principal_balances(loans, schedule)
    return union_by_name(
        [
            transaction_balances.select(
                col("first_date").alias("day"), col("fails").alias("unbalanced")
            ),
            principal_balances.select(
                col("transaction_date").alias("day"), col("fails").alias("mismatched")
            ),
        ]
    )


def kpi_scorecard(
    validation_results: DataFrame,
    loans: DataFrame,
    schedule: DataFrame,
    ledger: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Evaluate the five data quality KPIs against their targets. Comparisons use exact counts."""
    intake_flags = validation_results.select(
        _is_rejected().alias("rejected"), col("has_soft_warning").alias("warned")
    )
    record_count = F.count("rejected")
    rejected_count = count_if("rejected")
    warned_count = count_if("warned")

    def build_kpi(
        name: str,
        numerator: Column,
        denominator: Column,
        target: float,
        is_upper_bound: bool = False,
    ) -> Column:
        at_or_above_target = numerator >= denominator * int(target)
        return struct(
            lit(name).alias("kpi"),
            safe_ratio(numerator, denominator).alias("kpi_value"),
            lit(target).alias("target"),
            when(
                denominator > 0,
                ~at_or_above_target if is_upper_bound else at_or_above_target,
            ).alias("met"),
        )

    def build_pass_rate_kpi(name: str, failure_flag: str) -> Column:
        return build_kpi(
            name,
            100 * count_if(~col(failure_flag)),
            F.count(failure_flag),
            RECONCILIATION_TARGET,
        )

    kpis = array(
        build_kpi(
            "quality_score",
            _total_score_points(record_count, rejected_count, warned_count, policy),
            record_count,
            SCORE_TARGET,
        ),
        build_kpi(
            "rejection_rate",
            100 * rejected_count,
            record_count,
            REJECTION_TARGET,
            is_upper_bound=True,
        ),
        build_kpi(
            "soft_warning_rate",
            100 * warned_count,
            record_count,
            WARNING_TARGET,
            is_upper_bound=True,
        ),
        build_pass_rate_kpi("accounting_balance_pass_rate", "unbalanced"),
        build_pass_rate_kpi("schedule_principal_match_rate", "mismatched"),
    )
    combined = union_by_name(
        [intake_flags, _reconciliation_flags(loans, schedule, ledger)]
    )
    return combined.agg(kpis.alias("indicators")).select(inline("indicators"))


def monthly_monitoring(
    incoming: DataFrame,
    loans: DataFrame,
    schedule: DataFrame,
    ledger: DataFrame,
    run_date: date,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Compute intake error rates, reconciliation mismatch rates and the quality score for each month before the run month.

    A batch is attributed to the month that ended the day before its batch date.
    """
    validator = gate.RecordValidator(gate.build_loan_rules(policy.rate_cap))
    intake_flags = validator.judge(incoming, loans).select(
        date_sub("batch_date", 1).alias("day"),
        validator.breaks(gate.MISSING_REQUIRED_FIELD).alias("missing"),
        validator.breaks(gate.DUPLICATE_IN_BATCH, gate.DUPLICATE_WITH_HISTORY).alias(
            "duplicate"
        ),
        _is_rejected().alias("rejected"),
        col("has_soft_warning").alias("warned"),
    )
    record_count = F.count("rejected")
    score_points = _total_score_points(
        record_count, count_if("rejected"), count_if("warned"), policy
    )

    def compute_rate(flag: str) -> Column:
        return safe_ratio(count_if(flag), F.count(flag))

    return (
        union_by_name([intake_flags, _reconciliation_flags(loans, schedule, ledger)])
        .filter(col("day") < run_date.replace(day=1))
        .groupBy(month_label("day").alias("month"))
        .agg(
            record_count.alias("incoming_records"),
            F.count("unbalanced").alias("ledger_transactions"),
            F.count("mismatched").alias("loan_count"),
            compute_rate("missing").alias("missing_rate"),
            compute_rate("duplicate").alias("duplicate_rate"),
            compute_rate("rejected").alias("rejection_rate"),
            compute_rate("unbalanced").alias("accounting_mismatch_rate"),
            compute_rate("mismatched").alias("schedule_mismatch_rate"),
            safe_ratio(score_points, record_count).alias("overall_quality_score"),
        )
    )
