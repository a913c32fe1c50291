"""Data quality queries: batch metrics, issues, report findings and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import quality
from loanloom.operators.gate import RecordValidator
from loanloom.plans import intake, monitoring
from loanloom.queries.book_dates import AS_OF, MONITORING_RUN_DATE
from loanloom.queries.inputs import table_paths, tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import INCOMING, LEDGER, LOANS, SCHEDULE


def _load_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return RecordValidator().judge(*tables(spark, data_dir, INCOMING, LOANS))


def _load_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    validator = RecordValidator()
    return validator.errors(validator.judge(*tables(spark, data_dir, INCOMING, LOANS)))


def _validate_and_compute_metrics(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    intake.validate_incoming(
        spark, *table_paths(spark, data_dir, INCOMING, LOANS), output_dir
    )
    return monitoring.monitor_quality(spark, output_dir, output_dir)


def quality_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation and compute each batch's rates, error counts and quality score from its output."""
    return _validate_and_compute_metrics(spark, data_dir, new_scratch_path(spark))


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, compute metrics, write the quality reports and return the findings for each batch."""
    output_dir = new_scratch_path(spark)
    _validate_and_compute_metrics(spark, data_dir, output_dir)
    return monitoring.write_monthly_reports(spark, output_dir, output_dir, AS_OF)


def month_end_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly intake error rates, reconciliation mismatch rates and quality scores."""
    return monitoring.monitor_month_end(
        spark, data_dir, new_scratch_path(spark), MONITORING_RUN_DATE
    )


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's issues by severity, field and error code, ranked by descending frequency."""
    return quality.issue_summary(_load_validation_errors(spark, data_dir))


def issues_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's errors by code and identify its most frequent blocking error."""
    return quality.issues_by_code(_load_validation_errors(spark, data_dir))


def rejection_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate per source system and overall."""
    return quality.rejection_by_source(_load_validation_results(spark, data_dir))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five data quality KPIs with their targets."""
    return quality.kpi_scorecard(
        _load_validation_results(spark, data_dir),
        *tables(spark, data_dir, LOANS, SCHEDULE, LEDGER)
    )


def resubmission_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected loan was accepted in a later batch and how many days the fix took."""
    return quality.track_resubmissions(_load_validation_results(spark, data_dir))
