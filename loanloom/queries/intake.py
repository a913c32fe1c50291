"""Intake queries: reading uploaded files, validating batches and onboarding loans."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import gate
from loanloom.operators.gate import RecordValidator
from loanloom.plans import intake, onboarding
from loanloom.queries.book_dates import AS_OF
from loanloom.queries.inputs import table_paths, tables
from loanloom.runtime import new_scratch_path
from loanloom.sources.schemas import INCOMING, LOANS, UPLOADS


def validate_incoming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return every incoming record with its validation status."""
    result = intake.validate_incoming(
        spark, *table_paths(spark, data_dir, INCOMING, LOANS), new_scratch_path(spark)
    )
    return result.accepted.unionByName(result.rejected)


def files_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full intake pipeline and return data quality metrics for each uploaded file."""
    return intake.ingest_files(
        spark, *table_paths(spark, data_dir, UPLOADS, LOANS), new_scratch_path(spark)
    )


def onboard_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's onboarding outcome: booked as a loan, or the reason it was not."""
    return onboarding.onboard_loans(spark, data_dir, new_scratch_path(spark))


def deliveries_to_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, reporting and booking, and return quality metrics and booked loan totals per uploaded file."""
    return onboarding.book_deliveries(
        spark,
        *table_paths(spark, data_dir, UPLOADS),
        data_dir,
        new_scratch_path(spark),
        AS_OF
    )


def read_incoming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded files into records with their row index, preserving invalid values."""
    return intake.read_files(
        spark, *table_paths(spark, data_dir, UPLOADS), new_scratch_path(spark)
    )


def row_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing fields, invalid amounts, invalid rates and malformed IDs in the incoming records."""
    validator = RecordValidator()
    return validator.errors(
        validator.check_rows(*tables(spark, data_dir, INCOMING))
    ).drop("batch_date", "error_message")


def duplicate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records whose disbursement ID is duplicated within their batch or is already booked."""
    validator = RecordValidator(rules=[])
    errors = validator.errors(
        validator.judge(*tables(spark, data_dir, INCOMING, LOANS))
    )
    return errors.select(
        "row_index",
        "batch_date",
        "loan_id",
        "disbursement_id",
        "rule_type",
        "field",
        "error_code",
    )


def validation_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ordered error log, including error messages, as CSV and return it."""
    return intake.export_error_log(
        spark, *table_paths(spark, data_dir, INCOMING, LOANS), new_scratch_path(spark)
    )


def first_missing_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incomplete incoming record, with its first missing required field."""
    return gate.first_missing_field(*tables(spark, data_dir, INCOMING))


def duplicate_disbursement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disbursement IDs duplicated within a batch, with their occurrence counts."""
    return gate.repeated_ids(*tables(spark, data_dir, INCOMING))
