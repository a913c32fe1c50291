"""Intake jobs for batch validation and raw file ingestion."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from loanloom.operators.gate import REJECTED, RecordValidator, build_loan_rules
from loanloom.plans.ingestion import (
    MALFORMED_LINES,
    IngestionOutput,
    is_upload_table,
    write_validation_results,
)
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, materialize, written
from loanloom.sources import deliveries, schemas
from loanloom.sources.arrivals import ArrivalPolicy
from loanloom.sources.folders import Folder, read_table


class ValidationOutputs(NamedTuple):
    """The three validation output tables, including all stored batches."""

    accepted: DataFrame
    rejected: DataFrame
    error_log: DataFrame


def validate_incoming(
    spark: SparkSession,
    incoming_path: str,
    history_path: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
) -> ValidationOutputs:
    """Split incoming batches into accepted records, rejected records and an error log.

    All three tables are partitioned by batch. A run overwrites only the partitions of its input batches.
    If a batch has no rows for a table, its existing partition is overwritten with an empty one.
    """
    validator = RecordValidator(build_loan_rules(policy.rate_cap))
    output = Folder(spark, output_dir)
    incoming = read_table(spark, incoming_path, schemas.INCOMING)
    validated = written(
        validator.judge(incoming, read_table(spark, history_path, schemas.LOANS))
    )
    is_rejected = col("validation_status") == REJECTED
    table_filters = {
        schemas.ACCEPTED.name: ~is_rejected,
        schemas.REJECTED.name: is_rejected,
        schemas.ERROR_LOG.name: is_rejected | col("has_soft_warning"),
    }
    # Collect only one row per batch date, flagging which tables receive rows from that batch.
    batches = (
        validated.groupBy("batch_date")
        .agg(
            *[
                bool_or(condition).alias(name)
                for name, condition in table_filters.items()
            ]
        )
        .collect()
    )

    def overwrite_partitions(table: schemas.Table, df: DataFrame) -> DataFrame:
        # If there are no batches, write an empty null-date partition to preserve the table schema.
        empty_partitions = (
            [batch.batch_date for batch in batches if not batch[table.name]]
            if batches
            else [None]
        )
        output.replace_partitions(table.name, df, "batch_date", empty_partitions)
        return output.read(table)

    write_tasks = [
        lambda: overwrite_partitions(schemas.ACCEPTED, validator.accepted(validated)),
        # Rejections are rare, so rebalance to avoid writing one small file per task and batch.
        lambda: overwrite_partitions(
            schemas.REJECTED,
            validator.rejected(validated).hint("rebalance", "batch_date"),
        ),
        lambda: overwrite_partitions(schemas.ERROR_LOG, validator.error_log(validated)),
    ]
    return ValidationOutputs(*concurrently(spark, write_tasks))


def export_error_log(
    spark: SparkSession,
    incoming_path: str,
    history_path: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
) -> DataFrame:
    """Write each batch's error log as CSV so partners can correct and resubmit their records.

    A large log is written by multiple tasks; reading its part files in name order preserves the log order.
    A batch with no errors gets a header-only file.
    """
    validator = RecordValidator(build_loan_rules(policy.rate_cap))
    incoming = read_table(spark, incoming_path, schemas.INCOMING)
    error_log = validator.error_log(
        validator.judge(incoming, read_table(spark, history_path, schemas.LOANS))
    )
    sorted_log = materialize(error_log.orderBy("batch_date", "log_position"))
    all_batches, batches_with_errors = (
        df.select("batch_date").distinct() for df in (incoming, sorted_log)
    )
    Folder(spark, output_dir).replace_partitions(
        schemas.ERROR_LOG.name,
        sorted_log.sortWithinPartitions("batch_date", "log_position"),
        "batch_date",
        emptied=[
            batch.batch_date
            for batch in all_batches.subtract(batches_with_errors).collect()
        ],
        file_format="csv",
    )
    return sorted_log


def read_files(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Parse raw CSV files into incoming records and quarantine malformed lines.

    ``source`` is a folder of CSV files, or an upload table if it ends in ``.parquet``.
    """
    if is_upload_table(source):
        delivery = deliveries.from_uploads(read_table(spark, source, schemas.UPLOADS))
    else:
        delivery = deliveries.from_folder(spark, source)
    Folder(spark, output_dir).write(MALFORMED_LINES, delivery.malformed)
    return delivery.records


def ingest_files(
    spark: SparkSession,
    source: str,
    history_path: str,
    output_dir: str,
    policy: IntakePolicy = IntakePolicy(),
    arrivals: ArrivalPolicy = ArrivalPolicy(),
) -> DataFrame:
    """Validate each raw CSV file as a separate batch and return quality metrics for all files ingested to date.

    ``source`` is a folder, whose files are all read regardless of name, or an upload table if it ends in
    ``.parquet``. Each run processes files that are new, appended to or redelivered with different content, and their
    outputs supersede earlier ones. Incomplete uploads are listed in ``held_files`` and deferred to a later run.
    The output folder can be used as input to the reporting and onboarding jobs.
    """
    ingestion_output = IngestionOutput(spark, output_dir)
    validator = RecordValidator(build_loan_rules(policy.rate_cap), batch="file_name")
    poll_result = ingestion_output.receive(source, arrivals)
    with ingestion_output.recording(poll_result) as run:
        validated = written(
            validator.judge(
                poll_result.changed.well_formed,
                read_table(spark, history_path, schemas.LOANS),
            )
        )
        write_validation_results(run, poll_result.changed, validator, validated, policy)
    return ingestion_output.current(schemas.QUALITY_METRICS.name)
