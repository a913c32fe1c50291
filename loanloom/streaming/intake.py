"""Validate batches and files as they arrive, adding each accepted ID to a history used to detect duplicates.

The history never expires, so it is stored in a table rather than in streaming state. Each micro-batch reads only the
history and core loan files that may contain its IDs, and shuffles only the rows that pass a Bloom filter on those IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.labels import create_literal_df
from loanloom.operators.frames import union_by_name
from loanloom.operators.gate import (
    ACCEPTED_FROM,
    DUPLICATE_WITH_HISTORY,
    RecordValidator,
    build_loan_rules,
)
from loanloom.operators.skew import split_by_bloom_filter
from loanloom.plans.ingestion import (
    IngestionOutput,
    is_upload_table,
    write_validation_results,
)
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, in_background, materialize, written
from loanloom.sources import filesystem
from loanloom.sources.arrivals import ArrivalPolicy, poll_uploads
from loanloom.sources.folders import Folder, RunStore
from loanloom.sources.parquet_tables import file_path
from loanloom.sources.schemas import (
    ACCEPTED,
    ERROR_LOG,
    INCOMING,
    LOANS,
    REJECTED,
    UPLOADS,
)
from loanloom.streaming.batching import BatchBuffer
from loanloom.streaming.running import TriggerConfig
from loanloom.streaming.tables import HistoryTable, IndexedTable, MicroBatchTable

ACCEPTED_IDS = "accepted_ids"

_ID_COLUMN = "disbursement_id"


class GateTables:
    """Output tables of the streaming validation job."""

    def __init__(self, output: Folder):
        partition_cols = ["batch_date"]
        self.accepted = MicroBatchTable(
            output,
            ACCEPTED.name,
            f"{ACCEPTED.schema}, in_history boolean",
            partition_cols,
        )
        self.rejected = MicroBatchTable(
            output,
            REJECTED.name,
            f"{REJECTED.schema}, in_history boolean",
            partition_cols,
        )
        self.error_log = MicroBatchTable(
            output, ERROR_LOG.name, ERROR_LOG.schema, partition_cols
        )
        self.history = HistoryTable(
            MicroBatchTable(output, ACCEPTED_IDS, f"{_ID_COLUMN} string")
        )

    def verdicts(self) -> DataFrame:
        """Return all records validated so far, both accepted and rejected."""
        return union_by_name([self.accepted.read(), self.rejected.read()])


def _get_existing_ids(
    records_df: DataFrame, history_path: str, accepted_ids: HistoryTable, batch_id: int
) -> DataFrame:
    """Return IDs from the core loans table and earlier micro-batches that may also occur in ``records_df``."""
    output = accepted_ids.steps.folder
    core_table = IndexedTable(
        RunStore(output.spark, f"{output.path}/core_index"),
        history_path,
        LOANS,
        _ID_COLUMN,
    )
    return split_by_bloom_filter(
        union_by_name(
            [
                core_table.matching(records_df).select(_ID_COLUMN),
                accepted_ids.matching(records_df, batch_id),
            ]
        ),
        records_df,
        _ID_COLUMN,
    )[0]


def start_gate(
    spark: SparkSession,
    incoming_path: str,
    history_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    policy: IntakePolicy = IntakePolicy(),
) -> list[StreamingQuery]:
    """Validate incoming daily batches against the core loans table and all previously accepted IDs.

    A daily batch may span many files. Its records are staged, then validated together once it is closed and all its
    available files have been read. An available-now stream closes all batches at the end of its input. A long-running
    stream closes a batch when a later one begins, or when an empty ``<batch_date>.closed`` marker file arrives.
    Records that arrive after that are validated as a separate batch.

    A micro-batch reads only the history written by earlier ones, so a replay does not reject its own records.
    """
    validator = RecordValidator(build_loan_rules(policy.rate_cap))

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = Folder(batch_df.sparkSession, output_dir)
        tables = GateTables(output)
        closed_df = BatchBuffer(output, incoming_path, pace).closed_batches(
            batch_df, batch_id
        )
        if closed_df is not None or tables.error_log.has_step(batch_id):
            validate_and_write(
                closed_df or create_literal_df(output.spark, [], INCOMING.schema),
                tables,
                batch_id,
            )

    def validate_and_write(
        incoming_df: DataFrame, tables: GateTables, batch_id: int
    ) -> None:
        session = incoming_df.sparkSession
        results_df = validator.judge(
            incoming_df,
            _get_existing_ids(incoming_df, history_path, tables.history, batch_id),
            in_sequence=True,
        )
        validated_df = written(
            results_df.withColumn(
                "in_history", validator.breaks(DUPLICATE_WITH_HISTORY)
            )
        )
        writes = [
            lambda: tables.error_log.write(validator.error_log(validated_df), batch_id),
            lambda: tables.accepted.write(validator.accepted(validated_df), batch_id),
            lambda: tables.rejected.write(
                validator.rejected(validated_df).hint("rebalance", "batch_date"),
                batch_id,
            ),
            lambda: tables.history.write(
                validator.accepted(validated_df).select(_ID_COLUMN), batch_id
            ),
        ]
        # This directory tells a replay to overwrite this attempt's output, even if it has no records to validate.
        filesystem.ensure_folder(session, f"{tables.error_log.path}/step={batch_id}")
        concurrently(session, writes)

    stream_df = pace.read(spark, incoming_path, INCOMING, file_path().alias("file"))
    return [
        pace.each_step(
            stream_df, Folder(spark, output_dir), "gate", process_micro_batch
        )
    ]


def start_delivery_log(
    spark: SparkSession,
    source: str,
    history_path: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    policy: IntakePolicy = IntakePolicy(),
    arrivals: ArrivalPolicy = ArrivalPolicy(),
) -> list[StreamingQuery]:
    """Validate incoming CSV files against the core loans table and the IDs accepted from earlier files.

    ``source`` is a directory, whose files are all read regardless of name, or a table of uploaded files if it ends
    in ``.parquet``. Each file is one batch, ordered by time of receipt and then by name. Uploads are processed only
    once complete. A modified file is revalidated in full, and IDs from its earlier versions do not count as duplicates.

    Each micro-batch that finds new files writes a run in the ingestion job's format, with a sorted CSV log. A replay
    skips files from completed runs, using the manifest rather than reading the runs themselves.
    """
    validator = RecordValidator(
        build_loan_rules(policy.rate_cap), batch="file_name", arrival="arrival"
    )
    is_table = is_upload_table(source)

    def process_micro_batch(batch_df: DataFrame, _: int) -> None:
        output = IngestionOutput(batch_df.sparkSession, output_dir)
        if is_table:
            poll_result = poll_uploads(materialize(batch_df), output.last_deliveries)
        else:
            poll_result = output.receive(source, arrivals)
        if poll_result.arrived.isEmpty():
            return
        run_number = output.next_step()
        history = output.history(
            ACCEPTED_IDS, f"{_ID_COLUMN} string, {ACCEPTED_FROM} string"
        )
        records_df = poll_result.changed.well_formed.withColumn(
            "arrival", struct("received_at", "file_name")
        )
        with output.recording(poll_result) as run:
            existing_ids_df = _get_existing_ids(
                records_df, history_path, history, run_number
            )
            validated_df = written(
                validator.judge(records_df, existing_ids_df, in_sequence=True).drop(
                    "arrival"
                )
            )
            accepted_df = validator.accepted(validated_df).select(
                _ID_COLUMN, col("file_name").alias(ACCEPTED_FROM)
            )
            with in_background(
                run.spark, [lambda: history.write(accepted_df, run_number)]
            ):
                write_validation_results(
                    run, poll_result.changed, validator, validated_df, policy
                )

    stream_df = pace.read(spark, source, UPLOADS) if is_table else pace.ticks(spark)
    return [
        pace.each_step(
            stream_df, Folder(spark, output_dir), "delivery_log", process_micro_batch
        )
    ]


def delivery_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the error log for the latest version of each file validated by :func:`start_delivery_log`."""
    log_df = IngestionOutput(spark, output_dir).current(ERROR_LOG.name)
    return log_df or create_literal_df(
        spark, [], ERROR_LOG.schema.replace("batch_date date", "file_name string")
    )
