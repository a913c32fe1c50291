"""Storage for file validation results: one run per poll of the source, plus a manifest of all deliveries.

A file that is appended to or redelivered with corrections is revalidated in full, and its new outputs supersede
the old ones. Runs are immutable, so superseded outputs remain as an audit trail.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loanloom.operators import quality
from loanloom.operators.frames import union_by_name
from loanloom.operators.gate import RecordValidator
from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.policy import IntakePolicy
from loanloom.runtime import concurrently, in_background
from loanloom.sources.arrivals import (
    ArrivalPolicy,
    PollResult,
    poll_folder,
    poll_uploads,
)
from loanloom.sources.deliveries import Delivery
from loanloom.sources.folders import Folder, RunStore, read_table
from loanloom.sources.schemas import (
    ACCEPTED,
    ERROR_LOG,
    ISSUES,
    QUALITY_METRICS,
    REJECTED,
    UPLOADS,
)
from loanloom.streaming.tables import HistoryTable, MicroBatchTable

MALFORMED_LINES = "malformed_lines"
HELD_FILES = "held_files"

_MANIFEST_SCHEMA = "file_name string, delivery_no int, received_at timestamp_ntz, size bigint, digest string, run bigint"


def is_upload_table(source: str) -> bool:
    """Return whether the source is an upload table (one file per row) rather than a landing folder."""
    return source.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class IngestionOutput:
    """The output folder of a file validation job."""

    spark: SparkSession
    path: str

    @property
    def runs(self) -> RunStore:
        return RunStore(self.spark, self.path)

    def history(self, name: str, schema: str) -> HistoryTable:
        """Return a history table stored alongside the runs. Each run appends to it at :meth:`next_step`."""
        return HistoryTable(
            MicroBatchTable(Folder(self.spark, self.path), name, schema)
        )

    def next_step(self) -> int:
        """Return the next history step. Only completed runs advance it, so a retry overwrites a failed run's rows."""
        latest_run = self.runs.latest()
        return RunStore.number(latest_run) if latest_run else 0

    def manifest(self) -> DataFrame:
        """Return all deliveries to date, with their file metadata, digest and the ``run`` containing their outputs."""
        return self._manifest.before(self.next_step())

    def last_deliveries(self, files: DataFrame) -> DataFrame | None:
        """Return each given file's latest delivery as ``last``, reading only the manifest parts that may match."""
        if not (step := self.next_step()):
            return None
        candidates, _ = split_by_bloom_filter(
            self._manifest.matching(files, step), files, "file_name"
        )
        return candidates.groupBy("file_name").agg(
            F.max(struct(*candidates.drop("file_name").columns)).alias("last")
        )

    def receive(self, source: str, arrivals: ArrivalPolicy) -> PollResult:
        """Poll a landing folder or upload table for deliveries since the last completed run."""
        if is_upload_table(source):
            return poll_uploads(
                read_table(self.spark, source, UPLOADS), self.last_deliveries
            )
        return poll_folder(self.spark, source, self.last_deliveries, arrivals)

    @contextmanager
    def recording(self, poll_result: PollResult) -> Iterator[Folder]:
        """Open a run for a poll's outputs. Its deliveries are committed only if the block exits successfully."""
        step = self.next_step()
        with self.runs.new() as run:
            output_run = when(col("is_changed"), RunStore.number(run)).otherwise(
                col("earlier_run")
            )
            manifest_rows = poll_result.arrived.withColumn("run", output_run).drop(
                "is_changed", "earlier_run"
            )
            write_tasks = [
                lambda: self._manifest.write(manifest_rows, step),
                lambda: run.write(HELD_FILES, poll_result.held),
            ]
            with in_background(self.spark, write_tasks):
                yield run

    def current(self, name: str) -> DataFrame | None:
        """Read a table across runs, keeping only each file's latest version. Return ``None`` before the first run."""
        df = self.runs.read_all(name)
        if self.next_step() <= 1:
            return df
        run_ranges = (
            self.manifest()
            .groupBy("file_name")
            .agg(F.min("run").alias("first"), F.max("run").alias("latest"))
        )
        reprocessed_files = run_ranges.filter("first < latest")
        candidates, unaffected_rows = split_by_bloom_filter(
            df.withColumn("run", RunStore.number_of_row()),
            reprocessed_files,
            "file_name",
        )
        salt_columns = [column for column in df.columns if column != "file_name"]
        joined = HotKeys.find(candidates, "file_name").join(
            candidates, reprocessed_files, "left", salt_columns
        )
        return union_by_name(
            [unaffected_rows, joined.filter("latest IS NULL OR run = latest")]
        ).select(*df.columns)

    @property
    def _manifest(self) -> HistoryTable:
        return self.history("manifest", _MANIFEST_SCHEMA)


def write_validation_results(
    run: Folder,
    delivery: Delivery,
    validator: RecordValidator,
    validated: DataFrame,
    policy: IntakePolicy,
) -> DataFrame:
    """Write a delivery's validation results and return per-file metrics. Also export the error log as sorted CSV."""
    errors = validator.errors(validated)

    def write_error_log() -> None:
        error_log = run.write(ERROR_LOG.name, validator.error_log(validated))
        run.write_csv(ERROR_LOG.name, error_log.orderBy("file_name", "log_position"))

    tables = {
        MALFORMED_LINES: delivery.malformed,
        ACCEPTED.name: validator.accepted(validated),
        REJECTED.name: validator.rejected(validated),
        QUALITY_METRICS.name: quality.compute_file_metrics(
            delivery.files, delivery.malformed, validated, errors, policy
        ),
        ISSUES.name: quality.issue_summary(errors, "file_name"),
    }
    return concurrently(run.spark, [lambda: run.write_all(tables), write_error_log])[0][
        QUALITY_METRICS.name
    ]
