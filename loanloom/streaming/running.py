"""Start streaming queries with configurable triggers and durable checkpoints, and await their termination."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.runtime import SHUFFLE_PARTITIONS, get_parallelism, settings_supplied
from loanloom.sources import filesystem
from loanloom.sources.folders import PARQUET_OPTIONS, Folder
from loanloom.sources.schemas import Table

# Payment ID state never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. By default it processes all available data and then stops.

    With an ``interval`` such as "1 minute" it keeps running. ``files_per_step`` limits the files per micro-batch.
    """

    interval: str | None = None
    files_per_step: int | None = None

    def read(
        self, spark: SparkSession, path: str, table: Table, *extra_cols: Column
    ) -> DataFrame:
        """Read a Parquet directory or single file as a stream, selecting the table's columns and ``extra_cols``."""
        reader = spark.readStream.schema(table.schema)
        if self.files_per_step:
            reader = reader.option("maxFilesPerTrigger", self.files_per_step)
        if filesystem.is_file(spark, path):
            # The file source accepts only directories and globs, so use a glob that matches just this file.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir or '.'}/{{{file_name}}}"
        return reader.parquet(path).select(*table.columns, *extra_cols)

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return a rate stream used only to trigger micro-batches: one per interval, or just one if none is set."""
        return (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def append(self, stream_df: DataFrame, output: Folder, name: str) -> StreamingQuery:
        """Append a stream to a table. Spark's file sink commits each row exactly once."""
        writer = stream_df.writeStream.format("parquet").options(
            **PARQUET_OPTIONS, path=output.location(name)
        )
        return self._start(writer, output, name)

    def each_step(
        self,
        stream_df: DataFrame,
        output: Folder,
        name: str,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch's new or updated rows. A restart may replay a micro-batch."""
        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(handler),
            output,
            name,
        )

    def _start(
        self, writer: DataStreamWriter, output: Folder, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {
            **STATE_STORE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(get_parallelism(output.spark)),
        }
        # A query copies the session config at startup, so the defaults only need to be set until then.
        with _START_LOCK, settings_supplied(output.spark, defaults):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", output.location(name, "checkpoint"))
                .start()
            )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
