"""Assemble complete daily batches from files read across multiple micro-batches.

Each micro-batch reads only its own rows, newly arrived files and the state saved by the previous micro-batch.
The staged records of an open batch are read once more, when it closes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.functions.labels import create_literal_df
from loanloom.operators.frames import any_of, union_by_name
from loanloom.runtime import materialize
from loanloom.sources import filesystem
from loanloom.sources.folders import Folder
from loanloom.sources.parquet_tables import file_path, list_data_files, filter_by_files
from loanloom.sources.schemas import INCOMING
from loanloom.streaming.running import TriggerConfig
from loanloom.streaming.tables import HistoryTable, MicroBatchTable

_BATCH_DATE_COLUMN = "batch_date"


@dataclass(frozen=True)
class BatchBuffer:
    """Buffers records from ``incoming_path`` while their daily batch may still receive more data."""

    output: Folder
    incoming_path: str
    pace: TriggerConfig

    @property
    def consumed_files(self) -> HistoryTable:
        """The manifest of fully consumed files."""
        return HistoryTable(
            MicroBatchTable(self.output, "consumed_files", "file string"),
            is_indexed=False,
        )

    def closed_batches(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Buffer a micro-batch and return all records of the daily batches it closes, or None if it closes none.

        ``batch_df`` must include each row's source ``file``.
        """
        spark = self.output.spark
        date_col = col(_BATCH_DATE_COLUMN)
        staging_table = MicroBatchTable(self.output, "staged_records", INCOMING.schema)
        state_table = MicroBatchTable(
            self.output, "open_batches", f"{_BATCH_DATE_COLUMN} date, first_step bigint"
        )
        file_dates_df = materialize(batch_df.select("file", date_col).distinct())
        # Map each pending batch date to its first micro-batch ID. One entry per day is small enough to collect.
        first_ids = {
            row[_BATCH_DATE_COLUMN]: batch_id
            for row in file_dates_df.select(date_col).distinct().collect()
        }
        first_ids |= (
            dict(state_table.read_step(batch_id - 1).collect())
            if state_table.has_step(batch_id - 1)
            else {}
        )

        cutoffs = [
            self._first_unread(file_dates_df.select("file").distinct(), batch_id),
            self._newest_unclosed(first_ids),
        ]
        cutoff = min(filter(None, cutoffs), default=None)
        open_batches = {
            day: first_ids.pop(day)
            for day in list(first_ids)
            if cutoff and day and day >= cutoff
        }
        # A replay may close batches that the first attempt left open, so always overwrite that attempt's state.
        if open_batches or state_table.has_step(batch_id):
            state_rows = [
                {_BATCH_DATE_COLUMN: str(day), "first_step": first_id}
                for day, first_id in open_batches.items()
            ]
            state_table.write(
                create_literal_df(spark, state_rows, state_table.schema), batch_id
            )
            staging_table.write(
                batch_df.filter(date_col.isin(list(open_batches))).drop("file"),
                batch_id,
            )
        if not first_ids:
            return None
        closed_dfs = [
            batch_df.filter(~any_of(date_col == day for day in open_batches)).drop(
                "file"
            )
        ]
        for first_id in set(first_ids.values()) - {batch_id}:
            date_filter = date_col.isin(
                [day for day in first_ids if first_ids[day] == first_id]
            )
            closed_dfs.append(
                staging_table.read_steps(range(first_id, batch_id)).filter(date_filter)
            )
        return union_by_name(closed_dfs)

    def _newest_unclosed(self, batches: dict) -> date | None:
        """Return the latest batch date if the stream has a trigger interval and the ``.closed`` marker is missing."""
        latest_date = max(filter(None, batches), default=None)
        if self.pace.interval and not filesystem.exists(
            self.output.spark, f"{self.incoming_path}/{latest_date}.closed"
        ):
            return latest_date
        return None

    def _first_unread(self, consumed_df: DataFrame, batch_id: int) -> date | None:
        """Record the files consumed by a micro-batch and return the earliest batch date in any unread files.

        Each unread file is scanned once for its dates, then tracked in the backlog until it is consumed.
        """
        if not self.pace.files_per_step:
            self.consumed_files.write(consumed_df, batch_id)
            return None
        spark = self.output.spark
        backlog = MicroBatchTable(
            self.output, "unread_files", f"file string, {_BATCH_DATE_COLUMN} date"
        )
        previous_backlog_df = backlog.read_step(batch_id - 1)
        known_files_df = union_by_name(
            [self.consumed_files.before(batch_id), consumed_df, previous_backlog_df]
        )
        new_files_df = materialize(
            list_data_files(spark, self.incoming_path)
            .select("file")
            .join(known_files_df, "file", "left_anti")
        )
        records_df = spark.read.schema(INCOMING.schema).parquet(self.incoming_path)
        new_dates_df = filter_by_files(
            records_df, [row.file for row in new_files_df.collect()]
        ).select(file_path().alias("file"), _BATCH_DATE_COLUMN)
        pending_df = (
            union_by_name([previous_backlog_df, new_dates_df])
            .groupBy("file")
            .agg(F.min(_BATCH_DATE_COLUMN).alias(_BATCH_DATE_COLUMN))
        )
        backlog.write(pending_df.join(consumed_df, "file", "left_anti"), batch_id)
        # Empty files never appear in a micro-batch, so mark them as consumed here.
        self.consumed_files.write(
            union_by_name(
                [
                    consumed_df,
                    new_files_df.join(backlog.read_step(batch_id), "file", "left_anti"),
                ]
            ),
            batch_id,
        )
        return backlog.read_step(batch_id).agg(F.min(_BATCH_DATE_COLUMN)).first()[0]
