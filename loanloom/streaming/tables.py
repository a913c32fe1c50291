"""Tables written one micro-batch (``step``) at a time. Writes are idempotent: a replay overwrites only its own rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank, substring_index

from loanloom.operators.frames import union_by_name
from loanloom.operators.key_ranges import (
    KEY_RANGE_SCHEMA,
    compute_file_key_ranges,
    find_candidate_files,
)
from loanloom.operators.skew import split_by_bloom_filter
from loanloom.runtime import materialize
from loanloom.sources import filesystem
from loanloom.sources.folders import (
    PARQUET_OPTIONS,
    Folder,
    RunStore,
    is_csv,
    read_table,
)
from loanloom.sources.parquet_tables import (
    file_path,
    list_data_files,
    filter_by_files,
    require_columns,
    scan_parquet,
)
from loanloom.sources.schemas import Table

STEPS_PER_SNAPSHOT = 100
STEPS_PER_BUNDLE = 16
KEYS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class MicroBatchTable:
    """A table in which each micro-batch writes to its own ``step`` partition."""

    folder: Folder
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        return self.folder.location(self.name)

    def write(self, df: DataFrame, batch_id: int, **options) -> None:
        """Write a micro-batch's rows, overwriting its partition."""
        writer = (
            df.write.mode("overwrite")
            .options(**PARQUET_OPTIONS, **options)
            .partitionBy(*self.partition_by)
        )
        writer.parquet(f"{self.path}/step={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, with their micro-batch ID in the ``step`` column. Filtering on it prunes partitions."""
        spark = self.folder.spark
        paths = [self.path] if filesystem.exists(spark, self.path) else []
        return spark.read.schema(f"{self.schema}, step bigint").parquet(*paths)

    def read_steps(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given micro-batches without listing any other partitions."""
        return self.folder.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/step={batch_id}" for batch_id in batch_ids)
        )

    def has_step(self, batch_id: int) -> bool:
        """Return whether a micro-batch's partition exists, even if it is incomplete."""
        return filesystem.exists(self.folder.spark, f"{self.path}/step={batch_id}")

    def read_step(self, batch_id: int) -> DataFrame:
        """Read one micro-batch, or return an empty DataFrame if its partition does not exist."""
        return self.read_steps([batch_id] if self.has_step(batch_id) else [])

    def begun_steps(self) -> list[int]:
        """List the IDs of the micro-batches that have started writing. Only the latest may be incomplete."""
        names = filesystem.list_names(self.folder.spark, self.path)
        return [
            int(name.removeprefix("step="))
            for name in names
            if name.startswith("step=")
        ]

    def last_step(self) -> int:
        """Return the ID of the latest micro-batch that has started writing, or -1 if there is none."""
        return max(self.begun_steps(), default=-1)


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table that supports key lookups from each micro-batch. Its first column is the key.

    Rows are sorted by key and each file's key range is indexed, so lookups skip files that cannot match. After
    ``STEPS_PER_BUNDLE`` micro-batches have written, the next one compacts their overlapping files into a partition
    with non-overlapping key ranges. Compacted partitions are merged in the same way, so both the number of partitions
    to search and the number of copies of each row grow logarithmically with the number of micro-batches.
    """

    steps: MicroBatchTable
    is_indexed: bool = True

    @property
    def key(self) -> str:
        return self.steps.schema.split()[0]

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.before(self.steps.last_step() + 1)

    def before(self, batch_id: int) -> DataFrame:
        """Read all micro-batches before ``batch_id``, ignoring any output from an interrupted attempt at this one."""
        return union_by_name(
            self._tier(level).read_steps(ids)
            for level, ids in enumerate(self._holders(batch_id))
        )

    def matching(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`before`, but read only the files that may contain a key in ``keys_df``."""
        ids_by_level, files = self._holders(batch_id), []
        if any(ids_by_level):
            ranges_df = union_by_name(
                self._ranges(level).read_steps(ids)
                for level, ids in enumerate(ids_by_level)
            )
            files = find_candidate_files(ranges_df, keys_df, self.key)
        folder = self.steps.folder
        return folder.spark.read.schema(self.steps.schema).parquet(
            *(f"{folder.path}/{file}" for file in files)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Compact any full tiers, then write the micro-batch's rows."""
        for level, ids in enumerate(self._holders(batch_id)):
            if len(ids) >= STEPS_PER_BUNDLE:
                self._store(level + 1, self._tier(level).read_steps(ids), batch_id)
        self._store(0, df, batch_id)

    def _tier(self, level: int) -> MicroBatchTable:
        return (
            replace(self.steps, name=f"{self.steps.name}_bundles_{level}")
            if level
            else self.steps
        )

    def _ranges(self, level: int) -> MicroBatchTable:
        return MicroBatchTable(
            self.steps.folder, f"{self._tier(level).name}_ranges", KEY_RANGE_SCHEMA
        )

    def _store(self, level: int, df: DataFrame, batch_id: int) -> None:
        tier = self._tier(level)
        if self.is_indexed:
            tier.write(df.orderBy(self.key), batch_id, maxRecordsPerFile=KEYS_PER_FILE)
            relative_path = substring_index(file_path(), "/", -3)
            self._ranges(level).write(
                compute_file_key_ranges(
                    tier.read_steps([batch_id]), self.key, relative_path
                ),
                batch_id,
            )
        else:
            tier.write(df.hint("rebalance") if level else df, batch_id)

    def _holders(self, batch_id: int) -> list[list[int]]:
        """For each tier, list the earlier micro-batch IDs whose partitions are not yet compacted into the next tier."""
        ids_by_level = []
        for level in count():
            ids_by_level.append(
                [
                    prior_id
                    for prior_id in self._tier(level).begun_steps()
                    if prior_id < batch_id
                ]
            )
            if level and not ids_by_level[-1]:
                return [
                    [n for n in ids if n >= max(next_level_ids, default=0)]
                    for ids, next_level_ids in zip(ids_by_level, ids_by_level[1:])
                ]


@dataclass(frozen=True)
class IndexedTable:
    """An externally managed table, with an index of per-file key ranges kept in a separate run store.

    Each new or modified file is fully scanned once. After that, lookups skip it unless its key range can match.
    CSV tables and single-file tables are always read in full.
    """

    index: RunStore
    path: str
    table: Table
    key: str

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the files that may contain a key in ``keys_df``."""
        if is_csv(self.path) or filesystem.is_file(self.index.spark, self.path):
            return read_table(self.index.spark, self.path, self.table)
        df = scan_parquet(self.index.spark, self.path, self.table)
        return filter_by_files(
            df, find_candidate_files(self._ranges(df), keys_df, self.key)
        )

    def _ranges(self, df: DataFrame) -> DataFrame:
        listing_df = list_data_files(self.index.spark, self.path)
        previous_run = self.index.latest()

        def add_key_ranges(files_df: DataFrame, scan_df: DataFrame) -> DataFrame:
            return files_df.join(
                compute_file_key_ranges(scan_df, self.key, file_path()), "file", "left"
            )

        ranges_df = add_key_ranges(listing_df, df)
        files = filesystem.get_input_files(df)
        if previous_run:
            indexed_df = materialize(
                previous_run.read_like("ranges", ranges_df).join(
                    listing_df, listing_df.columns, "left_semi"
                )
            )
            unindexed_df = listing_df.join(indexed_df, "file", "left_anti")
            if not (files := [row.file for row in unindexed_df.collect()]):
                return indexed_df
            ranges_df = union_by_name(
                [indexed_df, add_key_ranges(unindexed_df, filter_by_files(df, files))]
            )
        require_columns(self.index.spark, files, self.table)
        with self.index.new() as run:
            return run.write("ranges", ranges_df)


@dataclass(frozen=True)
class UpsertTable:
    """A table in which the rows a micro-batch writes for a key replace all earlier rows for that key.

    Each micro-batch writes only its changes. Every ``STEPS_PER_SNAPSHOT``-th micro-batch writes a full snapshot,
    which bounds how far back readers must scan, regardless of how long the stream has run.
    """

    steps: MicroBatchTable
    key: str

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows for the keys changed by a micro-batch, or a full snapshot if one is due."""
        if batch_id > 0 and batch_id % STEPS_PER_SNAPSHOT == 0:
            previous_df = self.steps.read().filter(col("step") < batch_id)
            df = self._since(
                batch_id - STEPS_PER_SNAPSHOT,
                union_by_name([previous_df, df.withColumn("step", lit(batch_id))]),
            )
        self.steps.write(df, batch_id)

    def current(self) -> DataFrame:
        """Return the latest rows for each key."""
        last_batch_id = self.steps.last_step()
        if last_batch_id < 1:
            return self.steps.read().filter("step = 0").drop("step")
        return self._since(
            (last_batch_id - 1) // STEPS_PER_SNAPSHOT * STEPS_PER_SNAPSHOT,
            self.steps.read(),
        )

    def _since(self, snapshot_id: int, versions_df: DataFrame) -> DataFrame:
        """Merge a snapshot with later changes, ranking only the changes and the snapshot rows they may replace."""
        changes_df = versions_df.filter(col("step") > snapshot_id)
        candidates_df, unchanged_df = split_by_bloom_filter(
            versions_df.filter(col("step") == snapshot_id), changes_df, self.key
        )
        recency_rank = rank().over(Window.partitionBy(self.key).orderBy(desc("step")))
        latest_df = (
            union_by_name([changes_df, candidates_df])
            .withColumn("recency", recency_rank)
            .filter("recency = 1")
        )
        return union_by_name([unchanged_df, latest_df.drop("recency")]).drop("step")
