"""Staging tables in the shared directory, and size-aware joins."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanloom.operators.skew import HotKeys, split_by_bloom_filter
from loanloom.runtime import materialize, get_shared_dir, distribute_library
from loanloom.sources.filesystem import passing_folder

MAX_BROADCAST_BYTES = 8 << 20
KEYS_PER_FILTER_WORD = 8
BYTES_PER_TASK = 4 << 20
# When every step materializes its result, shuffle files can be deleted without waiting for garbage collection.
PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int


def measured(
    frame: DataFrame, payload: Column | None = None, store: Callable = materialize
) -> MeasuredFrame:
    """Materialize and measure a DataFrame. ``payload`` is the per-row byte size of any string and array columns."""
    row_size = lit(32 + 8 * len(frame.columns)) + (
        0 if payload is None else coalesce(payload, lit(0))
    )
    observation = Observation()
    materialized_df = store(
        frame.observe(
            observation, count("*").alias("rows"), F.sum(row_size).alias("size")
        )
    )
    row_count = observation.get["rows"]
    size_bytes = observation.get["size"] or 0
    return MeasuredFrame(
        materialized_df.coalesce(max(1, math.ceil(size_bytes / BYTES_PER_TASK))),
        row_count,
        size_bytes,
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages DataFrames as Parquet in the shared directory, readable until the context exits."""
    with passing_folder(spark, get_shared_dir(spark)) as temp_dir:

        def store(frame: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield store


def join_lookup(
    df: DataFrame,
    lookup: MeasuredFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table, using a broadcast join if the table is small and a shuffle join otherwise.

    Before a shuffle, a Bloom filter discards most rows that an inner or semi join would drop.
    If the join key may be skewed, ``spread_by`` names the columns used to salt the hot keys.
    """
    if lookup.size <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup.frame), key, how)
    hot_keys = HotKeys.find(df, key) if spread_by else HotKeys(key, [], 1)
    if how in ("inner", "semi"):
        df, _ = split_by_bloom_filter(
            df,
            lookup.frame,
            key,
            (lookup.rows // KEYS_PER_FILTER_WORD + 1).bit_length(),
        )
    return hot_keys.join(df, lookup.frame, how, spread_by)


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a small table, which may be a single row group, across all cores. Large ones are split on read."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    if (
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > num_cores * BYTES_PER_TASK
    ):
        return documents
    return documents.repartition(num_cores, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def deduplicate_by_id(frame: DataFrame, key: str, content: str) -> DataFrame:
    """Deduplicate rows by ``key``, keeping the row with the lowest ``content`` hash.

    All rows with a null key are kept. Only rows with a duplicate key are aggregated.
    """
    key_counts = frame.filter(col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = measured(key_counts.filter(col("count") > 1).select(key))
    if not duplicate_keys.rows:
        return frame
    ranked_df = frame.select(
        key, xxhash64(content).alias("rank"), struct("*").alias("row")
    )
    deduped_df = (
        join_lookup(ranked_df, duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(min_by("row", "rank").alias("row"))
    )
    return (
        join_lookup(ranked_df, duplicate_keys, key, "anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def bounded_sample(df: DataFrame, limit: int, draw: Column) -> DataFrame:
    """Sample about ``limit`` rows by the hash column ``draw``, or return all rows if there are at most ``limit``."""
    row_count = df.count()
    return df if row_count <= limit else df.filter(uniform(draw) < limit / row_count)


def uniform(hashed: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1). Unlike ``rand``, this is deterministic across task retries."""
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def map_batches(
    frame: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_library(frame.sparkSession)
    return frame.mapInArrow(func, schema)
