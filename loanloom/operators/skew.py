"""Skew-aware joins, aggregations and running totals for data where one key holds a large share of the rows.

Typical hot keys are suspense loans, placeholder IDs and monthly batches. Sampling only affects
partitioning; results are exact and complete regardless of the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanloom.functions.money import coalesce_zero
from loanloom.operators.frames import union_by_name
from loanloom.runtime import materialize, materialize_with_size, get_parallelism

# A key is hot at about HOT_SIGHTINGS / HOT_SAMPLE_FRACTION rows or more. Only the most frequent keys are kept, so
# an omitted key holds less than 1 / MAX_HOT_KEYS of the rows and is processed without skew handling.
HOT_SAMPLE_FRACTION = 0.001
HOT_SIGHTINGS = 20
MAX_HOT_KEYS = 1000

# Using several buckets per task reduces the imbalance from hash partitioning.
PARTS_PER_TASK = 4
MAX_PARTS = 16_384
SAMPLES_PER_SLICE = 20
# Up to this row count, sorting in one task is faster than range bucketing.
MAX_UNSLICED_ROWS = 100_000
AGGREGATED_ROWS_PER_TASK = 1_000_000

MAX_BROADCAST_BYTES = 32 << 20
# Cap the Bloom filter at 2**20 64-bit words, regardless of the number of keys.
FILTER_WORD_BITS = 20

SLOT = "_slot"


def _partition_count(frame: DataFrame) -> int:
    return min(PARTS_PER_TASK * get_parallelism(frame.sparkSession), MAX_PARTS)


def find_hot_keys(frame: DataFrame, key: Column, least_fraction: float = 0.0) -> list:
    """Find hot key values by sampling, possibly including null. Each occurs at least ``HOT_SIGHTINGS`` times."""
    sample = frame.sample(max(HOT_SAMPLE_FRACTION, least_fraction), seed=0).select(
        key.alias("key")
    )
    hot_key_counts = sample.groupBy("key").count().filter(col("count") >= HOT_SIGHTINGS)
    return [
        row.key
        for row in hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


@dataclass(frozen=True)
class HotKeys:
    """Joins and windows on one column that split hot keys over ``ways`` buckets, or run normally if there are none."""

    column: str
    values: Sequence
    ways: int

    @classmethod
    def find(cls, frame: DataFrame, column: str) -> "HotKeys":
        """Detect hot keys in a column. Pass the source DataFrame to avoid triggering upstream shuffles."""
        return cls(column, find_hot_keys(frame, col(column)), _partition_count(frame))

    @property
    def join_columns(self) -> list[str]:
        """The salted join keys. The ``SLOT`` hash comes first because it sorts much faster than IDs with a common prefix."""
        return [SLOT, self.column]

    def deal(self, df: DataFrame, spread_by: Sequence[Column | str]) -> DataFrame:
        """Add the salted key hash as ``SLOT``. Hot and null keys are salted by the hash of ``spread_by``."""
        key = col(self.column)
        salt = when(
            key.isNull() | key.isin(self.values), pmod(F.hash(*spread_by), self.ways)
        ).otherwise(0)
        return df.withColumn(SLOT, xxhash64(key, salt))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every possible salt of its key."""
        key = col(self.column)
        max_salt = when(key.isin(self.values), self.ways - 1).otherwise(0)
        salted_lookup = lookup.withColumn(SLOT, explode(sequence(lit(0), max_salt)))
        return salted_lookup.withColumn(SLOT, xxhash64(key, SLOT))

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the key column, salting it if there are hot keys."""
        if not self.values:
            return df.join(lookup, self.column, how)
        return (
            self.deal(df, spread_by)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop(SLOT)
        )

    def running_totals(
        self, df: DataFrame, order_by: Sequence[str], **amounts: Column
    ) -> DataFrame:
        """Compute :func:`running_totals` per key."""
        if not self.values:
            return df.withColumns(_running_sums([self.column], order_by, amounts))
        return running_totals(df, [self.column], order_by, **amounts)

    def flag_groups(
        self, df: DataFrame, name: str, condition: Column, spread_by: Sequence[str]
    ) -> DataFrame:
        """Set a flag on all rows of a key if any of them meets the condition."""
        if not self.values:
            return df.withColumn(
                name, bool_or(condition).over(Window.partitionBy(self.column))
            )
        flags = df.groupBy(self.column).agg(bool_or(condition).alias(name))
        return self.join(df.drop(name), flags, "left", spread_by)


def estimate_task_count(*frames: DataFrame, count: int | None = None) -> int:
    """Return the number of tasks needed to bound the rows per task, based on the DataFrames' total row count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for highly compressible IDs.
    Pass ``count`` if the row count is already known.
    """
    if count is None:
        count = sum(frame.count() for frame in frames)
    cores = frames[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, count // AGGREGATED_ROWS_PER_TASK + 1)


def fits_one_task(frame: DataFrame) -> bool:
    """Return whether the DataFrame's row count is small enough for a single task."""
    return frame.count() <= AGGREGATED_ROWS_PER_TASK


def _sample_and_count(df: DataFrame, fraction: float) -> tuple[DataFrame, int]:
    """Return a materialized sample and the exact input row count from a single scan."""
    observation = Observation()
    sample = materialize(
        df.observe(observation, F.count("*").alias("rows")).sample(fraction, seed=0)
    )
    return sample, observation.get["rows"]


def aggregate_partitioned(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(*keys).agg(*aggregates)`` over many small groups with bounded memory per task.

    Map-side partial aggregation holds every group of a compressed file split in memory for little benefit. Instead,
    rows are repartitioned by the first key into a partition count derived from the row count. Hot values are also
    partitioned by the next key, and groups that are still hot are partially aggregated before the shuffle. One scan
    of the keys provides the row count and all hot values. The input should be cheap to rescan.
    """
    subsets = []
    # Treat a value as hot if it would fill a tenth of a task.
    fraction = min(1.0, 10 * HOT_SIGHTINGS / AGGREGATED_ROWS_PER_TASK)
    sample, count = _sample_and_count(
        df.select(*keys), max(HOT_SAMPLE_FRACTION, fraction)
    )
    num_partitions = estimate_task_count(df, count=count)
    for prefix_length in range(1, len(keys) + 1):
        prefix_hash = xxhash64(*keys[:prefix_length])
        hot_hashes = find_hot_keys(sample, prefix_hash, least_fraction=1.0)
        subsets.append(
            df.filter(~prefix_hash.isin(hot_hashes)).repartition(
                num_partitions, *keys[:prefix_length]
            )
        )
        if not hot_hashes:
            break
        df = df.filter(prefix_hash.isin(hot_hashes))
        sample = sample.filter(prefix_hash.isin(hot_hashes))
    else:
        subsets.append(df)
    return union_by_name(subset.groupBy(*keys).agg(*aggregates) for subset in subsets)


def join_small_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join a large table, dropping its duplicate rows, to a lookup that is expected to be small, such as unknown loans.

    The lookup is materialized and measured first. If it is small enough, it is broadcast, so rows dropped by
    the join are never shuffled. Otherwise the join is salted.
    """
    materialized_lookup, size = materialize_with_size(
        lookup, octet_length(to_json(struct("*")))
    )
    if size <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(materialized_lookup), join_key, how).distinct()
    return HotKeys.find(df, join_key).join(
        df.distinct(), materialized_lookup, how, spread_by
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, size: int, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of ``size`` bytes, using a broadcast join if it is small and a salted join otherwise."""
    if size <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), join_key, "left")
    hot_keys = (
        HotKeys(join_key, [], 1) if df.isStreaming else HotKeys.find(df, join_key)
    )
    return hot_keys.join(df, lookup, "left", spread_by)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, column: str, word_bits: int = FILTER_WORD_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    Uses a broadcast Bloom filter of bounded size. The false positive rate grows with the number of keys, so
    the possible matches must be verified with an exact join.
    """
    key_hash = xxhash64(column)
    word_index = shiftrightunsigned(key_hash, 64 - min(word_bits, FILTER_WORD_BITS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({column}), {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, column: str, spread_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into exact matches and non-matches. Only rows that pass :func:`split_by_bloom_filter` are shuffled.

    If the key may be skewed, pass the columns used to salt hot keys as ``spread_by``.
    """
    candidates, unmatched_df = split_by_bloom_filter(df, keys, column)
    hot_keys = HotKeys.find(candidates, column) if spread_by else HotKeys(column, [], 1)
    matched_df, false_positives = (
        hot_keys.join(candidates, keys.select(column), how, spread_by)
        for how in ("left_semi", "left_anti")
    )
    return matched_df.select(*df.columns), unmatched_df.unionByName(false_positives)


def running_totals(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    count: int | None = None,
    cut_by: Sequence[Column | str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named amount.

    ``order_by`` is ascending and must be unique within a group. A plain window would sort a whole group in one
    task, so large inputs are split into range buckets of roughly equal size. A window runs within each bucket,
    and groups that span several buckets add their totals from earlier buckets as an offset.
    Pass ``count`` if the DataFrame is already materialized. If the sort keys can be large, pass a coarser
    ordering with compact values as ``cut_by``.
    """
    df = frame.withColumns(amounts)
    if count is None:
        df, count = materialize_with_size(df, size=lit(1))
    amount_columns = {name: col(name) for name in amounts}
    if count <= MAX_UNSLICED_ROWS:
        return df.withColumns(_running_sums(group_by, order_by, amount_columns))

    group_key = struct(*group_by)
    bucket_id, may_span_buckets = _range_bucket_columns(
        df, count, group_key, struct(*group_by, *(cut_by or order_by))
    )
    bucketed_df = df.withColumn("_slice", bucket_id)
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed_df.filter(may_span_buckets)
        .groupBy(group_key.alias("_group"), "_slice")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            "_group",
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_carry_{name}")
                for name in amounts
            ],
        )
    )
    # Safe to broadcast: a boundary splits only one group, so each of up to MAX_PARTS buckets has at most two offset rows.
    return (
        bucketed_df.withColumns(
            _running_sums(["_slice", *group_by], order_by, amount_columns)
        )
        .withColumn("_group", group_key)
        .join(broadcast(offsets), ["_slice", "_group"], "left")
        .withColumns(
            {name: col(name) + coalesce_zero(f"_carry_{name}") for name in amounts}
        )
        .select(*df.columns)
    )


def _running_sums(
    partition_by: Sequence[str], order_by: Sequence[str], amounts: dict[str, Column]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        name: coalesce_zero(F.sum(amount).over(window))
        for name, amount in amounts.items()
    }


def _range_bucket_columns(
    df: DataFrame, count: int, group_key: Column, sort_key: Column
) -> tuple[Column, Column]:
    """Return a row's range bucket ID, which increases with its sort key, and whether its group may span buckets.

    Bucket boundaries are evenly spaced keys from a bounded sample. They are embedded in the query plan as a
    literal, so a retried task assigns each row to the same bucket.
    """
    num_buckets = _partition_count(df)
    keys = df.select(
        struct(sort_key.alias("key"), xxhash64(group_key).alias("group_hash")).alias(
            "drawn"
        )
    )
    sample = keys.sample(min(1.0, num_buckets * SAMPLES_PER_SLICE / count), seed=0)
    quantiles = F.filter(
        sort_array(collect_list("drawn")),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    boundaries_df = sample.agg(
        F.slice(quantiles, 1, num_buckets - 1).alias("cuts")
    ).select("cuts.key", "cuts.group_hash")
    boundaries_json, boundary_group_hashes = boundaries_df.select(
        to_json("key"), array_distinct("group_hash")
    ).first()
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["key"].dataType)

    def binary_search_step(position: Column, stride: Column) -> Column:
        return when(
            get(boundaries, position + stride - 1) <= sort_key, position + stride
        ).otherwise(position)

    halving_strides = lit(
        [1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))]
    )
    return aggregate(halving_strides, lit(0), binary_search_step), xxhash64(
        group_key
    ).isin(boundary_group_hashes)
