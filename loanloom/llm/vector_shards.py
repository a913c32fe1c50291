"""What the vector searches share: usable rows, shards of bounded size, and query blocks that meet them."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from loanloom.llm.arrays import offsets_of, ranges
from loanloom.llm.staging import Measured, lookup, measured, one_row_per_id
from loanloom.runtime import ship_library

QUERIES_PER_TASK = 8192
# Queries that visit every shard travel in packs of about so many bytes, and a task holds so many packs.
PACK_BYTES = 512 << 10
PACKS_PER_TASK = 64

Search = Callable[[pa.Table, pa.Table], pa.Table]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles and ``dimension`` of the rows with an ID and only finite components."""
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    usable = rows.filter(col("vec_id").isNotNull() & is_finite)
    return one_row_per_id(usable, "vec_id", "embedding").withColumn(
        "dimension", size("embedding")
    )


def deal_shards(
    rows: DataFrame, strata: Sequence[str], shard_size: int | Column
) -> tuple[DataFrame, Measured]:
    """Give each row a ``shard`` of about ``shard_size`` rows of its stratum, and list the shards with their strata.

    The size may be an aggregate over the stratum. Rows are dealt by ID, so the copies of a common vector spread like
    any other rows.
    """
    rows = rows.withColumn("stratum", xxhash64(*strata))
    sizes = measured(
        rows.groupBy("stratum", *strata).agg(
            ceil(count("*") / shard_size).alias("shards")
        )
    )
    counts = Measured(sizes.frame.drop(*strata), sizes.rows, sizes.size)
    dealt = lookup(rows, counts, "stratum", spread_by=["vec_id"])
    dealt = dealt.withColumn(
        "shard", xxhash64("stratum", pmod(xxhash64("vec_id"), col("shards")))
    )
    numbered = sizes.frame.withColumn(
        "number", explode(sequence(lit(0), col("shards") - 1))
    )
    return dealt, measured(
        numbered.select(xxhash64("stratum", "number").alias("shard"), *strata)
    )


def search_shards(
    shards: DataFrame, routed: DataFrame, search: Search, k: int, score_type: str
) -> DataFrame:
    """Run ``search`` on each shard and each bounded block of the queries routed to it, and merge the best ``k``."""
    blocks = measured(
        routed.groupBy("shard").agg(ceil(count("*") / QUERIES_PER_TASK).alias("blocks"))
    )
    asking = lookup(routed, blocks, "shard").select(
        col("shard").alias("asked"),
        pmod(xxhash64("shard", "vec_id"), col("blocks")).alias("block"),
        col("vec_id").alias("query_id"),
        col("embedding").alias("query"),
    )
    return _best_of_blocks(shards, blocks, asking, search, k, score_type)


def search_every_shard(
    shards: DataFrame,
    listed: DataFrame,
    queries: DataFrame,
    search: Search,
    k: int,
    score_type: str,
) -> DataFrame:
    """Like :func:`search_shards`, for queries that visit each ``shard`` that is ``listed`` with their ``dimension``.

    The queries are packed once, and only whole packs are copied to the shards. ``search`` gets rows with a ``pack``,
    which is a list of ``query_id`` and ``query``.
    """
    packs_needed = ceil(count("*") * 8 * (col("dimension") + 1) / PACK_BYTES)
    counts = measured(queries.groupBy("dimension").agg(packs_needed.alias("packs")))
    block_count = ceil(col("packs") / PACKS_PER_TASK)
    blocks = measured(
        lookup(listed, counts, "dimension").select(
            "shard", "dimension", block_count.alias("blocks")
        )
    )

    number = pmod(xxhash64("vec_id"), col("packs"))
    query = struct(col("vec_id").alias("query_id"), col("embedding").alias("query"))
    packs = (
        lookup(queries, counts, "dimension", spread_by=["vec_id"])
        .groupBy(
            "dimension", number.alias("number"), (number % block_count).alias("block")
        )
        .agg(collect_list(query).alias("pack"))
    )
    asking = lookup(packs, blocks, "dimension", spread_by=["number"]).selectExpr(
        "shard AS asked", "block", "pack"
    )
    return _best_of_blocks(shards, blocks, asking, search, k, score_type)


def _best_of_blocks(
    shards: DataFrame,
    blocks: Measured,
    asking: DataFrame,
    search: Search,
    k: int,
    score_type: str,
) -> DataFrame:
    """Bring a copy of each shard to each of its ``blocks`` of queries, search it, and rank what all have found."""
    ship_library(shards.sparkSession)
    asked = lookup(shards, blocks, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    found = (
        asked.groupBy("shard", "block")
        .cogroup(asking.groupBy("asked", "block"))
        .applyInArrow(
            lambda shard, queries: (
                search(shard, queries) if len(shard) and len(queries) else pa.table({})
            ),
            f"query_id long, vec_id long, score {score_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def distinct_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector once, in an order that does not depend on the input's, with its ascending IDs and their offsets."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.itemsize * vectors.shape[1]}")
        .ravel()
    )
    _, firsts, which, counts = np.unique(
        as_bytes, return_index=True, return_inverse=True, return_counts=True
    )
    return vectors[firsts], ids[np.lexsort([ids, which])], offsets_of(counts)


def best_rows(
    query_ids: np.ndarray,
    points: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    k: int,
) -> pa.Table:
    """From scored pairs of a query and a distinct vector, each query's ``k`` best rows other than its own."""
    counts = np.minimum(np.diff(offsets)[points], k + 1)
    query_ids = np.repeat(query_ids, counts)
    scores = np.repeat(scores, counts)
    found = ids[ranges(offsets[points], counts)]
    order = np.lexsort([found, -scores, query_ids])
    order = order[found[order] != query_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    best = scores[order].astype(np.int64) if scores.dtype == object else scores[order]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": found[order], "score": best}
    )
