"""Exact top-k inner products, pruned by lengths and by SVD-rotated partial sums (Li et al., 2017)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    floor,
    greatest,
    lit,
    log,
    raise_error,
    sqrt,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.arrays import lists_as_matrix
from loanloom.llm.staging import lookup, measured, uniform
from loanloom.llm.vector_shards import (
    best_rows,
    deal_shards,
    distinct_vectors,
    search_shards,
    usable_vectors,
)
from loanloom.runtime import written

# The lengths in one shard differ by at most this factor.
BAND_RATIO = 1.25
# The share of a shard's squared singular values that the partial sums cover.
HEAD_ENERGY = 0.8
# Bounds are widened by this share of the product of the lengths, far more than rounding can take from them.
SLACK = 1e-9
QUERIES_PER_STEP = 512
VECTORS_PER_STEP = 512
MAX_SCORE = np.iinfo(np.int64).max

_TOO_LARGE = "A component does not fit 64 bits; lower the scale."


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    shard_size: int = 16_384,
) -> DataFrame:
    """Per query, the ``k`` rows with the highest inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` of ``embedding`` counts as the integer ``floor(scale * x)``, so scores are exact; a component
    or a returned score beyond 64 bits is an error. Ties go to the smaller ID, and a query never finds its own.

    Shards hold vectors of similar length. A first search among the longest vectors gives each query a score to
    beat, and the query then goes only to the shards that are long enough to reach it.

    Vectors that are null, without an ID or with a null or non-finite component take no part. Only those of equal
    dimension meet, so empty ones find each other with a score of 0. Rows that share an ID count as one. Other columns
    are ignored, and an empty table gives no rows.
    """
    search = partial(_search_shard, k)
    band = ceil(log(BAND_RATIO, greatest("length", lit(1.0))))
    rows = written(_quantized(vectors, scale).withColumn("band", band))
    asking = written(_quantized(queries, scale))

    as_shard = col("dimension").cast("long")
    longest = _longest(rows, max(4 * k, shard_size // 16)).withColumn("shard", as_shard)
    first_found = search_shards(
        longest, asking.withColumn("shard", as_shard), search, k, "long"
    )
    to_beat = measured(
        first_found.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
    )

    dealt, shards = deal_shards(rows, ["dimension", "band"], shard_size)
    reach = col("length") * F.pow(BAND_RATIO, "band") * (1 + SLACK)
    routed = lookup(
        lookup(asking, to_beat, "vec_id", "left"),
        shards,
        "dimension",
        spread_by=["vec_id"],
    )
    routed = routed.filter(col("to_beat").isNull() | (reach >= col("to_beat")))
    return search_shards(
        dealt.select("shard", "vec_id", "embedding"), routed, search, k, "long"
    )


def _quantized(vectors: DataFrame, scale: float) -> DataFrame:
    def whole(x: Column) -> Column:
        return when(F.abs(scale * x) < float(MAX_SCORE), floor(scale * x)).otherwise(
            raise_error(_TOO_LARGE)
        )

    # A zero stands in for no components. It adds nothing to a score, and the dimension stays 0.
    components = when(col("dimension") > 0, transform("embedding", whole)).otherwise(
        lit([0])
    )
    integers = usable_vectors(vectors).withColumn("embedding", components)
    squares = aggregate(
        "embedding", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return integers.withColumn("length", sqrt(squares))


def _longest(rows: DataFrame, wanted: int) -> DataFrame:
    """About so many rows of the highest bands, found without a sort. 64-bit lengths make some 200 bands at most."""
    for band, count in sorted(rows.groupBy("band").count().collect(), reverse=True):
        if count > wanted:
            is_drawn = (col("band") == band) & (
                uniform(xxhash64("vec_id")) < wanted / count
            )
            return rows.filter((col("band") > band) | is_drawn)
        wanted -= count
    return rows


def _exact_products(
    ones: np.ndarray, others: np.ndarray, may_overflow: bool
) -> np.ndarray:
    """Scores in 64 bits, or as Python's unbounded integers."""
    return (
        (ones.astype(object) * others).sum(axis=1)
        if may_overflow
        else np.einsum("ij,ij->i", ones, others)
    )


def _search_shard(k: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    vectors, ids, offsets = distinct_vectors(
        shard["vec_id"].to_numpy(), lists_as_matrix(shard["embedding"])
    )
    real = vectors.astype(float)
    basis, energies, _ = np.linalg.svd(real.T @ real, hermitian=True)
    head_size = 1 + np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())

    def rotated(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths, and rows whose products are the partial sum plus the Cauchy-Schwarz bound of the rest."""
        turned = matrix @ basis
        rest = np.linalg.norm(turned[:, head_size:], axis=1, keepdims=True)
        return np.linalg.norm(turned, axis=1), np.hstack([turned[:, :head_size], rest])

    lengths, heads = rotated(real)
    longest_first, found = np.argsort(-lengths), []
    for block in queries.combine_chunks().to_batches(QUERIES_PER_STEP):
        asked = lists_as_matrix(block["query"])
        asked_lengths, asked_heads = rotated(asked)
        may_overflow = asked_lengths.max() * lengths.max() > MAX_SCORE / 2
        # One score more than is wanted, as a query may meet itself.
        best = np.full((len(asked), k + 1), -np.inf)
        hits = []
        done = 0
        while done < len(vectors):
            step = longest_first[done : done + min(max(done, k + 1), VECTORS_PER_STEP)]
            reach = asked_lengths * lengths[step[0]]
            to_beat = best[:, 0] - SLACK * reach
            active = np.flatnonzero(reach >= to_beat)
            if not len(active):
                break
            row, column = np.nonzero(
                asked_heads[active] @ heads[step].T >= to_beat[active, None]
            )
            scores = _exact_products(
                asked[active[row]], vectors[step[column]], may_overflow
            )
            grid = np.full((len(active), len(step)), -np.inf)
            grid[row, column] = scores
            best[active] = np.partition(
                np.hstack([grid, best[active]]), len(step), axis=1
            )[:, len(step) :]
            good = scores.astype(float) >= best[active[row], 0]
            hits.append((active[row][good], step[column][good], scores[good]))
            done += len(step)
        askers, points, scores = map(np.concatenate, zip(*hits))
        found.append(
            best_rows(
                block["query_id"].to_numpy()[askers], points, scores, ids, offsets, k
            )
        )
    return pa.concat_tables(found)
