"""Approximate cosine nearest-neighbour search using one robust-pruned graph per shard (Subramanya et al., 2019)."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    floor,
    greatest,
    least,
    lit,
    size,
    sqrt,
)

from loanloom.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    counts_to_offsets,
)
from loanloom.llm.vector_shards import (
    select_top_k,
    assign_shards,
    deduplicate_vectors,
    search_all_shards,
    filter_valid_vectors,
)
from loanloom.runtime import get_parallelism, distribute_library, written

ENTRY_POINTS = 32
# Number of searches per vectorized batch. This bounds the size of the visited-points matrix.
LOCKSTEP = 256
NO_POINT = -1
# Shard size is this factor times the square root of the vector count, up to the memory limit.
SHARD_GROWTH = 32
# Approximate number of double-precision copies of a shard's vectors that a task holds at peak memory.
VECTOR_COPIES = 6
# The requested beam width applies up to this many points, and scales with the square root of the graph size above it.
BEAM_POINTS = 8192

_INDEX = "shard long, point long, vec_ids array<long>, embedding array<double>, neighbours array<int>, is_entry boolean"


@dataclass(frozen=True)
class GraphIndexConfig:
    """Graph construction and sharding parameters.

    Pruning keeps up to ``degree`` edges per point, and a point can accumulate 50% more before it is pruned again.
    An edge is pruned if an already selected neighbour is ``alpha`` times closer to its target. Candidates come from
    a greedy search with beam width ``build_beam``.

    Every query searches every shard, so a few large shards are faster to search and many small ones are faster to
    build. Shard size therefore grows with the table, until a shard uses about ``shard_bytes`` of task memory.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 48
    shard_bytes: int = 256 << 20

    @property
    def capacity(self) -> int:
        """The maximum out-degree of a point at any time."""
        return self.degree + max(1, self.degree // 2)

    def shard_size(self, num_vectors: Column, dimension: Column) -> Column:
        """Return the target shard size for ``num_vectors`` vectors of the given ``dimension``."""
        point_bytes = (
            8 * VECTOR_COPIES * dimension.cast("long") + 8 * self.capacity + LOCKSTEP
        )
        max_points = greatest(floor(self.shard_bytes / point_bytes), lit(1))
        return least(ceil(SHARD_GROWTH * sqrt(num_vectors)), max_points)


def build_index(
    vectors: DataFrame, config: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``, materialized as a table with one row per graph point.

    Identical vectors within a shard share a point. Vectors that are null, empty or zero, have no ID, or contain a
    null or non-finite component are skipped. Rows with the same ID count as one. Other columns are ignored, and
    empty input produces an empty index.
    """
    distribute_library(vectors.sparkSession)
    shard_size = config.shard_size(count("*"), col("dimension"))
    sharded_df, shards = assign_shards(
        _filter_nonzero_vectors(vectors), ["dimension"], shard_size
    )
    # Building is compute-heavy for its data size, so fix the partition count to stop Spark from coalescing.
    num_partitions = 4 * min(shards.rows, get_parallelism(vectors.sparkSession)) + 1
    partitioned_df = sharded_df.select("shard", "vec_id", "embedding").repartition(
        num_partitions, "shard"
    )
    return written(
        partitioned_df.groupBy("shard").applyInArrow(
            lambda rows: _build_shard(config, rows), _INDEX
        )
    )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, beam_width: int = 128
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the indexed vectors and search all shards of matching dimension. A query never
    matches its own ID. Scores are computed in double precision from the original vectors, and ties are broken by
    the smaller ID. ``beam_width`` is scaled up for shards with more than ``BEAM_POINTS`` points to maintain recall.
    The result is empty if there are no queries or the index is empty.
    """
    shards_df = index.filter(col("point") == 0).select(
        "shard", size("embedding").alias("dimension")
    )
    search_fn = partial(_search_shard, k, max(beam_width, k + 1))
    return search_all_shards(
        index, shards_df, _filter_nonzero_vectors(queries), search_fn, k, "double"
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors).filter(
        exists("embedding", lambda component: component != 0)
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
):
    """Return each query's final beam (nearest first), the beam's cosine similarities, and all expanded points.

    The point arrays are padded with ``NO_POINT``.
    """
    # The extra column is the slot for the NO_POINT sentinel.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_POINT] = True
    beam = np.full((len(queries), width), NO_POINT)
    beam_scores = np.full(beam.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam.shape, bool)
    rows = np.arange(len(queries))[:, None]
    expanded = []
    candidates = np.tile(entry_points, (len(queries), 1))
    cosines = queries @ points[entry_points].T
    while True:
        is_new = ~visited[rows, candidates]
        visited[rows, candidates] = True
        merged_scores = np.hstack([beam_scores, np.where(is_new, cosines, -np.inf)])
        top_idx = (
            np.argsort(-merged_scores, axis=1)[:, :width]
            + rows * merged_scores.shape[1]
        )
        beam = np.hstack([beam, np.where(is_new, candidates, NO_POINT)]).take(top_idx)
        beam_scores = merged_scores.take(top_idx)
        unexpanded = np.hstack([unexpanded, is_new]).take(top_idx)
        if not unexpanded.any():
            return beam, beam_scores, np.hstack(expanded)
        nearest = unexpanded.argmax(axis=1)[:, None]
        expanded.append(
            np.where(unexpanded[rows, nearest], beam[rows, nearest], NO_POINT)
        )
        unexpanded[rows, nearest] = False
        candidates = graph[beam[rows, nearest].ravel()]
        cosines = (points.take(candidates, axis=0) @ queries[:, :, None])[:, :, 0]


def _robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    config: GraphIndexConfig,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours per source, first by the strict rule, then relaxed by ``alpha``."""
    rows = np.arange(len(sources))
    candidate_vectors = points.take(candidates, axis=0)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    dist_to_source = np.where(
        candidates == NO_POINT,
        np.inf,
        1 - (candidate_vectors @ points[sources][:, :, None])[:, :, 0],
    )
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    selected = np.full((len(sources), config.degree), NO_POINT)
    for slot in range(config.degree):
        penalty = np.where(
            dist_to_selected > dist_to_source,
            0,
            np.where(config.alpha**2 * dist_to_selected > dist_to_source, 4, np.inf),
        )
        best_idx = (dist_to_source + penalty).argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(penalty[rows, best_idx]), candidates[rows, best_idx], NO_POINT
        )
        dist_to_selected = np.minimum(dist_to_selected, pairwise_dist[rows, best_idx])
        dist_to_source[rows, best_idx] = np.inf
    return selected


def _build_graph(points: np.ndarray, config: GraphIndexConfig) -> np.ndarray:
    """Insert points in batches of doubling size: search, prune the expanded points, then add reverse edges."""
    graph = np.full((len(points), config.capacity), NO_POINT, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted, min(2 * num_inserted, num_inserted + LOCKSTEP, len(points))
        )
        entry_points = np.arange(min(num_inserted, ENTRY_POINTS))
        *_, expanded = _beam_search(
            points, graph, entry_points, points[batch], config.build_beam
        )
        graph[batch, : config.degree] = edges = _robust_prune(
            points, batch, expanded, config
        )

        order = np.argsort(edges, axis=None, kind="stable")[
            np.count_nonzero(edges == NO_POINT) :
        ]
        targets = edges.take(order)
        sources = batch[order // config.degree]
        while len(targets):
            rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
            slots = (graph[targets] != NO_POINT).sum(axis=1) + rank_in_target
            fits = slots < config.capacity
            graph[targets[fits], slots[fits]] = sources[fits]
            targets, sources = targets[~fits], sources[~fits]
            if len(full_points := np.unique(targets)):
                graph[full_points, : config.degree] = _robust_prune(
                    points, full_points, graph[full_points], config
                )
                graph[full_points, config.degree :] = NO_POINT
        num_inserted += len(batch)
    return graph


def _mark_entry_points(graph: np.ndarray) -> np.ndarray:
    """Mark the first ``ENTRY_POINTS`` points as entry points, adding more until every point is reachable."""
    is_entry, visited = np.zeros((2, len(graph)), bool)
    frontier = np.arange(min(len(graph), ENTRY_POINTS))
    while len(frontier):
        is_entry[frontier] = True
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(graph[frontier])
            frontier = neighbours[(neighbours != NO_POINT) & ~visited[neighbours]]
        frontier = np.flatnonzero(~visited)[:1]
    return is_entry


def _build_shard(config: GraphIndexConfig, rows: pa.Table) -> pa.Table:
    vectors, ids, offsets = deduplicate_vectors(
        rows["vec_id"].to_numpy(), list_array_to_matrix(rows["embedding"])
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    graph = _build_graph(_l2_normalize(vectors[order]), config)
    return pa.table(
        {
            "shard": rows["shard"][: len(order)],
            "point": np.arange(len(order)),
            "vec_ids": to_list_array(ids, offsets).take(order),
            "embedding": matrix_to_list_array(vectors[order]),
            "neighbours": matrix_to_list_array(graph),
            "is_entry": _mark_entry_points(graph),
        }
    )


def _cosine_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one * other).sum(axis=1) / np.sqrt(
        (one * one).sum(axis=1) * (other * other).sum(axis=1)
    )


def _search_shard(
    k: int, least_width: int, shard: pa.Table, packs: pa.Table
) -> pa.Table:
    shard = shard.sort_by("point")
    vectors = _rescale(list_array_to_matrix(shard["embedding"]))
    graph = list_array_to_matrix(shard["neighbours"])
    points = _l2_normalize(vectors)
    entry_points = np.flatnonzero(shard["is_entry"].to_numpy())
    ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(shard["vec_ids"]))
    width = math.ceil(least_width * math.sqrt(max(1, len(points) / BEAM_POINTS)))
    # Single-precision rounding cannot reorder two cosines that differ by more than this margin.
    margin = 2 * (points.shape[1] + 2) * np.finfo(np.float32).eps
    queries = pa.Table.from_struct_array(pc.list_flatten(packs["pack"]))
    results = []
    for batch in queries.combine_chunks().to_batches(LOCKSTEP):
        query_vectors = _rescale(list_array_to_matrix(batch["query"]))
        beam, beam_scores, _ = _beam_search(
            points, graph, entry_points, _l2_normalize(query_vectors), width
        )
        # A query may match itself, so rescore the top k + 1 and any points within the margin in double precision.
        query_idx, beam_idx = np.nonzero(
            (beam != NO_POINT) & (beam_scores >= beam_scores[:, [k]] - margin)
        )
        candidates = beam[query_idx, beam_idx]
        chunks = (
            slice(start, start + LOCKSTEP)
            for start in range(0, len(candidates), LOCKSTEP)
        )
        cosines = np.concatenate(
            [
                _cosine_similarity(
                    query_vectors[query_idx[chunk]], vectors[candidates[chunk]]
                )
                for chunk in chunks
            ]
        )
        results.append(
            select_top_k(
                batch["query_id"].to_numpy()[query_idx],
                candidates,
                cosines,
                ids,
                offsets,
                k,
            )
        )
    return pa.concat_tables(results)
