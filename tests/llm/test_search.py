import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from loanloom.llm import graph_search, queries, vector_shards
from loanloom.llm.graph_search import (
    GraphIndexConfig,
    build_index,
    find_nearest_neighbours,
)
from loanloom.llm.inner_products import find_top_inner_products
from tests.llm.corpora import with_conflicting_columns

INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def make_vectors_df(spark, embeddings: list, ids=None):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float64()))}
        )
    )


def brute_force_top_five(scores: np.ndarray, stride: int) -> list[tuple]:
    """Return each query's exact top five, excluding itself, given the scores of every `stride`-th vector against all vectors."""
    return [
        (query * stride, rank, neighbour, row[neighbour])
        for query, row in enumerate(scores)
        for rank, neighbour in enumerate(
            [i for i in np.argsort(-row, kind="stable")[:6] if i != query * stride][:5],
            1,
        )
    ]


def assert_recall(actual: list, matrix: np.ndarray, stride: int) -> None:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = brute_force_top_five(
        (normalized[::stride] @ normalized.T).round(12), stride
    )
    assert len(actual) == len(expected)
    assert len(
        {(row.query_id, row.vec_id) for row in actual}
        & {(row[0], row[2]) for row in expected}
    ) > 0.95 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [normalized[row.query_id] @ normalized[row.vec_id] for row in actual], abs=1e-12
    )


def test_graph_search_has_high_recall_with_duplicate_vectors_and_dense_cluster(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(vector_shards, "PACK_BYTES", 10_000)
    monkeypatch.setattr(vector_shards, "PACKS_PER_TASK", 4)
    monkeypatch.setattr(graph_search, "SHARD_GROWTH", 48)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(9000, 48)) * rng.lognormal(size=(9000, 1))
    matrix[::3] = matrix[0]
    matrix[1:3000:3] = matrix[1] * (1 + rng.normal(size=(1000, 48)) / 20)
    df = make_vectors_df(spark, matrix.tolist())
    index_df = build_index(df)
    assert index_df.select("shard").distinct().count() == 2
    assert sorted(
        i for (ids,) in index_df.select("vec_ids").collect() for i in ids
    ) == list(range(9000))
    assert_recall(
        find_nearest_neighbours(index_df, df.filter("vec_id % 25 = 0")).collect(),
        matrix,
        25,
    )


def test_approximate_neighbours_query_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [
            row.embedding
            for row in sorted(queries.read(spark, data_dir, "embeddings").collect())
        ]
    )
    assert_recall(queries.approximate_neighbours(spark, data_dir).collect(), matrix, 50)


def test_shard_size_grows_with_row_count_up_to_memory_limit(spark):
    cases = [
        (10**4, 64),
        (10**6, 64),
        (10**9, 64),
        (10**12, 64),
        (10**12, 1024),
        (10, 10**8),
    ]
    sizes = (
        spark.range(1)
        .select(*(GraphIndexConfig().shard_size(*map(lit, case)) for case in cases))
        .first()
    )
    assert list(sizes) == [3200, 32_000, 72_315, 72_315, 5391, 1]


def test_batched_queries_search_each_shard_of_matching_dimension_once(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_shards, "PACK_BYTES", 500)
    monkeypatch.setattr(vector_shards, "PACKS_PER_TASK", 5)
    rng = np.random.default_rng(3)
    low_dim = rng.normal(size=(150, 4))
    high_dim = rng.normal(size=(150, 9))
    df = make_vectors_df(spark, low_dim.tolist() + high_dim.tolist())
    index_df = build_index(df, GraphIndexConfig(shard_bytes=45_000))
    assert index_df.select("shard").distinct().count() == 3 + 4

    # The beam width exceeds the shard size, so the search is exact. No shard matches the last query's dimension.
    actual = find_nearest_neighbours(
        index_df, df.union(make_vectors_df(spark, [[1.0]], [999]))
    ).collect()
    normalized_matrices = [
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (low_dim, high_dim)
    ]
    assert sorted(row[:3] for row in actual) == [
        (id_offset + query, rank, id_offset + neighbour)
        for id_offset, normalized in zip((0, 150), normalized_matrices)
        for query, rank, neighbour, _ in brute_force_top_five(
            normalized @ normalized.T, 1
        )
    ]


def test_float32_ties_are_ranked_in_float64(spark):
    df = make_vectors_df(
        spark, [[1.0, 0.0], *([1.0, 1e-6 * step] for step in range(60, 0, -1))]
    )
    actual = (
        find_nearest_neighbours(build_index(df), df.filter("vec_id = 0"))
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in actual] == [60, 59, 58, 57, 56]


def test_inner_products_match_brute_force_with_ties_and_varying_norms(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(vector_shards, "QUERIES_PER_TASK", 50)
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(3000, 16))
        * 0.7 ** np.arange(16)
        * rng.lognormal(size=(3000, 1))
    )
    matrix[::3], matrix[20], matrix[40] = 8 * matrix[0], 0, 1e-3
    df = make_vectors_df(spark, matrix.tolist())
    quantized = np.floor(256 * matrix).astype(np.int64)
    actual = find_top_inner_products(
        df, df.filter("vec_id % 20 = 0"), shard_size=400
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_five(
        quantized[::20] @ quantized.T, 20
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    embeddings = [
        [1.0, 0.0],
        [2.0, 0.0],
        [2.0, 0.0],
        [-1.0, 0.0],
        [0.0, 0.0],
        [1.0],
        [1e30, 0.0],
        [5.0, 0.0],
        [],
        [],
        *INVALID_EMBEDDINGS,
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, embeddings, [0, 1, 1, 2, 3, 4, 5, None, *range(10, 17)])
    )
    queries_df = df.filter("vec_id IN (0, 4) OR vec_id >= 10")
    cosines = find_nearest_neighbours(build_index(df), queries_df).collect()
    assert sorted(map(tuple, cosines)) == [
        (0, 1, 1, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 2, -1.0),
    ]
    products = sorted(
        map(
            tuple,
            find_top_inner_products(
                df.filter("NOT vec_id <=> 5"), queries_df
            ).collect(),
        )
    )
    assert products == [
        (0, 1, 1, 131_072),
        (0, 2, 3, 0),
        (0, 3, 2, -65_536),
        (10, 1, 11, 0),
        (11, 1, 10, 0),
    ]


def test_large_scores_are_exact_even_if_query_self_product_overflows(spark):
    df = make_vectors_df(spark, [[2.0**40, 1.0], [2.0**22, 1.0], [2.0**22, 2.0]])
    actual = find_top_inner_products(df, df.filter("vec_id = 0"), scale=1.0).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 2, 2**62 + 2), (0, 2, 1, 2**62 + 1)]


@pytest.mark.parametrize("component", [1e9, 1e30])
def test_raises_when_score_or_component_overflows_int64(spark, component):
    df = make_vectors_df(spark, [[component], [2 * component]])
    with pytest.raises(PySparkException, match="too large|64 bits"):
        find_top_inner_products(df, df).collect()


def test_empty_input_returns_no_results(spark):
    df = make_vectors_df(spark, [])
    assert (
        find_nearest_neighbours(build_index(df), df).collect()
        == find_top_inner_products(df, df).collect()
        == []
    )
