"""Check that every query with reference SQL matches it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_queries_with_sql

QUERIES = get_queries_with_sql()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_root):
    """Run all comparisons for one dataset concurrently, since a single comparison leaves most cores idle."""
    dataset = request.param
    data_dir = (
        str(data_root / "sf0.01")
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )

    def compare(query, sql: str) -> int:
        return assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield dataset, {
            name: pool.submit(compare, *query_and_sql)
            for name, query_and_sql in QUERIES.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    dataset, futures = comparisons
    row_count = futures[name].result()
    assert row_count > 0 or dataset == "empty", "two empty results prove little"


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 2 AS n",
        "SELECT 1 AS m",
        "SELECT 1::BIGINT AS n",
        "SELECT 1 AS n FROM range(2)",
    ],
)
def test_comparison_detects_value_name_type_and_row_count_mismatches(
    spark, empty_dir, sql
):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n"), sql, empty_dir)
