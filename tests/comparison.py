"""Compare a named query with its DuckDB reference SQL."""

import importlib
import math
from pathlib import Path

import duckdb

from loanloom.queries.catalog import QUERIES

_DUCKDB_TYPES = {
    "string": "varchar",
    "int": "integer",
    "array<string>": "varchar[]",
    "array<int>": "integer[]",
}


def get_queries_with_sql() -> dict[str, tuple]:
    """Return the queries that have reference SQL, as ``name: (function, sql)``."""
    statements = {
        name: getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        for name, query in QUERIES.items()
    }
    return {name: (QUERIES[name], sql) for name, sql in statements.items() if sql}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_matches_sql(df, sql: str, data_dir: Path | str) -> int:
    """Assert that column names, types and rows match the SQL result, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_schema = [
            (name, str(dtype).lower())
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
    ] == expected_schema
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return len(actual)
