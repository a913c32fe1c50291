"""Data skipping for large tables: use per-file min/max keys to prune files that cannot contain any lookup key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit

from loanloom.operators.frames import union_by_name
from loanloom.operators.skew import running_totals

KEY_RANGE_SCHEMA = "file string, low string, high string"
# Keys are compared on a prefix of this length. Uniform truncation preserves order, so no matching file is pruned.
KEY_PREFIX_LENGTH = 128


def _key_prefix(key_column: str) -> Column:
    return left(col(key_column).cast("string"), lit(KEY_PREFIX_LENGTH))


def compute_file_key_ranges(
    df: DataFrame, key_column: str, file_column: Column
) -> DataFrame:
    """Return the min (``low``) and max (``high``) key prefix per non-empty file, or nulls if all its keys are null."""
    prefix = _key_prefix(key_column)
    return df.groupBy(file_column.alias("file")).agg(
        F.min(prefix).alias("low"), F.max(prefix).alias("high")
    )


def find_candidate_files(
    ranges: DataFrame, keys: DataFrame, key_column: str
) -> list[str]:
    """Return the files whose key range contains at least one of the keys.

    Keys and range bounds are sorted together, and a file matches if the running key count differs between its
    two bounds. This avoids a range join, and only the matching file names are collected to the driver.
    """
    bounds = ranges.dropna().selectExpr(
        "file", "stack(2, low, -1, high, 1) AS (value, side)"
    )
    lookup_keys = (
        keys.select(_key_prefix(key_column).alias("value"), lit(0).alias("side"))
        .dropna()
        .distinct()
    )
    running_counts = running_totals(
        union_by_name([bounds, lookup_keys]),
        [],
        ["value", "side", "file"],
        passed=expr("int(side = 0)"),
    )
    files = (
        running_counts.filter("side != 0")
        .groupBy("file")
        .agg(expr("min(passed) < max(passed) AS is_wanted"))
    )
    return sorted(row.file for row in files.filter("is_wanted").collect())
