"""Helpers for building literal and label columns."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    greatest,
    inline,
    length,
    lit,
    lpad,
    when,
)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal of any size, sent to the JVM as one JSON string and constant-folded during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def band(
    value: Column, bands: Sequence[tuple[float, str]], overflow_label: str
) -> Column:
    """Bucket a value into the first matching ``(inclusive upper bound, label)`` band, else ``overflow_label``."""
    case_expr = when(value.isNull(), None)
    for upper_bound, label in bands:
        case_expr = case_expr.when(value <= upper_bound, label)
    return case_expr.otherwise(overflow_label)


def literal_columns(**labels: str) -> list[Column]:
    """Return one aliased literal column per keyword argument."""
    return [lit(label).alias(name) for name, label in labels.items()]


def zero_pad(col_name: str, width: int) -> Column:
    """Left-pad an integer column with zeros to at least ``width`` digits. Longer values are not truncated."""
    text = col(col_name).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")
