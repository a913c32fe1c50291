"""Helpers for combining DataFrames and evaluating multiple checks in a single pass."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    getbit,
    lit,
    sequence,
    when,
)

from loanloom.functions.labels import nested_literal

MAX_MASK_BITS = 63


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` entries and filling missing columns with null."""
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), non_null_dfs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def pack_bitmask(conditions: Sequence[Column], first_bit: int = 0) -> Column:
    """Pack boolean conditions into a bigint bitmask, so their results take only eight bytes per row to shuffle."""
    if first_bit + len(conditions) > MAX_MASK_BITS:
        raise ValueError(f"At most {MAX_MASK_BITS} rules can be checked together.")
    bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions, first_bit)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("bigint"))


def explode_bitmask(df: DataFrame, mask_column: str, num_bits: int) -> DataFrame:
    """Explode each row into one row per set bit of its mask, with the bit index in ``bit``."""
    # Drop zero masks by exploding a null array; a filter would evaluate the mask expression a second time.
    bit_indexes = when(col(mask_column) != 0, sequence(lit(0), lit(num_bits - 1)))
    return df.withColumn("bit", explode(bit_indexes)).filter(
        getbit(mask_column, "bit") == 1
    )


def bit_label_columns(labels: Sequence[Mapping[str, str]]) -> list[Column]:
    """Return one column per label name, with its value looked up by the row's ``bit`` index."""
    return [
        get(
            nested_literal([label[name] for label in labels], "array<string>"), "bit"
        ).alias(name)
        for name in labels[0]
    ]


def explode_failed_checks(
    df: DataFrame, checks: Sequence[tuple[Column, Mapping[str, str]]]
) -> DataFrame:
    """Return one row per input row and failed ``(failure_condition, labels)`` check, adding the labels as columns."""
    conditions, labels = zip(*checks)
    failures = explode_bitmask(
        df.withColumn("_failed", pack_bitmask(conditions)), "_failed", len(checks)
    )
    return failures.select(*df.columns, *bit_label_columns(labels))
