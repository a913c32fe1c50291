"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.queries import (
    constraints,
    intake,
    ledger,
    monitoring,
    portfolio,
    reconciliation,
    risk,
    servicing,
    streams,
)
from loanloom.sources.folders import Folder

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        intake,
        monitoring,
        constraints,
        servicing,
        ledger,
        reconciliation,
        portfolio,
        risk,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run a named query on the tables in ``data_dir``, and write the result to ``output_dir`` if given."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name}. Choose from {', '.join(sorted(QUERIES))}."
        )
    result = QUERIES[name](spark, data_dir)
    return Folder(spark, output_dir).write(name, result) if output_dir else result
