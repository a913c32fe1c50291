"""Helpers for locating and reading a query's input tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.folders import Folder
from loanloom.sources.schemas import Table


def tables(spark: SparkSession, data_dir: str, *table_defs: Table) -> list[DataFrame]:
    """Read the given tables with their declared schemas."""
    return [Folder(spark, data_dir).read(table) for table in table_defs]


def table_paths(spark: SparkSession, data_dir: str, *table_defs: Table) -> list[str]:
    """Return the paths of the given tables."""
    return [Folder(spark, data_dir).find(table) for table in table_defs]
