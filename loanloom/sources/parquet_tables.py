"""Read typed Parquet tables with support for schema evolution.

A long-lived table may contain files written before a column was added. The reader fills in defaults for the columns
missing from each file, and checks the footers for missing required columns that have no default.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from loanloom.runtime import concurrently, get_parallelism, distribute_library
from loanloom.sources import filesystem
from loanloom.sources.schemas import Table

# Reading up to this many footers on the driver is faster than starting a Spark job.
MAX_FOOTERS_WITHOUT_TASKS = 16
# All files from a single Spark write have the same UUID in their names and the same schema.
_WRITE_ID = re.compile(r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$")


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or folder with the table's declared schema.

    A column missing from a file takes its default, or null if it is optional. Stored nulls are preserved.
    Any other missing column raises an error that names the file.
    """
    df = scan_parquet(spark, path, table)
    require_columns(spark, filesystem.get_input_files(df), table)
    return df


def scan_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table like :func:`read_parquet`, but skip footer validation."""
    df = spark.read.schema(_build_schema_with_defaults(table)).parquet(path)
    # The cast drops the default-value metadata, which would otherwise be written into every copy of the table.
    return df.selectExpr(
        *[
            f.name if f.default is None else f"CAST({f.name} AS {f.type})"
            for f in table.fields
        ]
    )


def require_columns(
    spark: SparkSession, addresses: Iterable[str], table: Table
) -> None:
    """Raise ``ValueError`` if any of the files is missing a required column that has no default."""
    for columns, example_file in get_distinct_column_sets(spark, addresses).items():
        if missing_columns := table.lacking(columns):
            raise ValueError(
                f"{table.name} needs the columns {', '.join(missing_columns)}, which {example_file} lacks."
            )


def get_distinct_column_sets(
    spark: SparkSession, addresses: Iterable[str]
) -> dict[frozenset[str], str]:
    """Map each distinct set of footer and partition columns to an example file."""
    file_by_write_id = {}
    for file in map(unquote, addresses):
        file_by_write_id.setdefault(
            match[1] if (match := _WRITE_ID.search(file)) else file, file
        )
    files = list(file_by_write_id.values())
    if len(files) <= MAX_FOOTERS_WITHOUT_TASKS:
        file_schemas = [
            (_read_column_names(filesystem.parquet_columns(spark, file), file), file)
            for file in files
        ]
    elif filesystem.opens_in_tasks(files[0]):
        distribute_library(spark)
        listing = spark.createDataFrame(pa.table({"file": files})).repartition(
            get_parallelism(spark), "file"
        )
        footers = listing.mapInArrow(
            _read_footers, "columns array<string>, file string"
        )
        file_schemas = footers.groupBy("columns").agg(F.min("file")).collect()
    else:
        footers = concurrently(
            spark, [partial(filesystem.parquet_columns, spark, file) for file in files]
        )
        file_schemas = zip(map(_read_column_names, footers, files), files)
    return {frozenset(columns): file for columns, file in file_schemas if columns}


def file_path() -> Column:
    """Return the metadata column that holds each row's source file path."""
    return col("_metadata.file_path")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's non-empty data files as ``file``, ``size`` and ``modified_at``, without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(file_path(), "length", "modificationTime").toDF(
        "file", "size", "modified_at"
    )


def filter_by_files(df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Keep only rows from the given files. Other files are pruned during query planning."""
    return df.filter(file_path().isin(list(files)))


def _build_schema_with_defaults(table: Table) -> StructType | str:
    """Build the read schema with ``EXISTS_DEFAULT`` metadata, which Spark uses to fill columns missing from a file."""
    defaults = {
        f.name: f"CAST({f.default} AS {f.type})"
        for f in table.fields
        if f.default is not None
    }
    if not defaults:
        return table.schema
    return StructType(
        [
            StructField(
                f.name,
                f.dataType,
                metadata=(
                    {"EXISTS_DEFAULT": defaults[f.name]} if f.name in defaults else {}
                ),
            )
            for f in StructType.fromDDL(table.schema)
        ]
    )


def _read_column_names(stored: Sequence[str], file: str) -> list[str]:
    """Return sorted, lowercase footer and partition column names. A zero-byte file has no schema and returns none."""
    return (
        sorted({name.lower() for name in (*stored, *re.findall(r"/(\w+)=", file))})
        if stored
        else []
    )


def _read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_file_columns(file: str) -> list[str]:
        store, path = filesystem.resolve_arrow_path(file)
        with store.open_input_file(path) as input_file:
            return _read_column_names(
                pq.read_schema(input_file).names if input_file.size() else [], file
            )

    for batch in batches:
        columns = pa.array(
            map(read_file_columns, batch["file"].to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch({"columns": columns, "file": batch["file"]})
