"""Read and write typed tables as CSV with a header. Strings round-trip unchanged, except empty ones become null."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)

from loanloom.sources import filesystem
from loanloom.sources.schemas import Field, Table

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 1_000_000
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "emptyValue": "",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
# Empty marker file indicating that the CSV files in its folder contain multiline values.
MULTI_LINE_MARKER = "_MULTI_LINE"


def read_csv(
    spark: SparkSession, path: str, table: Table, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header and cast them to the table's declared schema.

    Columns are matched by name. Unknown columns are ignored and missing ones take their defaults. Booleans may be
    0/1 or True/False. The read fails if a value cannot be cast or a line has too few fields.

    Large files are split across tasks. For multiline values, set ``multi_line`` or put a
    ``MULTI_LINE_MARKER`` in the folder; each file is then read by a single task.
    """
    multi_line = multi_line or filesystem.exists(
        spark, f"{path.rstrip('/')}/{MULTI_LINE_MARKER}"
    )
    strict_options = {
        "enforceSchema": False,
        "columnPruning": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.options(
        **_CSV_DIALECT, **strict_options, multiLine=multi_line
    ).csv(path)
    header = set(raw_df.columns)
    return table.conform(
        raw_df.select(
            *[_cast_column(field) for field in table.fields if field.name in header]
        )
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite a folder of CSV files, adding a ``MULTI_LINE_MARKER`` if any value contains a line break.

    Gzip files are not splittable, but each file is capped at ``ROWS_PER_FILE`` rows.
    """
    row_text = concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
    observation = Observation()
    observed_df = df.observe(
        observation,
        bool_or(row_text.contains("\n") | row_text.contains("\r")).alias("spans_lines"),
    )
    observed_df.write.options(**CSV_WRITE_OPTIONS, **_FAST_GZIP_OPTIONS).csv(
        path, mode="overwrite", compression=compression
    )
    if observation.get["spans_lines"]:
        filesystem.write_text(df.sparkSession, f"{path}/{MULTI_LINE_MARKER}", "")


def _cast_column(field: Field) -> Column:
    """Cast a string column to its declared type. Casts are faster than the CSV reader's number and date parsers."""
    raw_value = col(field.name)
    cast_error = raise_error(
        concat(
            lit(f"{field.name} must be of type {field.type}, but holds: "), raw_value
        )
    )
    return when(
        raw_value != "", coalesce(raw_value.try_cast(field.type), cast_error)
    ).alias(field.name)
