"""Parse raw partner CSV files from a folder or an uploads table.

Each file is parsed using its own header. Values remain strings, and each record gets its row index within the file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    first,
    get,
    lit,
    min_by,
    posexplode_outer,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from loanloom.functions import csv_lines
from loanloom.functions.labels import nested_literal
from loanloom.runtime import materialize
from loanloom.sources import landing
from loanloom.sources.schemas import LOAN_COLUMNS

# Tokens that spreadsheets and data tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_BYTE_ORDER_MARK = "\ufeff"
_ARRIVAL_COLUMNS = ("received_at", "delivery_no")


@dataclass(frozen=True)
class Delivery:
    """A batch of delivered files and their parsed lines.

    ``files`` has one ``file_name`` per file, including files with no records. ``lines`` has one row per
    line after the header: ``file_name``, ``received_at``, ``delivery_no``, ``row_index``, the loan columns,
    ``is_malformed`` and ``line``.
    """

    files: DataFrame
    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """All lines as records. The loan columns of a malformed line are null."""
        return self.lines.drop("line", *_ARRIVAL_COLUMNS)

    @property
    def well_formed(self) -> DataFrame:
        """The successfully parsed records, ready for validation."""
        return self.lines.filter(~col("is_malformed")).drop("is_malformed", "line")

    @property
    def malformed(self) -> DataFrame:
        """The raw lines that have an unclosed quote or more fields than their header."""
        return self.lines.filter("is_malformed").select(
            "file_name", "row_index", "line"
        )


def from_uploads(uploads: DataFrame) -> Delivery:
    """Parse whole files stored as ``(file_name, received_at, content)`` rows.

    Each file is split by a single task and must fit in one column value. Use :func:`from_folder` for larger files.
    """
    content = col("content")
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    split_uploads = _with_default_delivery_no(uploads).select(
        "file_name",
        *_ARRIVAL_COLUMNS,
        array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "").alias(
            "lines"
        ),
    )
    files = _with_header_layout(split_uploads, header=get("lines", 0))
    exploded_lines = posexplode_outer("lines").alias("line_no", "line")
    lines = files.select(
        "file_name", *_ARRIVAL_COLUMNS, "width", "places", exploded_lines
    )
    return Delivery(uploads.select("file_name"), _parse_lines(lines))


def from_folder(spark: SparkSession, folder: str) -> Delivery:
    """Read all files in a folder recursively, without checking that uploads are complete."""
    files = landing.list_files(spark, folder)
    return from_blocks(materialize(landing.read_blocks(folder, files)), files)


def from_blocks(blocks: DataFrame, files: DataFrame) -> Delivery:
    """Reassemble and parse the given files from the materialized blocks of a landing folder."""
    return Delivery(
        files.select("file_name"),
        _parse_lines(
            _number_lines(
                landing.extract_lines(blocks), _with_default_delivery_no(files)
            )
        ),
    )


def _with_default_delivery_no(files: DataFrame) -> DataFrame:
    """Default ``delivery_no`` to 1 (first delivery) if the column is missing."""
    return (
        files
        if "delivery_no" in files.columns
        else files.withColumn("delivery_no", lit(1))
    )


def _number_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Number the lines of each file and attach its header, keeping large files split across tasks.

    Lines are already numbered within their block, so computing line offsets needs only one row per block.
    """
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("line_count"), min_by("line", "place").alias("first_line")
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    blocks = blocks.select(
        "file_name",
        "block",
        (F.sum("line_count").over(cumulative_window) - col("line_count")).alias(
            "shift"
        ),
        first("first_line").over(cumulative_window).alias("header_line"),
    )
    layouts = _with_header_layout(
        blocks.join(files.select("file_name", *_ARRIVAL_COLUMNS), "file_name"),
        header=col("header_line"),
    )
    return lines.join(layouts, ["file_name", "block"]).withColumn(
        "line_no", col("place") + col("shift")
    )


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count (``width``) and each loan column's 0-based index (``places``, -1 if missing)."""
    column_names = nested_literal(LOAN_COLUMNS, "array<string>")
    return files.withColumn("header", csv_lines.cells(header)).withColumns(
        {
            "width": size("header"),
            "places": transform(
                column_names,
                lambda name: array_position("header", name).cast("int") - 1,
            ),
        }
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into records using their header layout, and materialize them to avoid reparsing."""
    is_malformed = col("is_malformed")

    def extract_value(column_index: int) -> Column:
        raw_value = get("cells", get("places", column_index))
        return when(~is_malformed & ~raw_value.isin(*NULL_TOKENS), raw_value)

    return materialize(
        lines.filter(col("line_no") > 0)
        .withColumn("cells", csv_lines.cells(col("line")))
        .withColumn(
            "is_malformed",
            (size("cells") > col("width")) | csv_lines.has_unclosed_quote(col("line")),
        )
        .select(
            "file_name",
            *_ARRIVAL_COLUMNS,
            (col("line_no").cast("bigint") - 1).alias("row_index"),
            *[
                extract_value(column_index).alias(name)
                for column_index, name in enumerate(LOAN_COLUMNS)
            ],
            "is_malformed",
            when(is_malformed, col("line")).alias("line"),
        )
    )
