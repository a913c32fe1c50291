"""Folders of named tables. Inputs and outputs share one layout, so one job's output can feed the next."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_extract

from loanloom.runtime import concurrently
from loanloom.sources import filesystem
from loanloom.sources.csv_tables import CSV_WRITE_OPTIONS, read_csv, write_csv
from loanloom.sources.parquet_tables import file_path, read_parquet
from loanloom.sources.schemas import Table

# Disable dictionary encoding for high-cardinality columns, where Parquet would build a dictionary only to discard it.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (
        "entry_id",
        "transaction_id",
        "repayment_transaction_id",
        "disbursement_id",
        "row_index",
    )
}
_WRITE_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": CSV_WRITE_OPTIONS}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _build_overwrite_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.format(file_format)
        .mode("overwrite")
        .options(**_WRITE_OPTIONS[file_format])
    )


def is_csv(path: str) -> bool:
    """Return whether a table path has a ``.csv`` extension."""
    return path.rstrip("/").endswith(".csv")


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema: as CSV if the path ends in ``.csv``, otherwise as Parquet.

    Missing columns take their defaults. A missing required column with no default raises an error.
    """
    return (read_csv if is_csv(path) else read_parquet)(spark, path, table)


@dataclass(frozen=True)
class Folder:
    """Stores each table as ``<name>.parquet`` or ``<name>.csv``, either a file or a folder of files."""

    spark: SparkSession
    path: str

    def location(self, name: str, file_format: str = "parquet") -> str:
        """Return the path for a table with the given name and format."""
        return f"{self.path.rstrip('/')}/{name}.{file_format}"

    def find(self, table: Table) -> str:
        """Return the path of an existing table, preferring Parquet over CSV."""
        for file_format in ("parquet", "csv"):
            if filesystem.exists(self.spark, self.location(table.name, file_format)):
                return self.location(table.name, file_format)
        raise FileNotFoundError(
            f"{self.path} holds neither {table.name}.parquet nor {table.name}.csv."
        )

    def apart(self, path: str) -> "Folder":
        """Return an output folder, rejecting this folder's own path so that same-named tables are not overwritten."""
        if filesystem.is_same_path(self.spark, self.path, path):
            raise ValueError(
                f"The output would replace the tables in {self.path}. Choose another folder."
            )
        return Folder(self.spark, path)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.find(table), table)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps do not recompute it."""
        _build_overwrite_writer(df, "parquet").save(self.location(name))
        return self.read_like(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting existing data."""
        df.write.options(**PARQUET_OPTIONS).parquet(self.location(name), mode="append")

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently.

        If building a DataFrame triggers Spark jobs, pass a callable so that those jobs also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            df_or_factory = tables[name]
            return self.write(
                name,
                (
                    df_or_factory
                    if isinstance(df_or_factory, DataFrame)
                    else df_or_factory()
                ),
            )

        return dict(
            zip(
                tables,
                concurrently(
                    self.spark, [partial(write_table, name) for name in tables]
                ),
            )
        )

    def write_csv(self, name: str, df: DataFrame, compression: str = "none") -> str:
        """Overwrite a table's CSV output and return its path."""
        write_csv(df, self.location(name, "csv"), compression)
        return self.location(name, "csv")

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        emptied: Sequence = (),
        file_format: str = "parquet",
    ) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Partitions for the values in ``emptied`` are overwritten with a schema-only file.
        """
        path = self.location(name, file_format)
        writer = (
            _build_overwrite_writer(df, file_format)
            .partitionBy(partition_column)
            .option("partitionOverwriteMode", "dynamic")
        )

        def write_empty_partition(value) -> None:
            partition = (
                f"{partition_column}={_NULL_PARTITION if value is None else value}"
            )
            _build_overwrite_writer(
                df.drop(partition_column).limit(0), file_format
            ).save(f"{path}/{partition}")

        concurrently(
            self.spark,
            [
                partial(writer.save, path),
                *[partial(write_empty_partition, value) for value in emptied],
            ],
        )

    def read_like(self, name: str, df: DataFrame) -> DataFrame:
        """Read a table using the schema and column order of the DataFrame it was written from."""
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.location(name))
            .selectExpr(*df.columns)
        )


@dataclass(frozen=True)
class RunStore:
    """Stores a job's numbered runs, each a :class:`Folder` that is visible only once it is marked complete.

    A run never modifies an earlier one, so an interrupted job leaves the previous state intact.
    Assumes a single writer.
    """

    spark: SparkSession
    path: str

    _PREFIX = "run-"
    _MARKER = "_COMPLETE"

    @classmethod
    def number(cls, run: Folder) -> int:
        """Return the 1-based run number. Interrupted runs leave gaps in the sequence."""
        return int(run.path.rpartition(cls._PREFIX)[2])

    @classmethod
    def number_of_row(cls) -> Column:
        """Extract the run number from the source file path of each row read by :meth:`read_all`."""
        return regexp_extract(file_path(), rf".*/{cls._PREFIX}(\d+)/", 1).cast("bigint")

    def _names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if name.startswith(self._PREFIX)
        ]

    def complete(self) -> Iterator[Folder]:
        """Yield the completed runs, newest first."""
        for name in reversed(self._names()):
            if filesystem.exists(self.spark, f"{self.path}/{name}/{self._MARKER}"):
                yield Folder(self.spark, f"{self.path}/{name}")

    def latest(self) -> Folder | None:
        """Return the latest completed run, for tables that each run writes as a full snapshot."""
        return next(self.complete(), None)

    def read_all(self, name: str) -> DataFrame | None:
        """Read an incremental table across all completed runs, or return ``None`` if there are none."""
        paths = [run.location(name) for run in self.complete()]
        return self.spark.read.parquet(*paths) if paths else None

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Start the next run, and mark it complete if the block exits without an error."""
        last_run_number = max(
            (int(name.removeprefix(self._PREFIX)) for name in self._names()), default=0
        )
        run = Folder(self.spark, f"{self.path}/{self._PREFIX}{last_run_number + 1:08d}")
        yield run
        filesystem.write_text(self.spark, f"{run.path}/{self._MARKER}", "")
