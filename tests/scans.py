"""Count how often a job scans its tables."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from loanloom.sources.folders import Folder


class ScanCounter:
    """Count the rows scanned from instrumented DataFrames using accumulators."""

    def __init__(self, spark):
        self._context, self._rows = spark.sparkContext, {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """Add an always-true filter that counts rows. It is nondeterministic so that every scan evaluates it."""
        accumulator = self._rows.setdefault(name, self._context.accumulator(0))

        @udf("boolean")
        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(count_row.asNondeterministic()())

    def watch_folder(self, monkeypatch, path: str, *tables) -> None:
        """Patch `Folder.read` to instrument the given tables whenever they are read from `path`."""
        original_read = Folder.read

        def read_instrumented(folder, table):
            df = original_read(folder, table)
            return (
                self.watch(table.name, df)
                if folder.path == path and table in tables
                else df
            )

        monkeypatch.setattr(Folder, "read", read_instrumented)

    @property
    def rows(self) -> Counter:
        """The number of rows scanned so far, by name."""
        return Counter(
            {name: accumulator.value for name, accumulator in self._rows.items()}
        )
