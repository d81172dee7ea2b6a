"""Plain Parquet tables partitioned by month, with safe partition overwrites."""

import json
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.operators.frames import run_concurrently
from platewise.sources import files
from platewise.sources.parquet import partition_folder, read_folders

# Months are ``yyyy-MM`` strings; None is the partition for rows with a null date.
Months = Collection[str | None]


class MonthlyTable:
    """A Parquet table with one partition per month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        month_column: str = "order_month",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.month_column = month_column

    def read(self, months: Months | None = None) -> DataFrame:
        """Read all rows, or only the given months. A table that was never written is empty."""
        folders = None if months is None else [self._folder(month) for month in months]
        return read_folders(self.spark, self.path, self.schema, only=folders)

    def months_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct months in ``df``."""
        return {month for (month,) in df.select(self.month_column).distinct().collect()}

    def replace_all(self, df: DataFrame) -> None:
        files.check_replaceable(self.spark, self.path, f"{self.month_column}=*")
        self._write(df, "static")

    def replace_months(self, df: DataFrame, months: Months) -> None:
        """Overwrite the partitions for ``months`` with ``df``, leaving the others unchanged."""
        self._write(df, "dynamic")
        # Dynamic overwrite only replaces partitions that have new rows, so clear the rest here.
        for empty_month in set(months) - self.months_of(df):
            folder = f"{self.path}/{self._folder(empty_month)}"
            df.drop(self.month_column).limit(0).write.parquet(folder, mode="overwrite")

    def _folder(self, month: str | None) -> str:
        return partition_folder(self.month_column, month)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes a small month as one file and splits a large one across many tasks.
        writer = (
            df.select(*self.schema.names).hint("rebalance", self.month_column).write
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite", partitionBy=self.month_column
        )


class _JournalEntry(NamedTuple):
    """The batch count and affected months recorded for a change."""

    batches: int = 0
    months: Months = ()


class Journal:
    """A write-ahead log and the single writer for read-modify-write updates to monthly tables.

    Spark overwrites partitions one at a time, so a job that fails midway leaves a mix of old and
    new months that it cannot recover from. The new rows for all tables are therefore first
    written to staging folders and marked ``staged``. The commit can then be retried until it is
    marked ``done``, so a change is applied either to all tables or to none.
    """

    def __init__(self, spark: SparkSession, path: str, *tables: MonthlyTable):
        self._spark = spark
        self._tables = tables
        self._folder = f"{path}/_journal"

    def is_open(self) -> bool:
        return files.exists(self._spark, self._folder)

    def open(self) -> None:
        """Mark the initial load as complete. All later writes must go through the journal."""
        self._note("done", _JournalEntry())

    def batches(self) -> int:
        """Return the number of recorded batches, including one that is staged but uncommitted."""
        return max(self._noted("staged").batches, self._noted("done").batches)

    def settle(self) -> None:
        """Commit the staged change, if there is one.

        Call this after ``stage``, and also before reading the tables to compute a change, in case
        the previous run was interrupted.
        """
        staged = self._noted("staged")
        committed = self._noted("done")
        if staged.batches <= committed.batches:
            return

        def commit_table(table: MonthlyTable) -> None:
            staged_df = self._spark.read.schema(table.schema).parquet(
                self._aside(table)
            )
            table.replace_months(staged_df, staged.months)

        run_concurrently(self._spark, commit_table, self._tables)
        self._note("done", staged)

    def stage(
        self, frames: Mapping[MonthlyTable, DataFrame], months: Months, batch_id: int
    ) -> None:
        """Stage, for each table, the DataFrame that will overwrite its ``months`` partitions."""

        def stage_table(table: MonthlyTable) -> None:
            frames[table].write.parquet(self._aside(table), mode="overwrite")

        run_concurrently(self._spark, stage_table, self._tables)
        self._note("staged", _JournalEntry(batch_id + 1, list(months)))

    @staticmethod
    def _aside(table: MonthlyTable) -> str:
        return f"{table.path}/_journal/rows"

    def _note(self, state: str, entry: _JournalEntry) -> None:
        files.write_text(
            self._spark, f"{self._folder}/{state}.json", json.dumps(entry._asdict())
        )

    def _noted(self, state: str) -> _JournalEntry:
        """Read the latest entry for ``state``. A partially written entry is treated as missing."""
        path = f"{self._folder}/{state}.json"
        if not files.exists(self._spark, path):
            return _JournalEntry()
        try:
            return _JournalEntry(**json.loads(files.read_text(self._spark, path)))
        except json.JSONDecodeError:
            return _JournalEntry()
