"""Register marketplace tables in the Spark catalog so they can be queried by name in SQL."""

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import CORE_TABLES
from platewise.sources import files


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Database:
    """A catalog database of Parquet tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(self, location: str | None = None) -> None:
        """Create the database if it does not exist, by default in Spark's warehouse directory."""
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}"
        if location:
            qualified_path = files.qualify_path(self.spark, location)
            escaped_path = qualified_path.replace("\\", "\\\\").replace("'", "\\'")
            statement += f" LOCATION '{escaped_path}'"
        self.spark.sql(statement)

    def attach(self, location: str | None = None) -> None:
        """Register core tables written by an earlier application, if not already in the catalog.

        Without a metastore, Spark's catalog entries are lost when the application ends.
        """
        self.create(location)
        for name in (table.name for table in CORE_TABLES):
            if not self.spark.catalog.tableExists(self._qualified(name)):
                self.spark.catalog.createTable(
                    self._qualified(name), self._path(name), "parquet"
                )

    def save(self, table: str, df: DataFrame) -> None:
        """Save a DataFrame as a table, overwriting the table if it exists."""
        path = self._path(table)
        files.check_replaceable(self.spark, path)
        # An explicit path lets Spark overwrite files left by a run that failed before registering
        # the table. Without one, Spark rejects the write.
        df.write.saveAsTable(
            self._qualified(table), "parquet", mode="overwrite", path=path
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _path(self, table: str) -> str:
        return f"{self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri}/{table}"
