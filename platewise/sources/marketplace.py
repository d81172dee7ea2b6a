"""A single interface to all marketplace tables, independent of how they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise import schema
from platewise.schema import Table
from platewise.sources.catalog import Database
from platewise.sources.csv_files import read_csv, list_table_files


def parquet_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.dataset}.parquet"


class Marketplace:
    """The tables of a marketplace as DataFrames.

    Tables are loaded lazily on first access, so only those in use have to exist.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Marketplace:
        """Load tables from ``<folder>/<dataset>.parquet``, which may be a file or a folder."""
        return cls(
            lambda table: spark.read.schema(table.ddl).parquet(
                parquet_path(folder, table)
            )
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, multiline: bool = True
    ) -> Marketplace:
        """Load tables from CSV files with headers. See ``list_table_files`` for file naming."""
        return cls(
            lambda table: read_csv(
                spark, list_table_files(spark, folder, table), table.ddl, multiline
            )
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Marketplace:
        """Load tables from a database in the Spark catalog."""
        return cls(lambda table: Database(spark, database).read(table.name))

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Marketplace:
        """Wrap existing DataFrames, passed by table name, such as ``orders=...``."""
        return cls(lambda table: frames[table.name])

    @classmethod
    def from_records(
        cls, spark: SparkSession, **records: Sequence[Mapping]
    ) -> Marketplace:
        """Build small tables from dicts, by name. Missing columns are null, missing tables empty."""
        return cls(
            lambda table: spark.createDataFrame(records.get(table.name, []), table.ddl)
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def create_views(self) -> None:
        """Register the five core tables as temporary views under their table names."""
        for table in schema.CORE_TABLES:
            self[table].createOrReplaceTempView(table.name)

    @property
    def customers(self) -> DataFrame:
        return self[schema.CUSTOMERS]

    @property
    def restaurants(self) -> DataFrame:
        return self[schema.RESTAURANTS]

    @property
    def partners(self) -> DataFrame:
        return self[schema.PARTNERS]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDERS]

    @property
    def deliveries(self) -> DataFrame:
        return self[schema.DELIVERIES]

    @property
    def order_updates(self) -> DataFrame:
        return self[schema.ORDER_UPDATES]

    @property
    def order_requests(self) -> DataFrame:
        return self[schema.ORDER_REQUESTS]

    @property
    def calendar(self) -> DataFrame:
        return self[schema.CALENDAR_DAYS]

    @property
    def cuisine_preferences(self) -> DataFrame:
        return self[schema.CUISINE_PREFERENCES]

    @property
    def export_lines(self) -> DataFrame:
        return self[schema.EXPORT_LINES]
