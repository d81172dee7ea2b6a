"""Export the five core tables, unchanged, to CSV files or a database."""

from pyspark.sql import SparkSession

from platewise.operators.frames import run_concurrently
from platewise.schema import CORE_TABLES
from platewise.sources.catalog import Database
from platewise.sources.csv_files import write_csv
from platewise.sources.marketplace import Marketplace


def export_to_csv(spark: SparkSession, tables: Marketplace, output_dir: str) -> None:
    """Write each table to ``<output_dir>/<table>.csv``, overwriting any previous export."""
    run_concurrently(
        spark,
        lambda table: write_csv(tables[table], f"{output_dir}/{table.name}.csv"),
        CORE_TABLES,
    )


def export_to_database(
    spark: SparkSession, tables: Marketplace, database: str, location: str | None = None
) -> None:
    """Save each table to a database, creating the database if it does not exist."""
    target = Database(spark, database)
    target.create(location)
    run_concurrently(
        spark, lambda table: target.save(table.name, tables[table]), CORE_TABLES
    )
