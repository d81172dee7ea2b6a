"""Deduplicate orders and deliveries, then impute missing delivery times."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.frames import run_concurrently, union_all
from platewise.plans.facts import impute_delivery_minutes
from platewise.schema import DELIVERIES, ORDERS, Table
from platewise.sources.csv_files import write_csv
from platewise.sources.files import check_replaceable
from platewise.sources.scratch import stage


class CleanFacts(NamedTuple):
    """The cleaned tables, with ``rows_before`` and ``rows_removed`` counts for each."""

    orders: DataFrame
    deliveries: DataFrame
    duplicates_removed: DataFrame


def clean_facts(orders: DataFrame, deliveries: DataFrame) -> CleanFacts:
    """Drop exact duplicate rows first, then impute missing delivery times with the median.

    Each input is scanned once: duplicates are counted and removed in the same pass.
    """

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return stage(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))

    def count_removed(table: Table, df: DataFrame) -> DataFrame:
        rows_before = F.zeroifnull(F.sum("copies"))
        return df.agg(
            F.lit(table.name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - F.count("*")).alias("rows_removed"),
        )

    orders, deliveries = run_concurrently(
        orders.sparkSession, deduplicate_with_counts, [orders, deliveries]
    )
    return CleanFacts(
        orders.drop("copies"),
        impute_delivery_minutes(deliveries.drop("copies")),
        union_all(
            [count_removed(ORDERS, orders), count_removed(DELIVERIES, deliveries)]
        ),
    )


def save_clean_facts(facts: CleanFacts, output_dir: str) -> None:
    """Write ``clean_orders`` and ``clean_deliveries`` as Parquet, and duplicate counts as CSV."""
    tables = {"clean_orders": facts.orders, "clean_deliveries": facts.deliveries}
    spark = facts.orders.sparkSession

    def write_table(name: str) -> None:
        check_replaceable(spark, f"{output_dir}/{name}")
        tables[name].write.parquet(f"{output_dir}/{name}", mode="overwrite")

    run_concurrently(spark, write_table, tables)
    write_csv(facts.duplicates_removed, f"{output_dir}/duplicates_removed")
