"""Entry points that run each job end to end on a directory of Parquet tables.

Each job writes under ``work_dir`` and returns its output. If ``work_dir`` is omitted, it uses a
scratch directory that exists for the lifetime of the application.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import cleaning, reports
from platewise.jobs.export import export_to_csv, export_to_database
from platewise.jobs.fact_table import OrderFactTable
from platewise.jobs.load import QUARANTINE_TABLE, load_database
from platewise.jobs.order_history import OrderHistory
from platewise.jobs.order_store import (
    OrderStore,
    split_by_arrival_time,
    restaurant_monthly_revenue,
)
from platewise.jobs.profiles import refresh_profiles
from platewise.plans import cities, customers, partners, restaurants
from platewise.plans.facts import order_sales, order_trips
from platewise.plans.queries import REPORT_DATE
from platewise.schema import CORE_TABLES, CUSTOMERS, ORDERS, Table
from platewise.sources import raw_csv
from platewise.sources.catalog import Database
from platewise.sources.csv_files import read_csv, write_csv
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import resolve_output_path, new_scratch_path

NUM_UPDATE_BATCHES = 3


def _restore_exports(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> str:
    export_dir = new_scratch_path(spark, "exports")
    raw_csv.restore_files(
        Marketplace.from_parquet(spark, data_dir).export_lines, export_dir, tables
    )
    return export_dir


def _write_csv_exports(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_path(spark, "exports")
    export_to_csv(spark, Marketplace.from_parquet(spark, data_dir), export_dir)
    return export_dir


def _generate_database_name() -> str:
    return f"marketplace_{uuid.uuid4().hex[:12]}"


def _create_database(spark: SparkSession, data_dir: str) -> str:
    tables = Marketplace.from_parquet(spark, data_dir)
    database = _generate_database_name()
    export_to_database(spark, tables, database, new_scratch_path(spark, "database"))
    return database


def _apply_change_feed(store: OrderStore | OrderHistory, tables: Marketplace) -> None:
    store.start_from(tables.orders)
    for batch in split_by_arrival_time(tables.order_updates, NUM_UPDATE_BATCHES):
        store.apply(batch)


# Loading and exporting


def load_marketplace_database(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV exports into a new database, and return load counts per table."""
    export_dir = _restore_exports(spark, data_dir, CORE_TABLES)
    location = resolve_output_path(spark, work_dir, "database")
    return load_database(spark, export_dir, _generate_database_name(), location)


def quarantined_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV exports into a new database, and return the rejected lines."""
    export_dir = _restore_exports(spark, data_dir, CORE_TABLES)
    database = _generate_database_name()
    load_database(
        spark, export_dir, database, resolve_output_path(spark, work_dir, "database")
    )
    return Database(spark, database).read(QUARANTINE_TABLE)


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the archived order files into a typed row with its parse status."""
    export_dir = _restore_exports(spark, data_dir, [ORDERS])
    return raw_csv.read_export(spark, export_dir, ORDERS).drop("line_id", "line_text")


def export_customers_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the customers as CSV, overwriting any previous export, and read them back."""
    path = resolve_output_path(spark, work_dir, "customers")
    write_csv(Marketplace.from_parquet(spark, data_dir).customers, path)
    return read_csv(spark, path, CUSTOMERS.ddl)


def clean_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save cleaned orders and deliveries with removed-row counts, and return the deliveries."""
    tables = Marketplace.from_parquet(spark, data_dir)
    output_dir = resolve_output_path(spark, work_dir, "clean")
    cleaning.save_clean_facts(
        cleaning.clean_facts(tables.orders, tables.deliveries), output_dir
    )
    return spark.read.parquet(f"{output_dir}/clean_deliveries")


# Full reports


def sql_report_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load the tables into a new database and save the seventeen business analyses."""
    output_dir = resolve_output_path(spark, work_dir, "business_report")
    return reports.business_report(
        spark, _create_database(spark, data_dir), output_dir, as_of
    )


def case_insensitive_report_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Save the seventeen business analyses, comparing labels case-insensitively."""
    database = _create_database(spark, data_dir)
    output_dir = resolve_output_path(spark, work_dir, "case_insensitive_report")
    return reports.business_report(spark, database, output_dir, as_of, ignore_case=True)


def exploratory_report_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the tables as CSV and save the exploratory report built from those files."""
    output_dir = resolve_output_path(spark, work_dir, "exploratory_report")
    return reports.exploratory_report(
        spark, _write_csv_exports(spark, data_dir), output_dir
    )


def advanced_analytics_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the tables as CSV and save the advanced report built from those files."""
    output_dir = resolve_output_path(spark, work_dir, "advanced_report")
    return reports.advanced_report(
        spark, _write_csv_exports(spark, data_dir), output_dir
    )


# Individual tables from the advanced report


def restaurant_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score and rank every restaurant, and save the result as CSV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = order_trips(tables.orders, tables.deliveries, by=["restaurant_id"])
    scores = restaurants.restaurant_scores(trips, tables.restaurants)
    return reports.save_result(
        scores, resolve_output_path(spark, work_dir, "restaurant_scores")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign every customer to a value segment, and save the result as CSV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    sales = order_sales(
        tables.orders, tables.deliveries, by=["customer_id", "order_date"]
    )
    segments = customers.customer_segments(sales, tables.customers)
    return reports.save_result(
        segments, resolve_output_path(spark, work_dir, "customer_segments")
    )


def partner_tiers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign every partner to a rating tier, and save the result as CSV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    tiers = partners.partner_tiers(tables.deliveries, tables.partners)
    return reports.save_result(
        tiers, resolve_output_path(spark, work_dir, "partner_tiers")
    )


def city_hotspots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the demand of every city, and save the result as CSV."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = order_trips(tables.orders, tables.deliveries, by=["customer_id"])
    hotspots = cities.city_hotspots(trips, tables.customers)
    return reports.save_result(
        hotspots, resolve_output_path(spark, work_dir, "city_hotspots")
    )


# Maintained tables


def order_fact_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the denormalized fact table with one row per order, partitioned by month."""
    table = OrderFactTable(spark, resolve_output_path(spark, work_dir, "order_facts"))
    table.build(Marketplace.from_parquet(spark, data_dir))
    return table.read()


def merge_order_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the orders and merge the change feed into them, batch by batch."""
    store = OrderStore(spark, resolve_output_path(spark, work_dir, "current_orders"))
    _apply_change_feed(store, Marketplace.from_parquet(spark, data_dir))
    return store.read()


def refresh_restaurant_monthly_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store revenue per restaurant and month, and update it incrementally from the change feed."""
    output_dir = resolve_output_path(spark, work_dir, "restaurant_revenue")
    revenue = restaurant_monthly_revenue(spark, f"{output_dir}/summary")
    store = OrderStore(spark, f"{output_dir}/orders", [revenue])
    _apply_change_feed(store, Marketplace.from_parquet(spark, data_dir))
    return revenue.read()


def order_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the full version history of each order, applying the change feed batch by batch."""
    history = OrderHistory(spark, resolve_output_path(spark, work_dir, "order_history"))
    _apply_change_feed(history, Marketplace.from_parquet(spark, data_dir))
    return history.read()


def refresh_profile_figures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the account tables with order values and ratings recomputed from actual orders."""
    output_dir = resolve_output_path(spark, work_dir, "refreshed_profiles")
    return refresh_profiles(
        spark, Marketplace.from_parquet(spark, data_dir), output_dir
    )
