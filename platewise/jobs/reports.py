"""The three reports: business, exploratory and advanced.

Each writes its results as CSV directories under an output directory, overwriting previous output,
and returns row counts and control totals computed from the written files. Orders and deliveries
are joined once per report, and the join is reused by every result that needs it.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.jobs.cleaning import CleanFacts, clean_facts
from platewise.operators.frames import cached, run_concurrently, union_all
from platewise.plans import (
    cities,
    customers,
    delivery_times,
    demand,
    labels,
    overview,
    partners,
    restaurants,
)
from platewise.plans.facts import filter_completed_trips, order_trips
from platewise.schema import (
    CORE_TABLES,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    PARTNERS,
    RESTAURANTS,
)
from platewise.sources.csv_files import read_csv, write_csv
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import checkpoint, stage, temporary_stages


class Result(NamedTuple):
    """A report table and the column that is summed to give its control total."""

    name: str
    control_column: str
    build: Callable[[], DataFrame]


def _build_result(analysis: Callable[..., DataFrame], *inputs, control: str) -> Result:
    return Result(analysis.__name__, control, partial(analysis, *inputs))


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a result as CSV, and return it checkpointed to avoid recomputing."""
    df = checkpoint(df)
    write_csv(df, path)
    return df


def save_report(
    spark: SparkSession, results: Sequence[Result], output_dir: str
) -> DataFrame:
    """Write all results, and return each one's ``row_count`` and ``control_total`` as read back."""

    def save(result: Result) -> DataFrame:
        df = result.build()
        path = f"{output_dir}/{result.name}"
        write_csv(df, path)
        return read_csv(spark, path, df.schema).agg(
            F.lit(result.name).alias("result_name"),
            F.count("*").alias("row_count"),
            F.sum(result.control_column).cast("decimal(24,4)").alias("control_total"),
        )

    return union_all(run_concurrently(spark, save, results))


@temporary_stages()
def business_report(
    spark: SparkSession,
    database: str,
    output_dir: str,
    as_of: date | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Run and save the seventeen business analyses on a database's tables, without cleaning them.

    ``as_of`` is the reference date for customer inactivity and defaults to today. With
    ``ignore_case``, labels are filtered and grouped case-insensitively. The overview then uses
    cancelled orders as its control total, since its revenue does not depend on the status.
    """
    tables = Marketplace.from_database(spark, database)
    overview_control = "total_revenue"
    if ignore_case:
        tables = labels.ignoring_case(tables)
        overview_control = "cancelled_orders"
    orders = tables.orders
    deliveries = tables.deliveries
    customers_df = tables.customers
    restaurants_df = tables.restaurants
    partners_df = tables.partners
    key_columns = ["customer_id", "restaurant_id"]
    trips = stage(filter_completed_trips(order_trips(orders, deliveries, key_columns)))
    results = [
        _build_result(overview.business_overview, orders, control=overview_control),
        _build_result(
            overview.avg_delivery_time, trips, control="avg_delivery_time_mins"
        ),
        _build_result(overview.payment_breakdown, orders, control="total_revenue"),
        _build_result(
            restaurants.top_restaurants, orders, restaurants_df, control="total_revenue"
        ),
        _build_result(
            restaurants.cuisine_performance,
            orders,
            restaurants_df,
            control="total_revenue",
        ),
        _build_result(
            restaurants.restaurant_ranking,
            trips,
            restaurants_df,
            control="total_revenue",
        ),
        _build_result(
            customers.top_customers, orders, customers_df, control="total_spent"
        ),
        _build_result(
            customers.customer_lifetime_value,
            orders,
            customers_df,
            control="total_spent",
        ),
        _build_result(customers.customer_rfm, orders, customers_df, control="monetary"),
        _build_result(
            customers.churn_risk,
            orders,
            customers_df,
            as_of,
            control="days_since_last_order",
        ),
        _build_result(
            partners.partner_efficiency,
            deliveries,
            partners_df,
            control="total_deliveries",
        ),
        _build_result(
            partners.vehicle_performance,
            deliveries,
            partners_df,
            control="total_deliveries",
        ),
        _build_result(
            cities.city_performance, trips, customers_df, control="total_revenue"
        ),
        _build_result(demand.busiest_hours, orders, control="revenue"),
        _build_result(demand.weekday_revenue, orders, control="total_revenue"),
        _build_result(demand.monthly_growth, orders, control="revenue"),
        _build_result(demand.peak_months, orders, control="total_revenue"),
    ]
    # Spark reuses these cached aggregates for every analysis that is built on one of them.
    with (
        cached(customers.order_history(orders, customers_df)),
        cached(restaurants.restaurant_totals(orders, restaurants_df)),
        cached(partners.partner_totals(deliveries, partners_df)),
    ):
        return save_report(spark, results, output_dir)


def _profile_before_cleaning(tables: Marketplace, cleaned: CleanFacts) -> DataFrame:
    """Profile the raw tables, reusing the fact table row counts from the cleaning step."""
    dimensions = {
        table.dataset: tables[table] for table in (CUSTOMERS, RESTAURANTS, PARTNERS)
    }
    fact_profiles = [
        cleaned.duplicates_removed.filter(F.col("table_name") == table.name).select(
            F.lit(table.dataset).alias("table_name"),
            F.col("rows_before").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )
        for table in (ORDERS, DELIVERIES)
    ]
    return union_all([overview.table_profile(dimensions), *fact_profiles])


@temporary_stages()
def exploratory_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    line_breaks: bool = True,
    extras: bool = False,
) -> DataFrame:
    """Profile and clean five CSV tables, and save the headline KPIs and ten chart tables.

    Pass ``line_breaks=False`` if no value spans lines; Spark can then split large files. With
    ``extras``, also save a text KPI summary and scatter plot data for delivery time vs. distance.
    """
    tables = Marketplace.from_csv(spark, input_dir, line_breaks)
    cleaned = clean_facts(tables.orders, tables.deliveries)
    orders = cleaned.orders
    deliveries = cleaned.deliveries
    trips = stage(order_trips(orders, deliveries, orders_are_distinct=True))
    results = [
        Result(
            "table_profile",
            "row_count",
            lambda: _profile_before_cleaning(tables, cleaned),
        ),
        Result(
            "duplicates_removed", "rows_removed", lambda: cleaned.duplicates_removed
        ),
        _build_result(overview.headline_kpis, trips, control="total_revenue"),
        _build_result(demand.monthly_revenue_normalized, trips, control="revenue"),
        _build_result(demand.hourly_demand, orders, control="order_count"),
        _build_result(cities.city_revenue, trips, tables.customers, control="revenue"),
        _build_result(
            restaurants.cuisine_share, trips, tables.restaurants, control="order_count"
        ),
        _build_result(
            delivery_times.delivery_time_distribution,
            orders,
            deliveries,
            control="order_count",
        ),
        _build_result(
            restaurants.restaurant_leaderboard,
            trips,
            tables.restaurants,
            control="revenue",
        ),
        _build_result(demand.weekday_demand, orders, control="order_count"),
        _build_result(
            partners.partner_workload,
            deliveries,
            tables.partners,
            control="total_deliveries",
        ),
        _build_result(
            delivery_times.distance_time_trend, deliveries, control="point_no"
        ),
        _build_result(overview.payment_counts, orders, control="order_count"),
    ]
    if extras:
        results += [
            _build_result(overview.kpi_summary_text, trips, control="line_no"),
            _build_result(
                delivery_times.distance_time_density,
                deliveries,
                control="delivery_count",
            ),
        ]
    return save_report(spark, results, output_dir)


@temporary_stages()
def advanced_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    line_breaks: bool = True,
    extras: bool = False,
) -> DataFrame:
    """Save scores, segments, demand peaks, partner tiers and city hotspots from five CSV tables.

    The tables are used as is: no rows are dropped and no nulls filled. Pass ``line_breaks=False``
    if no value spans lines; Spark can then split large files. With ``extras``, also save scatter
    plot data for spend vs. order count in each segment.
    """
    tables = Marketplace.from_csv(spark, input_dir, line_breaks)
    customers_df, restaurants_df, partners_df, orders, deliveries = run_concurrently(
        spark, lambda table: stage(tables[table]), CORE_TABLES
    )
    trips = stage(order_trips(orders, deliveries))
    segments, tiers = run_concurrently(
        spark,
        checkpoint,
        [
            customers.customer_segments(trips, customers_df),
            partners.partner_tiers(deliveries, partners_df),
        ],
    )
    results = [
        _build_result(
            restaurants.restaurant_scores,
            trips,
            restaurants_df,
            control="performance_score",
        ),
        _build_result(
            restaurants.top_scored_restaurants,
            trips,
            restaurants_df,
            control="performance_score",
        ),
        Result("customer_segments", "monetary", lambda: segments),
        _build_result(
            customers.segment_distribution, segments, control="customer_count"
        ),
        _build_result(demand.demand_heatmap, orders, control="h20"),
        _build_result(demand.monthly_order_volume, orders, control="order_count"),
        Result("partner_tiers", "delivery_count", lambda: tiers),
        _build_result(partners.experience_vs_rating, tiers, control="delivery_count"),
        _build_result(
            cities.city_hotspots, trips, customers_df, control="total_revenue"
        ),
    ]
    if extras:
        results.append(
            _build_result(
                customers.segment_spend_density, segments, control="customer_count"
            )
        )
    return save_report(spark, results, output_dir)
