"""Marketplace-wide summary metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import (
    decimal_ratio,
    measure_mean,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
    round_half_even,
    round_half_up,
)
from platewise.functions.rules import if_delivered, is_cancelled
from platewise.functions.text import format_thousands
from platewise.operators.frames import union_all
from platewise.operators.statistics import global_window_aggregate, value_counts
from platewise.plans.facts import (
    filter_completed_trips,
    deduplicate_deliveries,
    aggregate_orders,
    roll_up,
    rounded_mean_minutes,
)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def business_overview(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue, mean order value and cancellation rate across all statuses."""
    order_count = F.count("*")
    cancelled_count = F.count_if(is_cancelled())
    mean_value = decimal_ratio(F.sum("order_value"), F.count("order_value"))
    return orders.agg(
        order_count.alias("total_orders"),
        money_sum("order_value").alias("total_revenue"),
        round_half_up(mean_value, 10, 2).alias("avg_order_value"),
        cancelled_count.alias("cancelled_orders"),
        round_half_up(decimal_ratio(100 * cancelled_count, order_count), 5, 2).alias(
            "cancellation_rate_pct"
        ),
    )


def avg_delivery_time(trips: DataFrame) -> DataFrame:
    """Compute mean delivery minutes for delivered orders from ``order_trips`` output."""
    totals = roll_up(filter_completed_trips(trips))
    return totals.select(rounded_mean_minutes().alias("avg_delivery_time_mins"))


def payment_breakdown(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and share of orders per payment method, including null."""
    share = decimal_ratio(
        100 * F.col("order_count"), global_window_aggregate(F.sum("order_count"))
    )
    return (
        aggregate_orders(orders, "payment_method")
        .select(
            "payment_method",
            F.col("order_count").alias("total_orders"),
            F.col("revenue").alias("total_revenue"),
            round_half_up(share, 5, 2).alias("pct_of_orders"),
        )
        .orderBy(F.desc("total_orders"), "payment_method")
    )


def payment_counts(orders: DataFrame) -> DataFrame:
    """Count orders per non-null payment method, most frequent first."""
    counts = value_counts(orders, "payment_method").withColumnRenamed(
        "count", "order_count"
    )
    return counts.orderBy(F.desc("order_count"), "payment_method")


def _kpi_totals(trips: DataFrame) -> DataFrame:
    return trips.agg(
        F.count("*").alias("total_orders"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
        money_sum_or_zero(if_delivered("revenue")).alias("total_revenue"),
        F.sum(if_delivered("trip_minutes")).alias("trip_minutes"),
        F.sum(if_delivered("timed_trips")).alias("timed_trips"),
        F.count_distinct(if_delivered("customer_id")).alias("active_customers"),
    )


def headline_kpis(trips: DataFrame) -> DataFrame:
    """Compute the five headline KPIs, unrounded, from ``clean_order_trips`` by customer.

    Order count and cancellation rate cover all statuses; the rest cover delivered orders only.
    """
    return _kpi_totals(trips).select(
        "total_orders",
        percent("cancelled_orders", "total_orders").alias("cancel_rate"),
        "total_revenue",
        ratio("trip_minutes", "timed_trips").alias("avg_del_time"),
        "active_customers",
    )


def kpi_summary_text(trips: DataFrame) -> DataFrame:
    """Format the ``headline_kpis`` metrics as five numbered lines of display text."""
    mean_minutes = round_half_even(decimal_ratio("trip_minutes", "timed_trips"), 6, 1)
    cancel_rate = round_half_even(
        decimal_ratio(100 * F.col("cancelled_orders"), "total_orders"), 4, 1
    )
    formatted_kpis = {
        "Total Orders": format_thousands("total_orders"),
        "Total Revenue": F.concat(F.lit("Rs."), format_thousands("total_revenue")),
        "Avg Delivery Time": F.concat(mean_minutes.cast("string"), F.lit(" min")),
        "Cancellation Rate": F.concat(cancel_rate.cast("string"), F.lit("%")),
        "Active Customers": format_thousands("active_customers"),
    }
    lines = [
        F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(label).alias("label"),
            text.alias("value_text"),
        )
        for line_no, (label, text) in enumerate(formatted_kpis.items(), start=1)
    ]
    return _kpi_totals(trips).select(F.inline(F.array(*lines)))


def rating_comparison(
    partners: DataFrame, restaurants: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare the count and mean of partner and restaurant ratings, stored and per delivery."""
    stored = partners.select(F.col("avg_rating").alias("partner")).unionByName(
        restaurants.select(F.col("rating").alias("restaurant")),
        allowMissingColumns=True,
    )
    per_delivery = deduplicate_deliveries(
        deliveries,
        F.col("delivery_rating").alias("partner"),
        F.col("restaurant_rating").alias("restaurant"),
    )
    return union_all(
        ratings.agg(
            F.lit(basis).alias("basis"),
            F.count("partner").alias("partner_ratings"),
            measure_mean("partner").alias("partner_mean"),
            F.count("restaurant").alias("restaurant_ratings"),
            measure_mean("restaurant").alias("restaurant_mean"),
        )
        for basis, ratings in {"stored": stored, "per_delivery": per_delivery}.items()
    )
