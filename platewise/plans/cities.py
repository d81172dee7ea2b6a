"""Demand and revenue by city. Orders are attributed to the customer's city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import format_month, month_start
from platewise.functions.numbers import money_sum_or_zero, percent, ratio, unit_scale
from platewise.functions.rules import if_delivered
from platewise.operators.statistics import global_window_aggregate
from platewise.plans.facts import (
    filter_completed_trips,
    customer_cities,
    filter_delivered,
    deduplicate_orders,
    aggregate_orders,
    roll_up,
    rounded_mean_minutes,
    sales_report_columns,
    fill_missing_revenue,
)
from platewise.sources.scratch import stage

LAKH = 100_000


def _aggregate_by_city(customer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    return roll_up(customer_totals.join(customers, "customer_id"), "city")


def city_performance(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales and mean delivery time per city, sorted by revenue descending.

    Expects ``order_trips`` grouped by customer. Only delivered orders with a delivery record
    are included. Null cities form their own group.
    """
    mean_minutes = rounded_mean_minutes().alias("avg_delivery_time_mins")
    return (
        _aggregate_by_city(
            roll_up(filter_completed_trips(trips), "customer_id"), customers
        )
        .select("city", *sales_report_columns(), mean_minutes)
        .orderBy(F.desc_nulls_last("total_revenue"), "city")
    )


def city_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return delivered revenue per non-null city, also in lakhs, sorted ascending.

    Expects the output of ``order_sales``.
    """
    city_totals = _aggregate_by_city(
        roll_up(filter_delivered(sales), "customer_id"), customer_cities(customers)
    )
    return (
        fill_missing_revenue(city_totals)
        .select("city", "revenue", ratio("revenue", F.lit(LAKH)).alias("revenue_lakhs"))
        .orderBy("revenue", "city")
    )


def city_hotspots(trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each non-null city from 0 to 1 by delivered order count, sorted descending.

    Delivery time includes trips of every status, as a proxy for road conditions. A city is
    included only if it has both a delivered order and a trip.
    """
    delivered_metrics = {
        metric: if_delivered(metric)
        for metric in ("order_count", "valued_orders", "revenue")
    }
    customer_totals = roll_up(trips.withColumns(delivered_metrics), "customer_id")
    city_totals = _aggregate_by_city(customer_totals, customer_cities(customers))
    min_orders = global_window_aggregate(F.min("order_count"))
    max_orders = global_window_aggregate(F.max("order_count"))
    return (
        fill_missing_revenue(city_totals.dropna(subset=["order_count", "trip_count"]))
        .select(
            "city",
            F.col("order_count").alias("total_orders"),
            F.col("revenue").alias("total_revenue"),
            ratio("revenue", "valued_orders").alias("avg_order_value"),
            ratio("trip_minutes", "timed_trips").alias("avg_del_time"),
            unit_scale("order_count", min_orders, max_orders).alias("demand_score"),
        )
        .orderBy(F.desc("total_orders"), "city")
    )


def city_revenue_concentration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank non-null cities by delivered revenue descending, with share and cumulative share."""
    delivered_orders = deduplicate_orders(
        filter_delivered(orders), "customer_id", "order_value"
    )
    city_totals = _aggregate_by_city(
        aggregate_orders(delivered_orders, "customer_id"), customer_cities(customers)
    )
    revenue_window = Window.orderBy(F.desc("revenue"), "city")
    total_revenue = global_window_aggregate(F.sum("revenue"))
    return (
        fill_missing_revenue(city_totals)
        .select(
            "city",
            "revenue",
            F.row_number().over(revenue_window).cast("long").alias("city_rank"),
            percent("revenue", total_revenue).alias("share_pct"),
            percent(F.sum("revenue").over(revenue_window), total_revenue).alias(
                "cumulative_pct"
            ),
        )
        .orderBy("city_rank")
    )


def city_month_top_restaurants(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` restaurants by revenue per city and month, with their market share."""
    delivered_orders = deduplicate_orders(
        filter_delivered(orders).dropna(subset="order_date"),
        "customer_id",
        "restaurant_id",
        "order_value",
        month_start("order_date").alias("month"),
    )
    market_keys = ["city", "month"]
    sales = stage(
        delivered_orders.join(customer_cities(customers), "customer_id")
        .groupBy(*market_keys, "restaurant_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum_or_zero("order_value").alias("revenue"),
        )
        .join(restaurants.select("restaurant_id", "restaurant_name"), "restaurant_id")
    )
    # Spark takes the top k per task before the shuffle, so no task receives a whole large market.
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("revenue"), "restaurant_id"
    )
    ranked = sales.withColumn("market_rank", F.row_number().over(rank_window))
    market_totals = sales.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return (
        ranked.filter(F.col("market_rank") <= k)
        .join(market_totals, market_keys)
        .select(
            "city",
            format_month("month").alias("month"),
            "market_rank",
            "restaurant_id",
            "restaurant_name",
            "order_count",
            "revenue",
            percent("revenue", "market_revenue").alias("share_pct"),
        )
    )
