"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import format_month, month_start
from platewise.operators.frames import union_all
from platewise.operators.frequent import find_frequent_values
from platewise.plans.facts import customer_cities, filter_delivered

# 2^14 registers give a standard error of about 0.8%, using at most 16 kB per group.
_HLL_LG_CONFIG_K = 14


def approx_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct customers with a delivered order by city-month, city, month and overall.

    Orders are scanned once to build one HyperLogLog sketch per city and month. Coarser grains
    merge those sketches, so a customer who is active in multiple months is counted once.
    """
    # Hash the ids because the sketch would otherwise ignore empty strings.
    sketch_agg = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    sketches = (
        filter_delivered(orders)
        .select("customer_id", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
        .join(customer_cities(customers), "customer_id")
        .groupBy("city", "month")
        .agg(sketch_agg.alias("sketch"))
    )
    estimates = sketches.cube("city", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers")
    )
    has_city = F.col("city").isNotNull()
    has_month = F.col("month").isNotNull()
    grain = (
        F.when(has_city & has_month, "city_month")
        .when(has_city, "city")
        .when(has_month, "month")
        .otherwise("all")
    )
    return estimates.select(
        grain.alias("grain"),
        "city",
        format_month("month").alias("month"),
        "active_customers",
    )


def approx_dominant_accounts(
    orders: DataFrame, deliveries: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find restaurants, customers and partners in at least ``min_share`` of their fact table rows.

    A single heavy hitter compresses all other accounts toward 0 in any max-scaled score.
    """
    account_sources = {
        "restaurant": (orders, "restaurant_id"),
        "customer": (orders, "customer_id"),
        "partner": (deliveries, "partner_id"),
    }
    return union_all(
        find_frequent_values(df, key, min_share).select(
            F.lit(account_type).alias("kind"),
            F.col(key).alias("account_id"),
            "estimated_rows",
            "total_rows",
        )
        for account_type, (df, key) in account_sources.items()
    )
