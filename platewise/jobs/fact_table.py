"""Denormalized fact table with one row per order, so dashboards can query it without joins."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import format_month
from platewise.plans.facts import MINUTES, deduplicate_deliveries, deduplicate_orders
from platewise.sources.marketplace import Marketplace
from platewise.sources.monthly_table import MonthlyTable
from platewise.sources.scratch import stage, temporary_stages

_SCHEMA = """
    order_id string, order_month string, order_date date, order_value decimal(10,2),
    order_status string, customer_city string, loyalty_tier string, restaurant_city string,
    cuisine string, price_category string, delivery_count bigint, delivery_id string,
    distance_km decimal(5,2), delivery_time_minutes decimal(5,1), delivery_rating decimal(3,1),
    partner_id string, vehicle_type string
"""


def build_order_facts(
    orders: DataFrame, deliveries: DataFrame, tables: Marketplace
) -> DataFrame:
    """Join deduplicated orders to their customer, restaurant, latest delivery and its partner.

    The latest delivery is the one with the highest id. Keeping only that one prevents join
    fan-out from double-counting the order value. Unknown attributes are null.
    """
    delivery_columns = ["distance_km", MINUTES, "delivery_rating", "partner_id"]
    latest_delivery = F.max(F.struct("delivery_id", *delivery_columns, "vehicle_type"))
    delivery_summary = (
        deduplicate_deliveries(deliveries, "order_id", *delivery_columns)
        .join(tables.partners, "partner_id", "left")
        .groupBy("order_id")
        .agg(F.count("*").alias("delivery_count"), latest_delivery.alias("last_trip"))
        .select("order_id", "delivery_count", "last_trip.*")
    )
    customers = tables.customers.selectExpr(
        "customer_id", "city AS customer_city", "loyalty_tier"
    )
    restaurants = tables.restaurants.selectExpr(
        "restaurant_id", "city AS restaurant_city", "cuisine", "price_category"
    )
    order_columns = [
        "customer_id",
        "restaurant_id",
        "order_date",
        "order_value",
        "order_status",
    ]
    return (
        deduplicate_orders(orders, *order_columns)
        .join(customers, "customer_id", "left")
        .join(restaurants, "restaurant_id", "left")
        .join(delivery_summary, "order_id", "left")
        .withColumn("order_month", format_month("order_date"))
        .fillna({"delivery_count": 0})
    )


class OrderFactTable:
    """The output of ``build_order_facts``, stored at ``path``, partitioned by ``order_month``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MonthlyTable(spark, path, _SCHEMA)

    def build(self, tables: Marketplace) -> None:
        """Overwrite the full table, including undated orders."""
        self._table.replace_all(
            build_order_facts(tables.orders, tables.deliveries, tables)
        )

    @temporary_stages()
    def rebuild_month(self, tables: Marketplace, month: str | None) -> None:
        """Overwrite only the given ``yyyy-MM`` partition, or the undated one if ``month`` is None.

        Deliveries are filtered to the month's orders before any other processing, and predicate
        pushdown lets Parquet skip data outside their ``order_id`` range.
        """
        order_date = F.col("order_date")
        in_month = order_date.isNull()
        if month is not None:
            first_day = F.lit(datetime.fromisoformat(f"{month}-01").date())
            in_month = order_date.between(first_day, F.last_day(first_day))
        orders = stage(tables.orders.filter(in_month).distinct())
        min_order_id, max_order_id = orders.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        in_range = F.col("order_id").between(min_order_id, max_order_id)
        deliveries = tables.deliveries.filter(in_range).join(
            orders, "order_id", "left_semi"
        )
        self._table.replace_months(
            stage(build_order_facts(orders, deliveries, tables)), [month]
        )

    def read(self) -> DataFrame:
        return self._table.read()
