"""Shared cleaning and aggregation of orders and deliveries.

Both tables may contain any number of duplicate rows. Rows that share a key are assumed to be
exact duplicates; the database loader quarantines any that conflict. An order may have zero or
more deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName
from platewise.functions.dates import day_name, hour_of_day, format_month
from platewise.functions.numbers import (
    MONEY_TYPE,
    decimal_ratio,
    measure_sum,
    money_sum,
    round_half_up,
)
from platewise.functions.rules import is_delivered
from platewise.operators.frames import block_filter_pushdown
from platewise.operators.joins import left_join_children
from platewise.operators.statistics import median
from platewise.sources.scratch import stage

MINUTES = "delivery_time_minutes"

# Default grouping columns for analyses of orders joined to deliveries.
ORDER_DIMENSIONS = ("customer_id", "restaurant_id", "order_date")

# Aggregate columns produced by this module. All are counts or sums, so they can be rolled up.
_TOTAL_COLUMNS = (
    "order_count",
    "valued_orders",
    "revenue",
    "trip_count",
    "timed_trips",
    "trip_minutes",
    "measured_trips",
    "trip_km",
    "rated_trips",
    "rating_points",
)


def filter_delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered())


def deduplicate_orders(orders: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct rows of ``order_id`` and ``columns``, shuffling only those columns."""
    return orders.select("order_id", *columns).distinct()


def deduplicate_deliveries(deliveries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct rows of ``delivery_id`` and ``columns``, shuffling only those columns."""
    return deliveries.select("delivery_id", *columns).distinct()


def impute_delivery_minutes(deliveries: DataFrame) -> DataFrame:
    """Impute null delivery minutes with the exact median and flag those rows in ``was_filled``.

    The minutes gain a decimal place, because the median can lie between two values.
    """
    minutes = F.col(MINUTES)
    median_minutes = F.col("_median")
    with_median = deliveries.withColumn(
        "_median", median(deliveries, MINUTES).cast("decimal(6,2)")
    )
    return with_median.withColumns(
        {
            MINUTES: F.coalesce(minutes, median_minutes),
            "was_filled": minutes.isNull() & median_minutes.isNotNull(),
        }
    ).drop("_median")


def clean_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate deliveries and return their imputed minutes and ``columns``.

    Duplicates do not affect the median. The rows and their median share one shuffle, and
    nothing is persisted.
    """
    non_key_columns = [column for column in columns if column != "delivery_id"]
    deduplicated = deduplicate_deliveries(deliveries, MINUTES, *non_key_columns)
    return block_filter_pushdown(
        impute_delivery_minutes(deduplicated).select(MINUTES, *columns)
    )


def delivered_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add calendar fields to delivered orders and left join them to their deliveries.

    Both inputs must be deduplicated: duplicates on either side would fan out the join.
    """
    dated_orders = filter_delivered(orders).withColumns(
        {
            "order_hour": hour_of_day("order_time"),
            "order_month": format_month("order_date"),
            "month_number": F.month("order_date"),
            "day_of_week": day_name("order_date"),
        }
    )
    trips = deliveries.select(
        "order_id", "delivery_id", MINUTES, "delivery_rating", "distance_km"
    )
    return left_join_children(dated_orders, trips, "order_id", child_key="delivery_id")


def order_agg_exprs() -> list[Column]:
    """Return aggregates for ``order_count``, ``valued_orders`` (non-null values) and ``revenue``."""
    return [
        F.count("*").alias("order_count"),
        F.count("order_value").alias("valued_orders"),
        money_sum("order_value").alias("revenue"),
    ]


def aggregate_orders(orders: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group orders by ``keys`` and apply ``order_agg_exprs``."""
    return orders.groupBy(*keys).agg(*order_agg_exprs())


def aggregate_trips(deliveries: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``trip_count`` and the count and sum of each available measure, by ``keys``."""
    aliases_by_measure = {
        MINUTES: ("timed_trips", "trip_minutes"),
        "distance_km": ("measured_trips", "trip_km"),
        "delivery_rating": ("rated_trips", "rating_points"),
    }
    agg_exprs = [F.count("*").alias("trip_count")]
    for measure, (count_name, sum_name) in aliases_by_measure.items():
        if measure in deliveries.columns:
            agg_exprs += [
                F.count(measure).alias(count_name),
                measure_sum(measure).alias(sum_name),
            ]
    return deliveries.groupBy(*keys).agg(*agg_exprs)


def _weighted_sales_exprs(weight: Column) -> list[Column]:
    """Return the order total expressions for a single order counted ``weight`` times."""
    value = F.col("order_value")
    return [
        weight.alias("order_count"),
        F.when(value.isNotNull(), weight).alias("valued_orders"),
        _multiply_by_count(value, weight, MONEY_TYPE).alias("revenue"),
    ]


def _multiply_by_count(amount: Column, count: Column, result_type: str) -> Column:
    # The count is nearly always 1, and multiplying decimals is slow.
    product = (amount * count).cast(result_type)
    return F.when(count == 1, amount.cast(result_type)).otherwise(product)


def _count_order_occurrences(
    orders: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the deduplicated orders and a column with each order's occurrence count."""
    return orders.groupBy("order_id", "order_value", *keys).count(), F.col("count")


def order_sales(
    orders: DataFrame,
    deliveries: DataFrame,
    by: Sequence[str] = ORDER_DIMENSIONS,
    orders_are_distinct: bool = False,
    broadcast_ids: int = 1_000_000,
) -> DataFrame:
    """Return orders with their totals weighted to match a left join to deliveries.

    In that join an order row appears once per matching delivery row, or once if unmatched, so
    only the few orders with multiple delivery rows need a lookup. The lookup is broadcast if it
    has at most ``broadcast_ids`` rows, which avoids shuffling the orders.

    Keeps ``order_status`` and the ``by`` columns.
    """
    keys = ["order_status", *by]
    occurrences = F.lit(1)
    trip_counts = deliveries.groupBy("order_id").agg(F.count("*").alias("trips"))
    multi_trip_orders = stage(trip_counts.filter(F.col("trips") > 1))
    if multi_trip_orders.count() <= broadcast_ids:
        multi_trip_orders = F.broadcast(multi_trip_orders)
    elif not orders_are_distinct:
        orders, occurrences = _count_order_occurrences(orders, keys)
    weight = occurrences * F.coalesce("trips", F.lit(1))
    return orders.join(multi_trip_orders, "order_id", "left").select(
        *keys, *_weighted_sales_exprs(weight)
    )


def order_trips(
    orders: DataFrame,
    deliveries: DataFrame,
    by: Sequence[str] = ORDER_DIMENSIONS,
    orders_are_distinct: bool = False,
) -> DataFrame:
    """Return one row per order with the ``order_sales`` totals and delivery time totals.

    Both sides are pre-aggregated and their counts multiplied. This gives the totals of the left
    join without the fan-out, however many duplicates either side has.

    Keeps ``order_status`` and the ``by`` columns. ``trip_count`` is null for an order without a
    delivery.
    """
    keys = ["order_status", *by]
    occurrences = F.lit(1)
    if not orders_are_distinct:
        orders, occurrences = _count_order_occurrences(orders, keys)
    trip_totals = aggregate_trips(deliveries.select("order_id", MINUTES), "order_id")
    return orders.join(trip_totals, "order_id", "left").select(
        *keys,
        *_weighted_sales_exprs(occurrences * F.coalesce("trip_count", F.lit(1))),
        (occurrences * F.col("trip_count")).alias("trip_count"),
        (occurrences * F.col("timed_trips")).alias("timed_trips"),
        _multiply_by_count(F.col("trip_minutes"), occurrences, "decimal(18,2)").alias(
            "trip_minutes"
        ),
    )


def clean_order_sales(
    orders: DataFrame, deliveries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Deduplicate both tables, then compute ``order_sales`` with the ``by`` columns."""
    return order_sales(
        deduplicate_orders(orders, "order_value", "order_status", *by),
        deduplicate_deliveries(deliveries, "order_id"),
        by,
        orders_are_distinct=True,
    )


def clean_order_trips(
    orders: DataFrame, deliveries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Deduplicate both tables and impute missing minutes, then compute ``order_trips``."""
    return order_trips(
        deduplicate_orders(orders, "order_value", "order_status", *by),
        clean_deliveries(deliveries, "order_id"),
        by,
        orders_are_distinct=True,
    )


def filter_completed_trips(trips: DataFrame) -> DataFrame:
    """Filter ``order_trips`` output to delivered orders that have a delivery."""
    return filter_delivered(trips).filter(F.col("trip_count").isNotNull())


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate any of this module's total columns to the coarser grain given by ``keys``."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name in _TOTAL_COLUMNS
    ]
    return totals.groupBy(*keys).agg(*sums)


def sales_report_columns(revenue_name: str = "total_revenue") -> list[Column]:
    """Derive the ``total_orders``, revenue and ``avg_order_value`` columns from order totals."""
    return [
        F.col("order_count").alias("total_orders"),
        F.col("revenue").alias(revenue_name),
        round_half_up(decimal_ratio("revenue", "valued_orders"), 10, 2).alias(
            "avg_order_value"
        ),
    ]


def rounded_mean_minutes() -> Column:
    """Compute mean minutes per trip from trip totals, rounded to one decimal place."""
    return round_half_up(decimal_ratio("trip_minutes", "timed_trips"), 5, 1)


def fill_missing_revenue(totals: DataFrame) -> DataFrame:
    """Replace null ``revenue`` with 0 for groups whose order values are all null."""
    return totals.withColumn("revenue", F.zeroifnull("revenue").cast(MONEY_TYPE))


def customer_cities(customers: DataFrame) -> DataFrame:
    """Return a customer-to-city lookup, excluding null cities.

    Orders have no city column, so they use the customer's city.
    """
    return customers.select("customer_id", "city").filter(F.col("city").isNotNull())


def with_calendar(
    orders: DataFrame, calendar: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the calendar on ``order_date`` to add event and weather columns."""
    return orders.join(
        calendar.withColumnRenamed("calendar_date", "order_date"), "order_date", how
    )
