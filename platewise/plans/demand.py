"""Demand over time: by hour, weekday, day and month.

The size of every summary here is bounded by the date range, so window functions over them
stay cheap regardless of order volume.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import (
    WEEKDAYS,
    day_name,
    iso_weekday,
    days_in_month,
    hour_of_day,
    format_month,
    month_start,
)
from platewise.functions.numbers import decimal_ratio, ratio, round_half_up
from platewise.operators.statistics import global_window_aggregate, share_of_total
from platewise.plans.facts import (
    filter_delivered,
    deduplicate_orders,
    aggregate_orders,
    roll_up,
    fill_missing_revenue,
)

# Expected share of weekly demand for each day, Monday to Sunday.
WEEKDAY_WEIGHTS = (0.10, 0.11, 0.12, 0.12, 0.16, 0.20, 0.19)


def _count_orders(orders: DataFrame, **keys: Column) -> DataFrame:
    """Return ``order_count`` grouped by the named keys, dropping groups with a null key."""
    group_exprs = [key.alias(name) for name, key in keys.items()]
    return (
        orders.groupBy(*group_exprs)
        .agg(F.count("*").alias("order_count"))
        .dropna(subset=list(keys))
    )


def _fill_missing_weekdays(summary: DataFrame) -> DataFrame:
    """Expand a summary by ``day_no`` to seven rows, Monday first, with nulls for missing days."""
    day_range = summary.sparkSession.range(1, len(WEEKDAYS) + 1, numPartitions=1)
    day_no = F.col("id").cast("int")
    weekdays = day_range.select(
        day_no.alias("day_no"),
        F.element_at(F.lit(list(WEEKDAYS)), day_no).alias("day_of_week"),
    )
    return weekdays.join(F.broadcast(summary), "day_no", "left").orderBy("day_no")


def busiest_hours(orders: DataFrame) -> DataFrame:
    """Return delivered order count and revenue per hour, sorted by order count descending.

    Orders with invalid times are grouped under a null hour.
    """
    return (
        aggregate_orders(
            filter_delivered(orders), hour_of_day("order_time").alias("order_hour")
        )
        .select("order_hour", F.col("order_count").alias("total_orders"), "revenue")
        .orderBy(F.desc("total_orders"), "order_hour")
    )


def hourly_demand(orders: DataFrame, peak_ratio: Decimal = Decimal("0.8")) -> DataFrame:
    """Count orders per hour, flagging counts of at least ``peak_ratio`` of the maximum as peaks."""
    is_peak = (
        F.col("order_count")
        >= global_window_aggregate(F.max("order_count")) * peak_ratio
    )
    hourly_counts = _count_orders(orders, order_hour=hour_of_day("order_time"))
    return hourly_counts.withColumn("is_peak", is_peak).orderBy("order_hour")


def weekday_revenue(orders: DataFrame) -> DataFrame:
    """Return order count and revenue for each weekday with delivered orders.

    Orders with a null date sort first, followed by Sunday to Saturday.
    """
    daily_totals = aggregate_orders(filter_delivered(orders), "order_date")
    weekday_totals = roll_up(
        daily_totals,
        F.dayofweek("order_date").alias("place"),
        day_name("order_date").alias("day_of_week"),
    )
    return weekday_totals.orderBy("place").select(
        "day_of_week",
        F.col("order_count").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
    )


def weekday_demand(orders: DataFrame) -> DataFrame:
    """Count orders per weekday, Monday to Sunday. Days with no orders have a null count."""
    return _fill_missing_weekdays(
        _count_orders(orders, day_no=iso_weekday("order_date"))
    )


def demand_heatmap(orders: DataFrame) -> DataFrame:
    """Pivot order counts into seven weekday rows with hour columns ``h00`` to ``h23``.

    An hour with no orders is 0, but a weekday with no orders is null in every hour column.
    """
    counts = _count_orders(
        orders, day_no=iso_weekday("order_date"), hour=hour_of_day("order_time")
    )
    hour_exprs = [
        F.expr(f"sum(if(hour = {hour}, order_count, 0)) AS h{hour:02d}")
        for hour in range(24)
    ]
    return _fill_missing_weekdays(counts.groupBy("day_no").agg(*hour_exprs))


def _delivered_per_month(orders: DataFrame) -> DataFrame:
    monthly_totals = aggregate_orders(
        filter_delivered(orders), month_start("order_date").alias("month")
    )
    return monthly_totals.withColumn("month", format_month("month"))


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return monthly delivered revenue and its growth over the previous month with orders.

    Orders with a null date are grouped under a null month, which is excluded from the comparison.
    """
    month_window = Window.partitionBy(F.col("month").isNull()).orderBy("month")
    prev_revenue = F.lag("revenue").over(month_window)
    growth = decimal_ratio(100 * (F.col("revenue") - prev_revenue), prev_revenue)
    return (
        _delivered_per_month(orders)
        .select(
            "month",
            "revenue",
            prev_revenue.alias("prev_month_revenue"),
            round_half_up(growth, 24, 2).alias("mom_growth_pct"),
        )
        .orderBy("month")
    )


def peak_months(orders: DataFrame) -> DataFrame:
    """Rank months by delivered revenue. Ties share a rank; null dates group under a null month."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    return (
        _delivered_per_month(orders)
        .select(
            "month",
            F.col("order_count").alias("total_orders"),
            F.col("revenue").alias("total_revenue"),
            rank.cast("long").alias("revenue_rank"),
        )
        .orderBy("revenue_rank", "month")
    )


def monthly_revenue_normalized(sales: DataFrame) -> DataFrame:
    """Return monthly delivered revenue, also normalized to 30 days to adjust for month length.

    Expects the output of ``order_sales``.
    """
    dated_sales = filter_delivered(sales).dropna(subset="order_date")
    monthly_totals = fill_missing_revenue(
        roll_up(dated_sales, month_start("order_date").alias("first_day"))
    )
    return monthly_totals.select(
        format_month("first_day").alias("month"),
        "revenue",
        days_in_month("first_day").alias("days_in_month"),
        (ratio("revenue", days_in_month("first_day")) * 30).alias("revenue_normalized"),
    ).orderBy("month")


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Count orders of every status per month, omitting months with no orders."""
    monthly_counts = _count_orders(orders, month=month_start("order_date"))
    return monthly_counts.withColumn("month", format_month("month")).orderBy("month")


def demand_calendar(
    orders: DataFrame,
    calendar: DataFrame,
    weekday_weights: Sequence[float] = WEEKDAY_WEIGHTS,
    growth: float = 0.4,
    rain_factor: float = 1.10,
) -> DataFrame:
    """Compare each day's expected share of demand with its actual share of orders.

    Expected demand is the product of the weekday weight, the day's event multiplier, a linear
    ``growth`` trend across the whole calendar, and ``rain_factor`` on rainy days.
    """
    day = F.col("calendar_date")
    first_day = global_window_aggregate(F.min(day))
    last_day = global_window_aggregate(F.max(day))
    elapsed_fraction = F.datediff(day, first_day) / (
        F.datediff(last_day, first_day) + 1
    )
    weight = (
        F.element_at(F.lit(list(weekday_weights)), iso_weekday(day))
        * F.coalesce(F.col("event_multiplier").cast("double"), F.lit(1.0))
        * (1 + growth * elapsed_fraction)
        * F.when(F.col("is_rainy"), rain_factor).otherwise(1.0)
    )
    daily_counts = _count_orders(
        deduplicate_orders(orders, "order_date"), calendar_date=F.col("order_date")
    )
    daily_demand = calendar.join(daily_counts, "calendar_date", "left").withColumns(
        {"demand_weight": weight, "order_count": F.zeroifnull("order_count")}
    )
    return daily_demand.select(
        day,
        "demand_weight",
        share_of_total("demand_weight").alias("expected_share"),
        "order_count",
        share_of_total("order_count").alias("actual_share"),
    ).orderBy(day)
