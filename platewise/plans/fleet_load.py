"""Concurrent delivery load compared with the number of delivery partners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import SECONDS_PER_DAY, format_time_of_day, second_of_day
from platewise.plans.facts import (
    MINUTES,
    customer_cities,
    deduplicate_deliveries,
    deduplicate_orders,
)
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import stage


def _compute_load_deltas(tables: Marketplace) -> DataFrame:
    """Compute the net ``change`` in active trips and trip ``starts`` per city, day and second.

    Each day on which a trip starts also gets a row for midnight, since its peak may occur then.
    """
    midnight = F.unix_date("order_date").cast("long") * SECONDS_PER_DAY
    start_time_expr = (midnight + second_of_day("order_time")).alias("begun")
    orders = deduplicate_orders(tables.orders, "customer_id", start_time_expr).dropna()
    trips = (
        deduplicate_deliveries(
            tables.deliveries.filter(F.col(MINUTES) > 0), "order_id", MINUTES
        )
        .join(orders, "order_id")
        .join(customer_cities(tables.customers), "customer_id")
    )

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("instant"), F.lit(delta).alias("change"))

    start_time = F.col("begun")
    event_time = F.col("instant")
    events = F.array(
        make_event(start_time - F.pmod(start_time, F.lit(SECONDS_PER_DAY)), 0),
        make_event(start_time, +1),
        make_event(start_time + (F.col(MINUTES) * 60).cast("long"), -1),
    )
    day = F.floor(event_time / SECONDS_PER_DAY)
    second = F.pmod(event_time, F.lit(SECONDS_PER_DAY))
    return (
        trips.select("city", F.inline(events))
        .groupBy("city", day.cast("int").alias("day"), second.alias("second"))
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )


def peak_delivery_load(tables: Marketplace) -> DataFrame:
    """Return peak concurrent trips and peak time for each customer city and day with a trip start.

    A trip starts at its order's time, regardless of order status, and lasts for its delivery
    minutes, possibly past midnight. ``partner_count`` is the number of the city's partners who
    had joined by that day.

    Starts and ends are pre-aggregated per second. The running total is then computed within each
    day and carried over between days, so even the largest city is spread over many tasks.
    """
    deltas = stage(_compute_load_deltas(tables))
    intraday_window = Window.partitionBy("city", "day").orderBy("second")
    peak = F.max(F.struct("rise", (-F.col("second")).alias("earliness"))).alias("top")
    daily_load = (
        deltas.withColumn("rise", F.sum("change").over(intraday_window))
        .groupBy("city", "day")
        .agg(F.sum("starts").alias("trip_count"), F.sum("change").alias("net"), peak)
    )
    daily_new_partners = (
        tables.partners.dropna(subset=["city", "join_date"])
        .groupBy("city", F.unix_date("join_date").alias("day"))
        .agg(F.count("*").alias("joined"))
    )
    cumulative_window = Window.partitionBy("city").orderBy("day")
    carried_over = F.sum("net").over(cumulative_window) - F.col("net")
    return (
        daily_load.unionByName(daily_new_partners, allowMissingColumns=True)
        .select(
            "city",
            F.date_from_unix_date("day").alias("order_date"),
            "trip_count",
            (carried_over + F.col("top.rise")).alias("peak_trips"),
            format_time_of_day(-F.col("top.earliness")).alias("peak_time"),
            F.coalesce(F.sum("joined").over(cumulative_window), F.lit(0)).alias(
                "partner_count"
            ),
        )
        .filter(F.col("trip_count") > 0)
    )
