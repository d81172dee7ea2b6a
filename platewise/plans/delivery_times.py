"""Delivery time distributions, causes of delay and the impact of lateness on ratings."""

from collections.abc import Mapping
from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import hour_of_day
from platewise.functions.numbers import (
    floor_to_grid,
    measure_mean,
    measure_sum,
    money_mean,
    percent,
    ratio,
)
from platewise.functions.rules import (
    if_delivered,
    is_cancelled,
    is_peak_hour,
    lateness_band,
)
from platewise.operators.statistics import fit_line, histogram, quantiles
from platewise.plans.facts import (
    MINUTES,
    customer_cities,
    filter_delivered,
    deduplicate_deliveries,
    deduplicate_orders,
    aggregate_trips,
    with_calendar,
)

# Planning assumptions for the mean delivery rating in each lateness band.
EXPECTED_RATINGS = {
    "on_time": Decimal("4.25"),
    "late": Decimal("3.70"),
    "very_late": Decimal("3.35"),
}

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def _join_delivered_orders(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    delivered_orders = filter_delivered(deduplicate_orders(orders, "order_status"))
    return deliveries.join(delivered_orders, "order_id")


def delivery_time_distribution(
    orders: DataFrame, deliveries: DataFrame, bins: int = 30
) -> DataFrame:
    """Compute a histogram of delivery times for delivered orders. Expects cleaned deliveries."""
    column_mapping = {
        "count": "order_count",
        "mean": "mean_minutes",
        "median": "median_minutes",
    }
    bin_counts = histogram(_join_delivered_orders(deliveries, orders), MINUTES, bins)
    return bin_counts.withColumnsRenamed(column_mapping)


def delivery_time_percentiles(
    orders: DataFrame, deliveries: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute p50, p90 and p99 delivery times for delivered orders by customer city and hour.

    Percentiles come from value counts at 0.1-minute resolution, which are as compact as a
    quantile sketch but exact.
    """
    orders_with_hour = deduplicate_orders(
        filter_delivered(orders),
        "customer_id",
        hour_of_day("order_time").alias("order_hour"),
    ).dropna(subset="order_hour")
    trips = deduplicate_deliveries(
        deliveries.dropna(subset=MINUTES), "order_id", MINUTES
    ).join(orders_with_hour.join(customer_cities(customers), "customer_id"), "order_id")
    percentiles = quantiles(trips, MINUTES, ["city", "order_hour"], PERCENTILES)
    return percentiles.withColumnRenamed("count", "delivery_count")


def distance_time_trend(deliveries: DataFrame, points: int = 100) -> DataFrame:
    """Regress delivery time on distance and evaluate the line across the observed distance range.

    The result is empty if there are fewer than two distinct distances.
    """
    if points < 2:
        raise ValueError(f"a line needs at least two points: {points}")
    min_distance = F.col("min_x")
    max_distance = F.col("max_x")
    distance = min_distance + (max_distance - min_distance) * (
        F.col("point_no") - 1
    ) / (points - 1)
    return (
        fit_line(deliveries, x="distance_km", y=MINUTES)
        .filter(min_distance < max_distance)
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .select(
            "point_no",
            distance.alias("distance_km"),
            (F.col("intercept") + F.col("slope") * distance).alias("fitted_minutes"),
            "slope",
            "intercept",
        )
    )


def distance_time_density(
    deliveries: DataFrame, km: int = 1, minutes: int = 2
) -> DataFrame:
    """Count deliveries by distance and time bin, as a scalable alternative to a scatter plot."""
    bin_exprs = [
        floor_to_grid("distance_km", km).alias("from_km"),
        floor_to_grid(MINUTES, minutes).alias("from_minutes"),
    ]
    return (
        deliveries.groupBy(bin_exprs).agg(F.count("*").alias("delivery_count")).dropna()
    )


def lateness_rating_impact(
    orders: DataFrame,
    deliveries: DataFrame,
    expected_ratings: Mapping[str, Decimal] = EXPECTED_RATINGS,
) -> DataFrame:
    """Compare the actual and expected mean rating of delivered orders per lateness band."""
    timed_deliveries = deduplicate_deliveries(
        deliveries.dropna(subset=MINUTES), "order_id", MINUTES, "delivery_rating"
    )
    rating_by_band = F.create_map(
        *map(F.lit, chain.from_iterable(expected_ratings.items()))
    )
    expected_rating = rating_by_band[F.col("band")].cast("decimal(3,2)")
    rated_count = F.count("delivery_rating")
    return (
        _join_delivered_orders(timed_deliveries, orders)
        .withColumn("band", lateness_band(MINUTES))
        .groupBy("band")
        .agg(
            F.count("*").alias("delivery_count"),
            rated_count.alias("rated_count"),
            expected_rating.alias("expected_rating"),
            measure_mean("delivery_rating").alias("actual_rating"),
            ratio(
                measure_sum("delivery_rating") - expected_rating * rated_count,
                rated_count,
            ).alias("rating_gap"),
        )
    )


def rain_peak_impact(
    orders: DataFrame, deliveries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Summarize cancellation rate, order value and delivery time by rain, event and peak flags.

    Order value and delivery time are averaged over delivered orders only.
    """
    is_peak = is_peak_hour(hour_of_day("order_time")).alias("is_peak")
    deduped_orders = deduplicate_orders(
        orders, "order_date", "order_status", "order_value", is_peak
    )
    trips = aggregate_trips(
        deduplicate_deliveries(deliveries, "order_id", MINUTES), "order_id"
    )
    return (
        with_calendar(deduped_orders.dropna(subset="is_peak"), calendar, how="inner")
        .join(trips, "order_id", "left")
        .groupBy(
            F.coalesce("is_rainy", F.lit(False)).alias("is_rainy"),
            F.col("event_name").isNotNull().alias("is_event"),
            "is_peak",
        )
        .agg(
            F.count("*").alias("order_count"),
            percent(F.count_if(is_cancelled()), F.count("*")).alias("cancel_pct"),
            money_mean(if_delivered("order_value")).alias("avg_order_value"),
            ratio(
                F.sum(if_delivered("trip_minutes")), F.sum(if_delivered("timed_trips"))
            ).alias("avg_delivery_minutes"),
        )
    )
