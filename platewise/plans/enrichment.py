"""Rule-based enrichment of orders and deliveries: peak flags, prices and time estimates.

These transforms keep one row per order or delivery, so they join without pre-aggregating. Spark
broadcasts dimension tables that are small enough. Otherwise, both join inputs come directly from
a shuffle, so adaptive query execution can split a skewed restaurant or partner key across tasks.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import hour_of_day
from platewise.functions.numbers import clamp, round_half_even
from platewise.functions.rules import is_peak_hour, is_weekend
from platewise.plans.facts import (
    MINUTES,
    deduplicate_deliveries,
    deduplicate_orders,
    with_calendar,
)
from platewise.sources.marketplace import Marketplace


@dataclass(frozen=True)
class PricingConfig:
    """Multipliers and bounds for adjusting order value by restaurant price category and weather."""

    budget_factor: Decimal = Decimal("0.85")
    premium_factor: Decimal = Decimal("1.25")
    rain_factor: Decimal = Decimal("1.10")
    rainy_day_cuisines: tuple[str, ...] = ("Biryani", "Fast Food", "North Indian")
    lowest_value: int = 150
    highest_value: int = 1200


@dataclass(frozen=True)
class TimingConfig:
    """Planning assumptions for delivery time estimates. Speeds are in km/h."""

    prep_overrun: float = 1.05
    handover_minutes: float = 2.5
    bike_speed: float = 25
    other_speed: float = 28
    speed_gain_per_year: float = 0.3
    peak_traffic: float = 1.30
    off_peak_traffic: float = 1.05
    rain_traffic: float = 1.10
    shortest_minutes: float = 10
    longest_minutes: float = 90


def tag_peak_orders(orders: DataFrame) -> DataFrame:
    """Flag whether each order was placed in a peak meal hour or on a weekend (Friday to Sunday)."""
    orders_with_hour = deduplicate_orders(
        orders, "order_date", hour_of_day("order_time").alias("order_hour")
    )
    return orders_with_hour.select(
        "order_id",
        "order_hour",
        is_peak_hour("order_hour").alias("is_peak"),
        is_weekend("order_date").alias("is_weekend"),
    )


def adjust_order_value(
    orders: DataFrame,
    restaurants: DataFrame,
    calendar: DataFrame,
    pricing: PricingConfig = PricingConfig(),
) -> DataFrame:
    """Adjust each order's value for price category, events and rain, clamped to the price bounds.

    A factor is skipped if its input is null.
    """
    category = F.col("price_category")
    is_rainy_day_meal = F.col("is_rainy") & F.col("cuisine").isin(
        *pricing.rainy_day_cuisines
    )
    factor = (
        F.when(category == "Budget", pricing.budget_factor)
        .when(category == "Premium", pricing.premium_factor)
        .otherwise(Decimal(1))
        * F.coalesce("event_multiplier", F.lit(Decimal(1)))
        * F.when(is_rainy_day_meal, pricing.rain_factor).otherwise(Decimal(1))
    )
    repriced_value = F.col("order_value") * F.col("price_factor")
    clamped_value = clamp(repriced_value, pricing.lowest_value, pricing.highest_value)
    deduped_orders = deduplicate_orders(
        orders, "restaurant_id", "order_date", "order_value"
    )
    return (
        with_calendar(deduped_orders, calendar)
        .join(restaurants, "restaurant_id", "left")
        .select(
            "order_id",
            "order_value",
            factor.cast("decimal(10,6)").alias("price_factor"),
        )
        .withColumn("adjusted_value", round_half_even(clamped_value, 10, 2))
    )


def dispatch_facts(tables: Marketplace) -> DataFrame:
    """Return one row per delivery with its duration and the attributes known at dispatch time."""
    deduped_orders = deduplicate_orders(
        tables.orders,
        "restaurant_id",
        "order_date",
        "order_status",
        hour_of_day("order_time").alias("order_hour"),
    )
    restaurants = tables.restaurants.select("restaurant_id", "avg_prep_time_minutes")
    partners = tables.partners.select("partner_id", "vehicle_type", "experience_years")
    trips = (
        deduplicate_deliveries(
            tables.deliveries, "order_id", "partner_id", "distance_km", MINUTES
        )
        .join(deduped_orders, "order_id", "left")
        .join(restaurants, "restaurant_id", "left")
        .join(partners, "partner_id", "left")
    )
    return with_calendar(trips, tables.calendar)


def _planned_minutes(timing: TimingConfig) -> Column:
    is_bike = F.col("vehicle_type") == "Bike"
    speed = F.when(is_bike, timing.bike_speed).otherwise(
        timing.other_speed
    ) + timing.speed_gain_per_year * F.col("experience_years")
    is_peak = is_peak_hour("order_hour")
    traffic_factor = F.when(is_peak, timing.peak_traffic).when(
        ~is_peak, timing.off_peak_traffic
    )
    weather_factor = F.when(F.col("is_rainy"), timing.rain_traffic).otherwise(1.0)
    prep_minutes = timing.prep_overrun * F.col("avg_prep_time_minutes")
    travel_minutes = (
        F.when(speed > 0, 60 * F.col("distance_km") / speed)
        * traffic_factor
        * weather_factor
    )
    total_minutes = prep_minutes + travel_minutes + timing.handover_minutes
    return clamp(total_minutes, timing.shortest_minutes, timing.longest_minutes)


def estimate_delivery_time(
    dispatches: DataFrame, timing: TimingConfig = TimingConfig()
) -> DataFrame:
    """Return the estimated delivery time and estimation error for each ``dispatch_facts`` row.

    The estimate is null if the preparation time, distance, experience or hour is null.
    """
    return dispatches.select(
        "delivery_id",
        F.col(MINUTES).alias("actual_minutes"),
        _planned_minutes(timing).alias("estimated_minutes"),
    ).withColumn("miss_minutes", F.col("actual_minutes") - F.col("estimated_minutes"))
