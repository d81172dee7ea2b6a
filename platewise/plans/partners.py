"""Workload, speed and ratings of delivery partners, regardless of order status.

Deliveries are aggregated per partner before joining to the partners table. This avoids join
skew: a fleet account with a large share of all trips contributes only one row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import (
    decimal_ratio,
    ratio,
    round_half_even,
    round_half_up,
)
from platewise.functions.rules import RATING_TIERS, bin_label
from platewise.plans.facts import roll_up, rounded_mean_minutes, aggregate_trips


def partner_totals(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Return partner attributes and trip totals for each partner with at least one delivery."""
    return aggregate_trips(deliveries, "partner_id").join(partners, "partner_id")


def _rounded_mean_km() -> Column:
    return round_half_up(decimal_ratio("trip_km", "measured_trips"), 5, 1)


def _exact_mean_rating() -> Column:
    return decimal_ratio("rating_points", "rated_trips")


def partner_efficiency(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each partner's workload, rating and minutes per kilometre, fastest first.

    Minutes per kilometre is mean minutes over mean distance, so short trips do not dominate it
    as they would a mean of per-trip ratios. Nulls sort first.
    """
    minutes_per_km = decimal_ratio(
        F.col("trip_minutes") * F.col("measured_trips"),
        F.col("trip_km") * F.col("timed_trips"),
    )
    return (
        partner_totals(deliveries, partners)
        .select(
            "partner_id",
            "partner_name",
            "city",
            "vehicle_type",
            "experience_years",
            F.col("trip_count").alias("total_deliveries"),
            rounded_mean_minutes().alias("avg_delivery_time_mins"),
            _rounded_mean_km().alias("avg_distance_km"),
            round_half_up("trip_km", 20, 1).alias("total_distance_km"),
            round_half_up(_exact_mean_rating(), 4, 2).alias("avg_rating"),
            round_half_up(minutes_per_km, 20, 2).alias("mins_per_km"),
        )
        .orderBy(F.asc_nulls_first("mins_per_km"), "partner_id")
    )


def vehicle_performance(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Return delivery count and mean time, distance and rating per vehicle type, including null."""
    return roll_up(partner_totals(deliveries, partners), "vehicle_type").select(
        "vehicle_type",
        F.col("trip_count").alias("total_deliveries"),
        rounded_mean_minutes().alias("avg_delivery_time_mins"),
        _rounded_mean_km().alias("avg_distance_km"),
        round_half_up(_exact_mean_rating(), 4, 2).alias("avg_rating"),
    )


def partner_workload(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each partner's experience, delivery count, mean time and mean rating.

    Expects cleaned deliveries. Partners with a null name or experience are excluded.
    """
    partner_columns = ["partner_id", "partner_name", "experience_years"]
    return partner_totals(deliveries, partners.dropna(subset=partner_columns)).select(
        *partner_columns,
        F.col("trip_count").alias("total_deliveries"),
        ratio("trip_minutes", "timed_trips").alias("avg_delivery_time"),
        ratio("rating_points", "rated_trips").alias("avg_rating"),
    )


def partner_tiers(
    deliveries: DataFrame,
    partners: DataFrame,
    tiers: Mapping[str, float] = RATING_TIERS,
) -> DataFrame:
    """Return each partner's workload, deliveries per hour and rating tier, highest rated first.

    Partners with a null name, experience or vehicle type are excluded.
    """
    partner_columns = ["partner_id", "partner_name", "experience_years", "vehicle_type"]
    deliveries_per_hour = decimal_ratio(60 * F.col("timed_trips"), "trip_minutes")
    return (
        partner_totals(deliveries, partners.dropna(subset=partner_columns))
        .select(
            *partner_columns,
            F.col("trip_count").alias("delivery_count"),
            ratio("trip_minutes", "timed_trips").alias("avg_time"),
            ratio("trip_km", "measured_trips").alias("avg_distance"),
            F.zeroifnull("trip_km").cast("decimal(20,2)").alias("total_distance"),
            ratio("rating_points", "rated_trips").alias("avg_rating"),
            round_half_even(deliveries_per_hour, 20, 2).alias("del_per_hour"),
            bin_label(_exact_mean_rating(), tiers).alias("tier"),
        )
        .orderBy(F.desc_nulls_last("avg_rating"), "partner_id")
    )


def experience_vs_rating(
    rated: DataFrame, tiers: Mapping[str, float] = RATING_TIERS
) -> DataFrame:
    """Select experience and mean rating from ``partner_tiers`` output, lowest tier first."""
    return (
        rated.dropna(subset="tier")
        .select(
            "partner_id", "tier", "experience_years", "avg_rating", "delivery_count"
        )
        .orderBy(F.array_position(F.lit(list(tiers)), F.col("tier")), "partner_id")
    )
