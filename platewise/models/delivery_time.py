"""Predict delivery time in minutes from features available at dispatch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import clamp
from platewise.functions.rules import is_peak_hour
from platewise.models.evaluation import EvaluationResult
from platewise.models.linear import Features, fit_linear_regression
from platewise.operators.statistics import fit_line
from platewise.plans.facts import MINUTES, filter_delivered
from platewise.sources.scratch import stage

# Longer trips are rare and often mis-recorded, so they get a separate slope and intercept.
_CITY_RANGE_KM = 20

# An account's offset is its mean residual, shrunk by adding this many zero-residual trips.
_PRIOR_TRIPS = 5

# Clip residuals so that one outlier, such as a breakdown, cannot dominate an account's offset.
_MAX_RESIDUAL_MINUTES = 15


def _build_features() -> Features:
    distance = F.col("distance_km")
    prep_minutes = F.col("avg_prep_time_minutes")
    clamped_km = clamp(distance, 0, _CITY_RANGE_KM)
    at_peak = is_peak_hour("order_hour")
    in_rain = F.col("is_rainy")
    return {
        "km": clamped_km,
        "km_at_peak": F.when(at_peak, clamped_km),
        "km_in_rain": F.when(in_rain, clamped_km),
        "km_by_bike": F.when(F.col("vehicle_type") == "Bike", clamped_km),
        "km_times_experience": clamped_km * clamp("experience_years", 0, 20),
        "is_beyond_range": distance > _CITY_RANGE_KM,
        "km_beyond_range": distance - clamped_km,
        "prep_minutes": clamp(prep_minutes, 0, 120),
        "prep_is_unknown": prep_minutes.isNull(),
        "at_peak": at_peak,
        "in_rain": in_rain,
    }


def _fit_account_offsets(training: DataFrame, account_key: str) -> DataFrame:
    residual = F.col(MINUTES) - F.col("predicted")
    residual_sum = F.sum(clamp(residual, -_MAX_RESIDUAL_MINUTES, _MAX_RESIDUAL_MINUTES))
    offset = residual_sum / (F.count("*") + _PRIOR_TRIPS)
    return stage(training.groupBy(account_key).agg(offset.alias("offset")))


def _add_offsets(trips: DataFrame, offsets: DataFrame, account_key: str) -> DataFrame:
    adjusted = F.col("predicted") + F.zeroifnull("offset")
    return (
        trips.join(offsets, account_key, "left")
        .withColumn("predicted", adjusted)
        .drop("offset")
    )


def predict_delivery_times(dispatches: DataFrame, cut_off: date) -> EvaluationResult:
    """Train on the delivered rows of ``dispatch_facts`` before ``cut_off`` and predict the rest.

    The model is a linear regression on distance, prep time, partner attributes, hour and weather,
    plus per-restaurant and per-partner offsets. The metrics are the mean absolute errors of the
    model and of a distance-only linear baseline.
    """
    trips = stage(
        filter_delivered(dispatches).dropna(
            subset=["distance_km", MINUTES, "order_date"]
        )
    )
    is_training = F.col("order_date") < cut_off
    baseline = fit_line(trips.filter(is_training), x="distance_km", y=MINUTES)
    model = fit_linear_regression(
        trips.filter(is_training), F.col(MINUTES), _build_features()
    )

    trips = trips.withColumn("predicted", model.score())
    for account_key in ("restaurant_id", "partner_id"):
        trips = _add_offsets(
            trips,
            _fit_account_offsets(trips.filter(is_training), account_key),
            account_key,
        )

    held_out = trips.filter(~is_training).withColumns(
        {
            "actual_minutes": F.col(MINUTES),
            "predicted_minutes": F.round("predicted", 6),
            "line": baseline.select(F.struct("slope", "intercept")).scalar(),
        }
    )
    baseline_prediction = F.col("line.intercept") + F.col("line.slope") * F.col(
        "distance_km"
    )
    return EvaluationResult(
        held_out.select("delivery_id", "actual_minutes", "predicted_minutes"),
        held_out.agg(
            F.avg(F.abs(F.col("predicted_minutes") - F.col(MINUTES))).alias(
                "model_error"
            ),
            F.avg(F.abs(baseline_prediction - F.col(MINUTES))).alias(
                "distance_line_error"
            ),
        ),
    )
