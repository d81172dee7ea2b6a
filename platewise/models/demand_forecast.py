"""Forecast each city's daily orders from its history and the calendar."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import WEEKDAYS
from platewise.functions.numbers import clamp
from platewise.models.evaluation import EvaluationResult
from platewise.models.linear import Features, fit_linear_regression
from platewise.operators.statistics import scalar_aggregate
from platewise.plans.facts import customer_cities, deduplicate_orders, with_calendar
from platewise.sources.scratch import stage

# Half-life of the exponential decay weights used to estimate each city's demand level.
_HALF_LIFE_DAYS = 28

# Lookback window for the per-city mean that serves as the evaluation baseline.
_SIMPLE_MEAN_DAYS = 28


def _build_features(cut_off: date) -> Features:
    weekday = F.weekday("order_date")
    return {
        **{name: weekday == i for i, name in enumerate(WEEKDAYS) if i},
        "log_event_multiplier": F.log(clamp("event_multiplier", 0.1, 10)),
        "in_rain": F.col("is_rainy"),
        "years": F.datediff("order_date", F.lit(cut_off)) / 365,
    }


def _count_daily_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        deduplicate_orders(
            orders.dropna(subset="order_date"), "customer_id", "order_date"
        )
        .join(customer_cities(customers), "customer_id")
        .groupBy("city", "order_date")
        .agg(F.count("*").alias("orders"))
    )


def _predict_demand_index(
    history: DataFrame, calendar: DataFrame, cut_off: date, days: int
) -> DataFrame:
    """Predict a daily demand index over the history and forecast horizon, pooling all cities."""
    totals = history.groupBy("order_date").agg(F.sum("orders").alias("orders"))
    model = fit_linear_regression(
        with_calendar(totals, calendar), F.log("orders"), _build_features(cut_off)
    )
    (start_offset,) = history.agg(
        F.datediff(F.min("order_date"), F.lit(cut_off))
    ).first()
    offsets = history.sparkSession.range(start_offset or 0, days)
    dates = offsets.select(
        F.date_add(F.lit(cut_off), F.col("id").cast("int")).alias("order_date")
    )
    # A trend fitted to a few days can be steep enough to overflow.
    demand_index = F.exp(clamp(model.score(), -5, 30))
    return with_calendar(dates, calendar).select(
        "order_date", demand_index.alias("shape")
    )


def forecast_daily_demand(
    orders: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
    cut_off: date,
    days: int = 28,
) -> EvaluationResult:
    """Forecast daily orders per city for ``days`` days starting at ``cut_off``.

    Each forecast is the daily demand index (weekday, event, rain and trend) times the city's recent
    demand level. The index is pooled across cities because small cities have too few orders to
    estimate their own. Reports total absolute error for the model and a 28-day city mean baseline.
    """
    daily_orders = stage(_count_daily_orders(orders, customers))
    age = F.datediff(F.lit(cut_off), "order_date")
    count = F.col("orders")
    history = daily_orders.filter(age > 0)
    demand_index = _predict_demand_index(history, calendar, cut_off, days)

    weight = F.pow(0.5, age / _HALF_LIFE_DAYS)
    weighted_index = scalar_aggregate(
        demand_index.filter(age > 0), F.sum(weight * F.col("shape"))
    )
    baseline_mean = (
        F.sum(F.when(age <= _SIMPLE_MEAN_DAYS, count).otherwise(0)) / _SIMPLE_MEAN_DAYS
    )
    city_stats = history.groupBy("city").agg(
        F.sum(weight * count).alias("recent_orders"), baseline_mean.alias("mean")
    )
    horizon = F.sequence(F.lit(cut_off), F.lit(cut_off + timedelta(days=days - 1)))
    actual = F.zeroifnull(count)
    forecasts = (
        city_stats.withColumn("level", F.col("recent_orders") / weighted_index)
        .withColumn("order_date", F.explode(horizon))
        .join(demand_index, "order_date")
        .join(daily_orders, ["city", "order_date"], "left")
        .withColumn("forecast_orders", F.round(F.col("level") * F.col("shape"), 6))
    )
    return EvaluationResult(
        forecasts.select(
            "city",
            F.col("order_date").alias("forecast_date"),
            actual.alias("actual_orders"),
            "forecast_orders",
        ),
        forecasts.agg(
            F.sum(F.abs(F.col("forecast_orders") - actual)).alias("model_error"),
            F.sum(F.abs(F.col("mean") - actual)).alias("plain_mean_error"),
        ),
    )
