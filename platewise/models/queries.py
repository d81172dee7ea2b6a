"""Entry points that run each model on a directory of Parquet tables, with default cut-off dates.

Predictive models return their predictions. They also log their holdout metrics and save them as
``<name>.json`` under ``work_dir``, which defaults to the application's scratch directory.
"""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.models import demand_factors
from platewise.models.cancellation import predict_cancellations
from platewise.models.churn import predict_churn
from platewise.models.delay_attribution import attribute_delays
from platewise.models.delivery_time import predict_delivery_times
from platewise.models.demand_forecast import forecast_daily_demand
from platewise.models.evaluation import EvaluationResult
from platewise.models.recommendations import recommend_restaurants
from platewise.models.rfm_clusters import cluster_customers
from platewise.plans.enrichment import dispatch_facts
from platewise.sources import files
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import resolve_output_path

log = logging.getLogger(__name__)

# Start dates of the holdout periods at the end of 2024.
LAST_QUARTER = date(2024, 10, 1)
LAST_60_DAYS = date(2024, 11, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def _report(name: str, result: EvaluationResult, work_dir: str | None) -> DataFrame:
    metrics_json = json.dumps(result.accuracy.first().asDict())
    spark = result.accuracy.sparkSession
    path = f"{resolve_output_path(spark, work_dir, name)}.json"
    files.write_text(spark, path, metrics_json)
    log.info("held-out accuracy of %s, saved in %s: %s", name, path, metrics_json)
    return result.predictions


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate restaurant and partner delivery times, controlling for distance and each other."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return attribute_delays(tables.orders, tables.deliveries)


def customer_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters by recency, frequency and monetary value."""
    return cluster_customers(Marketplace.from_parquet(spark, data_dir).orders)


def fit_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand multipliers for events, rain, weekdays and growth."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand_factors.fit_demand_factors(tables.orders, tables.calendar)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = LAST_QUARTER,
) -> DataFrame:
    """Predict holdout delivery times in minutes, using features available at dispatch."""
    dispatches = dispatch_facts(Marketplace.from_parquet(spark, data_dir))
    return _report(
        "delivery_time_model", predict_delivery_times(dispatches, cut_off), work_dir
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = LAST_QUARTER,
) -> DataFrame:
    """Predict each holdout order's cancellation probability from features known at order time."""
    tables = Marketplace.from_parquet(spark, data_dir)
    result = predict_cancellations(tables.orders, tables.calendar, cut_off)
    return _report("cancellation_risk_model", result, work_dir)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = LAST_60_DAYS,
) -> DataFrame:
    """Predict the probability that each customer has no delivered order in the next 60 days."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return _report(
        "churn_model", predict_churn(tables.orders, tables.customers, cut_off), work_dir
    )


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = LAST_FOUR_WEEKS,
) -> DataFrame:
    """Forecast each city's daily orders four weeks ahead."""
    tables = Marketplace.from_parquet(spark, data_dir)
    result = forecast_daily_demand(
        tables.orders, tables.customers, tables.calendar, cut_off
    )
    return _report("daily_demand_forecast", result, work_dir)


def restaurant_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut_off: date = LAST_QUARTER,
) -> DataFrame:
    """Recommend five untried restaurants in each customer's city from similar customers' orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    result = recommend_restaurants(
        tables.orders, tables.customers, tables.restaurants, cut_off
    )
    return _report("restaurant_recommendations", result, work_dir)
