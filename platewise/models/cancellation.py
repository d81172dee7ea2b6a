"""Predict order cancellations from features available when the order is placed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import hour_of_day
from platewise.functions.numbers import clamp
from platewise.functions.rules import is_cancelled, is_peak_hour, is_weekend
from platewise.models.evaluation import EvaluationResult, evaluate_probabilities
from platewise.models.linear import Features, fit_logistic_regression, logistic
from platewise.plans.facts import deduplicate_orders, with_calendar
from platewise.sources.scratch import stage

# Prior precision (inverse variance) of the per-restaurant log-odds offsets. It shrinks the
# offset toward 0 for restaurants with few orders.
_RESTAURANT_PRIOR = 5


def _build_features() -> Features:
    order_value = F.col("order_value")
    payment_method = F.col("payment_method")
    return {
        # Bin in steps of about 10%, so any number of orders aggregates to a few thousand examples.
        "log_value": F.rint(10 * F.log(clamp(order_value, 50, 3000))) / 10,
        "value_is_unknown": order_value.isNull(),
        "is_unpaid": F.lower(F.trim(payment_method)) == "cash on delivery",
        "payment_is_unknown": payment_method.isNull(),
        "at_night": F.col("order_hour") < 6,
        "at_peak": is_peak_hour("order_hour"),
        "on_weekend": is_weekend("order_date"),
        "in_rain": F.col("is_rainy"),
        "on_event_day": F.col("event_name").isNotNull(),
    }


def _fit_restaurant_offsets(training: DataFrame) -> DataFrame:
    """Estimate each restaurant's log-odds offset with a single Newton step from 0."""
    probability = logistic(F.col("log_odds"))
    gradient = F.sum(F.col("was_cancelled").cast("int") - probability)
    offset = gradient / (F.sum(probability * (1 - probability)) + _RESTAURANT_PRIOR)
    return stage(
        training.groupBy("restaurant_id").agg(clamp(offset, -3, 3).alias("shift"))
    )


def predict_cancellations(
    orders: DataFrame, calendar: DataFrame, cut_off: date
) -> EvaluationResult:
    """Train on orders before ``cut_off`` and predict the cancellation probability of the rest.

    The model is a logistic regression on order value, payment method, hour and weather, plus a
    per-restaurant offset fitted on each restaurant's order history.
    """
    order_facts = deduplicate_orders(
        orders.dropna(subset="order_date"),
        "restaurant_id",
        "order_date",
        "order_value",
        "payment_method",
        hour_of_day("order_time").alias("order_hour"),
        is_cancelled().alias("was_cancelled"),
    )
    order_facts = stage(with_calendar(order_facts, calendar))
    is_training = F.col("order_date") < cut_off
    model = fit_logistic_regression(
        order_facts.filter(is_training), F.col("was_cancelled"), _build_features()
    )

    scored = order_facts.withColumn("log_odds", model.score())
    probability = F.round(logistic(F.col("log_odds") + F.zeroifnull("shift")), 8)
    predictions = (
        scored.filter(~is_training)
        .join(
            _fit_restaurant_offsets(scored.filter(is_training)), "restaurant_id", "left"
        )
        .select("order_id", "was_cancelled", probability.alias("cancel_probability"))
    )
    metrics = evaluate_probabilities(predictions, "was_cancelled", "cancel_probability")
    return EvaluationResult(predictions, metrics)
