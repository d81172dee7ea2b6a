"""Predict customer churn from order history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.models.evaluation import EvaluationResult, evaluate_probabilities
from platewise.models.linear import Features, fit_logistic_regression, logistic
from platewise.plans.facts import filter_delivered, deduplicate_orders
from platewise.sources.scratch import stage


def _build_snapshots(
    orders: DataFrame, as_of_dates: list[date], idle_days: int
) -> DataFrame:
    """Aggregate each customer's order history as of each date and add the ``churned`` label."""
    delivered = filter_delivered(orders).dropna(subset="order_date")
    order_age = F.datediff("as_of", "order_date")
    past_order_age = F.when(order_age >= 0, order_age)
    return (
        deduplicate_orders(delivered, "customer_id", "order_date")
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count(past_order_age).alias("orders"),
            F.count_if(past_order_age < 60).alias("orders_in_60_days"),
            F.count_if(past_order_age < 180).alias("orders_in_180_days"),
            F.min(past_order_age).alias("days_since_last"),
            F.max(past_order_age).alias("days_since_first"),
            (F.count_if(order_age.between(-idle_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("orders") > 0)
    )


def _build_features() -> Features:
    # Smooth the denominator to avoid division by zero for customers with a single order.
    daily_rate = F.col("orders") / (
        F.col("days_since_first") - F.col("days_since_last") + 60
    )
    count_columns = ["orders", "orders_in_60_days", "orders_in_180_days"]
    duration_columns = ["days_since_last", "days_since_first"]
    return {
        **{f"log_{name}": F.log1p(name) for name in count_columns + duration_columns},
        "log_daily_rate": F.log(daily_rate),
        "log_orders_overdue": F.log1p(daily_rate * F.col("days_since_last")),
        **{
            tier: F.col("loyalty_tier") == tier
            for tier in ("Silver", "Gold", "Platinum")
        },
    }


def predict_churn(
    orders: DataFrame, customers: DataFrame, cut_off: date, idle_days: int = 60
) -> EvaluationResult:
    """Predict each customer's probability of no delivered order in ``idle_days`` after ``cut_off``.

    The model is trained on a snapshot taken ``idle_days`` before the cut-off, the latest date
    whose labels are known by then. If no customer had ordered yet, every probability is 0.5.
    """
    training_date = cut_off - timedelta(days=idle_days)
    tiers = customers.select("customer_id", "loyalty_tier")
    snapshots = _build_snapshots(orders, [training_date, cut_off], idle_days)
    snapshots = stage(snapshots.join(tiers, "customer_id"))
    as_of = F.col("as_of")
    model = fit_logistic_regression(
        snapshots.filter(as_of == training_date), F.col("churned"), _build_features()
    )
    predictions = snapshots.filter(as_of == cut_off).select(
        "customer_id",
        "churned",
        logistic(F.zeroifnull(model.score())).alias("churn_probability"),
    )
    return EvaluationResult(
        predictions, evaluate_probabilities(predictions, "churned", "churn_probability")
    )
