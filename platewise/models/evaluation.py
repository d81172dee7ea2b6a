"""Model evaluation metrics and helpers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class EvaluationResult(NamedTuple):
    """A model's predictions and a single row of evaluation metrics."""

    predictions: DataFrame
    accuracy: DataFrame


def settled(value: float) -> float:
    """Round a fitted value to six significant digits, as its low bits vary with task order."""
    return float(f"{round(value, 9):.6g}")


def evaluate_probabilities(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with ``area_under_roc``, ``mean_probability`` and the label's ``actual_rate``.

    Probabilities equal to five decimal places are treated as ties, which limits the ROC curve to
    100,001 thresholds. The AUC is null unless both classes are present.
    """
    bins = (
        df.dropna(subset=probability_col)
        .groupBy(F.round(probability_col, 5).alias("step"))
        .agg(
            F.count_if(label_col).cast("double").alias("yes"),
            F.count_if(~F.col(label_col)).cast("double").alias("no"),
            F.sum(probability_col).alias("expected"),
        )
    )
    n_pos, n_neg = F.col("yes"), F.col("no")
    concordant_pairs = n_pos * (F.sum(n_neg).over(Window.orderBy("step")) - n_neg / 2)
    return bins.withColumn("rightly_ordered", concordant_pairs).agg(
        F.try_divide(F.sum("rightly_ordered"), F.sum(n_pos) * F.sum(n_neg)).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum("expected"), F.sum(n_pos + n_neg)).alias("mean_probability"),
        F.try_divide(F.sum(n_pos), F.sum(n_pos + n_neg)).alias("actual_rate"),
    )
