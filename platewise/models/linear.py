"""Linear and logistic models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.models.evaluation import settled
from platewise.sources.scratch import stage

# Maps feature names to numeric or boolean expressions. Nulls are treated as 0.
Features = Mapping[str, Column]

# A small ridge penalty keeps the solution unique when features are constant or duplicated.
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with one weight per feature. Predicts null if the training set was empty."""

    features: Features
    weights: Mapping[str, float]
    intercept: float | None

    def score(self) -> Column:
        terms = (
            weight * _to_double_or_zero(self.features[name])
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_linear_regression(
    df: DataFrame, label: Column, features: Features
) -> LinearModel:
    """Fit a least-squares linear regression in a single pass over the data."""
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    return _fit_model(estimator, _build_training_data(df, label, features), features)


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Features
) -> LinearModel:
    """Fit a logistic regression that scores the log-odds of a boolean label.

    Training takes many passes, so duplicate examples are first aggregated into weighted rows.
    """
    weighted_df = stage(
        _build_training_data(df, label, features).groupBy("label", *features).count()
    )
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, weightCol="count"
    )
    return _fit_model(estimator, weighted_df, features)


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _build_training_data(df: DataFrame, label: Column, features: Features) -> DataFrame:
    feature_cols = [
        _to_double_or_zero(feature).alias(name) for name, feature in features.items()
    ]
    return df.select(label.cast("double").alias("label"), *feature_cols)


def _fit_model(
    estimator: Estimator, train_df: DataFrame, features: Features
) -> LinearModel:
    if train_df.isEmpty():
        return LinearModel(features, weights={}, intercept=None)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    weights = dict(zip(features, map(settled, model.coefficients.toArray())))
    return LinearModel(features, weights, settled(model.intercept))
