"""Estimate the multiplicative effects of events, rain, weekdays and growth on daily demand."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import WEEKDAYS
from platewise.functions.numbers import money_mean
from platewise.operators.statistics import scalar_aggregate
from platewise.plans.facts import deduplicate_orders
from platewise.sources.scratch import stage

# The (factor, level) pair for each non-event effect.
_EFFECTS = (
    ("base", None),
    ("rain", None),
    ("growth", None),
    *(("weekday", name) for name in WEEKDAYS),
)


def _build_daily_terms(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each day's event and ``terms``: one regressor per effect, followed by log demand."""
    day = F.col("calendar_date")
    unique_orders = deduplicate_orders(
        orders, F.col("order_date").alias("calendar_date")
    )
    first = scalar_aggregate(calendar, F.min(day))
    last = scalar_aggregate(calendar, F.max(day))
    terms = [
        F.lit(1),
        F.col("is_rainy").eqNullSafe(True),
        F.datediff(day, first) / (F.datediff(last, first) + 1),
        *(F.weekday(day) == i for i in range(len(WEEKDAYS))),
        F.log1p(F.zeroifnull("count")),
    ]
    terms_array = F.array(*(term.cast("double") for term in terms)).alias("terms")
    return calendar.join(
        unique_orders.groupBy(day).count(), "calendar_date", "left"
    ).select("event_name", "event_multiplier", terms_array)


def fit_demand_factors(
    orders: DataFrame, calendar: DataFrame, penalty: float = 0.001
) -> DataFrame:
    """Estimate a ``fitted_multiplier`` per ``factor`` and ``level`` for the given calendar.

    Fits log(1 + daily orders) by least squares as an intercept plus weekday, event, rain and linear
    trend effects. A ridge ``penalty`` on all but the intercept makes the solution unique. Event
    rows also include their mean ``planned_multiplier``. Returns no rows for an empty calendar.

    Each day has at most one event, so a group-by eliminates the event effects from the normal
    equations. Only ten equations are collected to the driver, regardless of the number of events.
    """
    size = len(_EFFECTS)
    pairs = list(combinations_with_replacement(range(size + 1), 2))
    terms, sums = F.col("terms"), F.col("sums")
    events = stage(
        _build_daily_terms(orders, calendar)
        .groupBy("event_name")
        .agg(
            money_mean("event_multiplier").alias("planned_multiplier"),
            F.array(*(F.sum(terms[i]) for i in range(size + 1))).alias("sums"),
            F.array(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).alias("products"),
        )
    )
    is_event = F.col("event_name").isNotNull()
    regularized_count = sums[0] + penalty

    def sum_residual_products(idx: int, i: int, j: int) -> Column:
        event_correction = F.when(
            is_event, sums[i] * sums[j] / regularized_count
        ).otherwise(0)
        return F.sum(F.col("products")[idx] - event_correction)

    totals = events.agg(
        *(sum_residual_products(i, *pair) for i, pair in enumerate(pairs))
    ).first()
    has_days, effects = totals[0] is not None, [0.0] * size
    if has_days:
        products = np.zeros((size + 1, size + 1))
        for (i, j), total in zip(pairs, totals):
            products[i, j] = products[j, i] = total
        ridge = np.diag([0, *[penalty] * (size - 1)])
        effects = np.linalg.solve(
            products[:size, :size] + ridge, products[:size, size]
        ).tolist()

    residual = sums[size] - sum(effect * sums[i] for i, effect in enumerate(effects))
    event_df = events.filter(is_event).select(
        F.lit("event").alias("factor"),
        F.col("event_name").alias("level"),
        F.exp(residual / regularized_count).alias("fitted_multiplier"),
        "planned_multiplier",
    )
    structs = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.lit(level).cast("string").alias("level"),
            F.exp(F.lit(effect)).alias("fitted_multiplier"),
        )
        for (factor, level), effect in zip(_EFFECTS, effects)
    ]
    non_event_df = orders.sparkSession.range(int(has_days)).select(
        F.inline(F.array(*structs))
    )
    return event_df.unionByName(non_event_df, allowMissingColumns=True).orderBy(
        "factor", "level"
    )
