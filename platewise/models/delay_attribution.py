"""Attribute delivery delays to restaurants and delivery partners.

A restaurant's raw mean delivery time is confounded by distance and by the partners who serve it.
This module decomposes each delivery's residual from the distance trend into a restaurant effect
and a partner effect, using ridge regression with one coefficient per account.

The accounts may not fit on one machine, so the coefficients stay in a DataFrame. Given the
restaurant effects, the partner effects have a closed form. The remaining system for restaurants
is solved by conjugate gradients, with two joins over the restaurant-partner edges (``links``) per
iteration. The edges are partitioned once for each join key, so an iteration shuffles only accounts
and their partial sums.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.frames import cached, union_all
from platewise.operators.joins import broadcast_if_small
from platewise.operators.statistics import fit_line
from platewise.plans.facts import (
    MINUTES,
    filter_delivered,
    deduplicate_deliveries,
    deduplicate_orders,
)
from platewise.sources.scratch import stage

RESTAURANT = "restaurant_id"
PARTNER = "partner_id"

_MAX_ITERATIONS = 500

# Absolute tolerance in minutes, so that a result of exactly 0 can still converge.
_EPSILON = 1e-9

# More edges per task means more map-side aggregation before the shuffle.
_EDGES_PER_TASK = 4_000_000

# Skewed accounts (chains and fleets) are salted, with one bucket per this many deliveries.
_DELIVERIES_PER_SHARE = 50_000


def attribute_delays(
    orders: DataFrame,
    deliveries: DataFrame,
    penalty: float = 10,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate delivery minutes per restaurant and partner, adjusted for distance and each other.

    ``adjusted_minutes`` is the overall mean plus the account's effect. ``penalty`` shrinks each
    effect toward 0, like adding that many deliveries with zero residual. ``tolerance`` bounds the
    error of each result relative to the exact solution.
    """
    required_columns = [PARTNER, "distance_km", MINUTES]
    delivered = deduplicate_orders(
        filter_delivered(orders).dropna(subset=RESTAURANT), RESTAURANT
    )
    trips = stage(
        deduplicate_deliveries(
            deliveries.dropna(subset=required_columns), "order_id", *required_columns
        )
        .join(delivered, "order_id")
        .select(RESTAURANT, *required_columns)
    )
    baseline = fit_line(trips, x="distance_km", y=MINUTES).fillna(0.0).first()
    residual = F.col(MINUTES) - (
        baseline["intercept"] + baseline["slope"] * F.col("distance_km")
    )
    links = stage(
        trips.groupBy(RESTAURANT, PARTNER).agg(
            F.count("*").alias("trips"), F.sum(residual).alias("excess")
        )
    )
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / _EDGES_PER_TASK),
    )

    with (
        _partition_edges(links, RESTAURANT, num_partitions) as by_restaurant,
        _partition_edges(links, PARTNER, num_partitions) as by_partner,
    ):
        mean_minutes = baseline["mean_y"]
        min_abs_minutes = abs(mean_minutes)
        iterations = _restaurant_effects(by_restaurant, by_partner, penalty)
        for restaurants, error_bound in islice(iterations, _MAX_ITERATIONS):
            if error_bound <= tolerance * min_abs_minutes + _EPSILON:
                adjusted = stage(
                    _compute_adjusted_minutes(
                        by_restaurant, restaurants, mean_minutes, penalty
                    )
                )
                min_abs_minutes = (
                    adjusted.agg(F.min(F.abs("adjusted_minutes"))).first()[0] or 0.0
                )
                if (
                    error_bound
                    <= tolerance * (min_abs_minutes - error_bound) + _EPSILON
                ):
                    return adjusted
    raise RuntimeError(f"the effects did not settle within {_MAX_ITERATIONS} steps")


def _shares(delivery_count: Column) -> Column:
    return F.ceil(delivery_count / _DELIVERIES_PER_SHARE)


@contextmanager
def _partition_edges(links: DataFrame, key: str, tasks: int) -> Iterator[DataFrame]:
    """Cache edges for ``_join_accounts``, partitioned and sorted by key and salt (``share``)."""
    bucket_counts = links.groupBy(key).agg(_shares(F.sum("trips")).alias("shares"))
    skewed_keys = broadcast_if_small(bucket_counts.filter(F.col("shares") > 1))
    salt = F.zeroifnull(F.pmod(F.xxhash64(RESTAURANT, PARTNER), "shares"))
    salted = links.join(skewed_keys, key, "left").select(
        *links.columns, salt.alias("share")
    )
    with cached(
        salted.repartition(tasks, key, "share").sortWithinPartitions(key, "share")
    ) as partitioned:
        # Spark's planner only uses the partitioning of a cached DataFrame once it is materialized.
        partitioned.count()
        yield partitioned


def _join_accounts(links: DataFrame, accounts: DataFrame, key: str) -> DataFrame:
    """Join edges pre-partitioned by ``key`` to their accounts without shuffling the edges."""
    salts = F.sequence(F.lit(0), _shares(F.col("delivery_count")) - 1)
    return links.join(
        accounts.withColumn("share", F.explode(salts)).hint("merge"), [key, "share"]
    )


def _compute_adjusted_minutes(
    by_restaurant: DataFrame,
    restaurants: DataFrame,
    mean_minutes: float,
    penalty: float,
) -> DataFrame:
    residual = F.col("excess") - F.col("trips") * F.col("effect")
    links = _join_accounts(by_restaurant, restaurants, RESTAURANT)
    partners = _fit_partner_effects(links, residual, penalty)
    return union_all(
        accounts.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("account_id"),
            "delivery_count",
            (mean_minutes + F.col("effect")).alias("adjusted_minutes"),
        )
        for kind, accounts in {"restaurant": restaurants, "partner": partners}.items()
    )


def _fit_partner_effects(
    links: DataFrame, minutes: Column, penalty: float
) -> DataFrame:
    """Fit ridge-regularized partner effects to the given per-edge ``minutes``."""
    return links.groupBy(PARTNER).agg(
        F.sum("trips").alias("delivery_count"),
        (F.sum(minutes) / (F.sum("trips") + penalty)).alias("effect"),
    )


def _sum_partner_effects(by_partner: DataFrame, partners: DataFrame) -> DataFrame:
    """Sum ``trips``, ``excess`` and the minutes explained by partner effects per restaurant."""
    return (
        _join_accounts(by_partner, partners, PARTNER)
        .groupBy(RESTAURANT)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("excess").alias("excess"),
            F.sum(F.col("trips") * F.col("effect")).alias("explained"),
        )
    )


def _restaurant_effects(
    by_restaurant: DataFrame, by_partner: DataFrame, penalty: float
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successive estimates of each restaurant's ``effect``, each with an error bound.

    Uses conjugate gradients with a Jacobi (diagonal) preconditioner, in the variant by
    Chronopoulos and Gear (1989), which needs one aggregation per iteration.
    """
    residual = F.col("residual")
    preconditioned = F.col("guess")
    matvec = F.col("response")
    partners = _fit_partner_effects(by_partner, F.col("excess"), penalty)
    initial_totals = _sum_partner_effects(by_partner, partners)
    state = stage(
        initial_totals.select(
            RESTAURANT,
            F.col("trips").alias("delivery_count"),
            (F.col("excess") - F.col("explained")).alias("residual"),
            *(
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_response")
            ),
        )
    )
    prev_sq_norm = prev_step_size = None
    while True:
        # Precondition the residual, then multiply it by the system matrix: the diagonal term
        # minus the part explained by partner effects.
        state = state.withColumn(
            "guess", residual / (F.col("delivery_count") + penalty)
        )
        links = _join_accounts(by_restaurant, state, RESTAURANT)
        partners = _fit_partner_effects(links, F.col("trips") * preconditioned, penalty)
        state = stage(
            state.join(_sum_partner_effects(by_partner, partners), RESTAURANT).select(
                *state.columns, (residual - F.col("explained")).alias("response")
            )
        )
        sq_norm, curvature, max_residual = state.agg(
            F.sum(preconditioned * residual),
            F.sum(preconditioned * matvec),
            F.max(F.abs(residual)),
        ).first()
        # The system is diagonally dominant by a margin of the penalty, which bounds the error.
        yield state.select(RESTAURANT, "delivery_count", "effect"), (
            max_residual or 0.0
        ) / penalty

        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        step_size = sq_norm / (
            curvature - (beta * sq_norm / prev_step_size if beta else 0.0)
        )
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_response")
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
                "direction": direction,
                "direction_response": direction_matvec,
            }
        ).drop("guess", "response")
        prev_sq_norm, prev_step_size = sq_norm, step_size
