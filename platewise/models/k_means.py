"""K-means on weighted points in the unit cube, implemented with DataFrame aggregations.

Initial centres are chosen by hashing the points, and all sums use fixed-point integers, so results
are deterministic and independent of partitioning. Each iteration scans the points once for all
initializations, and only the centres are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = tuple[tuple[float, ...], ...]

# Scale factor for fixed-point sums. Supports a total weight of ten billion without overflow.
_FIXED_POINT_SCALE = 1 << 28
# A run has converged when an iteration reassigns at most this fraction of the total weight.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 500


class _KMeansResult(NamedTuple):
    is_unsettled: bool
    cost: int
    centres: Centroids


def _array_literal_sql(values: Sequence | float) -> str:
    if isinstance(values, float):
        return f"{values!r}D"
    return f"array({', '.join(map(_array_literal_sql, values))})"


def _nearest_centre_with_distance(
    centres: Column, k: int, axes: Sequence[str]
) -> Column:
    """Return a struct with the nearest centre's squared ``distance`` and ``cluster`` index."""

    def build_candidate(cluster_id: int) -> Column:
        deltas = [F.col(axis) - centres[cluster_id][i] for i, axis in enumerate(axes)]
        distance = reduce(add, (delta * delta for delta in deltas))
        return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))

    return F.least(*map(build_candidate, range(k))) if k > 1 else build_candidate(0)


def nearest_centre(centres: Centroids, axes: Sequence[str]) -> Column:
    """Return the zero-based index of each point's nearest centre. Ties go to the lowest index."""
    return _nearest_centre_with_distance(
        F.expr(_array_literal_sql(centres)), len(centres), axes
    )["cluster"]


def _explode_by_start(points: DataFrame, states: Sequence) -> DataFrame:
    return points.select(
        "*", F.posexplode(F.expr(_array_literal_sql(states))).alias("start", "state")
    )


def _init_centres(
    points: DataFrame, axes: Sequence[str], k: int, num_starts: int
) -> list[Centroids]:
    """Initialize with k-means++, sampling by weight times squared distance to the nearest centre."""
    centres_by_start: list[Centroids] = [()] * num_starts
    for i in range(k):
        distance = (
            _nearest_centre_with_distance(F.col("state"), i, axes)["distance"]
            if i
            else F.lit(1.0)
        )
        draw = (
            F.pmod(F.xxhash64("start", F.lit(i), *axes), F.lit(_FIXED_POINT_SCALE))
            + 0.5
        ) / _FIXED_POINT_SCALE
        priority = F.log(draw) / (F.col("weight") * F.col("gap"))
        sampled_points = (
            _explode_by_start(points, centres_by_start)
            .withColumn("gap", distance)
            .filter(F.col("gap") > 0)
            .groupBy("start")
            .agg(*(F.max_by(axis, priority) for axis in axes))
            .collect()
        )
        if not sampled_points:
            break
        for start, *point in sampled_points:
            centres_by_start[start] += (tuple(point),)
    return centres_by_start


def fit_centres(
    points: DataFrame, axes: Sequence[str], k: int, num_starts: int
) -> Centroids:
    """Run Lloyd's algorithm from each initialization and return the lowest-cost centres.

    ``points`` must be a materialized DataFrame of distinct points with a ``weight`` column. No
    cluster is empty, and fewer than ``k`` centres are returned only if there are fewer points.
    """
    initial_centres = sorted(set(_init_centres(points, axes, k, num_starts)))
    if len(initial_centres[0]) < k:
        return initial_centres[0]
    # The (current, previous) centres of each run.
    active_runs = [(centres, centres) for centres in initial_centres]

    def fixed_point_sum(value: Column) -> Column:
        return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("long") * F.col("weight"))

    current, previous = (
        _nearest_centre_with_distance(F.col("state")[i], k, axes) for i in (0, 1)
    )
    is_reassigned = F.col("now.cluster") != previous["cluster"]
    agg_exprs = [
        F.sum("weight").alias("weight"),
        F.sum(F.when(is_reassigned, F.col("weight")).otherwise(0)).alias("moved"),
        fixed_point_sum(F.col("now.distance")).alias("cost"),
        *(
            (fixed_point_sum(F.col(axis)) / F.sum("weight") / _FIXED_POINT_SCALE).alias(
                axis
            )
            for axis in axes
        ),
    ]
    results = []
    for iteration in range(_MAX_ITERATIONS):
        assigned = _explode_by_start(points, active_runs).withColumn("now", current)
        clusters_by_start = defaultdict(list)
        for row in sorted(
            assigned.groupBy("start", "now.cluster").agg(*agg_exprs).collect()
        ):
            clusters_by_start[row["start"]].append(row)
        remaining_runs = []
        for start, (centres, previous_centres) in enumerate(active_runs):
            clusters = clusters_by_start[start]
            weight, moved, cost = (
                sum(c[n] for c in clusters) for n in ("weight", "moved", "cost")
            )
            has_converged = iteration > 0 and moved <= _CONVERGENCE_TOLERANCE * weight
            if has_converged or len(clusters) < k:
                results.append(_KMeansResult(not has_converged, cost, previous_centres))
            else:
                remaining_runs.append(
                    (tuple(tuple(c[axis] for axis in axes) for c in clusters), centres)
                )
        if not remaining_runs:
            return min(results).centres
        active_runs = remaining_runs
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")
