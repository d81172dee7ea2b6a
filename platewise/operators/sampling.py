"""Reproducible random sampling and label assignment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from platewise.sources.scratch import stage


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` distinct rows, or return all of them if there are fewer.

    Rows that share a key must be exact duplicates. The sample is the keys with the lowest random
    values, so only rows below a threshold need to be shuffled. The threshold is raised until there
    are enough candidates and does not affect which rows are selected.
    """
    if size < 0:
        raise ValueError(f"size must not be negative: {size}")
    draw = uniform(key, seed, "sample")
    threshold = (4 * size + 100) / max(df.count(), 1)
    while True:
        candidates = stage(df.filter(draw < threshold).distinct())
        if threshold >= 1 or candidates.count() >= size:
            return candidates.orderBy(draw, key).limit(size)
        threshold *= 16


def assign_weighted_label(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float],
    by: str | None = None,
    overrides: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``label`` for each key, with probabilities proportional to ``weights``.

    ``overrides`` maps values of the ``by`` column to alternative weights. A row's label does not
    depend on any other row.
    """
    draw = uniform(key, seed, "label")
    override_exprs = [
        F.when(F.col(by) == value, weighted_choice(draw, override_weights))
        for value, override_weights in (overrides or {}).items()
    ]
    return df.withColumn(
        "label", F.coalesce(*override_exprs, weighted_choice(draw, weights))
    )
