"""Deterministic random sampling based only on a seed and a row key.

``rand()`` depends on partitioning, so a rerun or a task retry after executor loss can produce
different values. Hashing the key keeps the results reproducible.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName

DEFAULT_SEED = 42


def _seeded_hash(key: ColumnOrName, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent draws."""
    return F.shiftrightunsigned(_seeded_hash(key, seed, salt), 11) / float(2**53)


def random_int(limit: ColumnOrName, key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return an integer in ``[0, limit)``, or null if ``limit`` is null or 0."""
    return F.pmod(_seeded_hash(key, seed, salt), F.nullifzero(limit))


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a label, with probability proportional to the label's weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative and must have a positive sum: {weights}"
        )
    positive_weights = {
        label: weight for label, weight in weights.items() if weight > 0
    }
    *labels, last_label = positive_weights
    upper_bounds = accumulate(positive_weights.values())
    branches = [
        F.when(draw < bound / total, label)
        for label, bound in zip(labels, upper_bounds)
    ]
    return F.coalesce(*branches, F.lit(last_label))
