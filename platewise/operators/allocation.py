"""Proportional allocation of integer quotas, and row expansion by count."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import integer_divide
from platewise.operators.frames import get_shuffle_partitions
from platewise.operators.numbering import with_row_number
from platewise.sources.scratch import stage

_EXPANSION_BLOCK = 10_000


def allocate_quota(
    df: DataFrame, key: str, weight_col: str, total: int | Callable[[int], int]
) -> DataFrame:
    """Allocate ``total`` integer units across rows in proportion to a positive weight.

    ``total`` is an integer or a function of the row count. Weights may have up to two decimal
    places.

    Adds ``base_quota``, the row's share rounded half to even with a minimum of 1, and ``quota``,
    which sums exactly to the total: the most under-allocated rows gain 1, or the most
    over-allocated rows lose 1. Ties are broken by ascending key.
    """
    df = stage(df)
    row_count, weight_sum = df.agg(F.count("*"), F.sum(weight_col)).first()
    units = total(row_count) if callable(total) else total

    # Keep shares scaled by the sum of weights to avoid losing precision in division.
    divisor = F.lit(Decimal(weight_sum or 1))
    share = F.col(weight_col).cast("decimal(20,2)") * F.lit(Decimal(units))
    quotient = integer_divide(share, divisor)
    twice_remainder = 2 * (share % divisor)
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    base_df = df.withColumn(
        "base_quota", F.greatest(quotient + round_up.cast("long"), F.lit(1))
    )

    base_quota = F.col("base_quota")
    shortfall = units - (base_df.agg(F.sum(base_quota)).first()[0] or 0)
    adjustment = 1 if shortfall > 0 else -1
    residuals = base_df.withColumn(
        "_claim", (share - base_quota * divisor) * adjustment
    )
    ranked = with_row_number(residuals, "_turn", [F.desc("_claim"), key])
    quota = base_quota + F.when(F.col("_turn") <= abs(shortfall), adjustment).otherwise(
        0
    )
    return ranked.select(*base_df.columns, quota.alias("quota"))


def expand_rows(df: DataFrame, count: str, number: str) -> DataFrame:
    """Replicate each row ``count`` times, adding a 1-based index in the ``number`` column.

    Rows with a count that is null or below 1 are dropped. Large counts are split into blocks,
    which are repartitioned across the cluster before being exploded.
    """
    first, last = F.col("_block_start"), F.col(count)
    block_starts = F.sequence(F.lit(1), last, F.lit(_EXPANSION_BLOCK))
    blocks = df.filter(last > 0).withColumn("_block_start", F.explode(block_starts))
    indices = F.sequence(
        first, first + F.least(last - first, F.lit(_EXPANSION_BLOCK - 1))
    )
    # An explicit partition count stops AQE from coalescing partitions that are small pre-explode.
    repartitioned = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    return repartitioned.withColumn(number, F.explode(indices)).drop("_block_start")
