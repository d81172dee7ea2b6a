"""Find heavy hitters in a single pass, without shuffling the values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch's count error is less than 3.5 * total rows / number of tracked items.
_ERROR_FACTOR = 3.5

# Maximum count error, as a fraction of the frequency threshold.
_TOLERANCE = 0.09

# Pre-merge the per-task sketches in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a column's non-null rows.

    Returns the column, its ``estimated_rows`` and the exact ``total_rows``. There are no false
    negatives, no value with a frequency below ``0.8 * min_share`` is reported, and each estimate's
    error is less than ``0.1 * min_share * total_rows``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0.0001 to 1: {min_share}")
    capacity = math.ceil(_ERROR_FACTOR / (_TOLERANCE * min_share))
    report_threshold = (1 - _TOLERANCE) * min_share
    max_results = math.ceil(1 / ((1 - 2 * _TOLERANCE) * min_share))

    sketch = F.call_function("approx_top_k_accumulate", F.col(column), F.lit(capacity))
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .select(
            column,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
    )
    # Spark cannot merge zero sketches, so group by a constant: empty input then yields no groups.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(capacity)).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    return (
        merged.select(F.inline(top_k), "total_rows")
        .filter(F.col("count") >= report_threshold * F.col("total_rows"))
        .toDF(column, "estimated_rows", "total_rows")
    )
