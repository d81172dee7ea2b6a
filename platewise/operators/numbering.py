"""Distributed row numbering and ranking for tables and groups of any size.

A window function processes an entire group in one task. These operators instead range-partition
the data, number each range locally, and add the row count of the preceding ranges as an offset.
Computing the offsets needs only one summary row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName
from platewise.sources.scratch import stage

# Each band of values is 0.001 wide on a natural log scale.
_BANDS_PER_E_FOLD = 1000


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 in each ``within`` group.

    ``order_by`` must uniquely order the rows of a group. Nulls in ``within`` are treated as equal.

    Range boundaries are sampled and could change on recomputation, so the sorted rows are
    materialized eagerly.
    """
    sort_keys = [*within, *order_by]
    sorted_df = stage(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_cols = ["_group"] if within else []
    if within:
        sorted_df = sorted_df.withColumn("_group", F.struct(*within))

    # Include the range partition in the join key so that large groups stay distributed.
    keys = ["_range", *group_cols]
    stats = sorted_df.groupBy(keys).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(group_cols).orderBy("_range"))
    offsets = stats.select(*keys, (running_count - F.col("last")).alias("_shift"))
    # Ungrouped offsets have one row per partition, so broadcast; otherwise Spark decides by size.
    numbered = sorted_df.join(offsets if within else F.broadcast(offsets), keys)
    return numbered.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_ranks(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Add a named rank column for each count or decimal measure, descending with nulls last.

    Ties share a rank and leave gaps. All measures are ranked eagerly in a single pass.
    """
    ranked = df = stage(df)
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "_value")
    )
    ranks = stage(_rank_distinct_values(values))
    for i, (name, measure) in enumerate(measures.items()):
        lookup = ranks.filter(F.col("measure") == i).select(
            "_value", F.col("rank").alias(name)
        )
        ranked = ranked.join(lookup, F.col(measure).eqNullSafe(F.col("_value"))).drop(
            "_value"
        )
    return ranked


def _rank_distinct_values(values: DataFrame) -> DataFrame:
    """Return the ``rank`` of each distinct ``_value`` per ``measure``, collapsing ties to one row.

    Values are partitioned into narrow logarithmic bands. This avoids skew for counts and amounts:
    low bands contain few distinct values, and few rows can have a large value.
    """
    value = F.col("_value")
    size = F.col("size")
    keys = ["measure", "band"]
    band_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    value_counts = values.groupBy("measure", value).agg(F.count("*").alias("size"))
    value_counts = value_counts.withColumn("band", F.struct(band_id)).repartition(*keys)
    band_counts = value_counts.groupBy(keys).agg(F.sum(size).alias("size"))

    band_offset = (
        F.sum(size).over(Window.partitionBy("measure").orderBy(F.desc("band"))) - size
    )
    local_offset = (
        F.sum(size).over(Window.partitionBy(keys).orderBy(value.desc())) - size
    )
    # Safe to broadcast: Spark's widest decimal spans fewer than 200,000 bands.
    offsets = F.broadcast(band_counts.select(*keys, band_offset.alias("offset")))
    ranked = value_counts.withColumn("place", local_offset + 1).join(offsets, keys)
    return ranked.select(
        "measure", value, (F.col("offset") + F.col("place")).alias("rank")
    )
