"""Skew-safe counts and running totals that never send a hot key or global sort to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.joins import prepare_for_skew_join
from platewise.sources.scratch import stage


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return rows with duplicate keys, adding per-key ``occurrences`` and any ``aggregates``.

    Rows are partially aggregated before the shuffle, and adaptive query execution can split skewed
    partitions in the join back. ``df`` is read twice, so it should be staged.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    key_stats = df.groupBy(*keys).agg(F.count("*").alias("occurrences"), *agg_exprs)
    return df.join(
        prepare_for_skew_join(key_stats.filter(F.col("occurrences") > 1)), list(keys)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in ``amounts``.

    ``order_by`` must order the rows without ties. Rows are range-partitioned and summed within each
    partition. Range boundaries are sampled, so the rows are staged eagerly when this is called.
    """
    ranged = stage(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = ranged.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior_sums = [
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name)
        for name in amounts
    ]
    # Safe to broadcast: there is one row of offsets per shuffle partition.
    offsets = F.broadcast(sums.select("_range", F.struct(*prior_sums).alias("_before")))

    window = Window.partitionBy("_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: F.col("_before")[name] + F.sum(v).over(window)
        for name, v in amounts.items()
    }
    return ranged.join(offsets, "_range").withColumns(totals).drop("_range", "_before")
