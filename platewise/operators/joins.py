"""Join helpers for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.scratch import stage

MAX_BROADCAST_ROWS = 50_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    lookup = stage(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a table skewed on that key.

    AQE splits skewed partitions only if both sides come directly from a shuffle. By default, Spark
    would reuse the aggregate's partitioning and skip the optimization. A no-op expression hides
    that partitioning from the planner and needs one less shuffle than a rebalance.
    """
    return agg_df.withColumns({name: F.greatest(name, name) for name in agg_df.columns})


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_key: str,
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Left join parents to their children, salting skewed join keys.

    AQE never splits the right side of a left join. Instead, a parent with more than
    ``rows_per_task`` children is replicated into one salt bucket per ``rows_per_task`` children,
    and its children are assigned to buckets by a hash of ``child_key``. ``children`` is scanned
    twice, so pass a materialized DataFrame.
    """
    skewed_keys = stage(
        children.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_shares"))
        .filter(F.col(key).isNotNull() & (F.col("_shares") > 1))
    )
    if skewed_keys.isEmpty():
        return parents.join(children, key, "left")

    num_buckets = F.coalesce("_shares", F.lit(1))
    salt_col = "_share"
    salted_parents = parents.join(skewed_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_children = children.join(skewed_keys, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(child_key), num_buckets)
    )
    joined = salted_parents.join(
        salted_children.drop("_shares"), [key, salt_col], "left"
    )
    # Drop empty salt buckets, which would otherwise look like parents without children.
    is_valid = F.col("_shares").isNull() | F.col(child_key).isNotNull()
    return joined.filter(is_valid).drop("_shares", salt_col)
