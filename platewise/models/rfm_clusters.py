"""Cluster customers by recency, frequency and monetary value (RFM) without manual thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import money_mean, money_sum_or_zero
from platewise.models.k_means import fit_centres, nearest_centre
from platewise.operators.frames import get_shuffle_partitions
from platewise.operators.statistics import min_max_scale, scalar_aggregate
from platewise.plans.facts import filter_delivered, deduplicate_orders
from platewise.sources.scratch import stage

_AXES = ("x", "y", "z")


def cluster_customers(
    orders: DataFrame, num_clusters: int = 4, num_starts: int = 12
) -> DataFrame:
    """Assign a k-means cluster to each customer with a dated, delivered order.

    A single run can converge to a poor local optimum, so the lowest-cost of ``num_starts`` runs is
    used. There is no sampling or binning; customers with identical features form one weighted row.

    ``cluster_no`` starts at 1 and is ordered by descending mean spend. Fewer than ``num_clusters``
    clusters are returned only if there are fewer distinct points.
    """
    customers = _with_scaled_features(stage(_aggregate_order_history(orders)))
    points = customers.groupBy(*_AXES).agg(F.count("*").alias("weight"))
    repartitioned = stage(points.repartition(get_shuffle_partitions(points), *_AXES))
    centres = fit_centres(repartitioned, _AXES, num_clusters, num_starts)
    columns = ["customer_id", "recency", "frequency", "monetary"]
    if not centres:
        return customers.select(*columns, F.lit(1).alias("cluster_no"))

    assigned = customers.withColumn("cluster", nearest_centre(centres, _AXES))
    spend = assigned.groupBy("cluster").agg(money_mean("monetary")).collect()
    ranked_ids = [
        cluster for _, cluster in sorted((-mean, cluster) for cluster, mean in spend)
    ]
    spend_rank = F.array_position(F.lit(ranked_ids), F.col("cluster"))
    return assigned.select(*columns, spend_rank.cast("int").alias("cluster_no"))


def _aggregate_order_history(orders: DataFrame) -> DataFrame:
    valid_orders = filter_delivered(orders).dropna(subset=["customer_id", "order_date"])
    unique_orders = deduplicate_orders(
        valid_orders, "customer_id", "order_date", "order_value"
    )
    return unique_orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("frequency"),
        money_sum_or_zero("order_value").alias("monetary"),
    )


def _with_scaled_features(history: DataFrame) -> DataFrame:
    """Add each customer's recency and their RFM features, min-max scaled to [0, 1]."""
    recency = (
        F.datediff(
            scalar_aggregate(history, F.max("last_order_date")), "last_order_date"
        )
        + 1
    )
    # Log-transform so that an outlier, such as a corporate account, does not get its own cluster.
    features = [
        -F.unix_date("last_order_date"),
        F.log("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))),
    ]
    return min_max_scale(history, dict(zip(_AXES, features))).withColumn(
        "recency", recency
    )
