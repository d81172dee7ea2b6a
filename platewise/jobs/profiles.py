"""Recompute the metrics stored in the account tables from actual orders and deliveries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numbers import decimal_ratio, round_half_up
from platewise.operators.frames import run_concurrently, union_all
from platewise.plans.facts import (
    filter_delivered,
    deduplicate_deliveries,
    deduplicate_orders,
)
from platewise.schema import CUSTOMERS, PARTNERS, RESTAURANTS, Table
from platewise.sources import files
from platewise.sources.marketplace import Marketplace, parquet_path
from platewise.sources.parquet import read_folders
from platewise.sources.scratch import stage, staged


class _ProfileMetric(NamedTuple):
    kind: str
    table: Table
    stored_as: str
    observed_as: str


_ORDER_VALUE = _ProfileMetric("customer", CUSTOMERS, "avg_order_value", "order_value")
_RESTAURANT_RATING = _ProfileMetric(
    "restaurant", RESTAURANTS, "rating", "restaurant_rating"
)
_PARTNER_RATING = _ProfileMetric("partner", PARTNERS, "avg_rating", "delivery_rating")


def _refresh_metric(
    metric: _ProfileMetric, accounts: DataFrame, facts: DataFrame, path: str
) -> DataFrame:
    spark = accounts.sparkSession
    key = metric.table.key
    column = metric.stored_as
    files.check_replaceable(spark, path)
    if set(accounts.inputFiles()) & set(
        read_folders(spark, path, accounts.schema).inputFiles()
    ):
        raise FileExistsError(f"{path} is the table to refresh; name another folder")

    data_type = accounts.schema[column].dataType
    count = F.count(metric.observed_as)
    exact_mean = decimal_ratio(F.sum(metric.observed_as), count)
    mean = round_half_up(exact_mean, data_type.precision, data_type.scale)
    means = stage(
        facts.groupBy(key).agg(count.alias("value_count"), mean.alias("mean"))
    )
    refreshed = accounts.join(means, key, "left").withColumn(
        column, F.coalesce("mean", column)
    )
    refreshed.select(metric.table.columns).write.parquet(path, mode="overwrite")

    def select_metric(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, F.col(column).cast("decimal(10,2)").alias(alias))

    return (
        select_metric(accounts, "old_value")
        .join(
            select_metric(
                spark.read.schema(metric.table.ddl).parquet(path), "new_value"
            ),
            key,
        )
        .join(means, key, "left")
        .select(
            F.lit(metric.kind).alias("kind"),
            F.col(key).alias("account_id"),
            "old_value",
            F.zeroifnull("value_count").alias("value_count"),
            "new_value",
        )
    )


@staged
def refresh_profiles(
    spark: SparkSession, tables: Marketplace, output_dir: str
) -> DataFrame:
    """Write refreshed customer, restaurant and partner tables, and return old and new metrics.

    Customer order value, restaurant rating and partner rating are set to the rounded mean of the
    ``value_count`` values in delivered orders and their deliveries. Accounts with no such values
    keep their current metric, and all other columns are unchanged. Overwrites the output of a
    previous run in ``output_dir``, but never the source tables.
    """
    orders = stage(
        deduplicate_orders(
            filter_delivered(tables.orders),
            "customer_id",
            "restaurant_id",
            "order_value",
        )
    )
    rating_columns = ["partner_id", "delivery_rating", "restaurant_rating"]
    trips = deduplicate_deliveries(tables.deliveries, "order_id", *rating_columns).join(
        orders, "order_id"
    )
    trips = stage(trips.select("restaurant_id", *rating_columns))
    facts_by_metric = {
        _ORDER_VALUE: orders,
        _RESTAURANT_RATING: trips,
        _PARTNER_RATING: trips,
    }

    def refresh(metric: _ProfileMetric) -> DataFrame:
        path = parquet_path(output_dir, metric.table)
        return _refresh_metric(
            metric, tables[metric.table], facts_by_metric[metric], path
        )

    return union_all(run_concurrently(spark, refresh, facts_by_metric))
