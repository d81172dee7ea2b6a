"""Incrementally update each customer's order count, spend and value segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.numbers import money_sum_or_zero
from platewise.functions.rules import value_segment
from platewise.plans.facts import filter_delivered
from platewise.sources.scratch import stage
from platewise.sources.upsert_table import UpsertTable
from platewise.streaming.ingest import OrderLedger
from platewise.streaming.job import StreamJob

_SCHEMA = """
    customer_id string, frequency bigint, monetary decimal(20,2), last_order_date date,
    segment string
"""


def _aggregate_by_customer(metrics: DataFrame) -> DataFrame:
    totals = metrics.groupBy("customer_id").agg(
        F.sum("frequency").alias("frequency"),
        money_sum_or_zero("monetary").alias("monetary"),
        F.max("last_order_date").alias("last_order_date"),
    )
    return totals.withColumn("segment", value_segment("frequency", "monetary"))


class LiveCustomerSegments(StreamJob):
    """Maintains one row per customer. Each batch upserts only the customers that it affects."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = ["customer_id", "order_date", "order_value"]
        self._seen = OrderLedger(spark, f"{folder}/seen", *columns)
        self._table = UpsertTable(spark, self.table_path, _SCHEMA, key="customer_id")

    def start(self, orders: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._follow(
            filter_delivered(orders).dropna(subset="customer_id"),
            self._add_orders,
            every,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add_orders(self, orders: DataFrame, batch_id: int) -> None:
        new_orders = self._seen.admit(orders, batch_id).select(
            "customer_id",
            F.lit(1).alias("frequency"),
            F.col("order_value").alias("monetary"),
            F.col("order_date").alias("last_order_date"),
        )
        increments = stage(_aggregate_by_customer(new_orders))
        existing = self._table.look_up(increments, before_batch=batch_id)
        self._table.upsert(
            _aggregate_by_customer(existing.unionByName(increments)), batch_id
        )
