"""Maintain order counts by day and current status from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.jobs.order_store import OrderStore, OrderSummary
from platewise.streaming.job import StreamJob


class OrderStatusBoard(StreamJob):
    """Maintain a summary table that counts each order once, based on its latest update.

    The change feed is merged into an ``OrderStore``, which the summary aggregates. An updated order
    therefore no longer counts toward its previous group, and stale or duplicate updates are no-ops.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "order_date date, order_status string, order_month string"
        self._board = OrderSummary(
            spark, self.table_path, key_schema, value_column="total_value"
        )
        self._store = OrderStore(spark, f"{folder}/orders", [self._board])

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._follow(updates, lambda batch, _: self._store.apply(batch), every)

    def read(self) -> DataFrame:
        return self._board.read().drop("order_month")
