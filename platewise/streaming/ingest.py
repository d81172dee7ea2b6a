"""Append incoming orders to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.dates import format_month
from platewise.schema import ORDERS, to_spark_type
from platewise.sources.ledger import Ledger
from platewise.streaming.job import StreamJob


class OrderLedger(Ledger):
    """A ledger of selected order columns, keyed by ``order_id`` and partitioned by order month."""

    def __init__(self, spark: SparkSession, path: str, *columns: str):
        fields = [
            f"{name} {to_spark_type(ORDERS.types[name])}"
            for name in ("order_id", *columns)
        ]
        schema = ", ".join([*fields, "order_month string"])
        super().__init__(spark, path, schema, key="order_id", divided_by="order_month")

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        return super().admit(
            df.withColumn("order_month", format_month("order_date")), batch_id
        )


class OrderIngest(StreamJob):
    """Ingests orders into ``order_month`` partitions by order date, even if they arrive late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = OrderLedger(spark, self.table_path, *ORDERS.columns[1:])

    def start(self, orders: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._follow(orders, self._orders.admit, every)

    def read(self) -> DataFrame:
        return self._orders.read().drop("batch_id")
