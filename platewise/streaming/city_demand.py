"""Incrementally aggregate orders, cancellations and revenue per city and hour."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.dates import hour_of_day, format_month
from platewise.functions.numbers import money_sum_or_zero
from platewise.functions.rules import if_delivered, is_cancelled
from platewise.sources.monthly_table import Journal, MonthlyTable
from platewise.streaming.ingest import OrderLedger
from platewise.streaming.job import StreamJob

_SCHEMA = """
    city string, order_date date, order_hour int, order_count bigint, cancelled_orders bigint,
    delivered_revenue decimal(20,2), order_month string
"""


def _aggregate_by_hour(demand: DataFrame, key: str) -> DataFrame:
    return (
        demand.groupBy(key, "order_date", "order_hour")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("cancelled_orders").alias("cancelled_orders"),
            money_sum_or_zero("delivered_revenue").alias("delivered_revenue"),
        )
        .withColumn("order_month", format_month("order_date"))
    )


class CityHourlyDemand(StreamJob):
    """Maintains a table of demand per customer city, date and hour. An unknown city is null.

    Each batch is merged into the hourly totals of the affected month partitions, so a late order
    updates the hour in which it was placed. Orders without a valid date and time are excluded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = [
            "customer_id",
            "order_date",
            "order_time",
            "order_value",
            "order_status",
        ]
        self._seen = OrderLedger(spark, f"{folder}/seen", *columns)
        self._table = MonthlyTable(spark, self.table_path, _SCHEMA)
        self._journal = Journal(spark, self.table_path, self._table)

    def start(
        self, orders: DataFrame, customers: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the ``orders`` stream and the static ``customers`` table."""
        valid_orders = orders.filter(
            F.col("order_date").isNotNull() & hour_of_day("order_time").isNotNull()
        )
        return self._follow(valid_orders, partial(self._add_orders, customers), every)

    def read(self) -> DataFrame:
        return self._table.read().drop("order_month")

    def _add_orders(
        self, customers: DataFrame, orders: DataFrame, batch_id: int
    ) -> None:
        self._journal.settle()
        if batch_id < self._journal.batches():
            return
        demand = self._seen.admit(orders, batch_id).withColumns(
            {
                "order_hour": hour_of_day("order_time"),
                "order_count": F.lit(1),
                "cancelled_orders": is_cancelled().cast("int"),
                "delivered_revenue": if_delivered("order_value"),
            }
        )
        months = self._table.months_of(demand)
        existing = self._table.read(months)
        # Pre-aggregate by customer and hour so that a high-volume customer does not skew the join.
        per_customer = _aggregate_by_hour(demand, "customer_id")
        # Semi join first to avoid shuffling the whole customers table for a small batch.
        batch_customers = customers.join(per_customer, "customer_id", "left_semi")
        increments = per_customer.join(batch_customers, "customer_id", "left")
        totals = _aggregate_by_hour(
            existing.unionByName(increments.select(existing.columns)), "city"
        )
        self._journal.stage({self._table: totals}, months, batch_id)
        self._journal.settle()
