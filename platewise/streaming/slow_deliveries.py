"""Emit one alert for each late completed delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.rules import LATE_MINUTES, lateness_band
from platewise.operators.frames import run_concurrently
from platewise.plans.facts import MINUTES, filter_delivered
from platewise.sources.batch_log import BatchLog
from platewise.sources.ledger import Ledger
from platewise.sources.scratch import stage
from platewise.streaming.job import StreamJob

_ORDER_FIELDS = "customer_id string, restaurant_id string, order_date date"
_DELIVERY_FIELDS = "delivery_id string, order_id string, partner_id string"
_MINUTES_FIELD = f"{MINUTES} decimal(5,1)"


class SlowDeliveryAlerts(StreamJob):
    """Build an alerts table from a stream-stream join where either side may arrive first.

    Delivered orders and late deliveries are each stored in a ``Ledger``, and a delivery that
    arrives before its order is also recorded as pending. Each alert is emitted by exactly one
    micro-batch: the one in which the second side of the join arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = Ledger(
            spark,
            f"{folder}/delivered_orders",
            f"order_id string, {_ORDER_FIELDS}",
            "order_id",
        )
        delivery_schema = f"{_DELIVERY_FIELDS}, {_MINUTES_FIELD}"
        alert_schema = (
            f"{_DELIVERY_FIELDS}, {_ORDER_FIELDS}, {_MINUTES_FIELD}, band string"
        )
        self._trips = Ledger(
            spark, f"{folder}/late_trips", delivery_schema, "delivery_id"
        )
        self._waiting = BatchLog(
            spark, f"{folder}/waiting_trips", delivery_schema, "order_id"
        )
        self._alerts = BatchLog(spark, self.table_path, alert_schema, "delivery_id")

    def start(
        self, orders: DataFrame, deliveries: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        late_deliveries = deliveries.filter(
            (F.col(MINUTES) > LATE_MINUTES) & F.col("order_id").isNotNull()
        )
        events = filter_delivered(orders).unionByName(
            late_deliveries, allowMissingColumns=True
        )
        return self._follow(events, self._raise_alerts, every)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")

    def _raise_alerts(self, batch: DataFrame, batch_id: int) -> None:
        is_delivery = F.col("delivery_id").isNotNull()
        rows_by_ledger = {
            self._orders: batch.filter(~is_delivery),
            self._trips: batch.filter(is_delivery),
        }
        new_orders, new_deliveries = run_concurrently(
            self.spark,
            lambda ledger: ledger.admit(rows_by_ledger[ledger], batch_id),
            rows_by_ledger,
        )
        # Order IDs increase over time, so a range filter lets Parquet skip files of old orders.
        min_order_id, max_order_id = batch.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        in_id_range = F.col("order_id").between(min_order_id, max_order_id)
        known_orders = (
            self._orders.read(batch_id + 1)
            .filter(in_id_range)
            .withColumn("is_known", F.lit(True))
        )
        new_deliveries = stage(
            new_deliveries.join(known_orders, "order_id", "left").drop("batch_id")
        )
        pending_deliveries = self._waiting.read(batch_id).filter(in_id_range)
        matches = new_deliveries.filter("is_known").unionByName(
            pending_deliveries.join(new_orders, "order_id").drop("batch_id"),
            allowMissingColumns=True,
        )
        rows_by_log = {
            self._waiting: new_deliveries.filter(F.col("is_known").isNull()),
            self._alerts: matches.withColumn("band", lateness_band(MINUTES)),
        }
        run_concurrently(
            self.spark, lambda log: log.append(rows_by_log[log], batch_id), rows_by_log
        )
