"""Run each streaming job to completion by replaying a folder of Parquet tables in micro-batches.

Each function returns the job's output table, which is available until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import DELIVERIES, ORDER_UPDATES, ORDERS
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import new_scratch_path
from platewise.streaming.city_demand import CityHourlyDemand
from platewise.streaming.feeds import replay_as_stream
from platewise.streaming.ingest import OrderIngest
from platewise.streaming.segments import LiveCustomerSegments
from platewise.streaming.slow_deliveries import SlowDeliveryAlerts
from platewise.streaming.status_board import OrderStatusBoard


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming orders exactly once to a table partitioned by month."""
    tables = Marketplace.from_parquet(spark, data_dir)
    job = OrderIngest(spark, new_scratch_path(spark, "order_ingest"))
    job.start(replay_as_stream(tables, ORDERS)).awaitTermination()
    return job.read()


def stream_city_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate orders, cancellations and revenue per city and hour."""
    tables = Marketplace.from_parquet(spark, data_dir)
    job = CityHourlyDemand(spark, new_scratch_path(spark, "city_hourly_demand"))
    job.start(replay_as_stream(tables, ORDERS), tables.customers).awaitTermination()
    return job.read()


def stream_slow_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each completed delivery that took over 45 minutes."""
    tables = Marketplace.from_parquet(spark, data_dir)
    job = SlowDeliveryAlerts(spark, new_scratch_path(spark, "slow_deliveries"))
    job.start(
        replay_as_stream(tables, ORDERS), replay_as_stream(tables, DELIVERIES)
    ).awaitTermination()
    return job.read()


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's order count, spend and value segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    job = LiveCustomerSegments(spark, new_scratch_path(spark, "customer_segments"))
    job.start(replay_as_stream(tables, ORDERS)).awaitTermination()
    return job.read()


def stream_order_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts per day and current status from the change feed."""
    tables = Marketplace.from_parquet(spark, data_dir)
    job = OrderStatusBoard(spark, new_scratch_path(spark, "order_status_board"))
    job.start(replay_as_stream(tables, ORDER_UPDATES)).awaitTermination()
    return job.read()
