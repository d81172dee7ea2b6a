"""Order table maintained incrementally from a change feed of inserts, updates and deletes."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions.dates import format_month
from platewise.functions.numbers import MONEY_TYPE, money_sum_or_zero
from platewise.operators.screening import deduplicate_rows
from platewise.plans.facts import filter_delivered
from platewise.schema import ORDERS
from platewise.sources.monthly_table import Journal, MonthlyTable, Months
from platewise.sources.scratch import stage, temporary_stages
from platewise.sources.upsert_table import UpsertTable

_SCHEMA = f"""
    {ORDERS.ddl}, last_update_id bigint, updated_at timestamp, is_deleted boolean,
    order_month string
"""


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order by ``updated_at``, then by highest update id.

    Both are null for rows from the initial load, so any update supersedes them.
    """
    version_columns = ["updated_at", "last_update_id"]
    latest = F.max(F.struct(*version_columns, "is_deleted", *ORDERS.columns[1:])).alias(
        "newest"
    )
    return (
        versions.groupBy("order_id")
        .agg(latest)
        .select("order_id", "newest.*")
        .withColumn("order_month", format_month("order_date"))
    )


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("is_deleted"))


def _with_sign(versions: DataFrame, sign: int) -> DataFrame:
    return _drop_deleted(versions).withColumn("sign", F.lit(sign))


class OrderSummary(MonthlyTable):
    """Order count and value per key, partitioned by month and maintained by an ``OrderStore``.

    ``key_schema`` is the DDL of the grouping columns, with the month column last. ``transform``
    filters the orders to aggregate and adds those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        value_column: str,
        transform: Callable[[DataFrame], DataFrame] = lambda orders: orders,
    ):
        self._keys = StructType.fromDDL(key_schema).names
        self._value = value_column
        self._keyed = transform
        schema = f"{key_schema}, order_count bigint, {value_column} {MONEY_TYPE}"
        super().__init__(spark, path, schema, month_column=self._keys[-1])

    def after(self, changes: DataFrame, months: Months) -> DataFrame:
        """Return the totals for ``months`` with each change added or subtracted by its ``sign``."""
        sign = F.col("sign")
        deltas = self._keyed(changes).select(
            *self._keys,
            sign.alias("order_count"),
            (sign * F.col("order_value")).alias(self._value),
        )
        return (
            deltas.unionByName(self.read(months))
            .groupBy(self._keys)
            .agg(
                F.sum("order_count").alias("order_count"),
                money_sum_or_zero(self._value).alias(self._value),
            )
            .filter(F.col("order_count") > 0)
        )


class OrderStore:
    """A month-partitioned table at ``path`` with one row per order and incremental summaries.

    Each batch locates the affected months by order id, reads only those months in full, and
    writes only the changed orders. Summaries are updated by subtracting the old version of each
    changed order and adding the new one. Always open a store with the same summaries.

    Deleted orders are kept as tombstones so that an older, late-arriving update cannot restore
    them. Applying a batch is idempotent, and the result does not depend on how the feed is split
    into batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, summaries: Sequence[OrderSummary] = ()
    ):
        self._table = UpsertTable(
            spark, path, _SCHEMA, "order_id", divided_by="order_month"
        )
        self._summaries = summaries
        self._journal = Journal(spark, path, *summaries)

    @temporary_stages()
    def start_from(self, orders: DataFrame) -> None:
        """Store the distinct orders and their summaries, unless the store already exists."""
        if self._journal.is_open():
            return
        initial_metadata = {
            "last_update_id": F.lit(None).cast("long"),
            "updated_at": F.lit(None).cast("timestamp"),
            "is_deleted": F.lit(False),
            "order_month": format_month("order_date"),
        }
        self._table.start_from(
            deduplicate_rows(orders, "order_id").withColumns(initial_metadata)
        )
        for summary in self._summaries:
            summary.replace_all(
                summary.after(_with_sign(self._table.read(0), +1), months=())
            )
        self._journal.open()

    @temporary_stages()
    def apply(self, updates: DataFrame) -> None:
        """Merge one batch of the change feed into the orders and their summaries."""
        self._journal.settle()
        batch_id = self._journal.batches()
        incoming = stage(
            _get_latest_versions(
                updates.withColumnRenamed("update_id", "last_update_id")
            )
        )
        existing = stage(self._table.look_up(incoming, batch_id))
        merged = stage(_get_latest_versions(existing.unionByName(incoming)))
        self._table.upsert(merged, batch_id)

        changes = _with_sign(merged, +1).unionByName(_with_sign(existing, -1))
        months = [
            month for (month,) in changes.select("order_month").distinct().collect()
        ]
        summary_updates = {
            summary: summary.after(changes, months) for summary in self._summaries
        }
        self._journal.stage(summary_updates, months, batch_id)
        self._journal.settle()

    def read(self) -> DataFrame:
        """Return the non-deleted orders, each with the id of its last update."""
        versions = self._table.read(self._journal.batches())
        return _drop_deleted(versions).select(*ORDERS.columns, "last_update_id")


def restaurant_monthly_revenue(spark: SparkSession, path: str) -> OrderSummary:
    """Return a summary of delivered order count and revenue per restaurant and month."""

    def prepare_orders(orders: DataFrame) -> DataFrame:
        delivered = filter_delivered(orders).withColumnRenamed("order_month", "month")
        return delivered.dropna(subset=["restaurant_id", "month"])

    return OrderSummary(
        spark, path, "restaurant_id string, month string", "revenue", prepare_orders
    )


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a stored change feed into ``num_batches`` equal intervals of ``received_at``."""
    arrival = F.col("received_at")
    first, last = updates.agg(
        F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival))
    ).first()
    if first is None:
        return
    interval = (last - first) // num_batches + 1
    for start in range(first, last + 1, interval):
        since, until = (
            F.timestamp_micros(F.lit(micros)) for micros in (start, start + interval)
        )
        yield updates.filter((arrival >= since) & (arrival < until))
