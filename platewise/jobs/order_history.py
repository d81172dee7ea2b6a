"""Order version history (SCD Type 2) for point-in-time reporting."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from platewise.operators.screening import deduplicate_rows
from platewise.schema import ORDERS
from platewise.sources.monthly_table import Journal
from platewise.sources.scratch import stage, temporary_stages
from platewise.sources.upsert_table import UpsertTable

_STATE_COLUMNS = ORDERS.columns[1:]
_SCHEMA = f"""
    {ORDERS.ddl}, updated_at timestamp, update_id bigint, is_deleted boolean,
    version_no int, valid_to timestamp
"""

# To handle skew, an order with many updates is split across range partitions.
_ORDER_RANGE_KEYS = ["order_id", "range"]


def _window_within_range(direction: Callable[[str], Column] = F.asc) -> WindowSpec:
    return Window.partitionBy(_ORDER_RANGE_KEYS).orderBy(direction("updated_at"))


def _window_across_ranges(direction: Callable[[str], Column] = F.asc) -> WindowSpec:
    return Window.partitionBy("order_id").orderBy(direction("range"))


def _deduplicate_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    latest_update = F.max(F.struct("update_id", "is_deleted", *_STATE_COLUMNS)).alias(
        "winner"
    )
    group_keys = ["order_id", "updated_at", *extra_keys]
    return events.groupBy(group_keys).agg(latest_update).select(*group_keys, "winner.*")


def _range_partition_events(events: DataFrame) -> DataFrame:
    """Range-partition and deduplicate events, adding the partition id as ``range``."""
    partitioned = events.repartitionByRange("order_id", "updated_at")
    return stage(
        _deduplicate_events(
            partitioned.withColumn("range", F.spark_partition_id()), "range"
        )
    )


def _get_boundary_events(partitioned: DataFrame) -> DataFrame:
    """Return the events of each range's first and last order. Only these orders can span ranges."""
    bounds = F.array(F.min("order_id"), F.max("order_id")).alias("ends")
    boundary_keys = (
        partitioned.groupBy("range")
        .agg(bounds)
        .select(F.explode("ends").alias("order_id"), "range")
    )
    return partitioned.join(F.broadcast(boundary_keys), _ORDER_RANGE_KEYS, "left_semi")


def _with_change_flags(events: DataFrame, boundary_events: DataFrame) -> DataFrame:
    """Add a ``changes`` flag for events whose state differs from the order's previous state."""
    state = F.struct("is_deleted", *_STATE_COLUMNS)
    last_state = F.max(F.struct("updated_at", state.alias("state")))["state"]
    prev_range_states = boundary_events.groupBy(_ORDER_RANGE_KEYS).agg(
        F.lag(last_state).over(_window_across_ranges()).alias("carried")
    )
    prev_state = F.coalesce(F.lag(state).over(_window_within_range()), "carried")
    return (
        events.join(F.broadcast(prev_range_states), _ORDER_RANGE_KEYS, "left")
        .withColumn("changes", ~state.eqNullSafe(prev_state))
        .drop("carried")
    )


def _with_versions(partitioned: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to the events that start a new version."""
    boundary_events = stage(_get_boundary_events(partitioned))
    flagged_events, flagged_boundary_events = (
        _with_change_flags(df, boundary_events) for df in (partitioned, boundary_events)
    )
    is_new_version = F.col("changes") & ~F.col("is_deleted")
    changed_at = F.when(F.col("changes"), F.col("updated_at"))

    def agg_preceding(window: WindowSpec, agg_expr: Column) -> Column:
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    cross_range_stats = flagged_boundary_events.groupBy(_ORDER_RANGE_KEYS).agg(
        agg_preceding(_window_across_ranges(), F.sum(F.count_if(is_new_version))).alias(
            "opened_before"
        ),
        agg_preceding(_window_across_ranges(F.desc), F.min(F.min(changed_at))).alias(
            "changed_after"
        ),
    )
    version_no = F.zeroifnull("opened_before") + F.sum(is_new_version.cast("int")).over(
        _window_within_range()
    )
    next_change_at = agg_preceding(_window_within_range(F.desc), F.min(changed_at))
    return flagged_events.join(
        F.broadcast(cross_range_stats), _ORDER_RANGE_KEYS, "left"
    ).withColumns(
        {
            "version_no": F.when(is_new_version, version_no.cast("int")),
            "valid_to": F.when(
                is_new_version, F.coalesce(next_change_at, "changed_after")
            ),
        }
    )


class OrderHistory:
    """SCD Type 2 order history, stored at ``path`` and maintained from the update feed.

    An update closes the order's current version and opens a new one. A delete only closes the
    current version, and a no-op update does neither. Timestamp ties are broken by the highest
    ``update_id``.

    Updates that open no version are also stored, because a late-arriving update can make them
    take effect. The history is therefore the same even if batches arrive out of order or are
    replayed. A batch rewrites versions only for the orders it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._events = UpsertTable(
            spark, path, _SCHEMA, "order_id", row_columns=["updated_at"]
        )
        self._journal = Journal(spark, path)

    @temporary_stages()
    def start_from(self, orders: DataFrame) -> None:
        """Store the distinct orders as first versions, unless the history already exists."""
        if self._journal.is_open():
            return
        null_timestamp = F.lit(None).cast("timestamp")
        initial_version = {
            "updated_at": null_timestamp,
            "update_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
            "version_no": F.lit(1),
            "valid_to": null_timestamp,
        }
        self._events.start_from(
            deduplicate_rows(orders, "order_id").withColumns(initial_version)
        )
        self._journal.open()

    @temporary_stages()
    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates into the history."""
        self._journal.settle()
        batch_id = self._journal.batches()
        incoming = stage(_deduplicate_events(updates.dropna(subset="order_id")))
        existing = self._events.look_up(incoming, batch_id)
        events = _range_partition_events(
            incoming.unionByName(existing.select(incoming.columns))
        )
        self._events.upsert(stage(_with_versions(events)), batch_id)
        self._journal.stage({}, months=(), batch_id=batch_id)
        self._journal.settle()

    def read(self) -> DataFrame:
        """Return all order versions.

        ``valid_from`` is null for rows from the initial load, and ``valid_to`` is null for current
        versions.
        """
        versions = self._events.read(self._journal.batches()).dropna(
            subset="version_no"
        )
        valid_from = F.col("updated_at").alias("valid_from")
        return versions.select(
            "order_id", "version_no", valid_from, "valid_to", *_STATE_COLUMNS
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the orders as of ``timestamp``, in the standard orders schema."""
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self.read().filter(has_started & not_expired).select(ORDERS.columns)
