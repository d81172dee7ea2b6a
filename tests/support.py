"""Helpers for building small tables and comparing results."""

import itertools
import math
import re
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from platewise import schema

ALL_TABLES = (
    *schema.CORE_TABLES,
    schema.ORDER_UPDATES,
    schema.ORDER_REQUESTS,
    schema.CALENDAR_DAYS,
    schema.CUISINE_PREFERENCES,
    schema.EXPORT_LINES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_column(values: list, declared_type: str) -> pa.Array:
    """Build a typed Arrow array, coercing ISO strings to dates or timestamps and numbers to decimals."""

    def coerce_value(value):
        if value is not None and declared_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and declared_type == "date":
            return date.fromisoformat(value)
        if isinstance(value, str) and declared_type == "timestamp":
            return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
        return value

    if declared_type.startswith("decimal"):
        arrow_type = pa.decimal128(*map(int, re.findall(r"\d+", declared_type)))
    else:
        arrow_type = _ARROW_TYPES[schema.to_spark_type(declared_type)]
    return pa.array([coerce_value(value) for value in values], arrow_type)


def write_table(path: Path, table: schema.Table, rows: Iterable[Mapping]) -> None:
    rows = list(rows)
    assert all(set(row) <= set(table.columns) for row in rows)
    columns = {
        name: _to_arrow_column([row.get(name) for row in rows], declared_type)
        for name, declared_type in table.types.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    for table in ALL_TABLES:
        write_table(
            data_dir / f"{table.dataset}.parquet",
            table,
            rows_by_table.pop(table.name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def make_order(order_id: str, **columns) -> dict:
    """Build an order record, defaulting to a delivered order for customer C1 at restaurant R1."""
    defaults = {
        "customer_id": "C1",
        "restaurant_id": "R1",
        "order_date": "2024-01-01",
        "order_time": "10:00:00",
        "order_value": 100,
        "payment_method": "UPI",
        "order_status": "Delivered",
    }
    return {"order_id": order_id, **defaults, **columns}


def make_delivery(
    delivery_id: str, order_id: str | None = None, minutes=30, **columns
) -> dict:
    defaults = {"partner_id": "P1", "distance_km": 3, "delivery_time_minutes": minutes}
    return {"delivery_id": delivery_id, "order_id": order_id, **defaults, **columns}


def update(
    update_id: int, order_id: str, timestamp: str, is_deleted: bool = False, **columns
) -> dict:
    metadata = {
        "update_id": update_id,
        "updated_at": timestamp,
        "received_at": timestamp,
    }
    return {**metadata, "is_deleted": is_deleted, **make_order(order_id), **columns}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return to_tuples(run_sql(data_dir, statement))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and selecting only ``columns`` if any are given."""
    return [
        tuple(row[name] for name in columns or result.columns)
        for row in result.collect()
    ]


def collect_column(result: DataFrame, column: str) -> list:
    return [row[column] for row in result.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns, types and rows match DuckDB's, including row order for a final ORDER BY."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        to_tuples(actual), to_tuples(expected), ordered="\nORDER BY" in statement
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def total_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at(owner: object, name: str, call: int = 1, finish_call: bool = False):
    """Inject a crash before the given call to a function, or just after it if ``finish_call`` is set."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if finish_call:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_data_files(table_dir: Path) -> set[str]:
    """Return the Parquet files of a month-partitioned table as ``<partition directory>/<file>``."""
    return {
        str(file.relative_to(table_dir)) for file in table_dir.glob("*=*/*.parquet")
    }
