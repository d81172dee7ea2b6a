"""Schema definitions for the marketplace tables: columns, types and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


def to_spark_type(sql_type: str) -> str:
    """Map a declared SQL type to a Spark type. Times of day remain ``HH:mm:ss`` strings."""
    return (
        "string" if sql_type == "time" or sql_type.startswith("varchar") else sql_type
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema definition.

    The first column is the primary key. The primary key of each table in ``parents`` is a foreign
    key in this table, with the same column name.
    """

    name: str
    types: Mapping[str, str]
    parents: tuple[Table, ...] = ()
    parquet_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def dataset(self) -> str:
        """The name of the table's Parquet dataset."""
        return self.parquet_name or self.name

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{name} {to_spark_type(dtype)}" for name, dtype in self.types.items()
        )


CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "varchar(20)",
        "customer_name": "varchar(100)",
        "city": "varchar(50)",
        "signup_date": "date",
        "loyalty_tier": "varchar(20)",
        "avg_order_value": "decimal(10,2)",
        "preferred_payment_method": "varchar(50)",
    },
)

RESTAURANTS = Table(
    "restaurants",
    {
        "restaurant_id": "varchar(20)",
        "restaurant_name": "varchar(100)",
        "city": "varchar(50)",
        "cuisine": "varchar(50)",
        "avg_prep_time_minutes": "int",
        "rating": "decimal(3,1)",
        "price_category": "varchar(20)",
    },
)

PARTNERS = Table(
    "delivery_partners",
    {
        "partner_id": "varchar(20)",
        "partner_name": "varchar(100)",
        "city": "varchar(50)",
        "experience_years": "decimal(4,1)",
        "vehicle_type": "varchar(20)",
        "join_date": "date",
        "avg_rating": "decimal(3,1)",
    },
)

ORDERS = Table(
    "orders",
    {
        "order_id": "varchar(20)",
        "customer_id": "varchar(20)",
        "restaurant_id": "varchar(20)",
        "order_date": "date",
        "order_time": "time",
        "order_value": "decimal(10,2)",
        "payment_method": "varchar(50)",
        "order_status": "varchar(20)",
    },
    parents=(CUSTOMERS, RESTAURANTS),
    parquet_name="food_orders",
)

DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": "varchar(20)",
        "order_id": "varchar(20)",
        "partner_id": "varchar(20)",
        "distance_km": "decimal(5,2)",
        "delivery_time_minutes": "decimal(5,1)",
        "delivery_rating": "decimal(3,1)",
        "restaurant_rating": "decimal(3,1)",
    },
    parents=(ORDERS, PARTNERS),
)

# The five marketplace tables in dependency order (parents before children).
CORE_TABLES = (CUSTOMERS, RESTAURANTS, PARTNERS, ORDERS, DELIVERIES)

# Change data capture (CDC) feed for orders. Each row contains the full order after the change.
ORDER_UPDATES = Table(
    "order_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp",
        "received_at": "timestamp",
        "is_deleted": "boolean",
        **ORDERS.types,
    },
)

# Restaurant recommendation requests.
ORDER_REQUESTS = Table(
    "order_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "customer_id": "string",
        "city": "string",
        "profile": "string",
    },
)

# Date dimension: one row per day, with its festival or season and its weather.
CALENDAR_DAYS = Table(
    "calendar_days",
    {
        "calendar_date": "date",
        "event_name": "string",
        "event_multiplier": "decimal(3,2)",
        "is_rainy": "boolean",
    },
)

# Preferred cuisines for each dining profile.
CUISINE_PREFERENCES = Table(
    "cuisine_preferences", {"profile": "string", "cuisine": "string"}
)

# An archive of raw CSV exports of the core tables, one row per line of each file.
EXPORT_LINES = Table(
    "export_lines",
    {
        "line_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)
