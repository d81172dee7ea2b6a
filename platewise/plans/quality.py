"""Data quality checks for data types, primary and foreign keys, and cross-table consistency."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import prevent_pushdown
from platewise.functions.rules import is_delivered
from platewise.operators.frames import run_concurrently, union_all
from platewise.operators.keys import find_key_violations, find_orphans
from platewise.plans.facts import deduplicate_deliveries, deduplicate_orders
from platewise.schema import CORE_TABLES, Table
from platewise.sources.marketplace import Marketplace
from platewise.sources.raw_csv import field_value, split_fields, type_violation_reason


def _lookup_by_table_name(get_value: Callable[[Table], object]) -> Column:
    """Map each line's ``table_name`` to ``get_value(table)``, or null if it is not a core table."""
    name = F.col("table_name")
    return F.coalesce(
        *(F.when(name == table.name, F.lit(get_value(table))) for table in CORE_TABLES)
    )


def _filter_well_formed_lines(export_lines: DataFrame) -> DataFrame:
    """Return the non-header lines that parse and have their table's number of ``fields``."""
    lines = split_fields(export_lines.filter(F.col("line_no") != 1))
    return lines.filter(
        F.array_size("fields")
        == _lookup_by_table_name(lambda table: len(table.columns))
    )


def type_violations(export_lines: DataFrame) -> DataFrame:
    """Find values on well-formed export lines that violate their declared type, with the reason."""
    field_index = F.col("place")
    cells = (
        _filter_well_formed_lines(export_lines)
        .select("line_id", "table_name", F.posexplode("fields").alias("place", "field"))
        .select(
            "line_id",
            "table_name",
            _lookup_by_table_name(lambda table: table.columns)[field_index].alias(
                "column_name"
            ),
            field_value("field").alias("raw_value"),
            _lookup_by_table_name(lambda table: list(table.types.values()))[
                field_index
            ].alias("declared"),
        )
    )
    dtypes = sorted({dtype for table in CORE_TABLES for dtype in table.types.values()})
    violation_reason = F.coalesce(
        *(
            F.when(
                F.col("declared") == dtype, type_violation_reason("raw_value", dtype)
            )
            for dtype in dtypes
        )
    )
    checked_cells = cells.withColumn("problem", prevent_pushdown(violation_reason))
    return checked_cells.dropna(subset="problem").drop("declared")


def primary_key_violations(export_lines: DataFrame) -> DataFrame:
    """Find missing and duplicate primary keys on well-formed export lines.

    A ``variant_count`` of 1 means the lines are exact duplicates; more than 1 means they conflict.
    """
    records = _filter_well_formed_lines(export_lines).select(
        "table_name", field_value("fields[0]").alias("key_value"), "fields"
    )
    violations = find_key_violations(records, "key_value", within=["table_name"])
    return violations.withColumnRenamed("row_count", "line_count")


def foreign_key_violations(tables: Marketplace) -> DataFrame:
    """Find orders and deliveries referencing a missing customer, restaurant, order or partner."""

    def check_foreign_key(relationship: tuple[Table, Table]) -> DataFrame:
        child, parent = relationship
        return find_orphans(tables[child], tables[parent], parent.key).select(
            F.lit(child.dataset).alias("child_table"),
            F.col(child.key).alias("child_id"),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("missing_key"),
        )

    relationships = [
        (child, parent) for child in CORE_TABLES for parent in child.parents
    ]
    return union_all(
        run_concurrently(tables.orders.sparkSession, check_foreign_key, relationships)
    ).distinct()


def order_consistency_audit(tables: Marketplace) -> DataFrame:
    """Find cross-table inconsistencies, returning one row per order and issue.

    Comparisons involving null or unknown values are not reported as issues.
    """
    is_rated = (
        F.coalesce("delivery_rating", "restaurant_rating").isNotNull().alias("is_rated")
    )
    trip_summary = (
        deduplicate_deliveries(tables.deliveries, "order_id", "partner_id", is_rated)
        .join(tables.partners, "partner_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("trips"),
            F.bool_or("is_rated").alias("is_rated"),
            F.max("join_date").alias("last_join_date"),
        )
    )
    customers = tables.customers.withColumnRenamed("city", "customer_city")
    orders = (
        deduplicate_orders(
            tables.orders, "customer_id", "restaurant_id", "order_date", "order_status"
        )
        .join(customers, "customer_id", "left")
        .join(tables.restaurants, "restaurant_id", "left")
    )
    delivery_count = F.zeroifnull("trips")
    order_date = F.col("order_date")
    checks = {
        "no_delivery": delivery_count == 0,
        "several_deliveries": delivery_count > 1,
        "rated_not_delivered": F.col("is_rated") & ~is_delivered(),
        "before_signup": order_date < F.col("signup_date"),
        "before_partner_joined": order_date < F.col("last_join_date"),
        "city_mismatch": F.col("customer_city") != F.col("city"),
    }
    detected_issue = F.explode(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        orders.join(trip_summary, "order_id", "left")
        .select(
            "order_id",
            detected_issue.alias("issue"),
            delivery_count.alias("delivery_count"),
        )
        .dropna(subset="issue")
    )
