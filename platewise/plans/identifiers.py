"""Serial numbers for orders and display names for restaurants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import format_padded_id
from platewise.operators.numbering import with_row_number
from platewise.plans.facts import deduplicate_orders


def assign_ids(orders: DataFrame, prefix: str = "ORD", width: int = 7) -> DataFrame:
    """Number orders chronologically from 1 and format each number as a padded ID."""
    sort_keys = [
        F.asc_nulls_last("order_date"),
        F.asc_nulls_last("order_time"),
        "order_id",
    ]
    deduplicated = deduplicate_orders(orders, "order_date", "order_time")
    return with_row_number(deduplicated, "serial_no", sort_keys).select(
        "order_id",
        "serial_no",
        format_padded_id(prefix, "serial_no", width).alias("new_id"),
    )


def disambiguate_names(restaurants: DataFrame) -> DataFrame:
    """Append the city to duplicate names within a cuisine, leaving the first occurrence as is.

    Branches in one city can still share a display name.
    """
    name = F.col("restaurant_name")
    city = F.col("city")
    numbered = with_row_number(
        restaurants.select("restaurant_id", "cuisine", name, city),
        "name_use",
        order_by=["restaurant_id"],
        within=["cuisine", "restaurant_name"],
    )
    name_with_city = F.when(F.col("name_use") > 1, F.concat(name, F.lit(" "), city))
    display_name = F.coalesce(name_with_city, name).alias("display_name")
    return numbered.select("restaurant_id", "name_use", display_name)
