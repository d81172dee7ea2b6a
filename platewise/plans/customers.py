"""Customer value, loyalty and churn.

Orders are pre-aggregated per customer before joining the customers table. This avoids join
skew: a corporate account with a large share of all orders enters each join as a single row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import format_month, month_start
from platewise.functions.numbers import (
    floor_to_grid,
    decimal_ratio,
    money_mean,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
    round_half_even,
)
from platewise.functions.rules import VALUE_SEGMENTS, Segment, value_segment
from platewise.operators.statistics import global_window_aggregate, scalar_aggregate
from platewise.plans.facts import (
    filter_delivered,
    deduplicate_orders,
    order_agg_exprs,
    aggregate_orders,
    sales_report_columns,
)
from platewise.sources.scratch import stage

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "loyalty_tier")


def order_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered orders into totals and first and last order dates per customer."""
    first_date = F.min("order_date").alias("first_order_date")
    last_date = F.max("order_date").alias("last_order_date")
    history = (
        filter_delivered(orders)
        .groupBy("customer_id")
        .agg(*order_agg_exprs(), first_date, last_date)
    )
    return history.join(customers.select(*_CUSTOMER_COLUMNS), "customer_id")


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by delivered order count, breaking ties by lowest ID."""
    return (
        order_history(orders, customers)
        .select(*_CUSTOMER_COLUMNS, *sales_report_columns("total_spent"))
        .orderBy(F.desc("total_orders"), "customer_id")
        .limit(k)
    )


def customer_lifetime_value(
    orders: DataFrame,
    customers: DataFrame,
    segments: Sequence[Segment] = VALUE_SEGMENTS,
) -> DataFrame:
    """Return delivered order count, spend, active period and value segment per customer.

    Rows are sorted by spend descending.
    """
    return (
        order_history(orders, customers)
        .select(
            *_CUSTOMER_COLUMNS,
            "order_count",
            F.col("revenue").alias("total_spent"),
            "first_order_date",
            "last_order_date",
            F.datediff("last_order_date", "first_order_date").alias("active_days"),
            value_segment("order_count", "revenue", segments).alias("customer_segment"),
        )
        .orderBy(F.desc_nulls_last("total_spent"), "customer_id")
    )


def customer_rfm(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per customer, by spend descending.

    Recency is relative to the latest delivered order of any known customer, so it starts at 0.
    """
    customer_columns = ["customer_id", "customer_name", "city"]
    history = order_history(orders, customers)
    history = stage(
        history.select(*customer_columns, "order_count", "revenue", "last_order_date")
    )
    latest_date = scalar_aggregate(history, F.max("last_order_date"))
    return history.select(
        *customer_columns,
        F.datediff(latest_date, "last_order_date").alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("revenue").alias("monetary"),
        "last_order_date",
    ).orderBy(F.desc_nulls_last("monetary"), "customer_id")


def churn_risk(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    idle_days: int = 60,
) -> DataFrame:
    """Return customers whose last delivered order is more than ``idle_days`` days old.

    Rows are sorted by days inactive descending. ``as_of`` defaults to the current date.
    """
    days_inactive = F.datediff(
        F.lit(as_of) if as_of else F.current_date(), "last_order_date"
    )
    return (
        order_history(orders, customers)
        .filter(days_inactive > idle_days)
        .select(
            *_CUSTOMER_COLUMNS,
            "last_order_date",
            days_inactive.alias("days_since_last_order"),
        )
        .orderBy(F.desc("days_since_last_order"), "customer_id")
    )


def customer_segments(
    sales: DataFrame, customers: DataFrame, segments: Sequence[Segment] = VALUE_SEGMENTS
) -> DataFrame:
    """Compute recency, frequency, spend and value segment per customer from ``order_sales``.

    Recency is relative to the day after the latest delivered order overall, so it starts at 1.
    """
    sales = filter_delivered(sales)
    snapshot_date = F.date_add(scalar_aggregate(sales, F.max("order_date")), 1)
    history = sales.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum("order_count").alias("frequency"),
        money_sum_or_zero("revenue").alias("monetary"),
    )
    return history.join(customers, "customer_id").select(
        "customer_id",
        F.datediff(snapshot_date, "last_order_date").alias("recency"),
        "frequency",
        "monetary",
        value_segment("frequency", "monetary", segments).alias("segment"),
        "customer_name",
        "city",
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the count and share of customers in each segment of ``customer_segments``."""
    share = decimal_ratio(
        100 * F.col("customer_count"), global_window_aggregate(F.sum("customer_count"))
    )
    return (
        segments.groupBy("segment")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("share_pct", round_half_even(share, 4, 1))
        .orderBy(F.desc("customer_count"), "segment")
    )


def segment_spend_density(segments: DataFrame, spend: int = 500) -> DataFrame:
    """Count ``customer_segments`` rows by segment, frequency and spend bin, for plotting."""
    spend_bin = floor_to_grid("monetary", spend).alias("from_spend")
    return segments.groupBy("segment", "frequency", spend_bin).agg(
        F.count("*").alias("customer_count")
    )


def segment_migration(
    orders: DataFrame,
    from_year: int,
    to_year: int,
    segments: Sequence[Segment] = VALUE_SEGMENTS,
) -> DataFrame:
    """Return the customer count and each year's spend for every value segment transition.

    A customer with no delivered orders in a year is labelled ``Inactive`` for that year.
    """
    years = {"from": from_year, "to": to_year}
    orders_in_years = filter_delivered(orders).filter(
        F.year("order_date").isin(from_year, to_year)
    )
    deduped_orders = deduplicate_orders(
        orders_in_years.dropna(subset="customer_id"),
        "customer_id",
        "order_date",
        "order_value",
    )
    agg_exprs = []
    for prefix, year in years.items():
        in_year = F.year("order_date") == year
        count = F.count_if(in_year)
        spend = money_sum_or_zero(F.when(in_year, F.col("order_value")))
        segment = F.when(count == 0, "Inactive").otherwise(
            value_segment(count, spend, segments)
        )
        agg_exprs += [
            segment.alias(f"{prefix}_segment"),
            spend.alias(f"{prefix}_spend"),
        ]
    return (
        deduped_orders.groupBy("customer_id")
        .agg(*agg_exprs)
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            money_sum("from_spend").alias("from_spend"),
            money_sum("to_spend").alias("to_spend"),
        )
    )


def loyalty_order_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare the stored and actual average order value for each loyalty tier."""
    customer_totals = aggregate_orders(
        deduplicate_orders(orders, "customer_id", "order_value"), "customer_id"
    )
    return (
        customers.join(customer_totals, "customer_id", "left")
        .groupBy("loyalty_tier")
        .agg(
            F.count("*").alias("customer_count"),
            money_mean("avg_order_value").alias("stored_avg_order_value"),
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
            ratio(F.sum("revenue"), F.sum("valued_orders")).alias(
                "actual_avg_order_value"
            ),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first delivered order month."""
    # One row per customer and month, so the date range bounds the window partitions below.
    active_months = (
        filter_delivered(orders)
        .select("customer_id", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    activity = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        percent("active_customers", cohort_size).alias("retention_pct"),
    )


def _most_ordered_per_customer(counts: DataFrame, column: str) -> DataFrame:
    """Return each customer's top ``column`` value by ``orders``, breaking ties by lowest value."""
    top_value = F.min(F.struct((-F.col("orders")).alias("fewest"), column))[column]
    non_null_counts = counts.dropna(subset=column)
    return non_null_counts.groupBy("customer_id").agg(
        top_value.alias(f"favourite_{column}")
    )


def _median_days_between_orders(orders: DataFrame) -> DataFrame:
    """Return the median number of days between consecutive distinct order dates per customer."""
    # One row per customer and day, so the date range bounds the input to the window and median.
    order_dates = orders.select("customer_id", "order_date").dropna().distinct()
    prev_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = order_dates.withColumn("gap", F.datediff("order_date", prev_date))
    return gaps.groupBy("customer_id").agg(F.median("gap").alias("median_gap_days"))


def customer_habits(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Summarize each customer's ordering habits.

    Includes the favourite restaurant and cuisine, the median days between orders and the share
    of orders paid with the preferred payment method.
    """
    columns = ["customer_id", "restaurant_id", "order_date", "payment_method"]
    delivered_orders = stage(
        deduplicate_orders(filter_delivered(orders), *columns).select(*columns)
    )

    restaurant_counts = delivered_orders.groupBy("customer_id", "restaurant_id").agg(
        F.count("*").alias("orders")
    )
    cuisine_counts = (
        restaurant_counts.join(restaurants, "restaurant_id")
        .groupBy("customer_id", "cuisine")
        .agg(F.sum("orders").alias("orders"))
    )

    preferred_method = F.col("preferred_payment_method")
    preferred_count = F.when(
        F.col("payment_method") == preferred_method, F.col("orders")
    ).when(preferred_method.isNotNull(), 0)
    payment_counts = (
        delivered_orders.groupBy("customer_id", "payment_method")
        .agg(F.count("*").alias("orders"))
        .join(customers, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(preferred_count).alias("as_preferred"),
        )
    )
    return (
        payment_counts.join(
            _most_ordered_per_customer(restaurant_counts, "restaurant_id"),
            "customer_id",
            "left",
        )
        .join(
            _most_ordered_per_customer(cuisine_counts, "cuisine"), "customer_id", "left"
        )
        .join(_median_days_between_orders(delivered_orders), "customer_id", "left")
        .withColumn("preferred_payment_pct", percent("as_preferred", "order_count"))
        .drop("as_preferred")
    )
