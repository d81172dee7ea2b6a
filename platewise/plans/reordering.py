"""Impact of late, cancelled and failed orders on customer reorder rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numbers import percent
from platewise.functions.rules import is_cancelled, is_delivered, lateness_band
from platewise.plans.facts import MINUTES, deduplicate_orders


def reorder_after_experience(
    orders: DataFrame, deliveries: DataFrame, as_of: date, days: int = 60
) -> DataFrame:
    """Compute the share of orders followed by a delivered order within ``days``, by ``experience``.

    ``experience`` is ``cancelled``, ``failed`` or, for a delivered order, the lateness band of its
    slowest delivery (``untimed`` if it has no delivery time). An order is included only if its
    reorder window ends before ``as_of``. ``is_returning`` is true if the customer had a delivered
    order on an earlier date. Same-day orders count as neither prior orders nor reorders.

    Orders are pre-aggregated by customer and day to limit skew from corporate accounts.
    """
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    max_delivery_times = deliveries.groupBy("order_id").agg(
        F.max(MINUTES).alias(MINUTES)
    )
    experience = (
        F.when(is_delivered(), F.coalesce(lateness_band(MINUTES), F.lit("untimed")))
        .when(is_cancelled(), "cancelled")
        .when(F.col("order_status") == "Failed", "failed")
    )
    epoch_day = F.unix_date("order_date")
    daily_counts = (
        deduplicate_orders(valid_orders, "customer_id", "order_date", "order_status")
        .join(max_delivery_times, "order_id", "left")
        .groupBy(
            "customer_id",
            epoch_day.alias("day"),
            F.when(is_delivered(), epoch_day).alias("delivered_on"),
            experience.alias("experience"),
        )
        .count()
    )
    # Both windows use expanding frames, so each needs only one pass over a customer's days.
    lookback_window, lookahead_window = (
        Window.partitionBy("customer_id")
        .orderBy(sort_order)
        .rangeBetween(Window.unboundedPreceding, -1)
        for sort_order in (F.asc("day"), F.desc("day"))
    )
    eligible_counts = daily_counts.withColumns(
        {
            "is_returning": F.min("delivered_on").over(lookback_window).isNotNull(),
            "wait": F.min("delivered_on").over(lookahead_window) - F.col("day"),
        }
    ).filter(
        F.col("experience").isNotNull()
        & (F.unix_date(F.lit(as_of)) - F.col("day") > days)
    )
    totals = eligible_counts.groupBy("experience", "is_returning").agg(
        F.sum("count").alias("order_count"),
        F.sum(F.when(F.col("wait") <= days, F.col("count")).otherwise(0)).alias(
            "reordered_count"
        ),
    )
    return totals.withColumn(
        "reorder_pct", percent("reordered_count", "order_count")
    ).orderBy("experience", "is_returning")
