"""Restaurant and cuisine performance.

Orders are aggregated per restaurant before joining the restaurants table, so a chain account
with a large share of all orders is reduced to one row and does not skew the join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numbers import percent, ratio, round_half_even
from platewise.functions.text import format_label
from platewise.operators.numbering import with_ranks, with_row_number
from platewise.operators.statistics import global_window_aggregate, min_max_scale
from platewise.plans.facts import (
    filter_completed_trips,
    filter_delivered,
    aggregate_orders,
    roll_up,
    rounded_mean_minutes,
    sales_report_columns,
    fill_missing_revenue,
)


class ScoreWeights(NamedTuple):
    """Weights of the scaled metrics in a restaurant's performance score."""

    rating: float = 0.4
    orders: float = 0.3
    revenue: float = 0.2
    speed: float = 0.1


def restaurant_totals(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate delivered orders per restaurant and inner join the restaurant attributes."""
    return aggregate_orders(filter_delivered(orders), "restaurant_id").join(
        restaurants, "restaurant_id"
    )


def top_restaurants(
    orders: DataFrame, restaurants: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` restaurants by delivered revenue, breaking ties by ascending id."""
    return (
        restaurant_totals(orders, restaurants)
        .select(
            "restaurant_id",
            "restaurant_name",
            "city",
            "cuisine",
            *sales_report_columns(),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "restaurant_id")
        .limit(k)
    )


def cuisine_performance(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute delivered orders, revenue and mean order value per cuisine, including null."""
    return (
        roll_up(restaurant_totals(orders, restaurants), "cuisine")
        .select("cuisine", *sales_report_columns())
        .orderBy(F.desc("total_orders"), "cuisine")
    )


def restaurant_ranking(trips: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Rank restaurants by revenue and by order count, from ``order_trips`` grouped by restaurant.

    Only delivered orders with a delivery record are included. Ties share a rank.
    """
    metrics = (
        roll_up(filter_completed_trips(trips), "restaurant_id")
        .join(restaurants, "restaurant_id")
        .select(
            "restaurant_id",
            "restaurant_name",
            "cuisine",
            "city",
            "rating",
            F.col("order_count").alias("total_orders"),
            F.col("revenue").alias("total_revenue"),
            rounded_mean_minutes().alias("avg_delivery_mins"),
        )
    )
    ranked = with_ranks(
        metrics, {"revenue_rank": "total_revenue", "order_rank": "total_orders"}
    )
    return ranked.orderBy("revenue_rank", "restaurant_id")


def _delivered_per_restaurant(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    totals = fill_missing_revenue(roll_up(filter_delivered(sales), "restaurant_id"))
    return totals.join(restaurants, "restaurant_id")


def cuisine_share(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute the count and share of delivered orders per non-null cuisine, smallest first.

    Takes the output of ``order_sales``.
    """
    per_restaurant = _delivered_per_restaurant(
        sales, restaurants.dropna(subset="cuisine")
    )
    share = percent("order_count", global_window_aggregate(F.sum("order_count")))
    return (
        roll_up(per_restaurant, "cuisine")
        .select("cuisine", "order_count", share.alias("share_pct"))
        .orderBy("order_count", "cuisine")
    )


def restaurant_leaderboard(
    sales: DataFrame, restaurants: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` restaurants by delivered revenue as bar chart data.

    Takes the output of ``order_sales`` and excludes restaurants with a null name or cuisine. Rows
    are sorted by ascending revenue, which puts the highest at the top of a horizontal bar chart.
    """
    valid_restaurants = restaurants.dropna(subset=["restaurant_name", "cuisine"])
    return (
        _delivered_per_restaurant(sales, valid_restaurants)
        .orderBy(F.desc("revenue"), "restaurant_id")
        .limit(k)
        .select(
            "restaurant_id",
            "restaurant_name",
            "cuisine",
            "revenue",
            ratio("revenue", F.lit(1000)).alias("revenue_thousands"),
            format_label("restaurant_name", "cuisine", gap="\n").alias("label"),
        )
        .orderBy("revenue", F.desc("restaurant_id"))
    )


def _score_restaurants(
    trips: DataFrame, restaurants: DataFrame, weights: ScoreWeights
) -> DataFrame:
    metrics = _delivered_per_restaurant(trips, restaurants).select(
        "restaurant_id",
        F.col("order_count").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        ratio("trip_minutes", "timed_trips").alias("avg_delivery_time"),
        "restaurant_name",
        "cuisine",
        "city",
        "rating",
    )
    scaled = min_max_scale(
        metrics,
        {
            "rating_n": "rating",
            "orders_n": "total_orders",
            "revenue_n": "total_revenue",
            "slowness_n": "avg_delivery_time",
        },
    ).withColumn("speed_n", 1 - F.col("slowness_n"))
    score = sum(
        weight * F.col(f"{metric}_n") for metric, weight in weights._asdict().items()
    )
    # Cast to 13 decimal places first so floating-point error does not affect rounding ties.
    rounded_score = round_half_even(score.cast("decimal(18,13)"), 5, 4)
    return scaled.withColumn("performance_score", rounded_score).drop("slowness_n")


def _score_sort_order() -> list[Column]:
    return [F.desc_nulls_last("performance_score"), F.col("restaurant_id")]


def restaurant_scores(
    trips: DataFrame, restaurants: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Score and rank every restaurant with a delivered order, from ``order_trips``.

    Rating, order count, revenue and speed are min-max scaled to 0..1 across those restaurants and
    combined as a weighted sum. A restaurant missing any metric gets a null score and ranks last.
    """
    scored = _score_restaurants(trips, restaurants, weights)
    return with_row_number(scored, "rank", _score_sort_order()).orderBy("rank")


def top_scored_restaurants(
    trips: DataFrame,
    restaurants: DataFrame,
    k: int = 15,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Return the top ``k`` restaurants by score, labelled ``name (city)``, without a full sort."""
    top_k = (
        _score_restaurants(trips, restaurants, weights)
        .orderBy(*_score_sort_order())
        .limit(k)
    )
    return top_k.select(
        "restaurant_id",
        F.row_number()
        .over(Window.orderBy(*_score_sort_order()))
        .cast("long")
        .alias("rank"),
        format_label("restaurant_name", "city").alias("label"),
        "performance_score",
    ).orderBy("rank")
