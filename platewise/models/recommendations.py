"""Recommend untried restaurants based on orders from customers with the same favourite.

Customers who share a favourite restaurant form a peer group (``circle``). Each group has a ranked
list of the restaurants its members ordered from, with a per-city popularity ranking as a fallback.

This avoids customer-restaurant and restaurant-restaurant cross joins. If a customer has tried
``t`` restaurants, their top ``k`` untried ones must be in the first ``k + t`` entries of any list.
Truncating there gives exact results and keeps the cost linear in the number of orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.models.evaluation import EvaluationResult
from platewise.operators.allocation import expand_rows
from platewise.operators.frames import union_all
from platewise.operators.numbering import with_row_number
from platewise.plans.facts import filter_delivered, deduplicate_orders
from platewise.sources.scratch import stage

_VISIT_KEYS = ["customer_id", "restaurant_id"]


def _count_visits(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Count ``orders`` per known customer and restaurant, and add the city of each."""
    return (
        deduplicate_orders(orders, *_VISIT_KEYS)
        .groupBy(*_VISIT_KEYS)
        .agg(F.count("*").alias("orders"))
        .join(
            customers.select("customer_id", F.col("city").alias("home_city")),
            "customer_id",
        )
        .join(restaurants.select("restaurant_id", "city"), "restaurant_id")
    )


def _assign_peer_groups(visits: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's peer group (``circle``) and home-city restaurant count (``tried``)."""
    # Down-weight popular restaurants: a chain everyone orders from is a weak preference signal.
    affinity = F.col("orders") / F.sqrt("popularity")
    return (
        visits.join(popularity.drop("city"), "restaurant_id")
        .groupBy("customer_id", "home_city")
        .agg(
            F.max_by("restaurant_id", F.struct(affinity, "restaurant_id")).alias(
                "circle"
            ),
            F.count_if(F.col("city") == F.col("home_city")).alias("tried"),
        )
    )


def _list_id(peer_group: Column, city_col: str) -> Column:
    return F.struct(
        peer_group.cast("string").alias("circle"), F.col(city_col).alias("city")
    )


def _build_ranked_lists(
    visits: DataFrame, members: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank restaurants (``place``) within each ``list``. City-wide lists have a null ``circle``."""
    peer_support = (
        visits.join(members.select("customer_id", "circle"), "customer_id")
        .groupBy("circle", "restaurant_id")
        .agg(F.count("*").alias("support"))
        .join(popularity, "restaurant_id")
    )
    entries = peer_support.unionByName(popularity, allowMissingColumns=True)
    sort_keys = [F.desc("support"), F.desc("popularity"), "restaurant_id"]
    return with_row_number(
        entries, "place", sort_keys, within=["circle", "city"]
    ).select(_list_id(F.col("circle"), "city").alias("list"), "place", "restaurant_id")


def _get_untried_candidates(
    members: DataFrame, rankings: DataFrame, visits: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top untried restaurants with ``circle_place`` and ``city_place``."""
    list_ids = F.array(
        _list_id(F.col("circle"), "home_city"), _list_id(F.lit(None), "home_city")
    )
    customer_lists = members.dropna(subset="home_city").select(
        "customer_id",
        F.explode(list_ids).alias("list"),
        (F.col("tried") + k).alias("depth"),
    )
    is_city_list = F.col("list.circle").isNull()
    rank = F.col("place")
    return (
        expand_rows(customer_lists, count="depth", number="place")
        .join(rankings, ["list", "place"])
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.min(F.when(~is_city_list, rank)).alias("circle_place"),
            F.min(F.when(is_city_list, rank)).alias("city_place"),
        )
        .join(visits, _VISIT_KEYS, "left_anti")
    )


def _select_top_k(candidates: DataFrame, k: int, *rank_cols: str) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy(
        *map(F.asc_nulls_last, rank_cols)
    )
    rank = F.row_number().over(window).alias("pick_no")
    return candidates.select("customer_id", rank, "restaurant_id").filter(
        F.col("pick_no") <= k
    )


def recommend_restaurants(
    orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    cut_off: date,
    k: int = 5,
) -> EvaluationResult:
    """Recommend up to ``k`` untried restaurants in each customer's city.

    Trains on orders before ``cut_off``. A recommendation is a hit if the customer has a delivered
    order from that restaurant on or after ``cut_off``. Reports hit counts for the model and for a
    baseline that recommends the city's most popular restaurants.
    """
    delivered = filter_delivered(orders)
    order_date = F.col("order_date")
    visits = stage(
        _count_visits(delivered.filter(order_date < cut_off), customers, restaurants)
    )
    popularity = stage(
        visits.groupBy("restaurant_id", "city").agg(F.count("*").alias("popularity"))
    )
    members = stage(_assign_peer_groups(visits, popularity))
    candidates = stage(
        _get_untried_candidates(
            members, _build_ranked_lists(visits, members, popularity), visits, k
        )
    )

    top_k = {
        "model_hits": _select_top_k(candidates, k, "circle_place", "city_place"),
        "most_popular_hits": _select_top_k(candidates, k, "city_place"),
    }
    labelled = union_all(
        df.withColumn("method", F.lit(name)) for name, df in top_k.items()
    )
    holdout_visits = (
        delivered.filter(order_date >= cut_off).select(*_VISIT_KEYS).distinct()
    )
    metrics = labelled.join(holdout_visits, _VISIT_KEYS).agg(
        *(F.count_if(F.col("method") == name).alias(name) for name in top_k)
    )
    return EvaluationResult(top_k["model_hits"], metrics)
