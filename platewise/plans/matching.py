"""Reproducible random matching of orders to partners and of requests to restaurants.

To avoid joining each row to every candidate in its pool, candidates are given consecutive
indices (``seat``), ordered by pool. Each row samples an index in its pool and joins on it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.draws import DEFAULT_SEED, random_int, uniform
from platewise.functions.numbers import integer_divide
from platewise.operators.joins import broadcast_if_small
from platewise.operators.numbering import with_row_number
from platewise.operators.statistics import scalar_aggregate
from platewise.plans.facts import deduplicate_orders

# A pool holds at most 999 blocks of three numbers, so this many pools stay under 40 MB.
_MAX_BROADCAST_POOLS = 900


def assign_partner(
    orders: DataFrame,
    customers: DataFrame,
    partners: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each order a partner sampled uniformly from its customer's city.

    Falls back to sampling from all partners if that city is unknown or has no partners.
    """
    indexed_partners = with_row_number(
        partners.select("city", "partner_id"), "seat", ["city", "partner_id"]
    )
    city_pools = (
        indexed_partners.dropna(subset="city")
        .groupBy("city")
        .agg(F.min("seat").alias("first_seat"), F.count("*").alias("city_partners"))
    )
    pool_size = F.coalesce("city_partners", scalar_aggregate(partners, F.count("*")))
    random_offset = random_int("pool_size", "order_id", seed, "partner")
    return (
        deduplicate_orders(orders, "customer_id")
        .join(customers.select("customer_id", "city"), "customer_id", "left")
        .join(broadcast_if_small(city_pools), "city", "left")
        .withColumns(
            {"pool_size": pool_size, "is_fallback": F.col("first_seat").isNull()}
        )
        .withColumn("seat", F.coalesce("first_seat", F.lit(1)) + random_offset)
        .join(indexed_partners.drop("city"), "seat", "left")
        .select("order_id", "city", "pool_size", "is_fallback", "partner_id")
    )


def _build_weighted_candidates(
    restaurants: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Index each candidate in its city's pool and in that of each profile preferring its cuisine.

    The city-wide pool has a null ``profile``. A restaurant's sampling weight (``tickets``) is ten
    times its rating, and candidates of equal weight in a pool get consecutive indices.
    """
    candidates = restaurants.filter(
        F.col("city").isNotNull() & (F.col("rating") > 0)
    ).select(
        "restaurant_id",
        "city",
        "cuisine",
        (F.col("rating") * 10).cast("long").alias("tickets"),
    )
    preferred = candidates.join(preferences.select("profile", "cuisine"), "cuisine")
    pool_members = preferred.unionByName(candidates, allowMissingColumns=True).drop(
        "cuisine"
    )
    return with_row_number(
        pool_members, "seat", ["city", "profile", "tickets", "restaurant_id"]
    )


def _build_sampling_pools(candidates: DataFrame) -> DataFrame:
    """Build a ``pool`` per city and profile with each rating's weight offset and first index.

    A pool has one block per rating, so the rating's data type limits it to 999 blocks regardless
    of city size.
    """
    blocks = candidates.groupBy("city", "profile", "tickets").agg(
        F.min("seat").alias("first_seat"), F.count("*").alias("members")
    )
    block_weight = F.col("tickets") * F.col("members")
    cumulative_weight = F.sum(block_weight).over(
        Window.partitionBy("city", "profile").orderBy("tickets")
    )
    pool = F.struct(
        F.sum("members").alias("members"),
        F.sum(block_weight).alias("tickets"),
        F.collect_list(F.struct("first_ticket", "first_seat", "tickets")).alias(
            "blocks"
        ),
    )
    blocks_with_offsets = blocks.withColumn(
        "first_ticket", cumulative_weight - block_weight
    )
    return blocks_with_offsets.groupBy("city", "profile").agg(pool.alias("pool"))


def match_restaurant(
    requests: DataFrame,
    restaurants: DataFrame,
    preferences: DataFrame,
    preference_probability: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a restaurant in each request's city, with probability proportional to its rating.

    With probability ``preference_probability``, sampling is restricted to the cuisines that the
    request's profile prefers, if the city has any. ``restaurant_id`` is null if the city has no
    rated restaurant.
    """
    candidates = _build_weighted_candidates(restaurants, preferences)
    pools = broadcast_if_small(_build_sampling_pools(candidates), _MAX_BROADCAST_POOLS)
    city_pools = pools.filter(F.col("profile").isNull()).select(
        "city", F.col("pool").alias("city_pool")
    )
    use_preferences = uniform("request_id", seed, "taste") < preference_probability

    weight_offset = F.col("ticket")
    block = F.col("block")
    selected_block = F.array_max(
        F.filter("pool.blocks", lambda b: b["first_ticket"] <= weight_offset)
    )
    candidate_index = block["first_seat"] + integer_divide(
        weight_offset - block["first_ticket"], block["tickets"]
    )
    return (
        requests.select("request_id", "city", "profile")
        .join(city_pools, "city", "left")
        .join(pools, ["city", "profile"], "left")
        .withColumn(
            "pool", F.coalesce(F.when(use_preferences, F.col("pool")), "city_pool")
        )
        .withColumn(
            "ticket", random_int("pool.tickets", "request_id", seed, "restaurant")
        )
        .withColumn("block", selected_block)
        .select(
            "request_id",
            "city",
            "profile",
            F.zeroifnull("city_pool.members").alias("candidate_count"),
            candidate_index.alias("seat"),
        )
        .join(candidates.select("seat", "restaurant_id"), "seat", "left")
        .drop("seat")
    )
