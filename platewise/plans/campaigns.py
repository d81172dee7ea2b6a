"""Marketing campaigns: experiment groups, voucher budgets and reward coupons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.draws import DEFAULT_SEED
from platewise.functions.numbers import money_sum, integer_divide
from platewise.operators.allocation import allocate_quota, expand_rows
from platewise.operators.sampling import assign_weighted_label
from platewise.plans.facts import filter_delivered, deduplicate_orders

# Campaign group assignment probabilities for the top loyalty tiers and for all other customers.
TOP_TIERS = ("Gold", "Platinum")
TOP_TIER_PROBABILITIES = {"control": 0.5, "voucher": 0.3, "free_delivery": 0.2}
STANDARD_PROBABILITIES = {"control": 0.8, "voucher": 0.15, "free_delivery": 0.05}


def assign_campaign_groups(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomly assign customers to campaign groups, with higher offer rates for the top tiers."""
    return assign_weighted_label(
        customers.select("customer_id", "loyalty_tier"),
        key="customer_id",
        weights=STANDARD_PROBABILITIES,
        by="loyalty_tier",
        overrides=dict.fromkeys(TOP_TIERS, TOP_TIER_PROBABILITIES),
        seed=seed,
    )


def allocate_vouchers(orders: DataFrame, vouchers_per_customer: int = 10) -> DataFrame:
    """Allocate a voucher budget across paying customers in proportion to delivered spend."""
    customer_spend = (
        deduplicate_orders(filter_delivered(orders), "customer_id", "order_value")
        .groupBy("customer_id")
        .agg(money_sum("order_value").alias("weight"))
        .filter(F.col("customer_id").isNotNull() & (F.col("weight") > 0))
    )
    return allocate_quota(
        customer_spend,
        "customer_id",
        "weight",
        total=lambda count: count * vouchers_per_customer,
    )


def generate_reward_coupons(
    orders: DataFrame, spend_per_coupon: int = 500
) -> DataFrame:
    """Generate one numbered coupon for each full ``spend_per_coupon`` of a delivered order."""
    coupon_count = integer_divide("order_value", F.lit(spend_per_coupon)).cast("int")
    order_rewards = deduplicate_orders(
        filter_delivered(orders), "customer_id", coupon_count.alias("coupon_count")
    )
    coupons = expand_rows(order_rewards, count="coupon_count", number="coupon_no")
    return coupons.select("order_id", "coupon_no", "customer_id", "coupon_count")
