"""Tests that sampling and approximate queries stay within their documented bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platewise import Marketplace
from platewise.plans import campaigns, matching, queries
from tests.support import rows_of, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "blank", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_near_expected(observed: Counter, expected: Counter) -> None:
    assert set(observed) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(observed[outcome] - mean) <= 6 * math.sqrt(mean) + 10, outcome


def test_campaign_groups_match_tier_probabilities(spark, data_dir):
    rows = rows_of(queries.assign_weighted_label(spark, data_dir))
    customers = fetch_sql_rows(
        data_dir, "SELECT customer_id, loyalty_tier FROM customers"
    )
    assert Counter(row[:2] for row in rows) == Counter(customers)
    expected = Counter()
    for _, tier in customers:
        probabilities = (
            (0.5, 0.3, 0.2) if tier in ("Gold", "Platinum") else (0.8, 0.15, 0.05)
        )
        for label, probability in zip(
            ["control", "voucher", "free_delivery"], probabilities
        ):
            expected[tier, label] += probability
    assert_near_expected(Counter(row[1:] for row in rows), expected)


def test_partners_are_sampled_uniformly_by_city_with_global_fallback(spark, data_dir):
    rows = rows_of(queries.assign_partner(spark, data_dir))
    orders = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT order_id, city FROM food_orders LEFT JOIN customers USING (customer_id)",
    )
    assert Counter(row[:2] for row in rows) == Counter(orders)

    all_partners, pools = set(), defaultdict(set)
    for partner, city in fetch_sql_rows(
        data_dir, "SELECT partner_id, city FROM delivery_partners"
    ):
        all_partners.add(partner)
        if city is not None:
            pools[city].add(partner)
    for _, city, pool_size, is_fallback, partner in rows:
        pool = pools.get(city, all_partners)
        assert (pool_size, is_fallback) == (len(pool), city not in pools)
        assert partner in pool

    expected = Counter()
    for city, count in Counter(city for _, city in orders).items():
        pool = pools.get(city, all_partners)
        expected.update(dict.fromkeys(pool, count / len(pool)))
    assert_near_expected(Counter(row[-1] for row in rows), expected)


def test_assigned_partner_is_null_when_no_partners_exist(spark, market):
    result = queries.assign_partner(spark, market(orders=[{"order_id": "A"}]))
    assert rows_of(result) == [("A", None, 0, True, None)]


def test_restaurant_sampling_is_weighted_by_rating_and_cuisine_preference(
    spark, data_dir
):
    rows = rows_of(queries.match_restaurant(spark, data_dir))
    requests = fetch_sql_rows(
        data_dir, "SELECT request_id, city, profile FROM order_requests"
    )
    assert Counter(row[:3] for row in rows) == Counter(requests)

    preferences = set(
        fetch_sql_rows(data_dir, "SELECT profile, cuisine FROM cuisine_preferences")
    )
    cuisines = {}
    ratings = {}
    pools = defaultdict(list)
    for restaurant, city, cuisine, rating in fetch_sql_rows(
        data_dir,
        """SELECT restaurant_id, city, cuisine, rating::DOUBLE FROM restaurants
           WHERE rating > 0 AND city IS NOT NULL""",
    ):
        cuisines[restaurant], ratings[restaurant] = cuisine, rating
        pools[city].append(restaurant)

    def get_outcome_keys(restaurant, profile):
        return [restaurant, ratings[restaurant], (profile, cuisines[restaurant])]

    observed, expected = Counter(), Counter()
    for _, city, profile, candidate_count, selected in rows:
        assert candidate_count == len(pools[city])
        assert selected in (pools[city] or [None])
        if selected is not None:
            observed.update(get_outcome_keys(selected, profile))
    for (city, profile), count in Counter(request[1:] for request in requests).items():
        preferred = [r for r in pools[city] if (profile, cuisines[r]) in preferences]
        for probability, pool in [(0.7, preferred or pools[city]), (0.3, pools[city])]:
            total_weight = sum(ratings[r] for r in pool)
            for candidate in pool:
                expected_count = count * probability * ratings[candidate] / total_weight
                expected.update(
                    dict.fromkeys(get_outcome_keys(candidate, profile), expected_count)
                )
    assert_near_expected(observed, expected)


def test_random_assignment_is_independent_of_row_order_and_other_rows(
    spark, awkward_dir
):
    tables = Marketplace.from_parquet(spark, awkward_dir)

    def run_assignments(subset, reorder):
        return [
            campaigns.assign_campaign_groups(subset(tables.customers)),
            matching.assign_partner(
                subset(tables.orders), tables.customers, reorder(tables.partners)
            ),
            matching.match_restaurant(
                subset(tables.order_requests),
                reorder(tables.restaurants),
                tables.cuisine_preferences,
            ),
        ]

    full_results = run_assignments(lambda df: df, lambda df: df)
    subset_results = run_assignments(
        lambda df: df.sample(0.5, seed=3).repartition(3),
        lambda df: df.orderBy(F.rand(4)).repartition(7),
    )
    for subset_df, full_df in zip(subset_results, full_results):
        assert set() < set(rows_of(subset_df)) < set(rows_of(full_df))


def test_sample_has_exact_size_and_is_representative(spark, data_dir):
    sample = rows_of(queries.sample_exact(spark, data_dir))
    orders = set(fetch_sql_rows(data_dir, "FROM food_orders"))
    assert len(set(sample)) == len(sample) == min(500, len(orders))
    assert set(sample) <= orders

    def count_labels(rows):
        return Counter(
            label for row in rows for label in (row[7], str(row[3])[:4], row[0][:8])
        )

    expected = {
        label: n * len(sample) / len(orders)
        for label, n in count_labels(orders).items()
    }
    assert_near_expected(count_labels(sample), Counter(expected))


def test_active_customer_estimates_are_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1], city, month,
                  count(DISTINCT customer_id)
           FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM food_orders)
           JOIN customers USING (customer_id)
           WHERE order_status = 'Delivered' AND city IS NOT NULL AND month IS NOT NULL
           GROUP BY CUBE (city, month) HAVING count(*) > 0""",
    )
    estimates = rows_of(queries.approx_active_customers(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(row[:3] for row in exact)
    estimate_by_group = {row[:3]: row[3] for row in estimates}
    for *group, count in exact:
        assert abs(estimate_by_group[tuple(group)] - count) <= max(0.05 * count, 2)


def test_all_dominant_accounts_are_reported_within_error_bounds(spark, data_dir):
    reported = rows_of(queries.approx_dominant_accounts(spark, data_dir))
    sources = {
        "restaurant": "food_orders",
        "customer": "food_orders",
        "partner": "deliveries",
    }
    for kind, table in sources.items():
        ids = fetch_sql_rows(
            data_dir, f"SELECT {kind}_id FROM {table} WHERE {kind}_id IS NOT NULL"
        )
        exact = Counter(account for (account,) in ids)
        estimates = {row[1]: row[2:] for row in reported if row[0] == kind}
        assert set(estimates) >= {
            account for account, n in exact.items() if n >= 0.005 * len(ids)
        }
        for account, (estimate, total) in estimates.items():
            assert total == len(ids)
            assert exact[account] >= 0.004 * total
            assert abs(estimate - exact[account]) <= 0.001 * total
