"""Hand-computed cases that catch business logic errors shared by a query and its reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from platewise import Marketplace
from platewise.functions.rules import Segment
from platewise.jobs import queries as jobs
from platewise.plans import (
    customers,
    demand,
    facts,
    festivals,
    labels,
    partners,
    queries,
    restaurants,
)
from tests.support import make_delivery, make_order, rows_of, collect_column

CUSTOMER = {"customer_id": "C1", "customer_name": "Asha", "city": "Avel"}


def restaurant(restaurant_id, **columns):
    defaults = {
        "restaurant_name": "Hearth",
        "city": "Brom",
        "cuisine": "Cafe",
        "rating": 4,
    }
    return {"restaurant_id": restaurant_id, **defaults, **columns}


def partner(partner_id, **columns):
    defaults = {"partner_name": "Bo", "experience_years": 0, "vehicle_type": "Bike"}
    return {"partner_id": partner_id, **defaults, **columns}


def test_overview_counts_every_status_but_headline_revenue_only_delivered(
    spark, market
):
    statuses = {100: "Delivered", 200: "Cancelled", 300: "Failed"}
    data_dir = market(
        orders=[
            make_order(s, order_value=v, order_status=s) for v, s in statuses.items()
        ]
    )
    assert rows_of(queries.business_overview(spark, data_dir)) == [
        (3, 600, 200, 1, Decimal("33.33"))
    ]
    assert collect_column(queries.headline_kpis(spark, data_dir), "total_revenue") == [
        100
    ]
    assert collect_column(queries.busiest_hours(spark, data_dir), "total_orders") == [1]
    assert collect_column(queries.hourly_demand(spark, data_dir), "order_count") == [3]
    assert collect_column(queries.peak_months(spark, data_dir), "total_orders") == [1]
    assert collect_column(
        queries.monthly_order_volume(spark, data_dir), "order_count"
    ) == [3]


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_order_value_rounds_half_away_from_zero(spark, market, sign):
    data_dir = market(
        orders=[
            make_order("A", order_value=sign),
            make_order("B", order_value=sign * 1.01),
        ]
    )
    mean = collect_column(queries.business_overview(spark, data_dir), "avg_order_value")
    assert mean == [sign * Decimal("1.01")]


@pytest.mark.parametrize(
    "value, text", [(1234566.5, "Rs.1,234,566"), (-1001.5, "Rs.-1,002"), (-0.4, "Rs.0")]
)
def test_summary_text_rounds_half_to_even(spark, market, value, text):
    data_dir = market(
        orders=[make_order("A", order_value=value), make_order("B", order_value=0)],
        deliveries=[make_delivery("D1", "A", 34.2), make_delivery("D2", "B", 34.3)],
    )
    lines = collect_column(queries.kpi_summary_text(spark, data_dir), "value_text")
    assert lines == ["2", text, "34.2 min", "0.0%", "1"]


def test_value_segments_at_their_thresholds(spark, market):
    expected = {
        (10, "3000"): "High Value",
        (10, "2999.99"): "Regular",
        (5, "1500"): "Regular",
        (5, "1499.99"): "Occasional",
        (2, "300"): "Occasional",
        (1, "5000"): "At Risk",
    }
    data_dir = market(
        customers=[{"customer_id": spend} for _, spend in expected],
        orders=[
            make_order(f"{spend}-{n}", customer_id=spend, order_value=0 if n else spend)
            for count, spend in expected
            for n in range(count)
        ],
    )
    result = queries.customer_lifetime_value(spark, data_dir)
    rows = rows_of(result, "order_count", "customer_id", "customer_segment")
    assert {(count, spend): segment for count, spend, segment in rows} == expected


def test_churn_defaults_to_over_sixty_days_before_current_date(spark, market):
    today = spark.sql("SELECT current_date()").first()[0]
    data_dir = market(
        customers=[
            {"customer_id": customer_id} for customer_id in ("60", "61", "cancelled")
        ],
        orders=[
            *(
                make_order(n, customer_id=n, order_date=today - timedelta(int(n)))
                for n in ("60", "61")
            ),
            make_order("X", customer_id="cancelled", order_status="Cancelled"),
        ],
    )
    tables = Marketplace.from_parquet(spark, data_dir)
    assert collect_column(
        customers.churn_risk(tables.orders, tables.customers), "customer_id"
    ) == ["61"]


def test_recency_starts_at_zero_in_rfm_and_at_one_in_segments(spark, market):
    data_dir = market(customers=[CUSTOMER], orders=[make_order("A")])
    assert collect_column(queries.customer_rfm(spark, data_dir), "recency_days") == [0]
    assert collect_column(jobs.customer_segments(spark, data_dir), "recency") == [1]


def test_restaurant_ties_share_rank_or_break_on_lowest_id(spark, market):
    revenues = {"R2": 500, "R1": 500, "R3": 300}
    data_dir = market(
        restaurants=map(restaurant, revenues),
        orders=[
            make_order(r, restaurant_id=r, order_value=value)
            for r, value in revenues.items()
        ],
        deliveries=[make_delivery(r, r) for r in revenues],
    )
    ranks = rows_of(
        queries.restaurant_ranking(spark, data_dir), "revenue_rank", "order_rank"
    )
    assert ranks == [(1, 1), (1, 1), (3, 1)]
    assert collect_column(jobs.restaurant_scores(spark, data_dir), "rank") == [1, 2, 3]
    tables = Marketplace.from_parquet(spark, data_dir)
    top_df = restaurants.top_restaurants(tables.orders, tables.restaurants, k=1)
    assert collect_column(top_df, "restaurant_id") == ["R1"]


def test_order_without_delivery_is_scored_but_not_ranked(spark, market):
    data_dir = market(restaurants=[restaurant("R1")], orders=[make_order("A")])
    assert queries.restaurant_ranking(spark, data_dir).isEmpty()
    scores = jobs.restaurant_scores(spark, data_dir)
    assert rows_of(scores, "total_orders", "performance_score") == [(1, None)]


def test_equal_mean_times_normalize_as_constant_despite_different_sums(spark, market):
    data_dir = market(
        restaurants=[restaurant("R1"), restaurant("R2")],
        orders=[make_order("A"), make_order("B", restaurant_id="R2")],
        deliveries=[
            make_delivery(f"D{i}", order_id, 10.1) for i, order_id in enumerate("ABBB")
        ],
    )
    scores = rows_of(
        jobs.restaurant_scores(spark, data_dir), "speed_n", "performance_score"
    )
    assert scores == [(1.0, Decimal("0.6")), (1.0, Decimal("0.1"))]


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(spark, market):
    revenues = {"01": 100, "03": 150, "04": 0, "05": 50}
    data_dir = market(
        orders=[
            make_order(m, order_date=f"2024-{m}-15", order_value=v)
            for m, v in revenues.items()
        ]
    )
    growth = collect_column(queries.monthly_growth(spark, data_dir), "mom_growth_pct")
    assert growth == [None, 50, -100, None]


def test_leap_february_is_scaled_from_29_days(spark, market):
    data_dir = market(
        orders=[make_order("A", order_date="2024-02-03", order_value=2900)]
    )
    assert rows_of(queries.monthly_revenue_normalized(spark, data_dir)) == [
        ("2024-02", 2900, 29, 3000)
    ]


def test_pace_is_ratio_of_means_and_null_for_zero_distance(spark, market):
    data_dir = market(
        delivery_partners=[partner("P1"), partner("P2")],
        deliveries=[
            make_delivery("D1", minutes=10, distance_km=1),
            make_delivery("D2", minutes=30, distance_km=9),
            make_delivery("D3", partner_id="P2", distance_km=0),
        ],
    )
    paces = rows_of(
        queries.partner_efficiency(spark, data_dir), "partner_id", "mins_per_km"
    )
    assert paces == [("P2", None), ("P1", 4)]


def test_rating_tier_upper_bounds_are_inclusive(spark, market):
    tiers = {"3": "Poor", "3.7": "Average", "4.3": "Good", "5": "Excellent"}
    expected = {"0": None, **tiers, "5.1": None}
    data_dir = market(
        delivery_partners=map(partner, expected),
        deliveries=[
            make_delivery(f"{rating}-{n}", partner_id=rating, delivery_rating=rating)
            for rating in expected
            for n in range(3)
        ],
    )
    assert (
        dict(rows_of(jobs.partner_tiers(spark, data_dir), "partner_id", "tier"))
        == expected
    )


def test_median_is_computed_after_deduplication(spark, market):
    durations = [("D1", 10), ("D2", 10.1), ("D2", 10.1), ("D3", None)]
    data_dir = market(
        deliveries=[
            make_delivery(delivery_id, minutes=value)
            for delivery_id, value in durations
        ]
    )
    imputed_df = jobs.clean_facts(spark, data_dir).filter("was_filled")
    assert rows_of(imputed_df, "delivery_id", "delivery_time_minutes") == [
        ("D3", Decimal("10.05"))
    ]


def test_hour_at_80_percent_of_max_demand_is_peak(spark, market):
    counts = {"09": 10, "10": 8, "11": 7}
    data_dir = market(
        orders=[
            make_order(f"{hour}-{n}", order_time=f"{hour}:00:00")
            for hour, count in counts.items()
            for n in range(count)
        ]
    )
    assert collect_column(queries.hourly_demand(spark, data_dir), "is_peak") == [
        True,
        True,
        False,
    ]


def test_missing_weekdays_are_omitted_or_null(spark, market):
    data_dir = market(
        orders=[make_order("Mon"), make_order("Sun", order_date="2024-01-07")]
    )
    assert collect_column(queries.weekday_revenue(spark, data_dir), "day_of_week") == [
        "Sunday",
        "Monday",
    ]
    assert collect_column(queries.weekday_demand(spark, data_dir), "order_count") == [
        1,
        *[None] * 5,
        1,
    ]
    assert collect_column(queries.demand_heatmap(spark, data_dir), "h03") == [
        0,
        *[None] * 5,
        0,
    ]


def test_hotspots_average_all_trips_but_city_performance_only_delivered(spark, market):
    data_dir = market(
        customers=[CUSTOMER],
        orders=[make_order("A"), make_order("B", order_status="Failed")],
        deliveries=[make_delivery("D1", "A", 20), make_delivery("D2", "B", 60)],
    )
    assert collect_column(
        queries.city_performance(spark, data_dir), "avg_delivery_time_mins"
    ) == [20]
    assert rows_of(
        jobs.city_hotspots(spark, data_dir), "total_orders", "avg_del_time"
    ) == [(1, 40)]


def test_orphan_order_is_reported_and_excluded_from_city_revenue(spark, market):
    data_dir = market(
        customers=[CUSTOMER],
        orders=[make_order("A", customer_id="C9", restaurant_id=None)],
    )
    violations = rows_of(queries.foreign_key_violations(spark, data_dir))
    assert violations == [("food_orders", "A", "customer_id", "C9")]
    assert queries.city_revenue(spark, data_dir).isEmpty()


def test_rainy_festival_evening_increases_price_and_delivery_estimate(spark, market):
    restaurant_attrs = {
        "cuisine": "Biryani",
        "price_category": "Premium",
        "avg_prep_time_minutes": 20,
    }
    data_dir = market(
        restaurants=[restaurant("R1", **restaurant_attrs)],
        delivery_partners=[partner("P1")],
        calendar_days=[
            {"calendar_date": "2024-01-05", "event_multiplier": 1.2, "is_rainy": True}
        ],
        orders=[
            make_order(
                "A", order_date="2024-01-05", order_time="22:59:59", order_value=200.1
            )
        ],
        deliveries=[make_delivery("D1", "A", 50, distance_km=5)],
    )
    assert rows_of(queries.tag_peak_orders(spark, data_dir)) == [("A", 22, True, True)]
    price = rows_of(
        queries.adjust_order_value(spark, data_dir), "price_factor", "adjusted_value"
    )
    assert price == [(Decimal("1.65"), Decimal("330.16"))]
    estimate = collect_column(
        queries.estimate_delivery_time(spark, data_dir), "estimated_minutes"
    )
    assert estimate == [pytest.approx(21 + 12 * 1.3 * 1.1 + 2.5)]


def test_festival_calendar_covers_order_date_range_without_gaps(spark, market):
    data_dir = market(
        orders=[
            make_order("A", order_date="2024-10-29"),
            make_order("B", order_date="2024-11-01"),
        ]
    )
    orders = Marketplace.from_parquet(spark, data_dir).orders
    calendar = festivals.festival_calendar(orders, rainy_days=[date(2024, 10, 30)])
    assert rows_of(calendar, "event_name", "event_multiplier", "is_rainy") == [
        (None, None, False),
        ("Diwali", Decimal("1.20"), True),
        ("Diwali", Decimal("1.30"), False),
        ("Diwali", Decimal("1.45"), False),
    ]


def test_outlier_date_requires_date_range_and_unsupported_year_requires_custom_events(
    spark, market
):
    outlier_dir = market(
        orders=[make_order(day, order_date=day) for day in ("2025-10-20", "9999-12-31")]
    )
    custom_events = [festivals.Event("Fair", "%-06-02", 2)]
    for events in (festivals.FESTIVALS, custom_events):
        with pytest.raises(ValueError, match="9999-12-31"):
            queries.festival_demand_calendar(spark, outlier_dir, events)
    diwali = queries.festival_demand_calendar(
        spark, outlier_dir, last_day=date(2025, 10, 20)
    )
    assert rows_of(diwali, "demand_weight", "order_count") == [
        (pytest.approx(0.145), 1)
    ]

    unsupported_year_dir = market(orders=[make_order("A", order_date="2031-06-02")])
    with pytest.raises(ValueError, match="2019 to 2030"):
        queries.festival_demand_calendar(spark, unsupported_year_dir)
    rainy_fair = queries.festival_demand_calendar(
        spark, unsupported_year_dir, custom_events, [date(2031, 6, 2)]
    )
    assert collect_column(rainy_fair, "demand_weight") == [
        pytest.approx(0.10 * 2 * 1.1)
    ]


@pytest.mark.parametrize(
    "standardise", [labels.with_standard_labels, labels.ignoring_case]
)
@pytest.mark.parametrize(
    "statuses", [["delivered", "delivered", "Delivered"], ["DELIVERED"] * 3]
)
def test_canonical_spelling_is_used_even_if_rare_or_absent(
    spark, market, standardise, statuses
):
    data_dir = market(
        orders=[
            make_order(str(n), order_status=status) for n, status in enumerate(statuses)
        ]
    )
    orders = standardise(Marketplace.from_parquet(spark, data_dir)).orders
    assert collect_column(demand.peak_months(orders), "total_orders") == [3]


def test_ignoring_case_preserves_spaces_and_accents_regardless_of_locale(spark, market):
    cities = ["ÉLI", "éli", "eli", "éli ", None]
    data_dir = market(
        customers=[
            {"customer_id": str(n), "city": city} for n, city in enumerate(cities)
        ]
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        customers_df = labels.ignoring_case(
            Marketplace.from_parquet(spark, data_dir)
        ).customers
        assert collect_column(customers_df, "city") == ["éli", *cities[1:]]
    finally:
        locale.setDefault(original_locale)


def test_labels_use_most_frequent_spelling_across_tables(spark, market):
    data_dir = market(
        customers=[{"customer_id": "C1", "city": "ÉLAN "}, {"customer_id": "C2"}],
        restaurants=[restaurant("R1", city="Élan"), restaurant("R2", city="Élan")],
    )
    tables = labels.with_standard_labels(Marketplace.from_parquet(spark, data_dir))
    assert dict(rows_of(tables.customers, "customer_id", "city")) == {
        "C1": "Élan",
        "C2": None,
    }


def test_segments_tiers_and_weights_are_configurable(spark):
    order_attrs = {
        "customer_id": "C1",
        "restaurant_id": "R1",
        "order_status": "Delivered",
    }
    delivery_attrs = {
        "partner_id": "P1",
        "delivery_time_minutes": Decimal(20),
        "delivery_rating": Decimal(4),
    }
    tables = Marketplace.from_records(
        spark,
        customers=[CUSTOMER],
        restaurants=[restaurant("R1", rating=Decimal(4))],
        delivery_partners=[partner("P1", experience_years=Decimal(1))],
        orders=[{"order_id": "A", "order_value": Decimal(80), **order_attrs}],
        deliveries=[{"delivery_id": "D1", "order_id": "A", **delivery_attrs}],
    )
    trips = facts.order_trips(tables.orders, tables.deliveries)

    custom_segments = [
        Segment("Big", 1, 100),
        Segment("Small", 1, 50),
        Segment("Rest", 0),
    ]
    segments = customers.customer_segments(trips, tables.customers, custom_segments)
    assert collect_column(segments, "segment") == ["Small"]
    tiers = partners.partner_tiers(
        tables.deliveries, tables.partners, {"Low": 4, "High": 5}
    )
    assert collect_column(tiers, "tier") == ["Low"]
    speed_only_weights = restaurants.ScoreWeights(
        rating=0, orders=0, revenue=0, speed=1
    )
    scores = restaurants.restaurant_scores(
        trips, tables.restaurants, speed_only_weights
    )
    assert collect_column(scores, "performance_score") == [1]
