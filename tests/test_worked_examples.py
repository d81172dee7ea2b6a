"""Check the analyses against hand-calculated results for a small marketplace dataset."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from platewise.jobs import queries as jobs
from platewise.plans import queries
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_order,
    rows_of,
    update,
    write_tables,
)


def make_record(columns: str, *values) -> dict:
    return dict(zip(columns.split(), values, strict=True))


CUSTOMER_COLUMNS = """customer_id customer_name city signup_date loyalty_tier avg_order_value
              preferred_payment_method"""
RESTAURANT_COLUMNS = "restaurant_id restaurant_name city cuisine rating"
PARTNER_COLUMNS = (
    "partner_id partner_name city experience_years vehicle_type join_date avg_rating"
)
DAY = "calendar_date event_name event_multiplier is_rainy"

INPUT_TABLES = {
    "customers": [
        make_record(
            CUSTOMER_COLUMNS, "C1", "Asha", "Avel", "2023-01-01", "Gold", 100, "UPI"
        ),
        make_record(
            CUSTOMER_COLUMNS, "C2", "Bo", "Brin", "2024-01-02", "Gold", 300, None
        ),
        make_record(CUSTOMER_COLUMNS, "C3", "Cy", None, None, None, None, None),
    ],
    "restaurants": [
        make_record(RESTAURANT_COLUMNS, "R1", "Wok", "Avel", "Thai", 4),
        make_record(RESTAURANT_COLUMNS, "R2", "Oven", "Brin", "Pizza", 3),
    ],
    "delivery_partners": [
        make_record(PARTNER_COLUMNS, "P1", "Dev", "Avel", 2, "Bike", "2023-01-01", 5),
        make_record(
            PARTNER_COLUMNS, "P2", "Eli", "Avel", 1, "Scooter", "2024-01-02", 0
        ),
    ],
    "orders": [
        make_order("A", order_date="2023-12-31"),
        *[make_order("B", order_value=200, order_time="12:00:00", payment_method=None)]
        * 2,
        make_order("C", order_date="2024-03-01", restaurant_id="R2", order_value=None),
        make_order(
            "D",
            customer_id="C2",
            restaurant_id="R2",
            order_value=700,
            order_time="12:30:00",
        ),
        make_order(
            "E", customer_id="C2", order_date="2024-01-02", order_status="Cancelled"
        ),
    ],
    "deliveries": [
        *[make_delivery("D1", "A", 45, delivery_rating=5, restaurant_rating=4)] * 2,
        make_delivery("D2", "B", 60, delivery_rating=4, restaurant_rating=4.1),
        make_delivery("D3", "B", 61, partner_id="P2", distance_km=6),
        make_delivery("D4", "D", None, partner_id="P2", delivery_rating=3),
        make_delivery("D5", "E", 20, restaurant_rating=1),
    ],
    "calendar_days": [
        make_record(DAY, "2024-01-01", "New Year", 1.5, None),
        make_record(DAY, "2024-01-02", None, None, True),
    ],
}

# Maps each query to (columns to compare, all expected rows). The median delivery time is 52.5 minutes.
EXPECTED_RESULTS = {
    "order_consistency_audit": (
        "order_id issue delivery_count",
        [
            ("B", "several_deliveries", 2),
            ("B", "before_partner_joined", 2),
            ("C", "no_delivery", 0),
            ("C", "city_mismatch", 0),
            ("D", "before_signup", 1),
            ("D", "before_partner_joined", 1),
            ("E", "rated_not_delivered", 1),
            ("E", "city_mismatch", 1),
        ],
    ),
    "table_profile": (
        "table_name row_count column_count",
        [
            ("customers", 3, 7),
            ("restaurants", 2, 7),
            ("delivery_partners", 2, 7),
            ("food_orders", 6, 8),
            ("deliveries", 6, 7),
        ],
    ),
    "payment_breakdown": (
        "payment_method total_orders total_revenue pct_of_orders",
        [("UPI", 4, 900.0, 66.67), (None, 2, 400.0, 33.33)],
    ),
    "cuisine_performance": (
        "cuisine total_orders total_revenue avg_order_value",
        [("Thai", 3, 500.0, 166.67), ("Pizza", 2, 700.0, 700.0)],
    ),
    "top_customers": (
        "customer_id total_orders total_spent avg_order_value",
        [("C1", 4, 500.0, 166.67), ("C2", 1, 700.0, 700.0)],
    ),
    "vehicle_performance": (
        "vehicle_type total_deliveries avg_delivery_time_mins avg_distance_km avg_rating",
        [("Bike", 4, 42.5, 3.0, 4.67), ("Scooter", 2, 61.0, 4.5, 3.0)],
    ),
    "delivered_orders": (
        "order_id delivery_id delivery_time_minutes order_hour order_month day_of_week",
        [
            ("A", "D1", 45.0, 10, "2023-12", "Sunday"),
            ("B", "D2", 60.0, 12, "2024-01", "Monday"),
            ("B", "D3", 61.0, 12, "2024-01", "Monday"),
            ("C", None, None, 10, "2024-03", "Friday"),
            ("D", "D4", 52.5, 12, "2024-01", "Monday"),
        ],
    ),
    "cuisine_share": (
        "cuisine order_count share_pct",
        [("Pizza", 2, 40.0), ("Thai", 3, 60.0)],
    ),
    "restaurant_leaderboard": (
        "label revenue revenue_thousands",
        [("Wok\n(Thai)", 500.0, 0.5), ("Oven\n(Pizza)", 700.0, 0.7)],
    ),
    "partner_workload": (
        "partner_id total_deliveries avg_delivery_time avg_rating",
        [("P1", 3, 125 / 3, 4.5), ("P2", 2, 56.75, 3.0)],
    ),
    # Including duplicates, Wok leads on every metric. Oven has no delivery times, so its score is null.
    "top_scored_restaurants": (
        "rank label performance_score",
        [(1, "Wok (Avel)", 1.0), (2, "Oven (Brin)", None)],
    ),
    "segment_distribution": (
        "segment customer_count share_pct",
        [("Occasional", 1, 50.0), ("At Risk", 1, 50.0)],
    ),
    "segment_spend_density": (
        "segment frequency from_spend customer_count",
        [("Occasional", 7, 1000, 1), ("At Risk", 1, 500, 1)],
    ),
    "distance_time_density": (
        "from_km from_minutes delivery_count",
        [(3, 20, 1), (3, 44, 1), (3, 52, 1), (3, 60, 1), (6, 60, 1)],
    ),
    "experience_vs_rating": (
        "tier experience_years avg_rating delivery_count",
        [("Poor", 1.0, 3.0, 2), ("Excellent", 2.0, 14 / 3, 4)],
    ),
    "loyalty_order_value": (
        "loyalty_tier customer_count stored_avg_order_value order_count actual_avg_order_value",
        [("Gold", 2, 200.0, 5, 275.0), (None, 1, None, 0, None)],
    ),
    "rating_comparison": (
        "basis partner_ratings partner_mean restaurant_ratings restaurant_mean",
        [("stored", 2, 2.5, 2, 3.5), ("per_delivery", 3, 4.0, 3, 9.1 / 3)],
    ),
    "city_revenue_concentration": (
        "city city_rank revenue share_pct cumulative_pct",
        [("Brin", 1, 700.0, 70.0, 70.0), ("Avel", 2, 300.0, 30.0, 100.0)],
    ),
    "cohort_retention": (
        "cohort_month months_since active_customers cohort_size retention_pct",
        [("2023-12", months_since, 1, 1, 100.0) for months_since in (0, 1, 3)]
        + [("2024-01", 0, 1, 1, 100.0)],
    ),
    "segment_migration": (
        "from_segment to_segment customer_count from_spend to_spend",
        [
            ("At Risk", "Occasional", 1, 100.0, 200.0),
            ("Inactive", "At Risk", 1, 0.0, 700.0),
        ],
    ),
    "customer_habits": (
        """customer_id order_count favourite_restaurant_id favourite_cuisine median_gap_days
           preferred_payment_pct""",
        [("C1", 3, "R1", "Thai", 30.5, 200 / 3), ("C2", 1, "R2", "Pizza", None, None)],
    ),
    "city_month_top_restaurants": (
        "city month market_rank restaurant_name order_count revenue share_pct",
        [
            ("Avel", "2023-12", 1, "Wok", 1, 100.0, 100.0),
            ("Avel", "2024-01", 1, "Wok", 1, 200.0, 100.0),
            ("Avel", "2024-03", 1, "Oven", 1, 0.0, None),
            ("Brin", "2024-01", 1, "Oven", 1, 700.0, 100.0),
        ],
    ),
    # Demand weights are 0.10 x 1.5 for Monday and 0.11 x 1.2 x 1.1 for Tuesday.
    "demand_calendar": (
        "calendar_date demand_weight expected_share order_count actual_share",
        [
            (date(2024, 1, 1), 0.15, 0.15 / 0.2952, 2, 2 / 3),
            (date(2024, 1, 2), 0.1452, 0.1452 / 0.2952, 1, 1 / 3),
        ],
    ),
    "lateness_rating_impact": (
        "band delivery_count rated_count expected_rating actual_rating rating_gap",
        [
            ("on_time", 1, 1, 4.25, 5.0, 0.75),
            ("late", 1, 1, 3.7, 4.0, 0.3),
            ("very_late", 1, 0, 3.35, None, None),
        ],
    ),
    "rain_peak_impact": (
        "is_rainy is_event is_peak order_count cancel_pct avg_order_value avg_delivery_minutes",
        [
            (False, True, True, 2, 0.0, 450.0, 60.5),
            (True, False, False, 1, 100.0, None, None),
        ],
    ),
    "approx_delivery_time_percentiles": (
        "city order_hour delivery_count p50_minutes p90_minutes p99_minutes",
        [("Avel", 10, 1, 45.0, 45.0, 45.0), ("Avel", 12, 2, 60.0, 61.0, 61.0)],
    ),
    "peak_delivery_load": (
        "city order_date trip_count peak_trips peak_time partner_count",
        [
            ("Avel", date(2023, 12, 31), 1, 1, "10:00:00", 1),
            ("Avel", date(2024, 1, 1), 2, 2, "12:00:00", 1),
            ("Brin", date(2024, 1, 2), 1, 1, "10:00:00", 0),
        ],
    ),
    # Order C is placed exactly 60 days after order B.
    "reorder_after_experience": (
        "experience is_returning order_count reordered_count reorder_pct",
        [
            ("on_time", False, 1, 1, 100.0),
            ("very_late", True, 1, 1, 100.0),
            ("untimed", True, 1, 0, 0.0),
            ("untimed", False, 1, 0, 0.0),
            ("cancelled", True, 1, 0, 0.0),
        ],
    ),
    "refresh_profile_figures": (
        "account_id old_value value_count new_value",
        [
            ("C1", 100.0, 2, 150.0),
            ("C2", 300.0, 1, 700.0),
            ("C3", None, 0, None),
            ("R1", 4.0, 2, 4.1),
            ("R2", 3.0, 0, 3.0),
            ("P1", 5.0, 2, 4.5),
            ("P2", 0.0, 1, 3.0),
        ],
    ),
}


def assert_rows(result_df, columns: str, expected: list[tuple]) -> None:
    rows = rows_of(result_df, *columns.split())
    normalized_rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    assert_same_rows(normalized_rows, expected)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, example_dir, name):
    query = getattr(queries, name, None) or getattr(jobs, name)
    assert_rows(query(spark, example_dir), *EXPECTED_RESULTS[name])


def test_detects_type_and_primary_key_violations(spark, market):
    # The data errors in these CSV lines are synthetic.
    lines = [
        "header",
        "R1,,,,1.5,99.96,",
        '"R1",,,,1.5,99.96,',
        "R2,,,,7,4.44,",
        "R2,,,,7,4.4,",
    ]
    lines += [",,,,,,", "R3,too,short", "R3,,,,,,", f"{'é' * 21},,,,,,"]
    metadata = {"table_name": "restaurants", "file_name": "r.csv"}
    rows = [
        {**metadata, "line_id": n, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]
    data_dir = market(export_lines=rows)
    numeric_violations = [
        ("avg_prep_time_minutes", "bad_number"),
        ("rating", "out_of_range"),
    ]
    assert_rows(
        queries.type_violations(spark, data_dir),
        "line_id column_name problem",
        [(n, *v) for n in (2, 3) for v in numeric_violations]
        + [(9, "restaurant_id", "too_long")],
    )
    assert_rows(
        queries.primary_key_violations(spark, data_dir),
        "key_value line_count variant_count",
        [("R1", 2, 1), ("R2", 2, 2), (None, 1, 1)],
    )


def test_peak_load_handles_overnight_trips_and_exclusive_end_times(spark, market):
    trips = [("01", "23:30:00", 60), ("01", "23:59:54", 0.2), ("01", "23:00:00", 30)]
    trips += [("02", "00:30:00", 3000), ("04", "01:00:00", 1)]
    data_dir = market(
        customers=INPUT_TABLES["customers"],
        orders=[
            make_order(str(n), order_date=f"2024-01-{day}", order_time=time)
            for n, (day, time, _) in enumerate(trips)
        ],
        deliveries=[
            make_delivery(str(n), str(n), trip[2]) for n, trip in enumerate(trips)
        ],
    )
    assert_rows(
        queries.peak_delivery_load(spark, data_dir),
        "trip_count peak_trips peak_time",
        [(3, 2, "23:59:54"), (1, 2, "00:00:00"), (1, 2, "01:00:00")],
    )


def test_version_history_tracks_updated_deleted_and_restored_order(spark, market):
    updates = [
        update(1, "A", "2024-02-01"),
        update(2, "A", "2024-02-02", order_value=1),
        update(3, "A", "2024-02-02", order_value=2),
        update(4, "A", "2024-02-04", order_value=2),
        # This late-arriving update means the February 4 update is no longer a no-op.
        update(9, "A", "2024-02-03", order_value=3, received_at="2024-03-01"),
        update(5, "A", "2024-02-05", is_deleted=True),
        update(6, "A", "2024-02-06", order_value=2),
        update(7, "B", "2024-02-06", is_deleted=True),
    ]
    history_df = jobs.order_version_history(
        spark, market(orders=[make_order("A")], order_updates=updates)
    )

    def to_local_ts(day: int | None) -> datetime | None:
        return day and datetime(2024, 2, day, tzinfo=timezone.utc).astimezone().replace(
            tzinfo=None
        )

    versions = [(None, 2, 100.0), (2, 3, 2.0), (3, 4, 3.0), (4, 5, 2.0), (6, None, 2.0)]
    expected = [
        (n, to_local_ts(start), to_local_ts(end), value)
        for n, (start, end, value) in enumerate(versions, 1)
    ]
    assert_rows(history_df, "version_no valid_from valid_to order_value", expected)
