"""Tests for the models: holdout accuracy, no data leakage and valid output on edge-case data."""

import calendar
import json
import math
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest

from platewise import Marketplace
from platewise.models import queries
from platewise.models.evaluation import evaluate_probabilities
from platewise.models.rfm_clusters import cluster_customers
from tests import awkward
from tests.support import (
    make_delivery,
    make_order,
    rows_of,
    settings,
    fetch_sql_rows,
    collect_column,
)

TRIPS_SQL = """FROM (SELECT DISTINCT * FROM deliveries)
    JOIN (SELECT DISTINCT * FROM food_orders) USING (order_id)
    WHERE order_status = 'Delivered' AND distance_km NOTNULL AND delivery_time_minutes NOTNULL"""

# Per model: SQL for the expected non-prediction columns, and the valid prediction range.
SCORED_ROWS_SQL = {
    "delivery_time_model": (
        f"SELECT delivery_id, delivery_time_minutes {TRIPS_SQL} AND order_date >= '2024-10-01'",
        (-math.inf, math.inf),
    ),
    "cancellation_risk_model": (
        """SELECT DISTINCT order_id, coalesce(order_status = 'Cancelled', false)
           FROM food_orders WHERE order_date >= '2024-10-01'""",
        (0, 1),
    ),
    "churn_model": (
        """SELECT customer_id, NOT bool_or(order_date BETWEEN '2024-11-02' AND '2024-12-31')
           FROM food_orders JOIN customers USING (customer_id) WHERE order_status = 'Delivered'
           GROUP BY customer_id HAVING min(order_date) <= '2024-11-01'""",
        (0, 1),
    ),
    "daily_demand_forecast": (
        """SELECT city, day::DATE, count(DISTINCT order_id) FILTER (order_date = day)
           FROM food_orders JOIN customers USING (customer_id),
                generate_series(DATE '2024-12-04', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
           WHERE city NOTNULL GROUP BY ALL HAVING min(order_date) < '2024-12-04'""",
        (0, math.inf),
    ),
}

CANDIDATES_SQL = """
    WITH visits AS (
        SELECT DISTINCT customer_id, restaurant_id FROM food_orders
        SEMI JOIN customers USING (customer_id) SEMI JOIN restaurants USING (restaurant_id)
        WHERE order_status = 'Delivered' AND order_date < '2024-10-01')
    SELECT customer_id, list(restaurant_id ORDER BY diners DESC, restaurant_id)
    FROM customers JOIN restaurants USING (city)
    JOIN (SELECT restaurant_id, count(*) AS diners FROM visits GROUP BY ALL) USING (restaurant_id)
    ANTI JOIN visits USING (customer_id, restaurant_id)
    WHERE customer_id IN (SELECT customer_id FROM visits)
    GROUP BY customer_id"""


def run_with_accuracy(spark, name, data_dir, tmp_path):
    rows = rows_of(getattr(queries, name)(spark, data_dir, str(tmp_path)))
    return rows, json.loads((tmp_path / f"{name}.json").read_text())


def area_under_roc(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
def test_every_holdout_row_has_valid_prediction(spark, on_every_folder, name):
    statement, (low, high) = SCORED_ROWS_SQL[name]

    def check(data_dir):
        rows = rows_of(getattr(queries, name)(spark, data_dir))
        assert Counter(row[:-1] for row in rows) == Counter(
            fetch_sql_rows(data_dir, statement)
        )
        assert all(math.isfinite(row[-1]) and low <= row[-1] <= high for row in rows)

    on_every_folder(check)


def test_models_handle_empty_and_single_row_training_sets(spark, market):
    def predict(*days):
        data = market(
            customers=[{"customer_id": "C1", "city": "Avel"}],
            orders=[make_order(day, order_date=day) for day in days],
            deliveries=[make_delivery(day, day) for day in days],
        )
        return [
            rows_of(getattr(queries, name)(spark, data))[0][-1]
            for name in SCORED_ROWS_SQL
        ]

    *predictions, forecast = predict("2024-10-20")
    assert predictions == [None, None, 0.5] and 0 < forecast < 1
    *predictions, forecast = predict("2024-01-01", "2024-10-20")
    assert predictions == [30, 0, 0] and 0 < forecast < 1


@pytest.mark.parametrize(
    "name, first_unseen_day, key_length",
    [
        ("delivery_time_model", date(2024, 10, 1), 1),
        ("cancellation_risk_model", date(2024, 10, 1), 1),
        ("churn_model", date(2024, 11, 2), 1),
        ("daily_demand_forecast", date(2024, 12, 4), 2),
        ("restaurant_recommendations", date(2024, 10, 1), 2),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, market, awkward_dir, name, first_unseen_day, key_length
):
    tables = {
        table: list(reversed(rows)) for table, rows in awkward.generate_tables().items()
    }
    holdout = [
        row
        for row in tables["orders"]
        if (row["order_date"] or date.min) >= first_unseen_day
    ]
    if name == "delivery_time_model":
        holdout_ids = {row["order_id"] for row in holdout}
        for row in tables["deliveries"]:
            if (
                row["order_id"] in holdout_ids
                and row["delivery_time_minutes"] is not None
            ):
                row.update(delivery_time_minutes=77, delivery_rating=1)
    else:
        for row in holdout:
            row["order_status"] = "Cancelled"

    def predict(data_dir):
        result = getattr(queries, name)(spark, data_dir)
        return {row[:key_length]: row[-1] for row in rows_of(result)}

    assert predict(market(**tables)) == predict(awkward_dir)


def test_delivery_model_outperforms_linear_distance_baseline(
    spark, large_dir, tmp_path
):
    rows, metrics = run_with_accuracy(spark, "delivery_time_model", large_dir, tmp_path)
    query = f"SELECT distance_km::DOUBLE, delivery_time_minutes::DOUBLE {TRIPS_SQL} AND order_date"
    coefficients = np.polyfit(
        *np.array(fetch_sql_rows(large_dir, f"{query} < '2024-10-01'")).T, 1
    )
    km, minutes = np.array(fetch_sql_rows(large_dir, f"{query} >= '2024-10-01'")).T
    baseline_mae = np.abs(np.polyval(coefficients, km) - minutes).mean()
    model_mae = np.mean(
        [abs(float(actual) - predicted) for _, actual, predicted in rows]
    )
    assert metrics == pytest.approx(
        {"model_error": model_mae, "distance_line_error": baseline_mae}
    )
    assert model_mae <= 0.5 * baseline_mae


@pytest.mark.parametrize(
    "name, least_area, largest_bias",
    [("cancellation_risk_model", 0.65, 0.02), ("churn_model", 0.85, 0.07)],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path, name, least_area, largest_bias
):
    rows, metrics = run_with_accuracy(spark, name, large_dir, tmp_path)
    _, labels, scores = zip(*rows)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=1e-4
    )
    assert metrics["area_under_roc"] >= least_area
    assert abs(np.mean(scores) - np.mean(labels)) <= largest_bias


def test_area_under_roc_counts_a_tie_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (True, None)]
    metrics = evaluate_probabilities(
        spark.createDataFrame(rows, "y boolean, p double"), "y", "p"
    )
    assert rows_of(metrics) == [(0.875, 0.5, 0.5)]


def test_forecast_outperforms_mean_baseline(spark, large_dir, tmp_path):
    rows, metrics = run_with_accuracy(
        spark, "daily_demand_forecast", large_dir, tmp_path
    )
    baseline_sql = """SELECT city, count(DISTINCT order_id) / 28 FROM food_orders
        JOIN customers USING (customer_id)
        WHERE order_date BETWEEN '2024-11-06' AND '2024-12-03' GROUP BY city"""
    means = dict(fetch_sql_rows(large_dir, baseline_sql))
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - means.get(city, 0)) for city, _, actual, _ in rows
    )
    assert metrics == pytest.approx(
        {"model_error": error, "plain_mean_error": baseline_error}
    )
    assert error <= 0.7 * baseline_error


def test_recommends_up_to_five_unvisited_local_restaurants_per_customer(
    spark, on_every_folder
):
    on_every_folder(partial(check_recommendations, spark))


def check_recommendations(spark, data_dir):
    recommendations = defaultdict(dict)
    rows = rows_of(queries.restaurant_recommendations(spark, data_dir))
    for customer, rank, restaurant in rows:
        recommendations[customer][restaurant] = rank
    candidates = dict(fetch_sql_rows(data_dir, CANDIDATES_SQL))
    assert len(rows) == sum(min(5, len(pool)) for pool in candidates.values())
    for customer, pool in candidates.items():
        assert set(recommendations[customer]) <= set(pool)
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(5, len(pool)) + 1)
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir, tmp_path):
    rows, metrics = run_with_accuracy(
        spark, "restaurant_recommendations", large_dir, tmp_path
    )
    holdout_sql = """SELECT customer_id, restaurant_id FROM food_orders
        WHERE order_status = 'Delivered' AND order_date >= '2024-10-01'"""
    holdout = set(fetch_sql_rows(large_dir, holdout_sql))
    hits = sum((customer, restaurant) in holdout for customer, _, restaurant in rows)
    popular = fetch_sql_rows(
        large_dir, f"SELECT who, options[:5] FROM ({CANDIDATES_SQL}) t (who, options)"
    )
    baseline_hits = sum(
        (customer, r) in holdout for customer, pool in popular for r in pool
    )
    assert metrics == {"model_hits": hits, "most_popular_hits": baseline_hits}
    assert hits >= 2 * baseline_hits


def test_delay_attribution_matches_closed_form_solution(spark, on_every_folder):
    on_every_folder(partial(check_delay_attribution, spark))


def check_delay_attribution(spark, data_dir):
    result = {
        row[:2]: row[2:] for row in rows_of(queries.delay_attribution(spark, data_dir))
    }
    trips = fetch_sql_rows(
        data_dir,
        f"""SELECT restaurant_id, partner_id, distance_km::DOUBLE, delivery_time_minutes::DOUBLE
            {TRIPS_SQL} AND restaurant_id NOTNULL AND partner_id NOTNULL""",
    )
    pairs = [[("restaurant", trip[0]), ("partner", trip[1])] for trip in trips]
    counts = Counter(account for pair in pairs for account in pair)
    assert {account: count for account, (count, _) in result.items()} == counts
    if not trips:
        return

    column_index = {account: column for column, account in enumerate(counts)}
    design = np.zeros((len(trips), len(counts)))
    for row, pair in enumerate(pairs):
        design[row, [column_index[account] for account in pair]] = 1
    km, minutes = np.array([trip[2:] for trip in trips]).T
    residuals = minutes - np.polyval(np.polyfit(km, minutes, 1), km)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(counts)), design.T @ residuals
    )
    adjusted = [result[account][1] for account in counts]
    assert adjusted == pytest.approx(minutes.mean() + effects, rel=1e-3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "large_dir"])
def test_clusters_are_compact_converged_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = Marketplace.from_parquet(spark, data_dir).orders
    rows = sorted(rows_of(cluster_customers(orders)))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows == sorted(rows_of(cluster_customers(orders.repartition(5))))
    assert [row[:-1] for row in rows] == fetch_sql_rows(
        data_dir,
        """SELECT customer_id, max(max(order_date)) OVER () + 1 - max(order_date), count(*),
                  coalesce(sum(order_value), 0)
           FROM (SELECT DISTINCT * FROM food_orders)
           WHERE order_status = 'Delivered' AND order_date NOTNULL AND customer_id NOTNULL
           GROUP BY customer_id ORDER BY customer_id""",
    )

    recency, frequency, spend, cluster = np.array(
        [row[1:] for row in rows], dtype=float
    ).T
    points = np.c_[recency, np.log(frequency), np.log1p(np.maximum(spend, 0))]
    points = (points - points.min(0)) / np.ptp(points, axis=0)
    masks = [cluster == cluster_no for cluster_no in (1, 2, 3, 4)]
    mean_spends = [spend[mask].mean() for mask in masks]
    assert mean_spends == sorted(mean_spends, reverse=True)

    sq_distances = np.array(
        [((points - points[mask].mean(0)) ** 2).sum(1) for mask in masks]
    )
    assigned_sq_distances = (sq_distances * masks).sum(0)
    assert np.mean(assigned_sq_distances <= sq_distances.min(0)) >= 0.99
    assert assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize(
    "spends, clusters",
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([5, 9, 5], [2, 1, 2]),
        ([1, 900, 900.01, 901], [4, 3, 2, 1]),
    ],
)
def test_small_input_yields_one_cluster_per_distinct_point(
    spark, market, spends, clusters
):
    orders = [
        make_order(f"O{i}", customer_id=f"C{i}", order_value=v)
        for i, v in enumerate(spends)
    ]
    result = queries.customer_rfm_clusters(spark, market(orders=orders))
    assert collect_column(result.orderBy("customer_id"), "cluster_no") == clusters


def test_large_input_with_four_close_points_yields_four_clusters(spark):
    orders = spark.range(120_000).selectExpr(
        "string(id) AS order_id",
        "string(id) AS customer_id",
        "DATE '2024-01-01' AS order_date",
        "CAST(array(1, 900, 905, 910)[int(id % 4)] AS decimal(10, 2)) AS order_value",
        "'Delivered' AS order_status",
    )
    sizes = cluster_customers(orders).groupBy("cluster_no", "monetary").count()
    assert sorted(rows_of(sizes)) == [
        (n, v, 30_000) for n, v in enumerate([910, 905, 900, 1], 1)
    ]


def test_demand_factors_match_closed_form_ridge_solution(spark, on_every_folder):
    def check(data_dir: str) -> None:
        result = {
            row[:2]: row[2:]
            for row in rows_of(queries.fit_demand_factors(spark, data_dir))
        }
        days = fetch_sql_rows(
            data_dir,
            """SELECT calendar_date, event_name, is_rainy,
                      avg(event_multiplier) OVER (PARTITION BY event_name),
                      (SELECT count(DISTINCT order_id) FROM food_orders
                       WHERE order_date = calendar_date)
               FROM calendar_days ORDER BY calendar_date""",
        )
        if not days:
            assert not result
            return
        planned = {("event", day[1]): day[3] for day in days if day[1] is not None}
        names = [("base", None), ("rain", None), ("growth", None), *planned]
        names += [("weekday", name) for name in calendar.day_name]
        design = np.zeros((len(days), len(names)))
        for row, (day, event, is_rainy, _, _) in zip(design, days):
            row[:] = [
                name in (("event", event), ("weekday", f"{day:%A}")) for name in names
            ]
            growth = (day - days[0][0]).days / ((days[-1][0] - days[0][0]).days + 1)
            row[:3] = 1, bool(is_rainy), growth
        ridge_penalty = np.diag([0] + [0.001] * (len(names) - 1))
        log_demand = np.log1p([day[4] for day in days])
        fitted = np.exp(
            np.linalg.solve(design.T @ design + ridge_penalty, design.T @ log_demand)
        )
        assert result == {
            n: pytest.approx((f, planned.get(n))) for n, f in zip(names, fitted)
        }

    on_every_folder(check)
