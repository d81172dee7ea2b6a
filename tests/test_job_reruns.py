"""Tests for batch job outputs, idempotent reruns and recovery from interrupted runs."""

import csv
import random
from collections import Counter
from datetime import date, datetime

import pytest

from platewise import Marketplace
from platewise.jobs import queries, reports
from platewise.jobs.cleaning import clean_facts
from platewise.jobs.export import export_to_csv, export_to_database
from platewise.jobs.fact_table import OrderFactTable
from platewise.jobs.load import load_database
from platewise.jobs.order_history import OrderHistory
from platewise.jobs.order_store import (
    OrderStore,
    split_by_arrival_time,
    restaurant_monthly_revenue,
)
from platewise.jobs.profiles import refresh_profiles
from platewise.schema import CORE_TABLES
from platewise.sources import files
from platewise.sources.catalog import Database
from platewise.sources.monthly_table import MonthlyTable
from platewise.sql_text import load_sql_statements
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    make_delivery,
    make_order,
    rows_of,
    settings,
    stop_at,
    update,
    collect_column,
)

STATEMENTS = load_sql_statements("platewise.jobs")

# Export lines with synthetic errors, each paired with its expected load outcome.
EXPORTS = {
    "customers": [
        # Deduplication keeps the line that sorts first, and a quote sorts before a letter.
        ("C1,Asha,,,,5,", "repeated"),
        ('"C1",Asha,"",,,5.001,', "loaded"),
        ("C2,Bo,,,,,", "key_conflict"),
        ("C2,Bo ,,,,,", "key_conflict"),
        (",Nobody,,,,,", "missing_key"),
        (",Nobody,,,,lots,", "bad_value"),
    ],
    "restaurants": [("R1,,,,,,", "loaded"), ("R2,,,", "malformed")],
    "delivery_partners": [],
    "orders": [
        ("O1,C1,R1,,,,,", "loaded"),
        ("O2,C2,R1,,,,,", "orphan"),
        ("O3,,,,,,,", "loaded"),
    ],
    "deliveries": [
        ("D1,O1,,,,,", "loaded"),
        ("D2,O2,,,,,", "orphan"),
        ("D3,O1,P1,,,,", "orphan"),
    ],
}


def read_csv_rows(directory) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_load_quarantines_with_reasons_and_recovers_from_interruption(spark, tmp_path):
    for table in CORE_TABLES:
        lines = [",".join(table.columns), *(line for line, _ in EXPORTS[table.name])]
        (tmp_path / f"{table.name}.csv").write_text("\n".join(lines))
    location = str(tmp_path / "it's a database")
    with stop_at(Database, "save", call=3):
        load_database(spark, str(tmp_path), "loaded", location)

    report = load_database(spark, str(tmp_path), "loaded", location)

    outcomes = [(name, *line) for name, lines in EXPORTS.items() for line in lines]
    quarantine = rows_of(
        spark.table("loaded.quarantine"), "table_name", "line_text", "reason"
    )
    assert_same_rows(quarantine, [entry for entry in outcomes if entry[2] != "loaded"])
    assert sorted(collect_column(spark.sql("FROM loaded.orders"), "order_id")) == [
        "O1",
        "O3",
    ]
    for row in report.collect():
        counts = Counter(outcome for _, outcome in EXPORTS[row["table_name"]])
        assert row["data_lines"] == counts.total() == sum(row[2:])
        assert all(row[outcome] == count for outcome, count in counts.items())

    Database(spark, "found_again").attach(location)
    assert Marketplace.from_database(spark, "found_again").deliveries.count() == 1


def test_arbitrary_file_names_are_supported_and_preserved(spark, market):
    names = ["ऑर्डर_निर्यात_जनवरी_२०२४.csv", "n" * 300, "../a/b=c%20*.csv", "", "007"]
    lines = [
        {
            "table_name": "orders",
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for name in names
        for line_no, text in enumerate(["header", "O1,,,,,,,"], 1)
    ]
    data = market(export_lines=[{"line_id": n, **line} for n, line in enumerate(lines)])
    assert sorted(
        collect_column(queries.read_order_files(spark, data), "file_name")
    ) == sorted(names)
    rejected = rows_of(queries.quarantined_lines(spark, data), "file_name", "reason")
    assert sorted(rejected) == [(name, "repeated") for name in sorted(names)[1:]]


def test_cleaning_reports_removed_duplicates_and_is_idempotent(spark, market, tmp_path):
    data = market(
        orders=[make_order("A", order_value=None)] * 3 + [make_order("B")],
        deliveries=[make_delivery("D1", "A", 10)] * 2
        + [make_delivery("D2", "A", None)],
    )
    first_run = queries.clean_facts(spark, data, str(tmp_path))
    removed = [
        list(row.values())
        for row in read_csv_rows(tmp_path / "clean" / "duplicates_removed")
    ]
    assert removed == [["orders", "4", "2"], ["deliveries", "3", "1"]]

    orders = spark.read.parquet(str(tmp_path / "clean" / "clean_orders"))
    assert orders.count() == 2
    second_run = clean_facts(orders, first_run).deliveries
    assert_same_rows(
        rows_of(second_run.drop("was_filled")), rows_of(first_run.drop("was_filled"))
    )


def test_business_report_overwrites_output_of_interrupted_run(
    spark, tiny_dir, tmp_path
):
    export_to_database(spark, Marketplace.from_parquet(spark, tiny_dir), "reported")
    with stop_at(reports, "write_csv", call=17):
        reports.business_report(
            spark, "reported", str(tmp_path), as_of=date(2030, 1, 1)
        )
    summary = reports.business_report(
        spark, "reported", str(tmp_path), as_of=date(2000, 1, 1)
    )
    counts = dict(rows_of(summary, "result_name", "row_count"))
    assert counts == {
        path.name: len(read_csv_rows(path)) for path in tmp_path.iterdir()
    }
    assert (len(counts), counts["churn_risk"]) == (17, 0)


def test_advanced_report_preserves_sort_order_across_part_files(
    spark, tiny_dir, tmp_path
):
    export_to_csv(
        spark, Marketplace.from_parquet(spark, tiny_dir), str(tmp_path / "in")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.advanced_report(spark, str(tmp_path / "in"), str(tmp_path))
    assert len(list((tmp_path / "partner_tiers").glob("*.csv"))) > 1
    ranks = [int(row["rank"]) for row in read_csv_rows(tmp_path / "restaurant_scores")]
    assert ranks == list(range(1, len(ranks) + 1))
    ratings = [
        float(row["avg_rating"] or 0)
        for row in read_csv_rows(tmp_path / "partner_tiers")
    ]
    assert ratings == sorted(ratings, reverse=True)


def test_rebuild_month_overwrites_only_target_partition(spark, market, tmp_path):
    def make_tables(value, *days):
        orders = [
            make_order(str(day), order_date=day, order_value=value) for day in days
        ]
        trips = [
            make_delivery(f"{day} {n}", str(day), 10 * n)
            for day in days
            for n in range(value)
        ]
        return Marketplace.from_parquet(
            spark, market(orders=orders, deliveries=trips * 2)
        )

    table = OrderFactTable(spark, str(tmp_path))
    table.build(make_tables(1, "2024-01-31", "2024-02-29", "2024-03-01", None))
    january_files = {name for name in list_data_files(tmp_path) if "=2024-01" in name}
    corrected = make_tables(2, "2024-01-31", "2024-02-29", None)
    for month in ("2024-02", "2024-03", None):
        table.rebuild_month(corrected, month)
    values = rows_of(table.read(), "order_month", "order_value", "delivery_count")
    assert_same_rows(values, [("2024-01", 1, 1), ("2024-02", 2, 2), (None, 2, 2)])
    assert january_files and january_files <= list_data_files(tmp_path)

    rebuilt = rows_of(table.read().filter("order_month = '2024-02'"))
    table.build(corrected)
    assert rebuilt == rows_of(table.read().filter("order_month = '2024-02'"))


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the same store, simulating an application restart."""

    def _open_store():
        revenue = restaurant_monthly_revenue(spark, str(tmp_path / "revenue"))
        return OrderStore(spark, str(tmp_path / "orders"), [revenue]), revenue

    return _open_store


def test_store_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, open_store
):
    tables = Marketplace.from_parquet(spark, awkward_dir)
    store, revenue = open_store()
    store.start_from(tables.orders)
    early, late = split_by_arrival_time(tables.order_updates, 2)
    for batch in (late, early, late):
        store.apply(batch)
    store.start_from(tables.orders)
    assert_matches_sql(store.read(), awkward_dir, STATEMENTS["merge_order_updates"])
    full_refresh_sql = STATEMENTS["refresh_restaurant_monthly_revenue"]
    assert_matches_sql(revenue.read(), awkward_dir, full_refresh_sql)


@pytest.mark.parametrize(
    "moment", ["after orders", "before note", "torn note", "in swap", "after swap"]
)
def test_interrupted_batch_recovers_without_data_loss(
    spark, market, open_store, tmp_path, moment
):
    days = {
        "moved": "01-05",
        "stays": "02-05",
        "withdrawn": "02-06",
        "far away": "06-01",
    }
    data = market(
        orders=[
            make_order(order_id, order_date=f"2024-{day}")
            for order_id, day in days.items()
        ],
        order_updates=[
            update(1, "moved", "2024-03-01", order_date="2024-03-01"),
            update(2, "withdrawn", "2024-03-01", is_deleted=True, order_date=None),
        ],
    )
    tables = Marketplace.from_parquet(spark, data)
    store, _ = open_store()
    store.start_from(tables.orders)
    initial_files = list_data_files(tmp_path / "orders" / "start")
    june_files = {
        name for name in list_data_files(tmp_path / "revenue") if "=2024-06" in name
    }

    failure_points = {
        "after orders": (files, "write_text", 1),
        "before note": (files, "write_text", 2),
        "torn note": (files, "write_text", 2),
        "in swap": (MonthlyTable, "replace_months", 1),
        "after swap": (files, "write_text", 3),
    }
    with stop_at(*failure_points[moment]):
        store.apply(tables.order_updates)
    if moment == "torn note":
        (tmp_path / "orders" / "_journal" / "staged.json").touch()
    if moment == "in swap":
        (tmp_path / "revenue" / "month=2024-02").rename(tmp_path / "lost in the swap")

    store, revenue = open_store()
    store.start_from(tables.orders)
    store.apply(tables.order_updates)
    assert sorted(collect_column(store.read(), "order_id")) == [
        "far away",
        "moved",
        "stays",
    ]
    monthly_counts = sorted(rows_of(revenue.read(), "month", "order_count"))
    assert monthly_counts == [("2024-02", 1), ("2024-03", 1), ("2024-06", 1)]
    assert june_files and june_files <= list_data_files(tmp_path / "revenue")
    assert initial_files and initial_files == list_data_files(
        tmp_path / "orders" / "start"
    )


def test_history_handles_out_of_order_batches_after_interruption(
    spark, awkward_dir, tmp_path
):
    tables = Marketplace.from_parquet(spark, awkward_dir)
    history = OrderHistory(spark, str(tmp_path))
    history.start_from(tables.orders)
    early, late = split_by_arrival_time(tables.order_updates, 2)
    with stop_at(files, "write_text", call=2):
        history.apply(early)
    for batch in (late, early, late):
        history.apply(batch)
    assert_matches_sql(history.read(), awkward_dir, STATEMENTS["order_version_history"])
    snapshot_sql = (
        f"SELECT * EXCLUDE last_update_id FROM ({STATEMENTS['merge_order_updates']})"
    )
    assert_matches_sql(history.as_of(datetime(9000, 1, 1)), awkward_dir, snapshot_sql)


def test_single_order_history_is_correct_across_partitions(spark, market):
    rng = random.Random(3)
    changes = [
        update(
            n,
            "A",
            f"{2000 + n}-01-01",
            rng.random() < 0.2,
            order_value=rng.choice([1, 1, 2]),
        )
        for n in range(100)
    ]
    changes += [
        update(n, "A", f"{2000 + n}-01-01", order_value=n // 199)
        for n in range(100, 200)
    ]
    data = market(orders=[make_order("A")], order_updates=changes)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history = queries.order_version_history(spark, data)
    assert_matches_sql(history, data, STATEMENTS["order_version_history"])


def test_refresh_profiles_is_idempotent_and_refuses_to_overwrite_input(
    spark, tiny_dir, tmp_path
):
    tables = Marketplace.from_parquet(spark, tiny_dir)
    output_dir = str(tmp_path / "once")
    with stop_at(files, "check_replaceable", call=3):
        refresh_profiles(spark, tables, output_dir)
    refresh_profiles(spark, tables, output_dir)
    written = Marketplace.from_parquet(spark, output_dir)
    unchanged = (
        dataset.customers.drop("avg_order_value") for dataset in (written, tables)
    )
    assert_same_rows(*map(rows_of, unchanged))

    refreshed = Marketplace(lambda table: (tables if table.parents else written)[table])
    second_run = refresh_profiles(spark, refreshed, str(tmp_path / "twice"))
    assert second_run.filter("old_value IS DISTINCT FROM new_value").isEmpty()
    with pytest.raises(FileExistsError, match="table to refresh"):
        refresh_profiles(spark, refreshed, output_dir)
