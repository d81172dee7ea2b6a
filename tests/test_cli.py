"""End-to-end tests for the command-line interface."""

import pytest

from platewise import Marketplace
from platewise.cli import main, get_query_registry
from platewise.jobs.export import export_to_csv
from platewise.schema import CALENDAR_DAYS, CUSTOMERS, ORDERS
from tests.support import list_data_files, make_order, rows_of, write_table


def test_list_names_and_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_query_registry())
    assert all(line.endswith(".") for line in lines)


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])


def test_query_and_sql_print_or_save_their_result(spark, market, tmp_path, capsys):
    data_dir = market(orders=[make_order("A", payment_method="Wallet")])
    main(["query", "payment_counts", data_dir])
    assert "Wallet" in capsys.readouterr().out
    statement = "WITH paid AS (SELECT * FROM orders) SELECT count(*) AS n FROM paid HAVING n > 0"
    main(["--csv", str(tmp_path), "sql", data_dir, statement])
    assert rows_of(spark.read.csv(str(tmp_path), header=True)) == [("1",)]


def test_load_and_report_commands_process_csv_exports(spark, tiny_dir, tmp_path):
    export_dir = str(tmp_path / "exports")
    database_dir = str(tmp_path / "database")
    export_to_csv(spark, Marketplace.from_parquet(spark, tiny_dir), export_dir)
    main(["load", export_dir, "first_run", "--location", database_dir])
    options = ["--location", database_dir, "--ignore-case"]
    main(["business-report", "second_run", str(tmp_path / "business"), *options])
    options = ["--single-line", "--extras"]
    main(["exploratory-report", export_dir, str(tmp_path / "exploratory"), *options])
    main(["advanced-report", export_dir, str(tmp_path / "advanced"), "--extras"])
    for report, expected_count in {
        "business": 17,
        "exploratory": 15,
        "advanced": 10,
    }.items():
        assert len(list(tmp_path.glob(f"{report}/*/_SUCCESS"))) == expected_count


def test_fact_table_and_merge_updates_write_partitioned_tables(
    spark, awkward_dir, tmp_path
):
    main(["fact-table", awkward_dir, str(tmp_path / "facts"), "--month", "2024-02"])
    assert [partition_dir.name for partition_dir in tmp_path.glob("facts/*=*")] == [
        "order_month=2024-02"
    ]
    orders_path, updates_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("food_orders", "order_updates")
    )
    main(["merge-updates", updates_path, str(tmp_path), "--start-from", orders_path])
    assert list_data_files(tmp_path / "restaurant_monthly_revenue")


def test_demand_calendar_and_demand_factors_use_custom_events(
    spark, market, tmp_path, capsys
):
    data_dir = market(orders=[make_order("A")])
    main(
        [
            "demand-calendar",
            data_dir,
            "--event",
            "Fair",
            "%-01-01",
            "5",
            "--rainy",
            "2024-01-01",
        ]
    )
    assert "0.55" in capsys.readouterr().out
    calendar_path = tmp_path / "own.csv"
    calendar_path.write_text(
        ",".join(CALENDAR_DAYS.columns) + "\n2024-01-01,Fair,5,true"
    )
    main(["demand-factors", data_dir, str(calendar_path)])
    assert "Fair" in capsys.readouterr().out


def test_stream_processes_available_files(spark, tmp_path):
    write_table(
        tmp_path / "orders" / "1.parquet", ORDERS, [make_order("A"), make_order("A")]
    )
    write_table(
        tmp_path / "customers", CUSTOMERS, [{"customer_id": "C1", "city": "Avel"}]
    )
    main(["stream", "city-demand", str(tmp_path), str(tmp_path / "job")])
    demand_df = spark.read.parquet(str(tmp_path / "job" / "table"))
    assert rows_of(demand_df, "city", "order_count") == [("Avel", 1)]
