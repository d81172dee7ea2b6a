"""Check that streaming jobs neither lose nor duplicate records across restarts."""

import pytest
from pyspark.sql import DataFrameWriter

from platewise import Marketplace
from platewise.schema import DELIVERIES, ORDER_UPDATES, ORDERS
from platewise.sources.ledger import Ledger
from platewise.sources.monthly_table import Journal
from platewise.sources.upsert_table import UpsertTable
from platewise.sql_text import load_sql_statements
from platewise.streaming.city_demand import CityHourlyDemand
from platewise.streaming.feeds import read_parquet_stream
from platewise.streaming.ingest import OrderIngest
from platewise.streaming.segments import LiveCustomerSegments
from platewise.streaming.slow_deliveries import SlowDeliveryAlerts
from platewise.streaming.status_board import OrderStatusBoard
from tests import awkward
from tests.support import (
    assert_matches_sql,
    rows_of,
    stop_at,
    collect_column,
    write_table,
)

STREAMING_STATEMENTS = load_sql_statements("platewise.streaming")

STREAMING_JOBS = {
    "stream_order_ingest": (OrderIngest, [ORDERS]),
    "stream_city_hourly_demand": (CityHourlyDemand, [ORDERS]),
    "stream_customer_segments": (LiveCustomerSegments, [ORDERS]),
    "stream_slow_deliveries": (SlowDeliveryAlerts, [ORDERS, DELIVERIES]),
    "stream_order_status_board": (OrderStatusBoard, [ORDER_UPDATES]),
}


@pytest.mark.parametrize(
    "name, owner, step",
    [
        ("stream_order_ingest", Ledger, "admit"),
        ("stream_city_hourly_demand", Ledger, "admit"),
        ("stream_city_hourly_demand", Journal, "stage"),
        ("stream_city_hourly_demand", CityHourlyDemand, "_add_orders"),
        ("stream_customer_segments", UpsertTable, "upsert"),
        ("stream_slow_deliveries", SlowDeliveryAlerts, "_raise_alerts"),
        ("stream_order_status_board", Journal, "stage"),
    ],
)
def test_restart_after_batch_write_does_not_double_count(
    spark, awkward_dir, tmp_path, name, owner, step
):
    job_cls, sources = STREAMING_JOBS[name]
    table_rows = awkward.generate_tables()
    customers_df = Marketplace.from_parquet(spark, awkward_dir).customers
    lookup_dfs = [customers_df] if job_cls is CityHourlyDemand else []

    def write_input_and_run(part: int):
        for table in sources:
            write_table(
                tmp_path / table.name / f"{part}.parquet",
                table,
                table_rows[table.name][part::3],
            )
        streams = [
            read_parquet_stream(spark, str(tmp_path / table.name), table, 1)
            for table in sources
        ]
        job = job_cls(spark, str(tmp_path / "job"))
        job.start(*streams, *lookup_dfs).awaitTermination()
        return job

    assert not write_input_and_run(0).read().isEmpty()
    with stop_at(owner, step, finish_call=True):
        write_input_and_run(1)
    assert_matches_sql(
        write_input_and_run(2).read(), awkward_dir, STREAMING_STATEMENTS[name]
    )


def test_restart_fails_when_table_exists_without_checkpoint(spark, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        OrderIngest(spark, str(tmp_path)).start(
            read_parquet_stream(spark, str(tmp_path), ORDERS)
        )


def test_ledger_completes_partially_written_batch(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"), "id bigint", key="id")
    ledger.admit(spark.range(0, 3), batch_id=0)
    ledger.admit(spark.range(2, 4), batch_id=1)
    assert sorted(
        collect_column(ledger.admit(spark.range(2, 6), batch_id=1), "id")
    ) == [3, 4, 5]
    assert ledger.admit(spark.range(0), batch_id=2).isEmpty()
    assert sorted(collect_column(ledger.read(), "id")) == list(range(6))
    with pytest.raises(FileNotFoundError, match="earlier batches"):
        ledger.admit(spark.range(9), batch_id=4)


def test_ledger_ignores_uncommitted_task_output(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "id bigint", key="id")
    uncommitted_dir = (
        tmp_path
        / "run-of-1-no-0"
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
    )
    spark.range(3).selectExpr("id", "0L AS batch_id").write.parquet(
        str(uncommitted_dir)
    )
    ledger.admit(spark.range(3), batch_id=0)
    assert sorted(collect_column(ledger.read(), "id")) == [0, 1, 2]


def test_ledger_bounds_directory_count_and_recovers_from_interrupted_compaction(
    spark, tmp_path
):
    ledger = Ledger(
        spark, str(tmp_path), "id bigint, part string", "id", "part", fan_in=3
    )

    def ingest_batch(batch_id: int) -> list[int]:
        batch_df = spark.range(batch_id + 1, numPartitions=1).selectExpr(
            "id", "'p' || id % 2 AS part"
        )
        return collect_column(ledger.admit(batch_df, batch_id), "id")

    for batch_id in range(14):
        if batch_id % 3 == 2:
            with stop_at(DataFrameWriter, "parquet", finish_call=True):
                ingest_batch(batch_id)
            assert sorted(collect_column(ledger.read(), "id")) == list(range(batch_id))
        assert ingest_batch(batch_id) == [batch_id]
    assert sorted(collect_column(ledger.read(), "id")) == list(range(14))
    assert len(list(tmp_path.iterdir())) == 5


def test_upsert_table_is_idempotent_on_retry_and_reuses_directories(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", "id", fan_in=2)

    def increment_counts(batch_id: int) -> None:
        increments_df = spark.range(batch_id, 7).selectExpr("id", "1L AS n")
        combined_df = table.look_up(increments_df, before_batch=batch_id).unionByName(
            increments_df
        )
        table.upsert(combined_df.groupBy("id").sum("n").toDF("id", "n"), batch_id)

    for batch_id in range(7):
        with stop_at(DataFrameWriter, "parquet", finish_call=True):
            increment_counts(batch_id)
        increment_counts(batch_id)
        increment_counts(batch_id)
    assert sorted(rows_of(table.read())) == [(key, key + 1) for key in range(7)]
    assert len(list(tmp_path.iterdir())) == 3
