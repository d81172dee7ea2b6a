"""Scalability tests for physical plans: scan pruning, join strategies and intermediate storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from platewise import Marketplace
from platewise.cli import get_query_registry
from platewise.jobs.fact_table import OrderFactTable
from platewise.jobs.order_store import OrderStore
from platewise.models import delay_attribution
from platewise.operators.frames import run_concurrently
from platewise.operators.joins import broadcast_if_small, prepare_for_skew_join
from platewise.plans import enrichment, facts, overview, queries
from platewise.schema import ORDERS
from platewise.sources.scratch import (
    checkpoint,
    get_checkpoint_folder,
    stage,
    staged,
    temporary_stages,
)
from platewise.streaming.feeds import replay_as_stream
from platewise.streaming.job import StreamJob
from tests.support import (
    assert_same_rows,
    make_order,
    rows_of,
    settings,
    total_shuffle_write_bytes,
    update,
)

ANALYSES = [name for name in get_query_registry() if hasattr(queries, name)]

# Large-cluster thresholds, scaled down so that test tables are treated as too large to broadcast.
CONSTRAINED_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def generate_rows(spark, num_rows: int, **column_exprs: str) -> DataFrame:
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in column_exprs.items())
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_avoids_cartesian_joins_and_python_execution(
    spark, tiny_dir, monkeypatch, name
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(getattr(queries, name)(spark, tiny_dir)))
    assert not re.search(
        "Cartesian|NestedLoopJoin|Python|Pandas|ExistingRDD", "".join(plans)
    )


def test_predicate_pushdown_and_column_pruning_apply_through_shared_join(
    spark, tiny_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.city_performance(spark, tiny_dir))
    (scan,) = [line for line in plan.splitlines() if "food_orders" in line]
    assert "EqualTo(order_status,Delivered)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert scanned_columns == ["order_id", "customer_id", "order_value", "order_status"]


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame collected or written to Parquet during a test."""
    plans, dataframe_cls = [], type(spark.range(0))
    write_parquet = DataFrameWriter.parquet
    collect = dataframe_cls.collect

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    def capture_plan_and_collect(df):
        plans.append(get_executed_plan(df))
        return collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(dataframe_cls, "collect", capture_plan_and_collect)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def test_merge_reads_only_ids_from_unaffected_partitions_and_writes_only_updated_orders(
    spark, market, tmp_path, executed_plans
):
    orders = [
        make_order(f"O{m}{n}", order_date=f"2024-0{m}-01") for m in "123" for n in "ab"
    ]
    data_dir = market(orders=orders, order_updates=[update(1, "O2a", "2024-05-01")])
    tables = Marketplace.from_parquet(spark, data_dir)
    store = OrderStore(spark, str(tmp_path))
    store.start_from(tables.orders)
    store.apply(tables.order_updates)

    plan_lines = "\n".join(executed_plans).splitlines()
    id_scan, full_row_scan = (
        line for line in plan_lines if f"{tmp_path}/start" in line
    )
    assert id_scan.endswith("ReadSchema: struct<order_id:string>")
    assert "GreaterThanOrEqual(order_id,O2a), LessThanOrEqual(order_id,O2a)" in id_scan
    assert re.findall(r"order_month=([\d-]+)", full_row_scan) == ["2024-02"]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 6 + 1
    )


def test_rebuild_month_prefilters_deliveries_with_semi_join(
    spark, tiny_dir, tmp_path, executed_plans
):
    table = OrderFactTable(spark, str(tmp_path))
    table.rebuild_month(Marketplace.from_parquet(spark, tiny_dir), "2024-02")
    plan_lines = "\n".join(executed_plans).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(plan_lines) if "deliveries.parquet" in line
    )
    assert "GreaterThanOrEqual(order_id" in plan_lines[scan_index]
    assert "LeftSemi" in plan_lines[scan_index - 2]


@pytest.mark.parametrize("name", ["headline_kpis", "delivery_time_distribution"])
def test_median_reuses_deliveries_shuffle_exchange(spark, tiny_dir, name):
    with settings(spark, CONSTRAINED_SETTINGS):
        result_df = getattr(queries, name)(spark, tiny_dir)
        result_df.collect()
    assert re.search(r"ReusedExchange \[delivery_id#", get_executed_plan(result_df))


def test_order_trips_counts_many_to_many_matches_without_join_explosion(spark):
    orders_df = generate_rows(
        spark, 10**6, order_id="'A'", order_value="1.00", order_status="'Delivered'"
    )
    deliveries_df = generate_rows(
        spark, 10**6, order_id="'A'", delivery_time_minutes="id % 2 * 10.0"
    )
    trips_df = facts.order_trips(orders_df, deliveries_df, by=[])
    assert rows_of(trips_df, "order_count", "revenue") == [(10**12, 10**12)]
    assert rows_of(overview.avg_delivery_time(trips_df)) == [(5,)]


def test_skew_join_applies_to_order_restaurant_and_partner_keys(spark, tiny_dir):
    def make_skewed_key(remainder: int) -> str:
        return f"string(if(id % 3 = {remainder}, 0, id))"

    num_rows = 60_000
    tables = Marketplace.from_frames(
        orders=generate_rows(
            spark,
            num_rows,
            order_id="string(id)",
            restaurant_id=make_skewed_key(1),
            order_date="date_add(DATE '2023-01-01', int(id % 700))",
            order_time="'12:00:00'",
            order_status="string(id)",
        ),
        deliveries=generate_rows(
            spark,
            num_rows,
            delivery_id="md5(string(id))",
            order_id=make_skewed_key(0),
            partner_id=make_skewed_key(2),
            distance_km="1",
            delivery_time_minutes="9",
        ),
        restaurants=generate_rows(
            spark, num_rows, restaurant_id="string(id)", avg_prep_time_minutes="5"
        ),
        delivery_partners=generate_rows(
            spark,
            num_rows,
            partner_id="string(id)",
            vehicle_type="'Bike'",
            experience_years="1",
        ),
        calendar_days=Marketplace.from_parquet(spark, tiny_dir).calendar,
    )
    with settings(spark, CONSTRAINED_SETTINGS):
        dispatches_df = enrichment.dispatch_facts(tables)
        assert len(dispatches_df.collect()) == num_rows
    skew_join_keys = set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(dispatches_df))
    )
    assert skew_join_keys >= {"order_id", "restaurant_id", "partner_id"}


def test_skew_join_on_aggregate_requires_preparation(spark):
    skewed_df = generate_rows(
        spark, 60_000, key="if(id % 3 = 0, 0, id)", payload="md5(string(id))"
    )

    def uses_skew_join(counts_df: DataFrame) -> bool:
        joined_df = skewed_df.join(counts_df, "key")
        joined_df.collect()
        return "skew=true" in get_executed_plan(joined_df)

    with settings(spark, CONSTRAINED_SETTINGS):
        assert not uses_skew_join(skewed_df.groupBy("key").count())
        assert uses_skew_join(prepare_for_skew_join(skewed_df.groupBy("key").count()))


def build_delivered_orders(
    spark, num_rows: int, restaurant: str, partner: str
) -> DataFrame:
    """Build a DataFrame that serves as both the delivered orders and their deliveries."""
    return generate_rows(
        spark,
        num_rows,
        order_id="string(id)",
        delivery_id="string(id)",
        order_status="'Delivered'",
        restaurant_id=f"md5(string({restaurant}))",
        partner_id=f"md5(string({partner}))",
        distance_km="id % 7",
        delivery_time_minutes=f"20 + id % 7 + ({restaurant}) % 5 + ({partner}) % 3",
    )


def test_delay_attribution_iteration_does_not_shuffle_restaurant_partner_pairs(
    spark, monkeypatch
):
    num_pairs = 600 * 600
    shuffle_bytes = []
    solve = delay_attribution._restaurant_effects

    def solve_and_record_shuffle(*args):
        for iteration in solve(*args):
            shuffle_bytes.append(total_shuffle_write_bytes(spark))
            yield iteration

    monkeypatch.setattr(
        delay_attribution, "_restaurant_effects", solve_and_record_shuffle
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    trips_df = build_delivered_orders(
        spark, num_pairs, restaurant="id % 600", partner="id div 600"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            delay_attribution.attribute_delays(trips_df, trips_df).count() == 600 + 600
        )
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 2 * num_pairs


def test_salting_skewed_restaurant_and_partner_keys_preserves_delays(
    spark, monkeypatch
):
    trips_df = build_delivered_orders(
        spark, 120, "if(id % 3 = 0, 0, id % 5)", "if(id % 2 = 0, 0, id % 11)"
    )
    unsalted_rows = rows_of(delay_attribution.attribute_delays(trips_df, trips_df))
    monkeypatch.setattr(delay_attribution, "_DELIVERIES_PER_SHARE", 20)
    assert_same_rows(
        rows_of(delay_attribution.attribute_delays(trips_df, trips_df)), unsalted_rows
    )


def test_micro_batches_use_aqe_despite_spark_warning(spark, tiny_dir, tmp_path):
    plans = []

    def capture_plan(batch_df: DataFrame, _: int) -> None:
        plans.append(get_executed_plan(batch_df.distinct()))

    orders_stream = replay_as_stream(
        Marketplace.from_parquet(spark, tiny_dir), ORDERS, batches=3
    )
    StreamJob(spark, str(tmp_path))._follow(
        orders_stream, capture_plan, every=None
    ).awaitTermination()
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True] * 3


def test_lookup_is_broadcast_only_within_row_limit(spark):
    with settings(spark, CONSTRAINED_SETTINGS):
        for num_rows, expect_broadcast in [(10, True), (11, False)]:
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(num_rows), max_rows=10), "id"
            )
            assert (
                "BroadcastHashJoin" in get_executed_plan(joined_df)
            ) == expect_broadcast


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for file in stage(spark.range(5)).inputFiles():
        assert Path(urlparse(file).path).is_relative_to(checkpoint_dir)
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    checkpoint(spark.range(5))
    assert set(checkpoint_dir.rglob("rdd-*")) > existing_checkpoints


def test_job_cleans_up_only_its_own_staging_tables(spark):
    def exists_on_disk(df: DataFrame) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    existing_df = stage(spark.range(5))
    intermediate_dfs = []

    @staged
    def run_job(df: DataFrame) -> DataFrame:
        intermediate_dfs.extend(run_concurrently(spark, stage, [df, df]))
        return intermediate_dfs[0].union(intermediate_dfs[1])

    with temporary_stages():
        result_df = run_job(existing_df)
        assert result_df.count() == 10 and not any(
            map(exists_on_disk, intermediate_dfs)
        )
    assert exists_on_disk(existing_df) and not exists_on_disk(result_df)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
