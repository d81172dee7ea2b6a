"""Check that Bloom prefiltering loses no rows and avoids shuffling rows unaffected by an update."""

import pytest

from platewise.jobs.order_history import OrderHistory
from platewise.operators.screening import deduplicate_rows, split_by_bloom_filter
from tests.support import (
    assert_same_rows,
    rows_of,
    settings,
    total_shuffle_write_bytes,
    collect_column,
)


@pytest.mark.parametrize(("max_words", "most_candidates"), [(1000, 300), (1, 2000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_candidates
):
    keys_df = spark.range(0, 2000, 20).selectExpr("int(id) AS id")
    split_dfs = split_by_bloom_filter(spark.range(2000), keys_df, "id", 100, max_words)
    candidate_ids, unmatched_ids = (collect_column(df, "id") for df in split_dfs)
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert set(candidate_ids) >= set(range(0, 2000, 20))
    assert len(candidate_ids) <= most_candidates


def test_deduplicate_rows_removes_only_exact_duplicates(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 1),
        (None, 1),
        (None, 1),
        (None, None),
        ("c", None),
    ]
    input_df = spark.createDataFrame(rows, "id string, n int")
    assert_same_rows(rows_of(deduplicate_rows(input_df, "id")), list(set(rows)))


def test_order_history_shuffles_unchanged_orders_only_once(spark, tmp_path):
    num_rows = 40_000
    orders_df = spark.range(num_rows).selectExpr(
        "string(id) AS order_id",
        "sha2(string(id), 512) AS customer_id",
        "sha2(string(-id), 512) AS restaurant_id",
        "DATE '2024-01-01' AS order_date",
        "'10:00:00' AS order_time",
        "CAST(1 AS decimal(10,2)) AS order_value",
        "'UPI' AS payment_method",
        "'Placed' AS order_status",
    )
    updates_df = orders_df.filter("int(order_id) % 100 = 1").selectExpr(
        "* EXCEPT (order_status)",
        "'Delivered' AS order_status",
        "bigint(order_id) AS update_id",
        "TIMESTAMP '2024-01-02' AS updated_at",
        "false AS is_deleted",
    )
    history = OrderHistory(spark, str(tmp_path))
    table_bytes = num_rows * 2 * 128

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before_load = total_shuffle_write_bytes(spark)
        history.start_from(orders_df)
        bytes_after_load = total_shuffle_write_bytes(spark)
        history.apply(updates_df)
        assert history.read().toArrow().num_rows == num_rows + num_rows // 100
    assert total_shuffle_write_bytes(spark) - bytes_after_load < 0.5 * table_bytes
    assert bytes_after_load - bytes_before_load < 1.5 * table_bytes
