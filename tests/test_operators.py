"""Tests for the generic operators against brute-force reference implementations in Python."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from platewise.functions.draws import weighted_choice
from platewise.functions.numbers import clamp
from platewise.functions.text import format_padded_id
from platewise.operators.allocation import allocate_quota, expand_rows
from platewise.operators.frequent import find_frequent_values
from platewise.operators.joins import left_join_children
from platewise.operators.numbering import with_ranks, with_row_number
from platewise.operators.sampling import sample_exact
from platewise.operators.statistics import fit_line, histogram, min_max_scale
from tests.support import assert_same_rows, rows_of, settings, collect_column


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, since a single shuffle partition would hide bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_across_partitions_and_reset_per_group(
    spark, many_partitions
):
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", "hot", None, f"g{rng.randrange(40)}"])
        for _ in range(900)
    ]
    df = spark.createDataFrame(
        list(enumerate(groups)), "id int, label string"
    ).repartition(5)

    overall = with_row_number(df, "no", [F.desc("id")])
    assert dict(rows_of(overall, "id", "no")) == {i: 900 - i for i in range(900)}

    per_group = with_row_number(df, "no", ["id"], within=["label"])
    expected = {i: groups[: i + 1].count(label) for i, label in enumerate(groups)}
    assert dict(rows_of(per_group, "id", "no")) == expected


def test_ranks_leave_gaps_after_ties_and_put_nulls_last(spark, many_partitions):
    rng = random.Random(2)
    dense_values = [Decimal(10**8 + rng.randrange(50)) / 100 for _ in range(100)]
    sparse_values = [Decimal(rng.randrange(-(10**6), 10**6)) / 100 for _ in range(200)]
    values = [*dense_values, *sparse_values, *[Decimal(0)] * 150, None, None]
    df = spark.createDataFrame([(value,) for value in values], "value decimal(20,2)")

    def rank(value):
        return 1 + sum(
            other is not None and (value is None or other > value) for other in values
        )

    assert_same_rows(
        rows_of(with_ranks(df, {"rank": "value"})), [(v, rank(v)) for v in values]
    )


def test_salted_left_join_matches_unsalted_join(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "key int")
    keys = [1] * 40 + [2] + [4] * 2 + [None] * 9 + [7] * 9
    children = spark.createDataFrame(list(enumerate(keys)), "child int, key int")
    salted = left_join_children(parents, children, "key", "child", rows_per_task=1)
    assert_same_rows(rows_of(salted), rows_of(parents.join(children, "key", "left")))


@pytest.mark.parametrize(
    "weights, total",
    [
        ([1, 1, 1], 10),
        ([1, 1], 5),
        ([1, 1], 7),
        ([1000, 1, 1, 1], 8),
        (range(1, 200), 1234),
    ],
)
def test_quotas_sum_to_total_using_largest_remainder(
    spark, many_partitions, weights, total
):
    shares = [Fraction(total * weight, sum(weights)) for weight in weights]
    expected = [max(round(share), 1) for share in shares]
    step = 1 if total > sum(expected) else -1
    adjustment_order = sorted(
        range(len(shares)), key=lambda i: step * (expected[i] - shares[i])
    )
    for i in adjustment_order[: abs(total - sum(expected))]:
        expected[i] += step

    df = spark.createDataFrame(list(enumerate(weights)), "id int, weight int")
    assert (
        collect_column(allocate_quota(df, "id", "weight", total).orderBy("id"), "quota")
        == expected
    )


def test_expand_rows_generates_all_rows_across_block_boundaries(spark):
    counts = [None, -1, 0, 1, 10_000, 25_001]
    df = spark.createDataFrame([(count,) for count in counts], "count int")
    expected = [(count, n) for count in counts[3:] for n in range(1, count + 1)]
    assert sorted(rows_of(expand_rows(df, "count", "no"))) == expected


def test_sample_size_is_exact_with_heavily_duplicated_key(spark):
    distinct_df = spark.range(300)
    skewed_df = distinct_df.union(spark.range(200_000).select(F.lit(0)))
    sample = collect_column(sample_exact(skewed_df, "id", 50), "id")
    assert len(set(sample)) == 50
    assert sample == collect_column(sample_exact(distinct_df, "id", 50), "id")
    assert sample != collect_column(sample_exact(distinct_df, "id", 50, seed=1), "id")
    assert sample_exact(skewed_df, "id", 500).count() == 300


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(
    spark, many_partitions
):
    counts = {"": 6000, "at the threshold": 3000, "below": 2399}
    df = spark.range(600_000 - sum(counts.values())).select(F.col("id").cast("string"))
    for value, count in [*counts.items(), (None, 50_000)]:
        df = df.union(spark.range(count).select(F.lit(value)))
    actual = rows_of(find_frequent_values(df, "id", min_share=0.005))
    assert {value for value, _, _ in actual} == {"", "at the threshold"}
    for value, estimate, total in actual:
        assert total == 600_000
        assert abs(estimate - counts[value]) <= 300


@pytest.mark.parametrize(
    "values, edges, counts",
    [
        ([0, 1, 4, None], [0, 1, 2, 3], [1, 1, 0, 1]),
        ([7, 7], [6.5, 6.75, 7, 7.25], [0, 0, 2, 0]),
    ],
)
def test_histogram_edges(spark, values, edges, counts):
    df = spark.createDataFrame([(value,) for value in values], "x int")
    bins = histogram(df.select(F.col("x").cast("decimal(5,1)")), "x", bins=4)
    assert rows_of(bins, "lower_edge", "count") == list(zip(edges, counts))


def test_fit_line_ignores_nulls_and_has_zero_slope_for_constant_x(spark):
    def fit(points):
        df = spark.createDataFrame(points, "x int, y int")
        return rows_of(fit_line(df, "x", "y"), "slope", "intercept")[0]

    assert fit([(1, 12), (2, 14), (3, 16), (9, None)]) == pytest.approx((2, 10))
    assert fit([(5, 10), (5, 20)]) == (0, 15)


def test_min_max_scale_preserves_nulls_and_maps_constant_column_to_zero(spark):
    df = spark.createDataFrame(
        [(2, 7), (4, 7), (10, 7), (None, None)], "x int, same int"
    )
    scaled = min_max_scale(df, {"x_n": "x", "same_n": "same"})
    assert rows_of(scaled, "x_n", "same_n") == [(0, 0), (0.25, 0), (1, 0), (None, None)]


def test_clamp_preserves_nulls_and_padding_does_not_truncate(spark):
    df = spark.createDataFrame([(7,), (12345,), (None,)], "x int")
    result = df.select(
        clamp("x", 10, 90).alias("kept"), format_padded_id("N", "x", 3).alias("id")
    )
    assert rows_of(result) == [(10, "N007"), (90, "N12345"), (None, None)]


def test_weighted_choice_never_selects_zero_weight_labels(spark):
    label = weighted_choice(
        (F.col("id") + 0.5) / 100, {"a": 3, "never": 0, "b": 1, "nor": 0}
    )
    label_counts = Counter(
        collect_column(spark.range(100).select(label.alias("label")), "label")
    )
    assert label_counts == {"a": 75, "b": 25}
    with pytest.raises(ValueError):
        weighted_choice(F.lit(0.5), {"a": 2, "b": -1})
