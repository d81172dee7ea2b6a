"""Tests for the helpers shared by the LLM operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.grouping import filter_duplicate_keys, with_running_totals
from platewise.llm.tasks import iter_slices
from platewise.llm.words import TokenizedTexts
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, to_arrow_texts, table, words_of
from tests.support import rows_of

fragment_strategy = st.sampled_from(
    ["a", "b", "é", "\x00", "12345678", " ", "\n", "\x0b", "\x1c", " "]
)
texts_strategy = st.lists(
    st.lists(fragment_strategy, max_size=40).map("".join), min_size=1, max_size=8
)


def assert_one_to_one(left: list, right: list) -> None:
    assert len(left) == len(right)
    assert len(set(left)) == len(set(right)) == len(set(zip(left, right)))


@settings(deadline=None)
@given(texts_strategy)
def test_words_and_hashes_match_whitespace_split(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    tokenized = TokenizedTexts(to_arrow_texts(texts))
    expected = [words_of(text) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    decoded_words = [
        word.decode() for word in tokenized.spell(np.arange(len(tokenized.starts)))
    ]
    assert decoded_words == sum(expected, [])
    assert_one_to_one(decoded_words, tokenized.hashes.tolist())


@settings(deadline=None)
@given(texts_strategy)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(to_arrow_texts(texts))
    bigrams = [
        bigram for words in map(words_of, texts) for bigram in zip(words, words[1:])
    ]
    assert_one_to_one(
        bigrams, tokenized.run_hashes(tokenized.window_starts(2), 2).tolist()
    )


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["a" * 600_000, "b" * 600_000, "c" * 3_000_000, *[""] * 1500])
    bounds = [(text_slice.start, text_slice.stop) for text_slice in iter_slices(texts)]
    assert bounds == [(0, 1), (1, 2), (2, 3), (3, 1027), (1027, 1503)]


def test_filter_duplicate_keys_uses_skew_join_for_hot_key(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8)
    df = df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload")
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with support.settings(spark, skew_conf):
        duplicates_df = filter_duplicate_keys(df, ["key"])
        assert rows_of(duplicates_df, "key", "occurrences") == [(0, 20_000)] * 20_000
    assert "skew=true" in duplicates_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_span_range_partitions(spark, as_if_large):
    totals_df = with_running_totals(
        spark.range(500), [F.desc("id")], {"total": F.col("id")}
    )
    assert dict(rows_of(totals_df)) == {n: sum(range(n, 500)) for n in range(500)}


def test_connected_components_of_long_chain_star_and_pair(spark, as_if_large):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1400)]
    edges_df = table(
        spark,
        [*chain_edges, *star_edges, (-5, 2**62), (-5, 2**62)],
        "node long, root long",
    )
    nodes_by_label = {}
    for node, label in rows_of(connected_components(edges_df), "node", "label"):
        nodes_by_label.setdefault(label, []).append(node)
    components = sorted(map(sorted, nodes_by_label.values()))
    assert components == [[-5, 2**62], list(range(301)), list(range(1000, 1400))]
    assert all(label in nodes for label, nodes in nodes_by_label.items())
