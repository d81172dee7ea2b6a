import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import language_id, queries
from tests.llm import corpus
from tests.llm.corpus import (
    to_arrow_texts,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    random_words,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def profiles(spark, rng):
    rows = [
        (1, " ".join(random_words(rng, 500, "abc")), "xa"),
        (None, " ".join(random_words(rng, 500, "éüñ")), "xb"),
        (2, "12345", "digits"),
        (3, None, "nothing"),
        (4, "unlabelled", None),
    ]
    return language_id.train_profiles(
        corpus.with_clashing_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "lang"
    )
    actual = collect_sorted_by_id(
        queries.language_predictions(spark, sample_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    assert [row[0] for row in actual] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(len(labels))
    ]
    assert (
        np.mean([row[1] == lang for row, lang in zip(actual, labels) if row[0]]) >= 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in actual)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    docs = queries.read_table(spark, tiny_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    relabelled = docs.withColumn(
        "lang", F.when(held_out, "zz").otherwise(F.col("lang"))
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        collect_sorted_by_id(
            queries.language_predictions(spark, data_dir), "lang_pred", "score"
        )
        for data_dir in (tiny_dir, str(tmp_path))
    )
    assert after == [(lang, pytest.approx(score)) for lang, score in before]


@pytest.mark.parametrize("size", [2, 3, 4])
def test_text_vector_equals_sum_of_ngram_vectors(rng, size):
    space = language_id.VectorSpace(dimensions=64, gram_letters=size)
    long_text = " ".join(random_words(rng, 1500))
    actual = language_id.bundle_ngrams(
        to_arrow_texts(["Ab,  É1c", "", long_text]), np.arange(3), space
    )
    for vector, normalized in zip(actual, [" ab é c ", " ", f" {long_text} "]):
        letter_vectors = space.letter_vectors(
            np.array([ord(letter) for letter in normalized.replace(" ", "\0")])
        )
        expected = np.zeros(64)
        for start in range(len(letter_vectors) - size + 1):
            expected += np.prod(
                [np.roll(letter_vectors[start + n], size - 1 - n) for n in range(size)],
                0,
            )
        assert vector.tolist() == expected.tolist()


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, rng, profiles
):
    assert profiles.languages == ("xa", "xb")
    mixed_language_text = " ".join(
        random_words(rng, 60_000, "abc") + random_words(rng, 140_000, "éüñ")
    )
    texts = [None, "", "12 !? ́", "CAB", "ñüé", mixed_language_text, "q"]
    predictions = language_id.identify_languages(make_documents(spark, texts), profiles)
    actual = collect_sorted_by_id(predictions, "lang_pred", "score")
    assert actual[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in actual[3:6]] == ["xa", "xb", "xb"]
    assert actual[6][0] in profiles.languages


def test_filter_drops_unknown_scripts_and_leaves_remaining_rows_unchanged(
    spark, rng, profiles
):
    known = [(1, "abc cab"), (1, "abc cab"), (None, "éñü üñé")]
    unknown = [(2, " ".join(random_words(rng, 100, "абвгде"))), (3, None), (4, "42")]
    docs = corpus.with_clashing_columns(table(spark, known + unknown))
    filtered = language_id.keep_known_languages(docs, profiles)
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text", "score") == Counter(
        (*row, "own") for row in known
    )


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, [(0, "same", "zz"), (1, "same", "aa")], LABELLED_SCHEMA)
    predictions = language_id.identify_languages(docs, language_id.train_profiles(docs))
    assert collect_sorted_by_id(predictions, "lang_pred") == ["aa", "aa"]


def test_empty_table(spark):
    empty_docs = table(spark, [], LABELLED_SCHEMA)
    empty_profiles = language_id.train_profiles(empty_docs)
    assert language_id.identify_languages(empty_docs, empty_profiles).collect() == []
    predictions = language_id.identify_languages(
        make_documents(spark, ["text"]), empty_profiles
    )
    assert collect_sorted_by_id(predictions, "lang_pred", "score") == [("und", 0.0)]
