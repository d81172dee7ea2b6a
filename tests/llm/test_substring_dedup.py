from collections import Counter

import pytest

from platewise.llm import queries
from platewise.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    random_words,
    table,
    words_of,
)
from tests.support import settings


def brute_force_substring_dedup(texts: list, min_words: int) -> list[tuple]:
    tokenized = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [tuple(doc[n : n + min_words]) for n in range(len(doc) - min_words + 1)]
        for doc in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(min_words)
        }
        expected.append(
            (
                len(words),
                len(removed),
                [w for n, w in enumerate(words) if n not in removed],
            )
        )
    return expected


def assert_matches_brute_force(
    spark, texts: list, config: SubstringDedupConfig
) -> None:
    deduplicated_df = remove_repeated_passages(make_documents(spark, texts), config)
    rows = collect_sorted_by_id(deduplicated_df, "n_words", "n_removed", "text")
    actual = [(n_words, n_removed, words_of(text)) for n_words, n_removed, text in rows]
    assert actual == brute_force_substring_dedup(texts, config.min_words)


def test_query_matches_sql(spark, sample_dir):
    result = queries.deduplicated_passages(spark, sample_dir)
    corpus.assert_matches_statement(result, sample_dir, "deduplicated_passages")


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(12, 4, 5),
        SubstringDedupConfig(13, 9),
        SubstringDedupConfig(12, 11),
    ],
)
def test_two_word_vocabulary_with_mostly_shared_anchors(
    spark, rng, as_if_large, search
):
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(50)]
    assert_matches_brute_force(
        spark, [*texts, "c " * 12, "d " * 13, "e f " * 40], search
    )


def test_overlapping_excerpts_of_frequent_passage_and_edge_case_texts(
    spark, rng, as_if_large
):
    passage, texts = random_words(rng, 400), []
    for _ in range(150):
        start = rng.choice([0, rng.randrange(360)])
        excerpt = passage[start : start + rng.randint(30, 40)]
        prefix = random_words(rng, rng.randint(0, 50))
        suffix = random_words(rng, rng.randint(0, 9))
        texts.append(" ".join(prefix + excerpt + suffix))
    long_doc = random_words(rng, 200_000)
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(long_doc[-35:]),
        " ".join(long_doc[:34]),
    ]
    assert_matches_brute_force(spark, texts, SubstringDedupConfig(35, seeds_per_run=16))


def test_removes_duplicates_across_arrow_batch_boundary(spark, rng):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_matches_brute_force(
            spark, [" ".join(random_words(rng, 35))] * 3, SubstringDedupConfig(35)
        )


def test_removes_duplicate_assigned_to_separate_run(spark, rng, as_if_large):
    passages = [" ".join(random_words(rng, 35)) for _ in range(20)]
    assert_matches_brute_force(
        spark, passages * 3, SubstringDedupConfig(35, seeds_per_run=2)
    )


def test_passages_are_maximal(spark):
    texts = ["a b c d x e f g h i j", "a b c y b c d", "e f g z h i j"]
    actual = collect_multiset(
        find_repeated_passages(make_documents(spark, texts), SubstringDedupConfig(3, 2))
    )
    assert actual == Counter(
        [(0, 0, 4), (0, 5, 11), (1, 0, 3), (1, 4, 7), (2, 0, 3), (2, 4, 7)]
    )


def test_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [
        *[(1, "a b c")] * 2,
        (1, "d e f"),
        (None, "x\ng h i\ny"),
        (None, "g h i"),
        (2, None),
    ]
    docs = corpus.with_clashing_columns(table(spark, rows))
    deduplicated_df = remove_repeated_passages(docs, SubstringDedupConfig(3, 1))
    assert deduplicated_df.columns == [*docs.columns, "n_words", "n_removed"]
    expected = [(1, ""), (1, ""), (1, "d e f"), (None, "x\n\ny"), (None, ""), (2, "")]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
