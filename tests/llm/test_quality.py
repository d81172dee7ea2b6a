import re
from collections import Counter

import pytest

from platewise.llm import quality, queries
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

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured_plainly(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture
def ledger_of(tmp_path):
    return lambda docs: quality.write_quality_metrics(docs, str(tmp_path / "ledger"))


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    expected = list(map(measured_plainly, texts))
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert collect_sorted_by_id(verdicts, *BASE_METRICS) == expected
    assert collect_sorted_by_id(verdicts, "base_failed") == [
        m[0] < 50 or 2 * m[4] > m[0] for m in expected
    ]
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labels = queries.read_table(spark, sample_dir, "labels")
    confusion_matrix = collect_multiset(
        verdicts.filter("NOT base_failed").join(labels, "doc_id"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_edge_case_texts_match_reference_metrics(spark, rng, ledger_of):
    parts = ["a", "b", "é#", " ", " ", "\n", "\r\n", " ", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 200_000, "ab"))]
    assert collect_sorted_by_id(
        ledger_of(make_documents(spark, texts)), *BASE_METRICS
    ) == list(map(measured_plainly, texts))


def test_rules_trigger_independently_and_ablation_counts_match(spark, rng, ledger_of):
    words = random_words(rng, 60)
    texts = {
        "": " ".join(words[:50]),
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "too_many_symbols": "# ".join(words),
        "repeated_lines": " ".join(words) + "\nagain" * 5,
        "odd_word_length": " ".join(word * 4 for word in words),
        "too_few_letters": " ".join(
            f"{word[:3]}{n:04}" for n, word in enumerate(words)
        ),
        "mostly_capitals": " ".join(words).upper(),
        "mostly_bullets": "\n".join(f"•{word}" for word in words),
        "many_ellipses": "…\n".join(words),
        "too_few_words,mostly_capitals": "LOUD",
    }
    metrics = ledger_of(make_documents(spark, texts.values()))
    assert collect_sorted_by_id(quality.apply_policy(metrics), "failed_rules") == list(
        texts
    )
    assert (
        sum(
            collect_sorted_by_id(
                quality.apply_policy(metrics, quality.BASE_POLICY), "kept"
            )
        )
        == 8
    )

    ablations = {
        row[0]: row[1:]
        for row in quality.compute_ablations(metrics, quality.BASE_POLICY).collect()
    }
    assert ablations["too_few_words"] == (True, 2, 8, 10, 50, 0)
    assert ablations["mostly_capitals"] == (False, 2, 7, 8, 60, 0)


def test_duplicate_rows_null_ids_and_clashing_columns(spark, ledger_of):
    docs = corpus.with_clashing_columns(
        table(spark, [(1, "abc"), (1, "abc"), (None, None)])
    )
    verdicts = collect_multiset(
        quality.apply_policy(ledger_of(docs)), "doc_id", "n_words", "kept"
    )
    assert verdicts == {(1, 1, False): 2, (None, 0, False): 1}


def test_empty_table(spark, ledger_of):
    metrics = ledger_of(table(spark, []))
    assert quality.apply_policy(metrics).collect() == []
    assert collect_multiset(quality.compute_ablations(metrics), "n_failed") == {
        (0,): len(quality.RULES)
    }
