from collections import Counter

from platewise.llm import queries
from platewise.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    table,
)


def reference_line_dedup(texts: list) -> list[tuple]:
    seen, expected = set(), []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed_indices = set()
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            if (a, b, c) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add((a, b, c))
        deduplicated = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        expected.append(
            (
                None if text is None else deduplicated,
                len(lines),
                sorted(removed_indices),
            )
        )
    return expected


def test_query_matches_reference_implementation(spark, sample_dir):
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    actual = collect_sorted_by_id(
        queries.deduplicated_lines(spark, sample_dir),
        "text",
        "n_lines",
        "removed_lines",
    )
    assert actual == reference_line_dedup(texts)


def test_overlapping_windows_blank_lines_and_edge_case_texts(spark, rng, as_if_large):
    lines = ["a", " a\r", "b", "c", "d", "e", "f", "g", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(n % 30_000) for n in range(70_000))]
    deduplicated = remove_repeated_lines(make_documents(spark, texts))
    assert collect_sorted_by_id(
        deduplicated, "text", "n_lines", "removed_lines"
    ) == reference_line_dedup(texts)


def test_drops_emptied_documents_and_preserves_identical_rows(spark):
    rows = [
        *[(1, "a\nb\nc", 99)] * 2,
        (2, "\na\nb\n\nc\n ", 99),
        (3, "a\nb\nc\nown", 99),
        (None, "mine\na\nb\nc", None),
        (4, None, None),
        (5, "", 0),
    ]
    docs = corpus.with_clashing_columns(
        table(spark, rows, "doc_id long, text string, n long")
    )
    deduplicated = without_repeated_lines(docs, length_column="n")
    assert deduplicated.dtypes == docs.dtypes
    expected = [*rows[:2], (3, "own", 3), (None, "mine", 4), *rows[5:]]
    assert collect_multiset(deduplicated, "doc_id", "text", "n") == Counter(expected)


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
