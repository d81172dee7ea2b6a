import re
from collections import Counter

import pytest

from platewise.llm import queries
from platewise.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    random_words,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_contamination(text: str | None, items: list[str]) -> tuple:
    words = plain(text)
    overlap_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(plain, items)):
        ngram_size, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
        for start in range(len(words) - ngram_size + 1 if ngram_size >= 7 else 0):
            for item_start in range(len(item) - ngram_size + 1):
                pairs = zip(words[start : start + ngram_size], item[item_start:])
                if sum(a != b for a, b in pairs) <= max_substitutions:
                    overlap_positions.update(range(start, start + ngram_size))
                    item_ids.add(item_id)
    return bool(overlap_positions), len(overlap_positions), sorted(item_ids)


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    passages = [" ".join(plain(item.text)) for item in items]
    expected = [
        any(p in normalized for p in passages)
        for normalized in map(" ".join, map(plain, texts))
    ]
    assert (
        collect_sorted_by_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
    assert any(expected)


def test_overlaps_with_word_substitutions_match_brute_force(spark, rng, as_if_large):
    items = [random_words(rng, size) for size in (6, 7, 10, 12, 13, 14, 30)]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(250):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1]) :]
        for position in rng.sample(
            range(len(excerpt)), rng.randint(0, len(excerpt) // 4)
        ):
            excerpt[position] = "other"
        prefix = random_words(rng, rng.randint(0, 8))
        suffix = random_words(rng, rng.randint(0, 8))
        texts.append(" ".join(prefix + excerpt + suffix))
    items = [" ".join(item) for item in items]
    flagged = flag_contamination(
        make_documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    actual = collect_sorted_by_id(
        flagged, "contaminated", "n_overlap_words", "item_ids"
    )
    assert actual == [brute_force_contamination(text, items) for text in texts]


def test_drops_reformatted_overlaps_and_keeps_clean_edge_case_rows(spark, rng):
    item = random_words(rng, 15, "abcdéü")
    contaminated_rows = [
        (1, "“" + ",\n".join(item).upper() + "”"),
        *[(None, " ".join(random_words(rng, 200_000) + item))] * 2,
        (2, "前文天地玄黄宇宙洪荒后文"),
    ]
    clean_rows = [
        (1, " ".join(item[:9])),
        (3, " ".join(item[9:])),
        (None, None),
        (4, ""),
        (4, ""),
    ]
    items = [
        (None, " ".join(item)),
        (1, None),
        (2, ""),
        *[(3, "天地玄黄，宇宙洪荒")] * 2,
    ]
    docs = corpus.with_clashing_columns(table(spark, contaminated_rows + clean_rows))
    decontaminated = drop_contaminated(docs, table(spark, items, ITEMS_SCHEMA))
    assert decontaminated.columns == docs.columns
    assert collect_multiset(decontaminated, "doc_id", "text") == Counter(clean_rows)


def test_empty_tables(spark):
    benchmark = table(spark, [(1, "a b c d e f g h")], ITEMS_SCHEMA)
    assert flag_contamination(table(spark, []), benchmark).collect() == []
    flagged = flag_contamination(
        make_documents(spark, ["a b c d e f g h"]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_by_id(flagged, "contaminated") == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(substitutions=3)
