import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from platewise.llm import neighbourhoods, queries, superminhash
from platewise.llm.arrays import mix64
from platewise.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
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
from tests.support import rows_of


def brute_force_duplicate_groups(texts: list, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    component_ids = list(range(len(texts)))
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if left and 100 * len(left & right) >= threshold_percent * len(
                left | right
            ):
                min_id, max_id = sorted([component_ids[a], component_ids[b]])
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return [
        (len(shingle_sets[n]), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def apply_random_edits(rng, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_words(rng, 1)[0]
    return words


def test_query_matches_sql(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir)
    corpus.assert_matches_statement(result, sample_dir, "near_duplicates")


@pytest.mark.parametrize("stray_blocks", [1, 100], ids=["bucketed anew", "in tiles"])
def test_skewed_buckets_near_threshold_match_brute_force(
    spark, rng, as_if_large, monkeypatch, stray_blocks
):
    monkeypatch.setattr(neighbourhoods, "_MAX_STRAY_BLOCKS", stray_blocks)
    base = random_words(rng, 150)
    passage = random_words(rng, 120)
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)]
    # These are similar to each other, but not to the centre of the cluster whose buckets they share.
    outliers = [apply_random_edits(rng, words, 1) for words in variants[:40]]
    chain = [random_words(rng, 150)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    shared_prefix_docs = [
        passage + random_words(rng, rng.randint(5, 30)) for _ in range(40)
    ]
    texts = [
        " ".join(words) for words in (*variants, *outliers, *chain, *shared_prefix_docs)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "É b",
        "é b",
        "a b c d e " * 20_000,
    ]
    rng.shuffle(texts)

    groups = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(85, block_weight=40_000)
    )
    assert collect_sorted_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 85)


def pairs_sharing_a_rare_shingle(
    spark, shingle_sets: list[set[int]]
) -> set[tuple[int, int]]:
    node_shingles = table(
        spark, enumerate(map(sorted, shingle_sets)), "node long, shingles array<long>"
    )
    buckets = defaultdict(list)
    for node, bucket in sorted(
        rows_of(
            neighbourhoods.select_prefix_shingles(node_shingles, SimilarityConfig(85))
        )
    ):
        buckets[bucket].append(node)
    return {pair for nodes in buckets.values() for pair in combinations(nodes, 2)}


def test_prefix_filter_finds_every_similar_pair(spark, rng):
    shingle_sets = [set(rng.sample(range(26), rng.randint(15, 24))) for _ in range(250)]
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 85 * len(x | y)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= pairs_sharing_a_rare_shingle(
        spark, shingle_sets
    )


def test_prefix_filter_pairs_only_near_duplicates_among_templated_sets(spark):
    def make_templated_set(index: int) -> set[int]:
        return {*range(-90, 0), *range(10 * index, 10 * index + 10)}

    shingle_sets = [make_templated_set(index) for index in range(1000)] + [
        make_templated_set(7) | {10**6}
    ]
    assert pairs_sharing_a_rare_shingle(spark, shingle_sets) == {(7, 1000)}


def test_threshold_is_inclusive_and_edge_cases_keep_one_row_per_group(spark, rng):
    words = random_words(rng, 24)
    other_words = random_words(rng, 24)
    rows = [
        (5, " ".join(words)),
        (6, " ".join(words[:20])),
        (7, " ".join(other_words)),
        (8, " ".join(other_words[:19])),
        *[(1, "twice over")] * 2,
        (1, "the same id on another text"),
        (None, "twice over"),
        (None, "no id at all"),
        *[(2, None)] * 2,
        (3, ""),
    ]
    docs = corpus.with_clashing_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = set(rows) - {rows[1], (None, "twice over")}
    assert collect_multiset(deduplicated) == Counter(
        (*row, *["own"] * len(corpus.CLASHING_NAMES)) for row in expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 3, 40, 500])
def test_early_stopping_signature_matches_full_permutations(size):
    length = 16
    elements = mix64(np.arange(size), seed=99)
    expected = [2**64] * length
    for element in elements:
        permutation = list(range(length))
        for rank in range(length):
            hash_value = int(mix64(np.array([element]), seed=rank)[0])
            swap_index = rank + ((hash_value >> 32) * (length - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[permutation[rank]] = min(
                expected[permutation[rank]], (rank << 32) + hash_value % 2**32
            )
    batch_elements = np.concatenate([mix64(np.arange(2)), elements])
    actual = superminhash.compute_signatures(
        batch_elements, np.array([2, 0, size]), length
    )
    assert actual[2].tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_pairs, length = 2000, 128
    union = mix64(np.arange(n_pairs * 60)).reshape(n_pairs, 60)
    left, right = (
        superminhash.compute_signatures(side.ravel(), np.full(n_pairs, 45), length)
        for side in (union[:, :45], union[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / length
