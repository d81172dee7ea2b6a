"""Tests for token encoding, token counts and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from platewise.llm import queries, token_counts, tokens
from platewise.llm.arrays import mix64
from platewise.llm.packing import (
    Bm25Index,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_texts,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    random_words,
    table,
)
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = (
    *"aZé.,'\" \n\t\x0b\x1c\x00\x85 ́̌ Σİ7J😀漢-",
    *("'s", "'T", "It", "word", "<|endoftext|>", "<|ENDOFTEXT|>", ". ", ", ", "  "),
)


@pytest.fixture(scope="module")
def path():
    return tokens.vocabulary_path(tokens.WORD_BPE)


def encode_texts(path: str, texts: list) -> list[list[int]]:
    inputs = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("file_name", [tokens.WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(rng, monkeypatch, file_name):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 256)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 20_000)
    path = tokens.vocabulary_path(file_name)
    encoder = tokens.Encoder(path)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(4000)
    ]
    texts += [" ".join(random_words(rng, 9000)), *EDGE_CASE_TEXTS]
    expected = encode_texts(path, texts)
    for start in range(0, len(texts), 50):
        batch = to_arrow_texts(texts[start : start + 50])
        expected_ids = expected[start : start + 50]
        ids, lengths = encoder.encode(batch)
        assert ids.tolist() == sum(expected_ids, [])
        assert (
            lengths.tolist()
            == encoder.count(batch).tolist()
            == list(map(len, expected_ids))
        )


def test_encoder_matches_tokenizer_on_latin_greek_and_cyrillic_characters(path):
    texts = [
        f"{char} a{char}b... {char * 2}! 12{char}s" for char in map(chr, range(0x500))
    ]
    encoder = tokens.Encoder(path)
    ids, _ = encoder.encode(to_arrow_texts(texts))
    assert encoder._by_word == encoder._direct
    assert ids.tolist() == sum(encode_texts(path, texts), [])


def test_histogram_statistics_match_brute_force(spark, tiny_dir, path):
    texts = collect_sorted_by_id(
        queries.read_table(spark, tiny_dir, "documents"), "text"
    )
    lengths = sorted(map(len, encode_texts(path, texts)))
    histogram = queries.token_length_histogram(spark, tiny_dir)
    assert sorted(rows_of(histogram)) == [
        (
            length,
            count,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(min(n, length) for n in lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, lengths[50], 512, 4096, 10**9]
    assert rows_of(token_counts.truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    ]
    ranks = {0: 1, 0.07: 14, 0.5: 100, 0.999: 200, 1: 200}
    quantiles = rows_of(token_counts.length_quantiles(histogram, list(ranks)))
    assert quantiles == [
        (probability, lengths[rank - 1]) for probability, rank in ranks.items()
    ]


def test_histogram_handles_edge_case_rows_and_empty_table(spark, path):
    rows = [(None, None), (1, ""), (2, "a a"), (2, "a a"), (3, "a " * 700_000)]
    docs = corpus.with_clashing_columns(table(spark, rows))
    histogram = token_counts.length_histogram(docs, path)
    assert sorted(rows_of(histogram, "n_tokens", "n_docs")) == [
        (0, 2),
        (2, 2),
        (700_000, 1),
    ]
    empty_histogram = token_counts.length_histogram(table(spark, []), path)
    assert empty_histogram.collect() == []
    assert rows_of(token_counts.truncated_totals(empty_histogram, [8])) == [
        (8, 0, 0, 0)
    ]
    assert rows_of(token_counts.length_quantiles(empty_histogram, [0.5])) == [
        (0.5, None)
    ]


def check_and_measure_sequences(chunks: list, expected: list[list[int]]) -> list[int]:
    """Assert that chunks cover documents and sequences exactly; return the sorted sequence lengths."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == doc_lengths[chunk.doc_id]
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == dict(enumerate(map(len, expected)))
    return sorted(sequence_lengths.values())


def test_packing_query_places_every_token_once_and_pads_at_most_one_sequence(
    spark, sample_dir, path
):
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    expected = [[*ids, 2] for ids in encode_texts(path, texts)]
    chunks = queries.packing_layout(spark, sample_dir).collect()
    assert set(check_and_measure_sequences(chunks, expected)[1:]) == {4096}
    for chunk in chunks:
        ids = expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_sharded_packing_is_complete_and_deterministic(spark, rng, path, as_if_large):
    texts = [" ".join(random_words(rng, rng.randint(0, 60))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *["one large group of copies"] * 100, "long " * 30_000]
    docs = make_documents(spark, texts)
    config = PackingConfig(path, window=128, shard_bytes=30_000)
    chunks = pack_documents(docs, config).collect()
    expected = [[*ids, 2] for ids in encode_texts(path, texts)]
    lengths = check_and_measure_sequences(chunks, expected)
    shards = {chunk.sequence_id >> 32 for chunk in chunks}
    assert (
        lengths[-1] == 128
        and sum(length < 128 for length in lengths) <= len(shards)
        and len(shards) > 4
    )
    assert collect_multiset(pack_documents(docs.repartition(5), config)) == Counter(
        map(tuple, chunks)
    )


def test_related_documents_share_a_sequence(spark, rng, path):
    topics = ["red green blue", "cat dog bird", "rain snow wind", "bread milk rice"]
    texts = [f"the {topics[n % 4]} and the rest" for n in range(16)]
    chunks = pack_documents(
        make_documents(spark, texts), PackingConfig(path, window=32)
    )
    for sequence in assemble_sequences(chunks, window=32).collect():
        assert (
            len(sequence.doc_ids) == 4 and len({n % 4 for n in sequence.doc_ids}) == 1
        )


def test_index_scores_match_bm25_formula(rng):
    docs = [rng.choices(range(60), k=rng.randint(0, 30)) for _ in range(40)]
    lengths = np.array(list(map(len, docs)))
    index = Bm25Index(mix64(np.array(sum(docs, []))), lengths)
    doc_freq = Counter(term for doc in docs for term in set(doc))
    expected = defaultdict(float)
    for doc_index, doc in enumerate(docs[1:], 1):
        for term in set(docs[0]):
            idf = math.log(1 + (40 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            length_norm = 1.2 * (0.25 + 0.75 * len(doc) / lengths.mean())
            expected[doc_index] += (
                idf * doc.count(term) * 2.2 / (doc.count(term) + length_norm)
            )
    assert index.scores(0)[1:] == pytest.approx(list(expected.values()), rel=1e-5)
    unused_mask = np.arange(40) % 2 == 1
    assert list(index.neighbours(0, unused_mask)) == sorted(
        range(1, 40, 2), key=lambda n: -expected[n]
    )


def test_index_retains_terms_of_large_duplicate_groups():
    docs = [[0, 1, 2], [3, 4, 5]] * 200
    index = Bm25Index(mix64(np.array(docs).ravel()), np.full(400, 3))
    neighbours = list(index.neighbours(0, np.arange(400) > 0))
    assert neighbours == [*range(2, 400, 2), *range(1, 400, 2)]


def test_index_scores_include_common_and_rare_terms(rng):
    docs = [
        rng.choices(range(10), k=n % 9) + rng.choices(range(10, 200), k=8)
        for n in range(300)
    ]
    lengths = np.array(list(map(len, docs)))
    index = Bm25Index(mix64(np.array(sum(docs, []))), lengths)
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    expected = np.zeros(300)
    for term in set(docs[-1]):
        term_freqs = np.array([doc.count(term) for doc in docs])
        doc_freq = np.count_nonzero(term_freqs)
        idf = math.log(1 + (300 - doc_freq + 0.5) / (doc_freq + 0.5))
        expected += idf * term_freqs * 2.2 / (term_freqs + length_norm)
    assert index.scores(299)[:-1] == pytest.approx(expected[:-1], rel=1e-5)


def test_packing_handles_edge_case_rows_and_empty_table(spark, path):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (2, None)]
    docs = corpus.with_clashing_columns(table(spark, rows))
    chunks = pack_documents(docs, PackingConfig(path, window=10))
    assert collect_multiset(chunks, "doc_id", "length") == Counter(
        [(1, 3), (1, 2), (None, 2), (2, 1)]
    )
    (sequence,) = assemble_sequences(chunks, window=10, pad_id=9).collect()
    ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
    assert (sequence.n_tokens, ids[7:], ids.count(2)) == (8, [2, 9, 9], 4)
    assert pack_documents(table(spark, []), PackingConfig(path)).collect() == []
