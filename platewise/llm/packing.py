"""Packing of related documents into training sequences using BM25 retrieval.

1. Each document is assigned to a cell of a fixed grid by MinHashes of its terms, which groups
   similar vocabularies. Cells get consecutive byte ranges that are split into equal-sized shards,
   so a skewed cell, such as a large group of duplicates, is spread over many shards.
2. Each shard builds a BM25 inverted index of its documents.
3. The first document in a window is its seed. The index returns the seed's unused neighbours by
   descending score until the window is full. The last is split, and its remainder seeds the next.

Only the last sequence of a shard needs padding, and the texts are shuffled into shards once.
The result does not depend on how the input is partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import integer_divide
from platewise.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)
from platewise.llm.documents import KEY_TYPE, document_key, deduplicate_by_key
from platewise.llm.grouping import with_running_totals
from platewise.llm.tasks import map_texts, iter_slices
from platewise.llm.tokens import encoder
from platewise.llm.words import ALPHANUMERIC_OR_NOT_ASCII, TokenizedTexts
from platewise.operators.frames import get_shuffle_partitions
from platewise.sources.scratch import stage

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Terms whose document frequency exceeds both this fraction of a shard and this count are stored as
# dense weight rows, which are faster to sum than long posting lists.
_COMMON_SHARE, _COMMON_DOCUMENTS = 0.05, 50
# Per-document overhead in bytes, added to the text size when sizing shards.
_ROW_BYTES = 512
_GRID_SHAPE = (1024, 64)

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``window`` tokens, and each document ends with ``end_id``.

    A shard holds about ``shard_bytes`` of text. Larger shards provide more candidate neighbours,
    but a task needs about fifteen times the shard size in memory.
    """

    tokenizer_path: str
    window: int = 4096
    end_id: int = 2
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if self.window < 1 or self.shard_bytes < 1:
            raise ValueError("window and shard_bytes must be at least 1")


def _terms(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC_OR_NOT_ASCII)


class Bm25Index:
    """BM25 inverted index for one shard, built from its documents' concatenated term hashes."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray):
        self._size = n_docs = len(lengths)
        # Pack the document index into the term hash's low bits, so one sort gives all posting lists.
        doc_bits = n_docs.bit_length()
        entries = terms << doc_bits
        entries |= parent_indices(lengths).view(np.uint64)
        entries.sort()
        run_starts, term_freqs = find_runs(entries)
        entries = entries.take(run_starts)
        term_starts, doc_freqs = find_runs(entries >> doc_bits)

        length_norm = (_K1 * (1 - _B + _B * lengths / (lengths.mean() or 1))).astype(
            np.float32
        )

        def build_posting_lists(
            term_mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sizes = doc_freqs[term_mask]
            postings = concat_ranges(term_starts[term_mask], sizes)
            documents = (entries.take(postings) & (1 << doc_bits) - 1).astype(
                np.min_scalar_type(n_docs)
            )
            weights = term_freqs.take(postings).astype(np.float32)
            scaled_idf = (_K1 + 1) * np.log1p(
                (n_docs - sizes + 0.5) / (sizes + 0.5), dtype=np.float32
            )
            weights /= weights + length_norm.take(documents)
            weights *= np.repeat(scaled_idf, sizes)
            return sizes, documents, weights

        is_common = doc_freqs > max(_COMMON_SHARE * n_docs, _COMMON_DOCUMENTS)
        sizes, documents, weights = build_posting_lists(is_common)
        self._common = np.zeros((len(sizes), n_docs), np.float32)
        self._common[parent_indices(sizes), documents] = weights

        # Skip terms that occur in only one document, as they cannot affect another's score.
        sizes, self._documents, self._weights = build_posting_lists(
            ~is_common & (doc_freqs > 1)
        )
        self._list_starts = sizes_to_offsets(sizes)
        self._list_sizes = sizes
        self._terms = parent_indices(sizes).take(
            np.argsort(self._documents, kind="stable")
        )
        self._term_bounds = sizes_to_offsets(
            np.bincount(self._documents, minlength=n_docs)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return each document's BM25 score, using all the seed document's terms as the query."""
        query = self._terms[self._term_bounds[seed] : self._term_bounds[seed + 1]]
        postings = concat_ranges(
            self._list_starts.take(query), self._list_sizes.take(query)
        )
        sparse_scores = np.bincount(
            self._documents.take(postings), self._weights.take(postings), self._size
        )
        return sparse_scores + self._common[self._common[:, seed] > 0].sum(axis=0)

    def neighbours(self, seed: int, is_unused: np.ndarray) -> Iterator[int]:
        """Yield unused documents by descending score, breaking ties (including at 0) by index."""
        scores = np.where(is_unused, self.scores(seed), -1)
        while scores[best := int(scores.argmax())] >= 0:
            scores[best] = -1
            yield best


def _fill_windows(
    index: Bm25Index, sizes: list[int], window: int
) -> Iterator[tuple[int, ...]]:
    """Yield a shard's chunks in order as (document, start, length, sequence, offset) tuples."""
    is_unused = np.ones(len(sizes), bool)
    n_packed = [0] * len(sizes)
    seed = sequence = 0
    while n_packed[seed] < sizes[seed]:
        offset = 0
        for document in chain([seed], index.neighbours(seed, is_unused)):
            length = min(sizes[document] - n_packed[document], window - offset)
            yield document, n_packed[document], length, sequence, offset
            is_unused[document] = False
            n_packed[document] += length
            offset += length
            if offset == window:
                break
        seed = (
            document
            if n_packed[document] < sizes[document]
            else int(is_unused.argmax())
        )
        sequence += 1


def _pack_shard(config: PackingConfig, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("place", "doc_id", "text_hash")]
    )
    texts = shard["text"].combine_chunks()
    batches = []
    for batch_slice in iter_slices(texts):
        ids, sizes = encoder(config.tokenizer_path).encode(texts[batch_slice])
        id_dtype = np.promote_types(ids.dtype, np.min_scalar_type(config.end_id))
        ids_with_eos = np.insert(ids.astype(id_dtype), sizes.cumsum(), config.end_id)
        terms = _terms(texts[batch_slice])
        batches.append((ids_with_eos, sizes + 1, terms.hashes, terms.counts))
    ids, sizes, terms, lengths = map(np.concatenate, zip(*batches))
    batches.clear()

    chunks = _fill_windows(Bm25Index(terms, lengths), sizes.tolist(), config.window)
    documents, starts, lengths, sequences, offsets = np.array(list(chunks)).T
    id_starts = sizes_to_offsets(sizes)[documents] + starts
    token_ids = [
        ids[a:b].astype("<u4").tobytes() for a, b in zip(id_starts, id_starts + lengths)
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(documents),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[documents],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "token_ids": token_ids,
        }
    )


def _compute_minhash_cells(texts: pa.Array) -> np.ndarray:
    """Return each text's grid cell, using two MinHashes of its terms as the row and column."""
    terms = _terms(texts)
    has_terms = terms.counts > 0
    cells = np.zeros(len(texts), np.uint64)
    for seed, size in enumerate(_GRID_SHAPE):
        minhashes = np.minimum.reduceat(
            mix64(terms.hashes, seed), terms.bounds[:-1][has_terms]
        )
        cells[has_terms] = cells[has_terms] * size + minhashes % size
    return cells.view(np.int64)


def _assign_cells(rows: pa.RecordBatch) -> dict:
    texts = rows["text"]
    sizes = pc.binary_length(texts).to_numpy() + np.int64(_ROW_BYTES)
    return {
        "doc": rows["doc"],
        "cell": _compute_minhash_cells(texts),
        "bytes": sizes,
        "text": texts,
    }


def _with_cells(docs: DataFrame, extra_field_ddl: str) -> DataFrame:
    """Return each row's ``doc``, ``cell`` and either ``bytes`` or ``text``, per ``extra_field_ddl``."""
    schema = f"doc {KEY_TYPE}, cell long, {extra_field_ddl}"
    return map_texts(docs.select(document_key(), "text"), _assign_cells, schema)


def _with_corpus_offsets(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and add ``place``, a byte offset into the corpus ordered by cell."""
    sizes = _with_cells(docs, "bytes long")
    sizes = stage(sizes.groupBy(sizes.columns).agg(F.count("*").alias("rows")))
    cells = sizes.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    # Safe to broadcast: the grid bounds the number of cells.
    cells = F.broadcast(with_running_totals(cells, ["cell"], {"end": F.col("bytes")}))
    offset = F.col("end") - 1 - F.pmod(F.xxhash64("doc"), "bytes")
    joined = _with_cells(deduplicate_by_key(docs, sizes), "text string").join(
        cells, "cell", "left"
    )
    return joined.select("doc.*", "text", offset.alias("place"))


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk. Each token is in exactly one chunk.

    A chunk holds ``length`` of its document's ``doc_tokens`` tokens, beginning at index ``start``.
    ``token_ids`` encodes them as little-endian unsigned 32-bit integers. The chunk is placed at
    ``offset`` in sequence ``sequence_id``, with no gaps. Sequence ids are unique, not consecutive.

    A null or empty text yields only ``end_id``. Duplicate rows count as one document, packed once.
    """
    with_offsets = _with_corpus_offsets(docs.select("doc_id", "text"))
    shard = integer_divide("place", F.lit(config.shard_bytes)).cast("int")
    # Shard ids are consecutive, so round-robin assignment balances the load across tasks.
    sharded = with_offsets.withColumn("shard", shard).repartitionById(
        get_shuffle_partitions(docs), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda rows: _pack_shard(config, rows), _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``n_tokens`` and padded ``token_ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    return sequences.select(
        "sequence_id", doc_ids, "n_tokens", padded.alias("token_ids")
    )
