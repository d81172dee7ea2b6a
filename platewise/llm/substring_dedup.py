"""Substring deduplication using winnowing and seed-and-extend matching.

1. Every window of ``min_words`` words selects its minimum-hash n-gram of ``anchor_words`` words as
   its anchor. Identical windows select identical anchors, and adjacent windows usually share one,
   so only about one word in twelve is shuffled.
2. Documents are joined on their anchors. Each occurrence of a duplicate anchor is a seed. Its
   flanks are the surrounding words covered by the windows that selected it.
3. Each anchor's seeds are salted into runs of bounded size. Every seed is extended word by word in
   both directions against the run's leader (its first seed). A match of at least ``min_words``
   words marks both.
4. Two seeds can match where both differ from the leader, or belong to different runs. These
   unresolved (``is_open``) windows are matched by hash. If an anchor has several runs, all windows
   of each leader are included, so no match is missed and no pairs are enumerated.
5. The matches in each document are merged into maximal repeated spans.

Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    list_sizes,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from platewise.llm.documents import (
    KEY_TYPE,
    document_key,
    join_annotations,
    with_struct_fields,
)
from platewise.llm.grouping import filter_duplicate_keys
from platewise.llm.tasks import map_batches, map_texts, apply_text_udf
from platewise.llm.words import TokenizedTexts
from platewise.sources.scratch import stage, staged

_ANCHOR_SCHEMA = f"doc {KEY_TYPE}, position int, anchor long"
_SEED_SCHEMA = (
    f"{_ANCHOR_SCHEMA}, occurrences long, words_before int, flanks array<long>"
)
_MATCH_SCHEMA = (
    f"doc {KEY_TYPE}, start int, end int, is_open boolean, anchor long, content long"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``min_words`` is the minimum repeat length. The other two settings do not affect results."""

    min_words: int = 50
    anchor_words: int = 12
    seeds_per_run: int = 256

    def __post_init__(self):
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError("anchor_words must be at least 1 and less than min_words")

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its anchor."""
        return self.min_words - self.anchor_words


class _Anchors(NamedTuple):
    starts: np.ndarray
    hashes: np.ndarray
    first_windows: np.ndarray
    window_counts: np.ndarray


def _winnow(words: TokenizedTexts, search: SubstringDedupConfig) -> _Anchors:
    """Return the anchors in text order. Ties within a window go to the leftmost n-gram."""
    min_indices = np.arange(max(len(words.starts) - search.anchor_words + 1, 0))
    min_hashes = hashes = words.run_hashes(min_indices, search.anchor_words)
    width = 1
    while step := min(width, search.reach + 1 - width):
        min_indices = np.where(
            min_hashes[step:] < min_hashes[:-step],
            min_indices[step:],
            min_indices[:-step],
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width += step
    windows = words.window_starts(search.min_words)
    change_indices = np.flatnonzero(is_run_start(min_indices[windows]))
    starts = min_indices[windows[change_indices]]
    window_counts = np.diff(change_indices, append=len(windows))
    return _Anchors(
        starts, hashes[starts].view(np.int64), windows[change_indices], window_counts
    )


def _extract_anchors(search: SubstringDedupConfig, rows: pa.RecordBatch) -> dict:
    words = TokenizedTexts(rows["text"])
    anchors = _winnow(words, search)
    doc_indices = words.owners[anchors.starts]
    return {
        "doc": rows["doc"].take(doc_indices),
        "position": anchors.starts - words.bounds[doc_indices],
        "anchor": anchors.hashes,
    }


def _extract_seed_flanks(search: SubstringDedupConfig, rows: pa.RecordBatch) -> dict:
    words = TokenizedTexts(rows["text"])
    anchors = _winnow(words, search)
    doc_indices = parent_indices(list_sizes(rows["positions"]))
    positions = rows["positions"].flatten().to_numpy()
    anchor_indices = np.searchsorted(
        anchors.starts, words.bounds[doc_indices] + positions
    )
    seeds = _Anchors(*(column[anchor_indices] for column in anchors))

    sizes = search.reach + seeds.window_counts - 1
    flank_indices = concat_ranges(seeds.first_windows, sizes)
    flank_indices += search.anchor_words * (
        flank_indices >= np.repeat(seeds.starts, sizes)
    )
    return {
        "doc": rows["doc"].take(doc_indices),
        "position": positions,
        "anchor": seeds.hashes,
        "occurrences": rows["occurrences"].flatten(),
        "words_before": seeds.starts - seeds.first_windows,
        "flanks": to_list_array(
            words.hashes[flank_indices].view(np.int64), sizes_to_offsets(sizes)
        ),
    }


def _align_flanks(seeds: pa.RecordBatch, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of flanks per seed, centered on the omitted anchor, and a validity mask."""
    sizes = list_sizes(seeds["flanks"])
    indices = parent_indices(sizes), concat_ranges(
        reach - seeds["words_before"].to_numpy(), sizes
    )
    flanks = np.zeros((len(seeds), 2 * reach), np.int64)
    is_valid = np.zeros(flanks.shape, bool)
    flanks[indices], is_valid[indices] = seeds["flanks"].flatten().to_numpy(), True
    return flanks, is_valid


def _extend_seeds(
    search: SubstringDedupConfig, seeds: pa.RecordBatch
) -> Iterator[dict]:
    """Yield direct matches, then unresolved windows. ``seeds`` must be sorted by anchor."""
    reach = search.reach
    anchors = seeds["anchor"].to_numpy()
    positions = seeds["position"].to_numpy()
    flanks, is_valid = _align_flanks(seeds, reach)
    is_leader = is_run_start(anchors)
    run_sizes = np.diff(np.flatnonzero(is_leader), append=len(seeds))
    leaders = np.repeat(np.flatnonzero(is_leader), run_sizes)

    matches_leader = (
        (flanks == flanks[leaders]) & is_valid & is_valid[leaders] & ~is_leader[:, None]
    )
    left_len = np.logical_and.accumulate(
        matches_leader[:, reach - 1 :: -1], axis=1
    ).sum(axis=1)
    right_len = np.logical_and.accumulate(matches_leader[:, reach:], axis=1).sum(axis=1)
    meets_min_length = left_len + right_len >= reach
    np.maximum.at(left_len, leaders[meets_min_length], left_len[meets_min_length])
    np.maximum.at(right_len, leaders[meets_min_length], right_len[meets_min_length])
    match_indices = np.flatnonzero(left_len + right_len >= reach)
    yield {
        "doc": seeds["doc"].take(match_indices),
        "start": (positions - left_len)[match_indices],
        "end": (positions + search.anchor_words + right_len)[match_indices],
        "is_open": np.zeros(len(match_indices), bool),
        "anchor": pa.nulls(len(match_indices), pa.int64()),
        "content": pa.nulls(len(match_indices), pa.int64()),
    }

    # The window at an offset consists of the anchor and ``reach`` flank words from that offset.
    offsets = np.arange(reach + 1)
    window_exists = is_valid[:, : reach + 1] & is_valid[:, reach - 1 :]
    is_matched = (offsets >= reach - left_len[:, None]) & (
        offsets <= right_len[:, None]
    )
    n_compared = np.where(is_leader, np.repeat(run_sizes, run_sizes), 2)
    has_other_candidates = seeds["occurrences"].to_numpy() > n_compared
    # A leader's windows stay unresolved even if matched, so duplicates in other runs can find them.
    is_unresolved = window_exists & (~is_matched | is_leader[:, None])
    seed_indices, offsets = np.nonzero(is_unresolved & has_other_candidates[:, None])
    content_hashes = mix64(offsets.copy())
    for i in range(reach):
        content_hashes = mix64(
            content_hashes ^ flanks[seed_indices, offsets + i].view(np.uint64)
        )
    starts = positions[seed_indices] - reach + offsets
    yield {
        "doc": seeds["doc"].take(seed_indices),
        "start": starts,
        "end": starts + search.min_words,
        "is_open": np.ones(len(seed_indices), bool),
        "anchor": anchors[seed_indices],
        "content": content_hashes.view(np.int64),
    }


@staged
def _find_seed_positions(texts: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Return the seed ``positions`` and anchor ``occurrences`` for each ``doc`` that has seeds."""
    anchors = stage(map_texts(texts, partial(_extract_anchors, search), _ANCHOR_SCHEMA))
    return (
        filter_duplicate_keys(anchors, ["anchor"])
        .groupBy("doc")
        .agg(F.collect_set(F.struct("position", "occurrences")).alias("seeds"))
        .select("doc", F.col("seeds.position").alias("positions"), "seeds.occurrences")
    )


def _merge_intervals(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``starts`` and ``ends`` arrays per ``doc``."""
    start, end = F.col("start"), F.col("end")
    window = Window.partitionBy("doc").orderBy(start)
    max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    intervals = (
        matches.groupBy("doc", start)
        .agg(F.max(end).alias("end"))
        .withColumn("end", max_end)
    )
    boundaries = intervals.select(
        "doc",
        F.when(start > F.lag(end, default=-1).over(window), start).alias("start"),
        F.when(F.lead(start).over(window) <= end, None).otherwise(end).alias("end"),
    )
    return boundaries.groupBy("doc").agg(
        F.sort_array(F.collect_list(start)).alias("starts"),
        F.sort_array(F.collect_list(end)).alias("ends"),
    )


@staged
def _find_repeated_spans(docs: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    texts = docs.select(document_key(), "text")
    texts_with_seeds = texts.join(_find_seed_positions(texts, search), "doc")
    seeds = map_texts(
        texts_with_seeds, partial(_extract_seed_flanks, search), _SEED_SCHEMA
    )

    n_salt_buckets = F.ceil(F.col("occurrences") / search.seeds_per_run)
    salted_seeds = seeds.repartition(
        "anchor", F.pmod(F.xxhash64("doc", "position"), n_salt_buckets)
    )
    sorted_seeds = salted_seeds.sortWithinPartitions("anchor")
    extended_df = stage(
        map_batches(sorted_seeds, partial(_extend_seeds, search), _MATCH_SCHEMA)
    )

    direct_matches = extended_df.filter(~F.col("is_open"))
    hash_matches = filter_duplicate_keys(
        extended_df.filter("is_open"), ["anchor", "content"]
    )
    return _merge_intervals(
        direct_matches.unionByName(hash_matches.drop("occurrences"))
    )


def find_repeated_passages(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``start_word`` and ``end_word`` for each maximal repeated passage.

    Words are split on ASCII whitespace, compared exactly and indexed from 0; the end is exclusive.
    A word belongs to a passage if a window of ``min_words`` words containing it also occurs at
    another position, in the same text or a different one. Duplicate rows count as copies of each
    other, and their passages are listed once. Null, empty and short texts have no passages.
    """
    spans = F.arrays_zip(
        F.col("starts").alias("start_word"), F.col("ends").alias("end_word")
    )
    return _find_repeated_spans(docs, search).select("doc.doc_id", F.inline(spans))


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    span_counts = list_sizes(starts)
    span_offsets = sizes_to_offsets(span_counts)
    word_offsets = np.repeat(words.bounds[:-1], span_counts)
    first_words = starts.flatten().to_numpy()
    last_words = ends.flatten().to_numpy() - 1
    byte_starts = words.starts[word_offsets + first_words].tolist()
    byte_ends = words.ends[word_offsets + last_words].tolist()

    cleaned_texts = []
    for doc_index, (low, high) in enumerate(zip(span_offsets, span_offsets[1:])):
        segment_starts = [words.text_starts[doc_index], *byte_ends[low:high]]
        segment_ends = [*byte_starts[low:high], words.text_starts[doc_index + 1] - 1]
        cleaned_texts.append(
            b"".join(
                words.data[start:end]
                for start, end in zip(segment_starts, segment_ends)
            )
        )
    n_removed = list_sums(last_words - first_words + 1, span_offsets)
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
    )


def remove_repeated_passages(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every occurrence of a repeated passage from ``text``, including the first.

    Passages are defined as in ``find_repeated_passages``. All rows are retained, with added word
    counts ``n_words`` (before removal) and ``n_removed``. Whitespace around a removed passage is
    preserved. Null texts become empty.
    """
    annotated_df, annotation = join_annotations(
        docs, _find_repeated_spans(docs, search)
    )
    return_type = "text string, n_words long, n_removed long"
    result_col = apply_text_udf(
        annotated_df,
        _remove_spans,
        return_type,
        annotation["starts"],
        annotation["ends"],
    )
    return with_struct_fields(
        annotated_df, result_col, "text", "n_words", "n_removed"
    ).drop(annotation)
