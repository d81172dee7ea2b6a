"""Detect benchmark contamination in training documents using spaced seeds.

A seed is a hash of the words selected by a mask. The mask skips some positions, so the seed still
matches when the words at those positions are substituted. Benchmark and document seeds are joined,
and each hit is verified by comparing the surrounding words position by position.

A fixed-size bitmap filter built from the benchmark seeds drops nearly all non-matching seeds before
the shuffle. It has no false negatives, regardless of the benchmark size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import GOLDEN_GAMMA, mix64, matrix_to_list_array
from platewise.llm.documents import KEY_TYPE, document_key, join_annotations
from platewise.llm.tasks import map_texts
from platewise.llm.words import ALPHANUMERIC_OR_NOT_ASCII, TokenizedTexts
from platewise.sources.scratch import stage, staged

_FILTER_BITS = 1 << 26
_SEED_SCHEMA = (
    f"doc {KEY_TYPE}, seed long, position int, n_words int, around array<int>"
)


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` words that match an item with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items shorter than the
    first mask, which has no gaps, are too short to indicate contamination and are ignored.

    The masks must be lossless: for any placement of the substitutions in a window, some mask must
    fit in the window with a 0 at each substitution it covers. This is validated on construction.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self):
        if not 0 < self.window <= 32 or "0" in self.masks[0]:
            raise ValueError(
                "the window must have 1 to 32 words, and the first mask no gaps"
            )
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss substitutions at places {substituted}"
                )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, or single characters for Chinese and Japanese."""
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_OR_NOT_ASCII)


def _extract_seeds(
    rule: OverlapRule, wanted: Callable | None, rows: pa.RecordBatch
) -> dict:
    """Extract seeds and their context word hashes, optionally filtering seeds with ``wanted``."""
    words = _tokenize_normalized(rows["text"])
    num_words = len(words.starts)
    padded = np.pad(words.hashes, (rule.lead, rule.window + max(map(len, rule.masks))))
    seeds_per_mask = []
    for mask_index, mask in enumerate(rule.masks):
        seeds = np.zeros(num_words, np.uint64)
        for pos in _mask_positions(mask):
            seeds *= GOLDEN_GAMMA
            seeds += padded[rule.lead + pos :][:num_words]
        seeds = mix64(seeds, mask_index).view(np.int64)
        starts = np.flatnonzero(wanted(seeds)) if wanted else np.arange(num_words)
        starts = starts[starts + len(mask) <= words.bounds[words.owners[starts] + 1]]
        seeds_per_mask.append((starts, seeds[starts]))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    doc_idx = words.owners[starts]
    context_idx = starts[:, None] + np.arange(-rule.lead, rule.window)
    in_text = (context_idx >= words.bounds[doc_idx, None]) & (
        context_idx < words.bounds[doc_idx + 1, None]
    )
    context_hashes = padded.astype(np.int32)[context_idx + rule.lead] * in_text
    return {
        "doc": rows["doc"].take(doc_idx),
        "seed": seeds,
        "position": starts - words.bounds[doc_idx],
        "n_words": words.counts[doc_idx],
        "around": matrix_to_list_array(context_hashes),
    }


def _build_seed_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership test for ``seeds``, with no false negatives.

    Broadcasts a bitmap of ``_FILTER_BITS`` bits.
    """
    bit = F.pmod("seed", F.lit(_FILTER_BITS)) + 1
    bitmaps = seeds.groupBy(F.bitmap_bucket_number(bit)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit))
    )
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap, np.uint8
        )
    broadcast_bits = seeds.sparkSession.sparkContext.broadcast(bits)

    def might_contain(candidates: np.ndarray) -> np.ndarray:
        filter_bytes = broadcast_bits.value.take((candidates & (_FILTER_BITS - 1)) >> 3)
        return (filter_bytes >> (candidates.astype(np.uint8) & 7) & 1).view(bool)

    return might_contain


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the ``first`` and ``last`` word positions of the overlap for each verified hit."""
    mismatch_bits = [
        F.shiftleft(
            (F.col("around")[pos] != F.col("item_around")[pos]).cast("long"), pos
        )
        for pos in range(rule.lead + rule.window)
    ]
    with_mismatches = hits.withColumn("differs", reduce(add, mismatch_bits))
    compared = stage(with_mismatches.drop("seed", "around", "item_around"))
    window_size = F.least("item_words", F.lit(rule.window))
    max_mismatches = F.when(window_size == rule.window, rule.substitutions).otherwise(0)
    window_bits = F.call_function("shiftleft", F.lit(1).cast("long"), window_size) - 1

    starts = []
    for offset in range(rule.lead + 1):
        start, item_start = F.col("position") - offset, F.col("item_position") - offset
        mismatches = F.bit_count(
            F.shiftright("differs", rule.lead - offset).bitwiseAND(window_bits)
        )
        is_overlap = (
            start.between(0, F.col("n_words") - window_size)
            & item_start.between(0, F.col("item_words") - window_size)
            & (mismatches <= max_mismatches)
        )
        starts.append(F.when(is_overlap, start))
    return compared.filter(reduce(or_, (start.isNotNull() for start in starts))).select(
        "doc",
        "item_id",
        F.array_min(F.array(*starts)).alias("first"),
        (F.array_max(F.array(*starts)) + window_size - 1).alias("last"),
    )


@staged
def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return ``n_overlap_words`` and ``item_ids`` for each ``doc`` that overlaps the benchmark."""
    items = benchmark.select(document_key("item_id"), "text")
    # Deduplicate seeds across items that share a passage, such as a common instruction.
    item_seeds = stage(
        map_texts(items, partial(_extract_seeds, rule, None), _SEED_SCHEMA)
        .withColumn("item_position", F.least("position", F.lit(rule.lead)))
        .withColumn(
            "following",
            F.least(F.col("n_words") - F.col("position"), F.lit(rule.window)),
        )
        .groupBy(
            "seed",
            "item_position",
            (F.col("item_position") + F.col("following")).alias("item_words"),
            F.col("around").alias("item_around"),
        )
        .agg(F.min("doc.doc_id").alias("item_id"))
    )
    texts = docs.select(document_key(), "text")
    seeds = map_texts(
        texts,
        partial(_extract_seeds, rule, _build_seed_filter(item_seeds)),
        _SEED_SCHEMA,
    )
    overlap_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    return (
        _verify_hits(seeds.join(item_seeds, "seed"), rule)
        .groupBy("doc")
        .agg(
            F.size(overlap_positions).cast("long").alias("n_overlap_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, ``n_overlap_words`` and the matching benchmark ``item_ids``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case, punctuation and whitespace are
    ignored. Null and empty texts on either side never match. If several items share an identical
    passage, the lowest id is reported. Items with a null id can match but are not listed.
    """
    annotated, annotation = join_annotations(
        docs, _find_overlaps(docs, benchmark, rule)
    )
    output_columns = {
        "contaminated": annotation.isNotNull(),
        "n_overlap_words": F.coalesce(annotation["n_overlap_words"], F.lit(0)),
        "item_ids": F.coalesce(annotation["item_ids"], F.array().cast("array<long>")),
    }
    return annotated.withColumns(output_columns).drop(annotation)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return join_annotations(
        docs, _find_overlaps(docs, benchmark, rule).select("doc"), "left_anti"
    )[0]
