"""Word shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    sizes_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from platewise.llm.words import TokenizedTexts

_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.run_hashes(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    offsets = sizes_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = is_run_start(shingles) | is_run_start(parent_indices(counts))
    return shingles[is_first_occurrence], list_sums(is_first_occurrence, offsets)


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute a signature of ``length`` values for each set.

    Two signatures match in a given slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots using its own random numbers and generates a candidate value
    between ``r`` and ``r + 1`` for the slot at rank ``r``; each slot keeps its minimum. An element
    therefore produces only one very low value, which reduces the variance. Ranks are processed in
    order, and a set finishes as soon as all its slots are filled, since later values are larger.
    """
    signatures = np.full((len(set_sizes), length), _UNSET)
    active_sets = np.flatnonzero(set_sizes)
    set_indices = parent_indices(set_sizes)
    # Fisher-Yates state per element: ``swap_indices`` holds the target of the last swap. Large
    # sets finish at rank 0, so full ``permutations`` are allocated only for the remaining elements.
    permutations = rows = swap_indices = None
    for rank in range(length):
        if rank == 1:
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length)), (len(rows), 1)
            )
            permutations[rows, swap_indices] = 0
        random_bits = mix64(elements, seed=rank)
        slots = swap_indices = rank + (
            (random_bits >> 32) * (length - rank) >> 32
        ).view(np.int64)
        if rank:
            slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[rows, rank]
        candidates = (rank << 32) + (random_bits & 0xFFFFFFFF)
        np.minimum.at(signatures.reshape(-1), set_indices * length + slots, candidates)

        has_empty_slots = (signatures[active_sets] == _UNSET).any(axis=1)
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active = np.repeat(has_empty_slots, set_sizes[active_sets])
            active_sets = active_sets[has_empty_slots]
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            swap_indices = swap_indices[is_active]
            rows = rows[is_active] if rank else None
    return signatures


def compute_band_hashes(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of each signature, seeded by index so different band positions never match."""
    bands = signatures.reshape(len(signatures), -1, band_size)
    hashes = mix64(np.arange(bands.shape[1]))
    for slot in range(band_size):
        hashes = mix64(hashes ^ bands[:, :, slot])
    return hashes.view(np.int64)


def bands_needed(
    similarity: float, band_size: int, min_matches: int, max_miss_rate: float
) -> int:
    """Return the fewest bands that give a false negative rate of at most ``max_miss_rate``.

    A pair of sets with the given ``similarity`` is missed if fewer than ``min_matches`` bands match.
    """
    p_match = similarity**band_size

    def miss_probability(n_bands: int) -> float:
        return sum(
            comb(n_bands, k) * p_match**k * (1 - p_match) ** (n_bands - k)
            for k in range(min_matches)
        )

    return next(
        n_bands
        for n_bands in count(min_matches)
        if miss_probability(n_bands) <= max_miss_rate
    )
