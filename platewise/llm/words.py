"""Split batches of a few thousand texts into words, stored as byte offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Translation tables that map word bytes to 1 and delimiters to 0.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_OR_NOT_ASCII = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Hashing is vectorized, eight bytes at a time. The few words over this size are hashed one by one.
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively from 0 across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]``, is
    followed by one space, and contains ``counts[t]`` words starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE):
        encoded = texts.cast(pa.binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self.text_starts = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that depends only on its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix64(prefixes + sizes.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(pending)), np.uint64
        )
        return hashes

    def spell(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def run_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a rolling hash of each word n-gram, at a cost independent of its length."""
        word_count = len(self.starts)
        powers = np.full(word_count, GOLDEN_GAMMA, np.uint64).cumprod()
        inverse_powers = np.full(
            word_count, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )
