"""Encode texts to token ids with a public tokenizer file, for use inside Spark tasks."""

import codecs
import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.llm.arrays import sizes_to_offsets, list_sums, concat_ranges
from platewise.llm.words import TokenizedTexts

WORD_BPE = "word_bpe_49k.json"

_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23
_PROBE_TEXT = " It's  a\tTEST,\n\nof 12 spaced (words). Déjà größer?! Слово... "

# Latin and Cyrillic letters and ASCII, except symbols that start contractions and special tokens.
_PLAIN_WORD_PATTERN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿА-я]+")
# Splits a byte-level encoded plain word into letter runs, single digits and punctuation runs.
_PRETOKEN_PATTERN = re.compile("[^!-`{-~]+|[0-9]|[!-/:-`{-~]+")
# A byte-level vocabulary maps non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file must be available on every executor.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {file_name}, or set TOKENIZER_DIR")
    return os.path.join(folder, file_name)


def _flatten_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64)
    return np.fromiter(chain.from_iterable(lists), np.uint32), sizes


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer drops whitespace and encodes each word independently, words are looked up in
    a fixed-size cache and only cache misses are tokenized, which is many times faster. Other
    tokenizers fall back to encoding the full texts.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Pick the fastest per-word strategy that matches the tokenizer on the probe text, if any.
        (expected,), strategies = self._whole([_PROBE_TEXT]), (
            self._direct,
            self._whole,
        )
        compatible = (
            encode
            for encode in strategies
            if sum(encode(_PROBE_TEXT.split()), []) == expected
        )
        self._by_word = next(compatible, None)
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids = np.zeros(
            _CACHE_IDS, np.min_scalar_type(self._tokenizer.get_vocab_size())
        )
        self._ids_used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return _flatten_lists(self._whole(texts.to_pylist()))
        words = TokenizedTexts(texts)
        starts, sizes = self._look_up(words)
        return self._ids.take(concat_ranges(starts, sizes)), list_sums(
            sizes, words.bounds
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self._by_word:
            return self.encode(texts)[1]
        words = TokenizedTexts(texts)
        return list_sums(self._look_up(words)[1], words.bounds)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _direct(self, words: list[str]) -> list[list[int]]:
        """Encode like ``_whole``, but pass plain words directly to the tokenizer's model.

        This bypasses the normalizer and pre-tokenizer, which are the most expensive steps.
        """
        tokenize = self._tokenizer.model.tokenize
        is_plain = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            self._whole([word for word, plain in zip(words, is_plain) if not plain])
        )
        plain_bytes = " ".join(compress(words, is_plain)).lower().encode()
        byte_level_text, _ = codecs.charmap_decode(
            plain_bytes, "strict", _BYTE_CHARACTERS
        )
        pretokenized = map(
            _PRETOKEN_PATTERN.findall, byte_level_text.split(_BYTE_CHARACTERS[ord(" ")])
        )
        plain_ids = (
            [token.id for piece in pieces for token in tokenize(piece)]
            for pieces in pretokenized
        )
        return [next(plain_ids if plain else fallback_ids) for plain in is_plain]

    def _look_up(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding and caching any misses."""
        if self._ids_used > 0.9 * _CACHE_IDS:
            self._slots[:], self._ids_used = 0, 0
        slots = (words.hashes & (_CACHE_SLOTS - 1)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, first_indices, inverse_indices = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        uncached_words = [word.decode() for word in words.spell(misses[first_indices])]
        ids, sizes = _flatten_lists(self._by_word(uncached_words))

        offsets = self._ids_used + sizes_to_offsets(sizes)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]], self._ids_used = ids, offsets[-1]
        new_entries = np.zeros(len(hashes), self._slots.dtype)
        new_entries["hash"], new_entries["start"], new_entries["size"] = (
            hashes,
            offsets[:-1],
            sizes,
        )
        self._slots[slots[misses[first_indices]]] = new_entries
        entries[misses] = new_entries[inverse_indices]
        return entries["start"], entries["size"]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, reused per worker so that tasks share its cache."""
    return Encoder(path)
