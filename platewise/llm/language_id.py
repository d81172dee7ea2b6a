"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded as the element-wise product
of its letter vectors, each rotated by its position, and a text as the sum of its n-gram vectors. A
language prototype is the sum of its training text vectors, and a text is assigned to the prototype
with the highest cosine similarity.

Training uses integer sums within and then across tasks, so it covers every labelled text and does
not depend on partitioning. Only the prototypes, one vector per language, are collected.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial, reduce
from operator import imul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    matrix_to_list_array,
    find_runs,
    is_run_start,
)
from platewise.llm.documents import with_struct_fields
from platewise.llm.tasks import map_texts, apply_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_ROWS_PER_PRODUCT, _GRAMS_PER_PRODUCT = 64, 256


@dataclass(frozen=True)
class VectorSpace:
    """Encoding settings: the vector size ``dimensions`` and the n-gram length ``gram_letters``."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one vector per letter, hashed from its code point to avoid storing an alphabet."""
        hash_keys = code_points[:, None] * self.dimensions + np.arange(self.dimensions)
        return 1 - 2 * (mix64(hash_keys, self.seed) >> 63).astype(np.int8)


@dataclass(frozen=True)
class LanguageProfiles:
    """The known languages in alphabetical order, with a unit-length prototype vector for each."""

    space: VectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def _normalize_letter(code_point: int) -> int:
    """Lowercase a letter or combining mark. Map anything else to 0, the word separator."""
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's alphabet, and the alphabet index and text index of each letter.

    Alphabet index 0 is the separator, which appears once between words and at both ends of a text.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    present = np.flatnonzero(np.bincount(code_points))
    alphabet, indices = np.unique(
        list(map(_normalize_letter, present)), return_inverse=True
    )
    lookup = np.zeros(present[-1] + 1, np.int32)
    lookup[present] = indices
    letters = lookup.take(code_points)
    text_ids = parent_indices(np.array(list(map(len, padded))))
    keep_mask = (letters > 0) | is_run_start(letters) | is_run_start(text_ids)
    return alphabet, letters[keep_mask], text_ids[keep_mask]


def _index_ngrams(
    letters: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id at each start position, and a vocabulary mapping ids to letters."""
    count = max(len(letters) - ngram_size + 1, 0)
    base = int(letters.max()) + 1
    ngram_ids = letters[:count]
    vocab = np.arange(base)[:, None]
    for offset in range(1, ngram_size):
        extended_ids = (
            ngram_ids.astype(np.int64) * base + letters[offset : offset + count]
        )
        encoded = pa.array(extended_ids).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        prefix_ids, last_letters = np.divmod(encoded.dictionary.to_numpy(), base)
        vocab = np.column_stack([vocab[prefix_ids], last_letters])
    return ngram_ids, vocab


def _sum_ngram_vectors(
    weights: np.ndarray, vocab: np.ndarray, rotated: list
) -> np.ndarray:
    """Compute each n-gram vector once and return their weighted sum for each row of ``weights``."""
    sums = np.zeros((len(weights), rotated[0].shape[1]))
    for start in range(0, len(vocab), _GRAMS_PER_PRODUCT):
        chunk = slice(start, start + _GRAMS_PER_PRODUCT)
        factors = (
            vectors[letters] for vectors, letters in zip(rotated, vocab[chunk].T)
        )
        sums += weights[:, chunk] @ reduce(imul, factors).astype(np.float32)
    return sums


def bundle_ngrams(
    texts: pa.Array, bundle_ids: np.ndarray, space: VectorSpace
) -> np.ndarray:
    """Sum the n-gram vectors of each text ``t`` into output row ``bundle_ids[t]``."""
    alphabet, letters, text_ids = _encode_letters(texts)
    ngram_ids, vocab = _index_ngrams(letters, space.gram_letters)
    text_ids, end_text_ids = (
        text_ids[: len(ngram_ids)],
        text_ids[space.gram_letters - 1 :],
    )
    pair_keys = bundle_ids.take(text_ids) * np.int64(len(vocab)) + ngram_ids
    pair_keys = np.sort(pair_keys[text_ids == end_text_ids])
    run_starts, counts = find_runs(pair_keys)
    rows, ngram_ids = np.divmod(pair_keys[run_starts], len(vocab))
    sizes = np.bincount(rows, minlength=bundle_ids.max() + 1)

    # Batch rows by most frequent n-gram: they tend to share a language, and so need fewer n-grams.
    top_ngrams = np.zeros(len(sizes), np.int64)
    np.maximum.at(top_ngrams, rows, counts * len(vocab) + ngram_ids)
    row_order = np.argsort(top_ngrams % max(len(vocab), 1))

    vectors = space.letter_vectors(alphabet)
    rotated = [
        np.roll(vectors, shift, axis=1) for shift in reversed(range(space.gram_letters))
    ]
    sums = np.zeros((len(sizes), space.dimensions))
    for batch in np.split(
        row_order, range(_ROWS_PER_PRODUCT, len(row_order), _ROWS_PER_PRODUCT)
    ):
        entries = concat_ranges(sizes_to_offsets(sizes)[batch], sizes[batch])
        used_ids, columns = np.unique(ngram_ids[entries], return_inverse=True)
        weights = np.zeros((len(batch), len(used_ids)), np.float32)
        weights[parent_indices(sizes[batch]), columns] = counts[entries]
        sums[batch] = _sum_ngram_vectors(weights, vocab[used_ids], rotated)
    return sums


def train_profiles(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> LanguageProfiles:
    """Train a prototype for each non-null ``lang`` on all its texts, including duplicates.

    Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """

    def sum_by_language(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].dictionary_encode()
        sums = bundle_ngrams(batch["text"], languages.indices.to_numpy(), space)
        return {
            "lang": languages.dictionary,
            "sums": matrix_to_list_array(sums.astype(np.int64)),
        }

    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    sums = (
        map_texts(labelled, sum_by_language, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(sums) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    language_vectors = {
        language: vector for language, vector in sorted(sums) if any(vector)
    }
    prototypes = np.array(list(language_vectors.values()), float).reshape(
        -1, space.dimensions
    )
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(space, tuple(language_vectors), prototypes / norms)


def _predict_languages(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    if not profiles.languages:
        return to_struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    vectors = bundle_ngrams(texts, np.arange(len(texts)), profiles.space)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ profiles.prototypes.T / np.maximum(norms, 1)
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    predictions = pa.array(profiles.languages).take(similarities.argmax(axis=1))
    return to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, similarities.max(axis=1).clip(0, 1), 0.0),
    )


def _prediction_column(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    return apply_text_udf(
        docs, partial(_predict_languages, profiles), "lang_pred string, score double"
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted ``lang_pred`` and its ``score``, the cosine similarity clipped to [0, 1].

    The result is ``und`` with score 0 if the text is null, has no letters, or no language is known.
    Ties are broken alphabetically. Each row is classified independently, using only its text.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, profiles), "lang_pred", "score"
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Return the rows whose ``identify_languages`` score exceeds ``min_score``, unchanged.

    This drops null texts, texts without letters and texts in unseen scripts, as unrelated vectors
    have a cosine similarity of about 1 / sqrt(dimensions). If no language is known, all rows are
    dropped.
    """
    return docs.filter(_prediction_column(docs, profiles)["score"] > min_score)
