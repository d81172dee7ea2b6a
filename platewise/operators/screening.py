"""Bloom filter pre-filtering, to avoid shuffling a whole table when only some keys are needed."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.scratch import stage

# The Bloom filter is stored as a table of 64-bit words. Each key sets a few bits in a single
# word, giving a false positive rate of about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    key_count: int,
    max_words: int = _MAX_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into candidate matches for ``keys_df`` and non-matches.

    The candidates include every match and some false positives, so follow up with an exact check.
    Rows with equal keys, including null, end up on the same side. The filter is sized for
    ``key_count`` keys and capped at ``max_words`` because it is broadcast. Extra keys only raise
    the false positive rate. Each output scans both inputs, so pass materialized DataFrames.
    """
    num_words = min(max(math.ceil(key_count / _KEYS_PER_WORD), 1), max_words)
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )

    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    # The explode stops Spark from pushing a downstream semi or anti join below the Bloom filter.
    candidates = joined.filter(may_match).withColumn(key, F.explode(F.array(key)))
    return candidates.select(df.columns), joined.filter(~may_match).select(df.columns)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of a materialized DataFrame whose ``key`` is mostly unique.

    A row with a unique key cannot be a duplicate, so little more than the key column is shuffled.
    """
    duplicate_keys = stage(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    candidates, unique_rows = split_by_bloom_filter(
        df, duplicate_keys, key, duplicate_keys.count()
    )
    return candidates.distinct().union(unique_rows)
