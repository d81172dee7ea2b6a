"""Exact token statistics from a histogram of document token lengths.

The texts are tokenized once, and only the count per length is shuffled. Suffix sums over the
histogram then give totals, quantiles and the effect of any context limit without another scan.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.grouping import with_running_totals
from platewise.llm.tasks import apply_text_udf
from platewise.llm.tokens import encoder
from platewise.sources.scratch import stage, staged


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, excluding special tokens. The count is 0 for null or empty text."""
    n_tokens = apply_text_udf(
        docs, lambda texts: pa.array(encoder(tokenizer_path).count(texts)), "long"
    )
    return docs.withColumn("n_tokens", n_tokens)


@staged
def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``. Duplicate rows are each counted.

    ``n_docs`` counts the documents of that length. ``docs_at_least`` and ``tokens_at_least`` count
    the documents of at least that length and their tokens, so the row for the shortest length holds
    the corpus totals. ``truncated_tokens`` is the number of tokens left in the corpus if every
    document is truncated to that length.
    """
    lengths_df = with_token_counts(docs.select("text"), tokenizer_path)
    counts_df = stage(lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    length = F.col("n_tokens")
    bin_tokens = F.col("n_tokens") * F.col("n_docs")
    cumulative_df = with_running_totals(
        counts_df,
        [length.desc()],
        {"docs_at_least": F.col("n_docs"), "tokens_at_least": bin_tokens},
    )
    total_tokens = counts_df.agg(F.sum(bin_tokens)).scalar()
    return cumulative_df.withColumn(
        "truncated_tokens", total_tokens - _tokens_beyond(length)
    )


def _tokens_beyond(limit: Column | int) -> Column:
    """Count tokens past ``limit``. Valid on the first histogram row with ``n_tokens >= limit``."""
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    All three are 0 if the histogram is empty.
    """

    def max_or_zero(value: Column) -> Column:
        return F.coalesce(F.max(value), F.lit(0))

    def build_limit_stats(limit: int) -> Column:
        is_truncated = F.col("n_tokens") > limit
        tokens_lost = max_or_zero(F.when(is_truncated, _tokens_beyond(limit)))
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            max_or_zero(F.when(is_truncated, F.col("docs_at_least"))).alias("docs_cut"),
            (max_or_zero(F.col("tokens_at_least")) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(
        F.array(*map(build_limit_stats, limits)).alias("answers")
    ).select(F.inline("answers"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the token length quantile ``n_tokens`` for each probability ``share``.

    The quantile is the smallest length that at least that fraction of documents do not exceed. It
    is null if there are no documents.
    """
    total_docs = histogram.agg(F.max("docs_at_least")).scalar()

    def build_quantile(probability: float) -> Column:
        rank = F.greatest(
            F.ceil(F.col("total") * F.lit(Decimal(str(probability)))), F.lit(1)
        )
        n_shorter_docs = F.col("total") - F.col("docs_at_least")
        length = F.max(F.when(n_shorter_docs < rank, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    quantiles_df = histogram.withColumn("total", total_docs).agg(
        F.array(*map(build_quantile, probabilities)).alias("answers")
    )
    return quantiles_df.select(F.inline("answers"))
