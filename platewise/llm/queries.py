"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, lang), ``benchmark.parquet`` (item_id,
text) and ``pages.parquet`` (page_id, url, html). Vocabulary files are loaded from
``tokenizer_dir``, which defaults to the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
    warc,
)
from platewise.llm.tokens import WORD_BPE, vocabulary_path
from platewise.sources.scratch import resolve_output_path, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    profiles = language_id.train_profiles(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), profiles
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and checksum each chunk's token IDs."""
    config = packing.PackingConfig(vocabulary_path(WORD_BPE, tokenizer_dir))
    chunks = packing.pack_documents(docs, config)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset after packing related documents together."""
    return build_packed_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurred earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def _build_quality_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return quality.write_quality_metrics(
        docs, resolve_output_path(spark, work_dir, "quality_ledger")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each document's metrics, its failed rules and whether it passes the prose policy."""
    result_df = quality.apply_policy(_build_quality_metrics(spark, data_dir, work_dir))
    result_df = result_df.withColumn("base_failed", quality.BASE_POLICY.failures() != 0)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return result_df.select(
        *leading_cols, *(name for name in result_df.columns if name not in leading_cols)
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the documents and words that are filtered out solely by each quality rule."""
    return quality.compute_ablations(_build_quality_metrics(spark, data_dir, work_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35 or more words; return word counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = substring_dedup.remove_repeated_passages(
        docs, substring_dedup.SubstringDedupConfig(min_words=35)
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.withColumn("kept_sha256", F.sha2(normalized_text, 256)).drop(
        "text"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with the tokens retained by truncating at each length."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.length_histogram(docs, vocabulary_path(WORD_BPE, tokenizer_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group at 85% similarity of five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(
        docs, near_dedup.SimilarityConfig(percent=85)
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's match counts per known pattern and the spans of all its secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    config = secret_scan.SecretScanConfig(
        vocabulary_path(secret_scan.BYTE_BPE, tokenizer_dir)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    pattern_spans = secret_scan.describe_spans(
        filter_by_kind(*secret_scan.PATTERN_KINDS)
    )
    return secret_scan.find_secrets(docs, config).select(
        "doc_id",
        *(
            F.size(filter_by_kind(k)).cast("long").alias(f"n_{k}")
            for k in secret_scan.PATTERN_KINDS
        ),
        F.sha2(pattern_spans, 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each record's metadata."""
    archive_dir = resolve_output_path(spark, work_dir, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    records_with_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    index = stage(records_with_size.drop("payload", "url", "declared_digest", "file"))
    return warc.resolve_revisits(index, "payload_bytes", "payload_digest").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
