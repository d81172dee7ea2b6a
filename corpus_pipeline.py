"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the Parquet directory containing the
``documents`` and ``benchmark`` tables, and processes the full output of the previous stage. Every
stage except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import decontamination, language_id, line_dedup, near_dedup
from platewise.llm.queries import build_packed_chunks, read_table
from platewise.sources.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language labelled in ``lang`` or contain no letters.

    Documents with a null label are classified like any other. If there are no labels to train
    profiles on, only documents whose text is null or has no letters are dropped.
    """
    profiles = language_id.train_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language_id.keep_known_languages(docs, profiles)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and drop documents emptied as a result.

    ``n_chars`` is updated for modified documents. Null text, short text and duplicate rows pass
    through.
    """
    return line_dedup.without_repeated_lines(docs, length_column="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster.

    Documents without words are not clustered, but exact duplicate rows are still removed.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences, returning one row per chunk with its ids.

    Null text is treated as empty, and duplicate rows are packed once.
    """
    return build_packed_chunks(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


@staged
def _apply_stages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage_fn) = PIPELINE_STAGES
    for _, stage_fn in filter_stages:
        docs = staged(stage_fn)(spark, docs, sf_dir)
    return final_stage_fn(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    return _apply_stages(spark, read_table(spark, sf_dir, "documents"), sf_dir)
