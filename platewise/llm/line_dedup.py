"""Corpus-wide deduplication of runs of consecutive lines.

Texts are split into sliding windows of three lines by default. Only the window hashes are shuffled
to find each first occurrence; lines covered by later ones are merged per document and removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.documents import document_key, join_annotations, unused_column_name
from platewise.llm.grouping import filter_duplicate_keys
from platewise.sources.scratch import stage, staged

_LINE_PADDING = " \t\v\f\r"


def _split_lines() -> Column:
    return F.split(F.col("text").cast("string"), "\n")


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its ``doc``, ``first_line``, ``last_line`` and line hashes.

    ``place`` is the window's start index among the document's ``n_filled`` non-blank lines.
    """

    def hash_line(line: Column, index: Column) -> Column:
        entry = F.struct(index.alias("number"), F.xxhash64(line).alias("hash"))
        return F.when(line != "", entry)

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_LINE_PADDING))
    )
    non_blank = F.array_compact(F.transform(trimmed, hash_line))
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    offsets = range(window_lines)
    shifted = [F.slice("lines", i + 1, n_windows).alias(f"line_{i}") for i in offsets]
    windows = docs.select(document_key(), non_blank.alias("lines")).select(
        "doc",
        F.size("lines").alias("n_filled"),
        F.arrays_zip(*shifted).alias("windows"),
    )
    # With a non-outer posexplode, Spark would compute the windows again to check for emptiness.
    exploded = windows.select(
        "doc", "n_filled", F.posexplode_outer("windows").alias("place", "of")
    )
    return exploded.filter(F.col("place").isNotNull()).select(
        "doc",
        "n_filled",
        "place",
        F.col("of.line_0.number").alias("first_line"),
        F.col(f"of.line_{offsets[-1]}.number").alias("last_line"),
        *(F.col(f"of.line_{i}.hash").alias(f"hash_{i}") for i in offsets),
    )


@staged
def _find_repeated_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``covered`` lines and ``is_emptied`` flag of each ``doc`` with duplicate windows."""
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    position = F.struct("doc", "place")
    hash_columns = [f"hash_{i}" for i in range(window_lines)]
    duplicates = filter_duplicate_keys(
        stage(_build_line_windows(docs, window_lines)),
        hash_columns,
        earliest=F.min(position),
    )

    def merge_ranges(first: Column, last: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(F.sequence(first, last))))

    covered_non_blank = merge_ranges(F.col("place"), F.col("place") + window_lines - 1)
    return (
        duplicates.filter(position != F.col("earliest"))
        .groupBy("doc")
        .agg(
            F.sort_array(merge_ranges(F.col("first_line"), F.col("last_line"))).alias(
                "covered"
            ),
            (F.size(covered_non_blank) == F.max("n_filled")).alias("is_emptied"),
        )
    )


def _annotate_repeated_lines(
    docs: DataFrame, window_lines: int
) -> tuple[DataFrame, Column, Column]:
    """Add temporary lines and annotation columns, and return the DataFrame and both columns."""
    annotated, annotation = join_annotations(
        docs, _find_repeated_lines(docs, window_lines)
    )
    temp_name = unused_column_name(annotated)
    return annotated.withColumn(temp_name, _split_lines()), F.col(temp_name), annotation


def _rebuild_text(lines: Column, annotation: Column) -> Column:
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), annotation["covered"]
    )
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
    )
    return F.when(annotation.isNull(), F.col("text")).otherwise(deduped_text)


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a window that duplicates an earlier one.

    A window is earlier if, in the original input, it is in a document with a lower id or higher up
    in the same document. Lines are split on line feeds and trimmed before comparison. Blank lines
    do not count towards a window and are removed only from inside a duplicate one. Texts shorter
    than a window, including null and empty ones, are unchanged. Duplicate rows count as a single
    document, so they are not deduplicated against each other.

    All rows are kept. Adds ``n_lines`` (0 for null text), ``n_removed_lines`` and
    ``removed_lines`` (zero-based line numbers).
    """
    df, lines, annotation = _annotate_repeated_lines(docs, window_lines)
    removed = F.coalesce(annotation["covered"], F.array().cast("array<int>"))
    output_columns = {
        "text": _rebuild_text(lines, annotation),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed_lines": F.size(removed).cast("long"),
        "removed_lines": removed,
    }
    return df.withColumns(output_columns).drop(lines, annotation)


def without_repeated_lines(
    docs: DataFrame, window_lines: int = 3, length_column: str | None = None
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop rows it empties.

    If ``length_column`` exists, it is updated to the new length of each modified text.
    """
    df, lines, annotation = _annotate_repeated_lines(docs, window_lines)
    df = df.filter(annotation.isNull() | ~annotation["is_emptied"])
    df = df.withColumn("text", _rebuild_text(lines, annotation))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        df = df.withColumn(
            length_column,
            F.when(annotation.isNull(), F.col(length_column)).otherwise(length),
        )
    return df.drop(lines, annotation)
