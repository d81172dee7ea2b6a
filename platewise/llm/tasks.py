"""Helpers for running Arrow functions on size-limited slices of text inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.llm.arrays import sizes_to_offsets
from platewise.sources import files
from platewise.sources.scratch import new_scratch_path

# Intermediate arrays are tens of times larger than the slice and should fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers.

    Does nothing if it was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    package = Path(__file__).parents[1]
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices limited by byte size and row count. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def apply_text_udf(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Return a column that applies ``func`` to slices of ``text`` and ``extra_cols`` in ``docs``."""
    ship_library(docs.sparkSession)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Mapping]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may yield any number of name-to-column mappings."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, which must have a ``text`` column."""

    def apply_in_slices(batch: pa.RecordBatch) -> Iterator[Mapping]:
        return (func(batch[row_slice]) for row_slice in iter_slices(batch["text"]))

    return map_batches(df.withColumn("text", sanitize_text()), apply_in_slices, schema)
