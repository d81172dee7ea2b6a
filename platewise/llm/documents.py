"""Document keys, and helpers for joining per-document results back to the source rows.

Operators shuffle hashes and positions rather than text. Each produces an *annotations* table with
at most one row per document, which is joined back to the text once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from platewise.sources.scratch import stage

KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"

BROADCAST_BYTES = 32 << 20
_KEY_BYTES = 40


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the ``doc`` key, which identifies and orders documents despite null or duplicate ids."""
    doc_id = F.col(id_column).cast("long")
    text_hash = F.xxhash64(F.col(text_column).cast("string"))
    fields = (
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return F.struct(*fields).alias("doc")


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Compute a struct once and add the given fields as columns."""
    temp_name = unused_column_name(df)
    columns = {field: F.col(temp_name)[field] for field in fields}
    return df.withColumn(temp_name, struct).withColumns(columns).drop(temp_name)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of a numeric, numeric array or document key field in a Spark row."""
    if isinstance(field.dataType, ArrayType):
        element_bytes = 4 if isinstance(field.dataType.elementType, IntegerType) else 8
        return 24 + element_bytes * F.coalesce(F.array_size(field.name), F.lit(0)).cast(
            "long"
        )
    return F.lit(_KEY_BYTES if isinstance(field.dataType, StructType) else 8)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    key: Column | None = None,
) -> tuple[DataFrame, Column]:
    """Join annotations to ``docs`` as a struct column, and return the result and that column.

    ``annotations`` must be a staged table of ``doc`` plus numeric or numeric array columns. It is
    broadcast if its estimated size is at most ``BROADCAST_BYTES``; otherwise the join shuffles the
    rows by document key.
    """
    name = unused_column_name(docs)
    row_bytes = sum(map(_estimate_field_bytes, annotations.schema), F.lit(_KEY_BYTES))
    can_broadcast = (
        annotations.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= BROADCAST_BYTES
    structs = annotations.select(F.struct(*annotations.columns).alias(name))
    condition = (document_key() if key is None else key) == F.col(name)["doc"]
    return docs.join(
        F.broadcast(structs) if can_broadcast else structs, condition, how
    ), F.col(name)


def deduplicate_by_key(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Keep one row per document, given ``counts`` with the number of ``rows`` per ``doc``.

    Only rows with duplicate keys are grouped. If their other columns differ, an arbitrary row is
    kept.
    """
    duplicate_keys = counts.filter(F.col("rows") > 1).select("doc")
    if duplicate_keys.isEmpty():
        return docs
    annotated, annotation = join_annotations(docs, stage(duplicate_keys))
    deduped = (
        annotated.filter(annotation.isNotNull())
        .drop(annotation)
        .dropDuplicates(["doc_id", "text"])
    )
    return annotated.filter(annotation.isNull()).drop(annotation).union(deduped)
