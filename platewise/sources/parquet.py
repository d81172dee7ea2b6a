"""Writes and partition-pruned reads for job-managed Parquet tables, which may not exist yet."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.sources import files

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str | None) -> str:
    """Return the partition folder name for a value that needs no escaping, such as a month."""
    return f"{column}={value or _NULL_PARTITION}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def write_sorted(
    df: DataFrame, path: str, key: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a table with files sorted by ``key``, so that key filters can skip most files."""
    files.check_replaceable(
        df.sparkSession, path, "_*", *(f"{name}=*" for name in partition_by)
    )
    sorted_df = df.repartitionByRange(*partition_by, key).sortWithinPartitions(
        *partition_by, key
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def read_folders(
    spark: SparkSession,
    path: str,
    schema: StructType,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read all of ``path``, or just the subfolders in ``only`` without listing the others.

    Missing folders are treated as empty.
    """
    if only is None:
        folders = [path] if files.exists(spark, path) else []
    else:
        folders = files.list_matching_paths(spark, path, only)
    if not folders:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(schema.names)
    )
