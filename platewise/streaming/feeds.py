"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from platewise.schema import Table
from platewise.sources.marketplace import Marketplace
from platewise.sources.scratch import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_as_stream(tables: Marketplace, table: Table, batches: int = 3) -> DataFrame:
    """Replay all rows of a stored table as a stream of approximately ``batches`` micro-batches."""
    df = tables[table]
    spark = df.sparkSession
    folder = new_scratch_path(spark, table.name)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    file_count = len(spark.read.schema(table.ddl).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, table, files_per_batch=max(file_count // batches, 1)
    )
