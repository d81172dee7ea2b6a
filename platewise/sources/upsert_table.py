"""A Parquet table that supports upserts by key, at a cost proportional to the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.screening import split_by_bloom_filter
from platewise.sources.batch_log import BatchLog, PartitionValues
from platewise.sources.parquet import read_folders, write_sorted


class UpsertTable:
    """A merge-on-read table: a base snapshot, written once, plus a ``BatchLog`` of upserts.

    Reads return the latest rows for each key, and log compaction drops older versions.
    A key has one row, or several that differ in ``row_columns``. A batch that updates such a key
    must include all of its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        divided_by: str | None = None,
        row_columns: Sequence[str] = (),
        fan_in: int = 8,
    ):
        self._log = BatchLog(spark, path, schema, key, divided_by, fan_in)
        self._start_path = f"{path}/start"
        self._identity = [key, *row_columns]

    def start_from(self, df: DataFrame) -> None:
        """Write the base snapshot that precedes batch 0, overwriting any previous attempt."""
        log = self._log
        df = df.withColumn("batch_id", F.lit(-1).cast("long")).select(log.schema.names)
        write_sorted(df, self._start_path, log.key, log.division)

    def read(self, num_batches: int | None = None) -> DataFrame:
        """Return the table's state after ``num_batches`` batches, by default all completed ones."""
        key = self._log.key
        changes = self._log.read(num_batches)
        candidates, unmatched = split_by_bloom_filter(
            self._starting_rows(), changes, key, changes.count()
        )
        unchanged = candidates.join(changes, key, "left_anti").unionByName(unmatched)
        return self._newest(changes).unionByName(unchanged).drop("batch_id")

    def look_up(self, keys: DataFrame, before_batch: int) -> DataFrame:
        """Return the rows for ``keys`` as they were before a batch, even one already attempted.

        Predicate pushdown skips data outside the key range. In a partitioned table, a scan of the
        key column finds the matching partitions, and only those are read in full. A Bloom filter
        prunes rows before the shuffle.
        """
        key, partitions = self._log.key, None
        min_key, max_key, key_count = keys.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()

        def read_versions(partitions: PartitionValues) -> DataFrame:
            stored = self._starting_rows(partitions).union(
                self._log.read(before_batch, partitions)
            )
            in_range = stored.filter(F.col(key).between(min_key, max_key))
            candidates, _ = split_by_bloom_filter(in_range, keys, key, key_count)
            return candidates.join(keys, key, "left_semi")

        if self._log.division:
            matching_partitions = (
                read_versions(None).select(self._log.division).distinct()
            )
            partitions = [partition for (partition,) in matching_partitions.collect()]
        return self._newest(read_versions(partitions)).drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Retrying the latest batch is idempotent."""
        self._log.append(df, batch_id, fold=self._newest)

    def _starting_rows(self, partitions: PartitionValues = None) -> DataFrame:
        log = self._log
        return read_folders(
            log.spark, self._start_path, log.schema, log.folders_of(partitions)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._log.schema.names), "batch_id").alias(
            "newest"
        )
        return versions.groupBy(self._identity).agg(latest_row).select("newest.*")
