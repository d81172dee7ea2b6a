"""A log of numbered batches, compacted into a small number of Parquet directories."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.operators.frames import union_all
from platewise.sources import files
from platewise.sources.parquet import (
    empty_dataframe,
    partition_folder,
    read_folders,
    write_sorted,
)

_MANIFEST_NAME = "_batches"

# Partition column values to select, or None for all partitions.
PartitionValues = Collection[str | None] | None


class BatchLog:
    """A Parquet-backed batch log with tiered compaction.

    Each batch writes one directory, a *run*, sorted by ``key`` and optionally partitioned by the
    ``divided_by`` column.

    The run counts per tier are the digits of the batch count in base ``fan_in``. By default, every
    8th batch compacts the previous 7 runs into its own, every 64th compacts the runs of the
    previous 63 batches, and so on. A million batches therefore need fewer than 50 directories, and
    a row is rewritten at most 6 times.

    The batch count alone determines which runs are active. A batch only overwrites an obsolete
    run, so it is safe to retry after a failure at any point. Obsolete runs remain until they are
    overwritten, so read the log through this class rather than as a plain Parquet directory.

    Batch ids must be consecutive and start at 0, as they do in Structured Streaming.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        divided_by: str | None = None,
        fan_in: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self.key = key
        self.division = [divided_by] if divided_by else []
        self._fan_in = fan_in

    def read(
        self, num_batches: int | None = None, partitions: PartitionValues = None
    ) -> DataFrame:
        """Read the first ``num_batches`` batches (default: all committed), with their ``batch_id``.

        If ``partitions`` is given, only those partition directories are listed.
        """
        runs = self._runs(self._finished() if num_batches is None else num_batches)
        return self._rows(runs, partitions)

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write a batch and return its stored rows. ``fold`` can reduce rows during compaction."""
        runs_before = self._runs(batch_id)
        runs_after = self._runs(batch_id + 1)
        (run,) = runs_after - runs_before
        df = df.withColumn("batch_id", F.lit(batch_id).cast("long")).select(
            self.schema.names
        )
        if runs_before - runs_after:
            df = fold(df.union(self._rows(runs_before - runs_after)))
        write_sorted(df, f"{self.path}/{run}", self.key, self.division)
        files.write_text(
            self.spark, f"{self.path}/{run}/{_MANIFEST_NAME}", f"{batch_id + 1}\n"
        )
        return self._rows([run]).filter(F.col("batch_id") == batch_id)

    def folders_of(self, partitions: PartitionValues) -> list[str] | None:
        """Return the directory names of the given partitions within a run."""
        return (
            None
            if partitions is None
            else [partition_folder(*self.division, value) for value in partitions]
        )

    def _runs(self, num_batches: int) -> set[str]:
        runs, run_size = set(), 1
        while num_batches:
            num_batches, num_runs = divmod(num_batches, self._fan_in)
            runs.update(f"run-of-{run_size}-no-{index}" for index in range(num_runs))
            run_size *= self._fan_in
        return runs

    def _finished(self) -> int:
        """Return the number of committed batches, ignoring partially written manifests."""
        paths = files.list_matching_paths(
            self.spark, f"{self.path}/run-*", [_MANIFEST_NAME]
        )
        manifests = (files.read_text(self.spark, path) for path in paths)
        return max(
            (int(manifest) for manifest in manifests if manifest.endswith("\n")),
            default=0,
        )

    def _rows(
        self, runs: Collection[str], partitions: PartitionValues = None
    ) -> DataFrame:
        run_dfs = []
        for path in (f"{self.path}/{run}" for run in sorted(runs)):
            if not files.exists(self.spark, f"{path}/{_MANIFEST_NAME}"):
                raise FileNotFoundError(
                    f"{path} is missing, and with it some earlier batches"
                )
            run_dfs.append(
                read_folders(self.spark, path, self.schema, self.folders_of(partitions))
            )
        return (
            union_all(run_dfs) if run_dfs else empty_dataframe(self.spark, self.schema)
        )
