"""Output folder, checkpoint and trigger handling shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.sources import files
from platewise.sources.scratch import temporary_stages


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint under one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark then replays the
    uncommitted batch, which every job handles idempotently.

    Each job's ``start`` takes a trigger interval ``every``, such as ``"1 minute"``. Without one,
    the job processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def _follow(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], object],
        every: str | None,
    ) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoint"
        # Without the checkpoint, batch ids would restart at 0 and overwrite stored batches.
        if files.exists(self.spark, self.table_path) and not files.exists(
            self.spark, checkpoint
        ):
            raise FileNotFoundError(
                f"{self.table_path} cannot be continued without {checkpoint}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(temporary_stages()(handle_batch))
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
