"""An append-only Parquet table that deduplicates rows by key."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from platewise.operators.frames import cached
from platewise.sources.batch_log import BatchLog


def _in_any_range(key: str, ranges: list[Row]) -> Column:
    if len(ranges) <= 1:
        return (
            F.col(key).between(ranges[0]["low"], ranges[0]["high"])
            if ranges
            else F.lit(False)
        )
    # Split in half to keep the expression tree shallow, even with many ranges.
    return _in_any_range(key, ranges[::2]) | _in_any_range(key, ranges[1::2])


class Ledger(BatchLog):
    """Stores each distinct row of a stream with the ``batch_id`` in which it first arrived.

    Equivalent to a streaming ``dropDuplicates`` without a watermark, but keeps no state on the
    executors and deduplicates map-side before the shuffle. Rows that share a key must be exact
    duplicates. They therefore share a partition too, so a batch is compared only with the
    partitions that it touches, and only within its key range in each.
    """

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows whose key did not appear in an earlier batch."""
        key = self.key
        with cached(df.select(self.schema.names[:-1]).distinct()) as batch:
            bounds = [F.min(key).alias("low"), F.max(key).alias("high")]
            ranges = (
                batch.groupBy(self.division).agg(*bounds).dropna(subset="low").collect()
            )
            partitions = (
                [key_range[0] for key_range in ranges] if self.division else None
            )
            candidates = self.read(batch_id, partitions).filter(
                _in_any_range(key, ranges)
            )
            # With the batch on the right of the semi join, Spark can broadcast it if it is
            # small. With the sides swapped, it would have to shuffle the stored keys.
            existing = candidates.join(batch, key, "left_semi")
            return self.append(batch.join(existing, key, "left_anti"), batch_id)
