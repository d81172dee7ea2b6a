"""SparkSession factory with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Performance and storage tuning only; these settings never affect results.
DEFAULT_SETTINGS = {
    # Chain, fleet and corporate accounts cause join skew, so always split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most aggregations group by order or delivery id, which overflows the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    conf = SparkConf().setAppName("platewise")
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
