"""Primary key and foreign key validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.scratch import stage


def find_key_violations(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find null or duplicate values of ``key`` in each ``within`` group.

    ``row_count`` is the number of rows with that key and ``variant_count`` is the number of
    distinct rows, so a ``variant_count`` of 1 means any duplicates are exact.
    """
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = variants.groupBy(*within, key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count")
    )
    return key_counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``children`` whose non-null ``key`` has no match in ``parents``.

    Either side may be skewed, so distinct keys are compared first. Materializing the missing keys
    gives Spark their size, so it can broadcast them and avoid shuffling ``children``.
    """
    child_keys = children.select(key).dropna().distinct()
    missing_keys = stage(
        child_keys.join(parents.select(key).distinct(), key, "left_anti")
    )
    return children.join(missing_keys, key, "left_semi")
