"""Table-level statistics: medians, quantiles, histograms, scaling and linear regression.

Medians, quantiles and histograms are computed from value counts. They are intended for
low-precision decimals, whose type bounds the cardinality regardless of row count: a
``decimal(5,1)`` has fewer than 200,000 distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName
from platewise.functions.numbers import ratio, unit_scale, integer_divide


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over a table of any size as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def global_window_aggregate(agg_expr: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating the result on every row.

    This runs in a single task, so use it only on summaries of bounded size, such as one row
    per hour, day or city. Use ``scalar_aggregate`` for anything else.
    """
    return agg_expr.over(Window.partitionBy())


def share_of_total(column: str) -> Column:
    """Return each summary row's fraction of the column total, or null if the total is 0."""
    return F.try_divide(
        F.col(column).cast("double"), global_window_aggregate(F.sum(column))
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each non-null value of ``column``, grouped by ``by``."""
    return df.filter(F.col(column).isNotNull()).groupBy(*by, column).count()


def median(df: DataFrame, column: str) -> Column:
    """Return the exact median of a column, averaging the two middle values for an even count."""
    return scalar_aggregate(
        df.groupBy(column).count(), F.percentile(column, 0.5, F.col("count"))
    )


def quantiles(
    df: DataFrame, column: str, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return the non-null ``count`` and the named discrete quantiles for each group.

    Each quantile is the smallest value whose cumulative share is at least the given fraction.
    """
    window = Window.partitionBy(*by)
    cumulative_share = F.sum("count").over(window.orderBy(column)) / F.sum(
        "count"
    ).over(window)
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= fraction, F.col(column))).alias(name)
        for name, fraction in fractions.items()
    ]
    counts = value_counts(df, column, by).withColumn("reached", cumulative_share)
    return counts.groupBy(*by).agg(F.sum("count").alias("count"), *quantile_exprs)


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram over a decimal column's range, including empty bins.

    Returns ``bin_no``, ``lower_edge``, ``upper_edge`` and ``count``, with the column's ``mean``
    and ``median`` on every row. Only the last bin includes its upper edge. If all values are
    equal, the range is padded by 0.5 on each side. The result is empty if there are no values.
    """
    value = F.col(column)
    count = F.col("count")
    low = F.col("low")
    span = F.col("span")
    min_value = global_window_aggregate(F.min(value))
    max_value = global_window_aggregate(F.max(value))
    padding = F.when(min_value == max_value, F.expr("0.5")).otherwise(0)
    stats = {
        "low": min_value - padding,
        "span": max_value - min_value + 2 * padding,
        "mean": ratio(
            global_window_aggregate(F.sum(value * count)),
            global_window_aggregate(F.sum(count)),
        ),
        "median": global_window_aggregate(F.percentile(value, 0.5, count)),
    }
    bin_expr = F.least(integer_divide((value - low) * bins, span) + 1, F.lit(bins))
    bin_counts = (
        value_counts(df, column)
        .withColumns(stats)
        .groupBy(*stats, bin_expr.cast("int").alias("bin_no"))
        .agg(F.sum(count).alias("count"))
        .groupBy(*stats)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    bin_no = F.col("bin_no")
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        bin_no,
        ratio(low * bins + span * (bin_no - 1), F.lit(bins)).alias("lower_edge"),
        ratio(low * bins + span * bin_no, F.lit(bins)).alias("upper_edge"),
        F.zeroifnull(F.try_element_at("counts", bin_no)).alias("count"),
        "mean",
        "median",
    )


def min_max_scale(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Add each of ``columns`` under its output name, min-max scaled to [0, 1] over all rows.

    A constant column scales to 0, and nulls are preserved.
    """
    bounds = [
        F.struct(F.min(column).alias("low"), F.max(column).alias("high")).alias(name)
        for name, column in columns.items()
    ]
    scaled = {
        name: unit_scale(
            column, F.col(f"_extremes.{name}.low"), F.col(f"_extremes.{name}.high")
        )
        for name, column in columns.items()
    }
    with_bounds = df.withColumn("_extremes", scalar_aggregate(df, F.struct(*bounds)))
    return with_bounds.withColumns(scaled).drop("_extremes")


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x``, ignoring rows where either is missing.

    Returns one row with ``slope``, ``intercept``, ``min_x``, ``max_x`` and ``mean_y``. If ``x``
    is constant, the slope is 0 and the intercept is the mean of ``y``.
    """
    has_variance = F.min(x) < F.max(x)
    return df.dropna(subset=[x, y]).agg(
        F.when(has_variance, F.regr_slope(y, x)).otherwise(0.0).alias("slope"),
        F.when(has_variance, F.regr_intercept(y, x))
        .otherwise(F.avg(F.col(y).cast("double")))
        .alias("intercept"),
        F.min(x).cast("double").alias("min_x"),
        F.max(x).cast("double").alias("max_x"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
    )
