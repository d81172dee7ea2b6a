"""Sums, means and ratios that are deterministic regardless of partitioning.

Values are summed exactly as decimals and divided once at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(20,2)"

# Spark sums decimals of up to eight digits as unscaled longs; the result can hold up to 10^16.
_MEASURE_TYPE = "decimal(8,2)"

# Dividing two values of this type keeps twelve decimal places. Spark's built-in decimal average
# keeps as few as five, so double rounding can wrongly round up a value just below a midpoint.
_OPERAND_TYPE = "decimal(26,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a monetary amount, returning null if the group has no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum a monetary amount, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def measure_sum(measure: ColumnOrName) -> Column:
    """Sum minutes, kilometres or ratings with enough precision for trillions of rows."""
    return F.sum(as_column(measure).cast(_MEASURE_TYPE))


def measure_mean(measure: ColumnOrName) -> Column:
    """Return the unrounded mean of minutes, kilometres or ratings."""
    return ratio(measure_sum(measure), F.count(measure))


def money_mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a monetary amount."""
    return ratio(F.sum(amount), F.count(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide counts or scale-2 decimals, returning a double, or null on division by zero.

    Scaling by 100 gives integers that are exact as doubles, so equal ratios are bit-identical.
    """
    dividend, divisor = (
        (as_column(x) * 100).cast("double") for x in (numerator, denominator)
    )
    return F.try_divide(dividend, divisor)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return ratio(as_column(part) * 100, total)


def decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide counts or scale-2 decimals with enough precision to round; null on a zero divisor."""
    return F.try_divide(
        as_column(numerator).cast(_OPERAND_TYPE),
        as_column(denominator).cast(_OPERAND_TYPE),
    )


def round_half_up(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Round a decimal half away from zero and cast to ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def round_half_even(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Round a decimal half to even and cast to ``decimal(precision, scale)``."""
    return F.bround(value, scale).cast(f"decimal({precision},{scale})")


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers or decimals exactly, truncating toward zero."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def floor_to_grid(value: ColumnOrName, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return (F.floor(as_column(value) / width) * width).cast("long")


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def unit_scale(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Min-max scale ``value`` from ``[low, high]`` to [0, 1], preserving nulls.

    The result is 0 when the range is a single value.
    """
    return (as_column(value) - low).cast("double") / F.when(
        high > low, high - low
    ).otherwise(1)
