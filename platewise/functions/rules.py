"""Business rules shared across analyses."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName, as_column
from platewise.functions.dates import WEEKDAYS


class Segment(NamedTuple):
    """A customer value segment and its qualifying thresholds."""

    name: str
    min_orders: int
    min_spend: int | None = None


# Ordered from highest to lowest value. Customers are assigned the first segment they qualify for.
VALUE_SEGMENTS = (
    Segment("High Value", min_orders=10, min_spend=3000),
    Segment("Regular", min_orders=5, min_spend=1500),
    Segment("Occasional", min_orders=2),
    Segment("At Risk", min_orders=0),
)

# Partner tiers in ascending order, each with its inclusive upper bound on mean rating.
RATING_TIERS = {"Poor": 3.0, "Average": 3.7, "Good": 4.3, "Excellent": 5.0}

# Inclusive hour ranges of the lunch and dinner peaks.
PEAK_HOURS = ((12, 14), (19, 22))

# Delivery times above these thresholds count as late and very late, respectively.
LATE_MINUTES = 45
VERY_LATE_MINUTES = 60


def is_delivered() -> Column:
    return F.col("order_status") == "Delivered"


def if_delivered(column: str) -> Column:
    """Return the column's value for delivered orders, and null otherwise."""
    return F.when(is_delivered(), F.col(column))


def is_cancelled() -> Column:
    """Return whether the order was cancelled. False for failed orders and null statuses."""
    return F.col("order_status").eqNullSafe("Cancelled")


def is_peak_hour(
    hour: ColumnOrName, peaks: Sequence[tuple[int, int]] = PEAK_HOURS
) -> Column:
    """Return whether the hour falls in a peak meal period, or null if the hour is null."""
    return reduce(or_, (as_column(hour).between(start, end) for start, end in peaks))


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date falls on the ordering weekend (Friday to Sunday)."""
    return F.weekday(date) >= WEEKDAYS.index("Friday")


def value_segment(
    order_count: ColumnOrName,
    spend: ColumnOrName,
    segments: Sequence[Segment] = VALUE_SEGMENTS,
) -> Column:
    """Return the name of the first matching segment. A null spend fails any spend threshold."""

    def match_segment(segment: Segment) -> Column:
        qualifies = as_column(order_count) >= segment.min_orders
        if segment.min_spend is not None:
            qualifies &= as_column(spend) >= segment.min_spend
        return F.when(qualifies, segment.name)

    return F.coalesce(*map(match_segment, segments))


def bin_label(
    value: ColumnOrName, upper_bounds: Mapping[str, float], above: float = 0
) -> Column:
    """Return the label of the bin containing ``value``, or null if it is out of range.

    ``above`` is the exclusive lower bound of the first bin. Upper bounds are inclusive.
    """
    value = as_column(value)
    label = F.when(value <= above, F.lit(None).cast("string"))
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label


def lateness_band(minutes: ColumnOrName) -> Column:
    """Classify a delivery time as ``on_time``, ``late`` or ``very_late``, preserving nulls."""
    upper_bounds = {
        "on_time": LATE_MINUTES,
        "late": VERY_LATE_MINUTES,
        "very_late": float("inf"),
    }
    return bin_label(minutes, upper_bounds, above=float("-inf"))
