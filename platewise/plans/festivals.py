"""A calendar of festivals and seasons, for marketplaces without a calendar table."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Event(NamedTuple):
    """A period of increased demand. ``days`` is a SQL LIKE pattern over ``yyyy-MM-dd`` dates."""

    name: str
    days: str
    multiplier: float


# Diwali's date varies by year. Its multipliers apply from two days before it to three days after.
_DIWALI_DATES = (
    date(2019, 10, 27),
    date(2020, 11, 14),
    date(2021, 11, 4),
    date(2022, 10, 24),
    date(2023, 11, 12),
    date(2024, 11, 1),
    date(2025, 10, 20),
    date(2026, 11, 8),
    date(2027, 10, 29),
    date(2028, 10, 17),
    date(2029, 11, 5),
    date(2030, 10, 26),
)
_DIWALI_MULTIPLIERS = (1.20, 1.30, 1.45, 1.35, 1.25, 1.15)

# Planned demand multipliers for the Indian festival calendar.
FESTIVALS = (
    Event("New Year", "%-01-01", 1.30),
    Event("New Year", "%-01-02", 1.15),
    Event("Valentine's Day", "%-02-13", 1.10),
    Event("Valentine's Day", "%-02-14", 1.20),
    Event("Cricket season", "%-03-%", 1.08),
    Event("Cricket season", "%-04-%", 1.12),
    Event("Cricket season", "%-05-%", 1.10),
    Event("Independence Day", "%-08-14", 1.10),
    Event("Independence Day", "%-08-15", 1.20),
    *(
        Event("Diwali", str(diwali + timedelta(days=offset)), multiplier)
        for diwali in _DIWALI_DATES
        for offset, multiplier in enumerate(_DIWALI_MULTIPLIERS, start=-2)
    ),
    Event("Christmas", "%-12-24", 1.20),
    Event("Christmas", "%-12-25", 1.30),
    Event("Christmas", "%-12-26", 1.15),
    Event("New Year", "%-12-31", 1.35),
)


def _resolve_date_range(
    orders: DataFrame, start_date: date | None, end_date: date | None
) -> list[date]:
    """Return the start and end dates, defaulting to the earliest and latest order dates.

    Returns an empty list if either bound cannot be determined.
    """
    if start_date is None or end_date is None:
        earliest, latest = orders.agg(F.min("order_date"), F.max("order_date")).first()
        start_date = start_date or earliest
        end_date = end_date or latest
    return [start_date, end_date] if start_date and end_date else []


def festival_calendar(
    orders: DataFrame,
    events: Sequence[Event] = FESTIVALS,
    rainy_days: Sequence[date] = (),
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Build a calendar table with one row per day, by default from the first order to the last.

    Each day uses the first matching entry in ``events``. The date range is never truncated.
    Raises ``ValueError`` if it extends beyond the years covered by the built-in festivals or,
    with custom events, beyond 100 years; the usual cause is one order with an outlier date.
    """
    date_range = _resolve_date_range(orders, start_date, end_date)
    year_range = _DIWALI_DATES[0].year, _DIWALI_DATES[-1].year
    if date_range and events is not FESTIVALS:
        year_range = date_range[0].year, date_range[0].year + 99
    if any(not year_range[0] <= bound.year <= year_range[1] for bound in date_range):
        raise ValueError(
            f"the calendar would run from {date_range[0]} to {date_range[1]}, but the events cover {year_range[0]} "
            f"to {year_range[1]}; name its first and last day, or pass events of your own"
        )

    day = F.col("calendar_date")
    date_str = day.cast("string")
    names = [F.when(date_str.like(event.days), event.name) for event in events]
    multipliers = [
        F.when(date_str.like(event.days), event.multiplier) for event in events
    ]
    day_offsets = orders.sparkSession.range(
        (date_range[1] - date_range[0]).days + 1 if date_range else 0
    )
    dates = F.date_add(
        F.lit(date_range[0] if date_range else None).cast("date"),
        F.col("id").cast("int"),
    )
    return day_offsets.select(dates.alias("calendar_date")).select(
        day,
        F.coalesce(*names, F.lit(None)).cast("string").alias("event_name"),
        F.coalesce(*multipliers, F.lit(None))
        .cast("decimal(3,2)")
        .alias("event_multiplier"),
        day.isin(list(rainy_days)).alias("is_rainy"),
    )
