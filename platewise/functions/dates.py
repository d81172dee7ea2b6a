"""Calendar and time-of-day expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName, as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_DAY = 24 * 60 * 60

# HH:mm:ss from 00:00:00 to 23:59:59. Anchored with \z because $ would allow a trailing newline.
TIME_OF_DAY_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def hour_of_day(time: ColumnOrName) -> Column:
    """Extract the hour (0-23) from an ``HH:mm:ss`` string, or null if it is invalid."""
    time = as_column(time)
    return F.when(
        time.rlike(TIME_OF_DAY_PATTERN), F.substring(time, 1, 2).try_cast("int")
    )


def second_of_day(time: ColumnOrName) -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight, or null if it is invalid."""
    minutes, seconds = (F.substring(time, start, 2).try_cast("int") for start in (4, 7))
    return hour_of_day(time) * 3600 + minutes * 60 + seconds


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (seconds / 3600, seconds / 60 % 60, seconds % 60)
    return F.format_string("%02d:%02d:%02d", *(part.cast("int") for part in parts))


def month_start(date: ColumnOrName) -> Column:
    """Truncate to the first of the month, a much cheaper grouping key than a formatted month."""
    return F.trunc(date, "month")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def days_in_month(date: ColumnOrName) -> Column:
    return F.dayofmonth(F.last_day(date))


def day_name(date: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(date, "EEEE")


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1
