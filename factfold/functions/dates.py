"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    last_day,
    lit,
    month,
    trunc,
    when,
    year,
)

# Patterns for the yyyy-MM-dd and HH:mm:ss formats.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def to_local_date(time_col: str) -> Column:
    """Return the wall-clock date of a ``timestamp_ntz``, date or string column."""
    return col(time_col).cast("timestamp_ntz").cast("date")


def month_start(day: Column) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column) -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(day, "week")


def days_in_month(day: Column) -> Column:
    """Return the number of days in the date's month."""
    return dayofmonth(last_day(day))


def date_to_int(day: Column) -> Column:
    """Convert the date to a YYYYMMDD integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def is_in_date_range(
    time_col: str, first: date | None = None, last: date | None = None
) -> Column:
    """Return whether ``time_col`` is non-null and within the optional, inclusive date bounds."""
    condition = col(time_col).isNotNull()
    if first:
        condition &= to_local_date(time_col) >= lit(first.isoformat()).cast("date")
    if last:
        condition &= to_local_date(time_col) <= lit(last.isoformat()).cast("date")
    return condition


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
