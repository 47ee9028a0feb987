"""Timestamp parsing and date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
)
UNKNOWN_MONTH = "unknown"


def is_timestamp_format(text: Column) -> Column:
    """Check for the format yyyy-MM-dd with an optional time, without validating the values."""
    return text.rlike(rf"\A{TIMESTAMP_PATTERN}\z")


def parse_time(text: Column) -> Column:
    """Parse a timestamp string, returning null if it is invalid or earlier than year 1."""
    return F.when(
        is_timestamp_format(text) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Build a timestamp literal without a time zone."""
    return F.lit(text).cast("timestamp_ntz")


def month_label(time: Column) -> Column:
    """Format a timestamp as 'yyyy-MM', or return 'unknown' if it is null."""
    return F.coalesce(
        F.substring(time.cast("date").cast("string"), 1, 7), F.lit(UNKNOWN_MONTH)
    )


def week_in_year(time: Column) -> Column:
    """Return the Monday-based week number (0 to 53) within the calendar year.

    Week 1 is the first week with at least four days in the year, so it contains 4 January.
    """
    day = time.cast("date")
    week_one_start = week_start(F.date_add(F.trunc(day, "year"), 3))
    return (F.floor(F.datediff(day, week_one_start) / 7) + 1).cast("int")


def week_start(time: Column) -> Column:
    """Return the Monday on or before ``time``."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def age_in_years(birth_date: Column, time: Column) -> Column:
    """Return the age in whole years as of ``time``, which is negative before ``birth_date``."""
    birth_date = birth_date.cast("date")
    as_of = time.cast("date")
    before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.year(as_of) - F.year(birth_date) - before_birthday.cast("int")
