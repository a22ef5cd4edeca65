"""Date parts, week conventions and labels for the calendars and weekly reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(value) -> Column:
    """A date literal from a date, ISO text or column; today when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value).cast("date")


def timestamp_lit(value) -> Column:
    """A zone-free timestamp literal; the current local time when ``value`` is None."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def period_start(d, unit: str) -> Column:
    """First day of the week (Monday), month, quarter or year, as a date."""
    if unit not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.trunc(_c(d), unit)


def iso_weekday(d) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_c(d)) + 1).cast("long")


def iso_week(d) -> Column:
    """ISO week number 1-53."""
    return F.weekofyear(_c(d)).cast("long")


def iso_year(d) -> Column:
    """The ISO week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(F.trunc(_c(d), "week"), 3)).cast("long")


def sunday_week_start(d) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(_c(d), F.dayofweek(_c(d)) - 1)


def sunday_weekday(d) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_c(d)).cast("long")


def sunday_week_of_year(d) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(_c(d)) + 7 - F.dayofweek(_c(d))) / 7).cast("long")


def day_name(d) -> Column:
    """Full English day name, e.g. Wednesday."""
    return F.date_format(_c(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_c(d), "MMMM")


def date_key(d) -> Column:
    """The date as a YYYYMMDD number."""
    return F.date_format(_c(d), "yyyyMMdd").cast("long")


def is_weekend(d) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(_c(d)) >= 5).cast("long")


def months_between_starts(later, earlier) -> Column:
    """Whole months between two first-of-month dates."""
    return ((F.year(_c(later)) - F.year(_c(earlier))) * 12 + F.month(_c(later)) - F.month(_c(earlier))).cast("long")
