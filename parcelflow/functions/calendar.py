"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(c, "month")


def month_name(c: Column) -> Column:
    """Three-letter English month name, e.g. Jan."""
    return F.date_format(c, "MMM")


def day_name(c: Column) -> Column:
    """Three-letter English day name, e.g. Sun."""
    return F.date_format(c, "EEE")


def iso_week(c: Column) -> Column:
    """ISO week number; it sits beside the calendar year, so 2024-12-30 is week 1."""
    return F.weekofyear(c)


def day_of_week(c: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return F.dayofweek(c) - 1


def add_days(c: Column, n: Column | int) -> Column:
    """The date ``n`` days later."""
    return F.date_add(c, n if isinstance(n, Column) else F.lit(n))
