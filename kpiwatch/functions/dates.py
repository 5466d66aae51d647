"""Calendar helpers on Columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

GRAIN_MONTHS = {"month": 1, "quarter": 3}

# An open-ended interval is closed at this far-future period when merging.
FAR_PERIOD = "9999-12-01"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def as_date(c: Column, dtype: DataType) -> Column:
    """Cast a date-like column to DATE; timestamps go through their UTC date."""
    if isinstance(dtype, TimestampType):
        return utc_date(c)
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(c)
    return c.cast("date")


def period_start(d: Column, grain: str = "month") -> Column:
    """First day of the month or calendar quarter of a DATE column."""
    if grain not in GRAIN_MONTHS:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_MONTHS)}")
    return F.trunc(d, grain)


def period_step(grain: str = "month") -> Column:
    return F.expr(f"INTERVAL {GRAIN_MONTHS[grain]} MONTH")


def month_index(d: Column) -> Column:
    """Calendar month number (year * 12 + month), for signed month distances."""
    return F.year(d) * 12 + F.month(d)


def month_distance(from_month: Column, to_month: Column) -> Column:
    """Signed number of calendar months from ``from_month`` to ``to_month``; days ignored."""
    return (month_index(to_month) - month_index(from_month)).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before a DATE."""
    return F.date_sub(F.next_day(d, "Mon"), 7)
