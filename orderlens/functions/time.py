"""Time helpers that stay in ``timestamp_ntz`` and never consult the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")



def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as double (NULL if either is NULL)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    diff = a - b  # an interval day to second
    return (F.extract(F.lit("DAY"), diff).cast("double") * 86400.0
            + F.extract(F.lit("HOUR"), diff).cast("double") * 3600.0
            + F.extract(F.lit("MINUTE"), diff).cast("double") * 60.0
            + F.extract(F.lit("SECOND"), diff).cast("double"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return seconds_between(later, earlier) / 3600.0


def add_days(col: str | Column, days: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(c, days)


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or NTZ timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def hour_start(col: str | Column) -> Column:
    """Start of the hour of an NTZ timestamp, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    day = c.cast("date")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.hour(c), F.lit(0), F.lit(0))
