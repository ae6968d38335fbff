"""Calendar and clock expressions.

All expressions work on ``timestamp_ntz`` and ``date`` values and never depend
on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity range and the start of every first version.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, 999999)
FIRST_VALID_FROM = datetime(1900, 1, 1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ts_ntz(value: datetime | date | str | None) -> Column:
    """A ``timestamp_ntz`` literal (null when value is None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int (null for a null date)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def us_week_of_year(d: Column) -> Column:
    """Week number with weeks starting Sunday and 1 January in week 1 (1..54)."""
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def fiscal_year(d: Column) -> Column:
    """Fiscal year starting 1 July, named for the calendar year it ends in."""
    return (F.year(d) + F.when(F.month(d) >= 7, 1).otherwise(0)).cast("int")


def fiscal_quarter(d: Column) -> Column:
    """Fiscal quarter: 1 = July to September ... 4 = April to June."""
    return (F.floor(((F.month(d) + 5) % 12) / 3) + 1).cast("int")


def hours_crossed(start: Column, end: Column) -> Column:
    """Number of hour boundaries between two timestamps (10:59 -> 11:01 is 1)."""
    epoch = F.expr(_EPOCH)
    return (F.timestamp_diff("HOUR", epoch, end) - F.timestamp_diff("HOUR", epoch, start)).cast("long")


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end."""
    return F.timestamp_diff("MILLISECOND", start, end).cast("long")
