"""Epoch-millisecond time as column expressions.

Everything here works on ``timestamp_ntz`` values that hold UTC wall-clock time, so results
never depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Weekday numberings used by the music loads.
MONDAY0 = "monday0"   # Monday = 0 .. Sunday = 6
SUNDAY1 = "sunday1"   # Sunday = 1 .. Saturday = 7
SUNDAY0 = "sunday0"   # Sunday = 0 .. Saturday = 6
WEEKDAY_CONVENTIONS = (MONDAY0, SUNDAY1, SUNDAY0)


def epoch_ms_to_timestamp(ms) -> Column:
    """UTC ``timestamp_ntz`` of epoch milliseconds, truncated to whole seconds."""
    c = as_col(ms)
    whole_seconds = ((c - F.pmod(c, F.lit(1000))) / F.lit(1000)).cast("bigint")
    return F.timestamp_add("SECOND", whole_seconds, F.expr(_EPOCH_NTZ))


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def weekday(ts, convention: str) -> Column:
    """Day of week of a date or timestamp in one of ``WEEKDAY_CONVENTIONS``."""
    c = as_col(ts)
    if convention == MONDAY0:
        return F.weekday(c)
    if convention == SUNDAY1:
        return F.dayofweek(c)
    if convention == SUNDAY0:
        return F.dayofweek(c) - F.lit(1)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def time_parts(ts, convention: str = SUNDAY1) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    c = as_col(ts)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday(c, convention).alias("weekday"),
    ]


def date_parts(d) -> list[Column]:
    """Day, month and year of a date (proleptic Gregorian calendar)."""
    c = as_col(d)
    return [F.dayofmonth(c).alias("day"), F.month(c).alias("month"), F.year(c).alias("year")]


def local_time_text(ms, tz: str = "UTC") -> Column:
    """Epoch milliseconds as second-precision wall-clock text ``yyyy-MM-dd HH:mm:ss`` in ``tz``.

    The instant is converted with the zone's own rules (daylight saving included) and does not
    depend on the session time zone.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_ms_to_timestamp(ms))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")
