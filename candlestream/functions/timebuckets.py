"""Time arithmetic that does not depend on the session time zone.

Buckets are computed on epoch microseconds, so an hour or a day is always a UTC hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400


def floor_time(col: Column | str, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length that holds the timestamp; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as DOUBLE, microseconds included."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(float(MICROS_PER_SECOND))


def whole_units_between(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Whole ``seconds``-long units from ``start`` to ``end``, rounded down, as BIGINT."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(seconds * MICROS_PER_SECOND)).cast("bigint")


def plus_seconds(col: Column | str, seconds: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.unix_micros(c) + F.lit(seconds * MICROS_PER_SECOND))
