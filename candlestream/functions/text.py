"""Renderings of values as the producer writes them on the wire."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlestream.schema import TEXT_TIME_FORMAT

# Greatest epoch millisecond that still renders as a four-digit year (9999-12-31 23:59:59.999).
MAX_EPOCH_MS = 253402300799999


def time_text(c: Column | str) -> Column:
    """A timestamp as UTC text 'yyyy-MM-dd HH:mm:ss', fractions of a second cut; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, TEXT_TIME_FORMAT)


def epoch_ms_text(ms: Column) -> Column:
    """Epoch milliseconds (any numeric type) as 'yyyy-MM-dd HH:mm:ss', milliseconds cut; out of range gives NULL."""
    seconds = F.floor(ms.cast("double") / F.lit(1000.0))
    in_range = (ms.cast("double") >= 0) & (ms.cast("double") <= F.lit(float(MAX_EPOCH_MS)))
    return F.when(in_range, time_text(F.timestamp_seconds(seconds)))


def epoch_ms_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp cut to the second; out of range gives NULL."""
    seconds = F.floor(ms.cast("double") / F.lit(1000.0))
    in_range = (ms.cast("double") >= 0) & (ms.cast("double") <= F.lit(float(MAX_EPOCH_MS)))
    return F.when(in_range, F.timestamp_seconds(seconds))
