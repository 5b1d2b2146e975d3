"""The total order on updates of one asset.

An update ranks above another when its candle starts later; within a candle a closed update ranks above an open one,
then more trades, then a later collection time, then the byte-wise greater id. Spark orders structs field by field
with NULL below any value, which is exactly the order wanted, so ``max_by(x, recency())`` picks the latest update.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANDLE_ORDER_FIELDS = ("is_closed", "trades", "collected_at", "id")
UPDATE_ORDER_FIELDS = ("timestamp",) + CANDLE_ORDER_FIELDS


def recency() -> Column:
    """Order of updates across candles: timestamp, is_closed, trades, collected_at, id."""
    return F.struct(*[F.col(c) for c in UPDATE_ORDER_FIELDS])


def candle_recency() -> Column:
    """Order of the updates of one candle: is_closed, trades, collected_at, id."""
    return F.struct(*[F.col(c) for c in CANDLE_ORDER_FIELDS])


def recency_desc() -> list[Column]:
    """Sort keys, greatest update first, NULL lowest in each field."""
    return [F.col(c).desc_nulls_last() for c in UPDATE_ORDER_FIELDS]


def finite(name: str) -> Column:
    """Whether a measure is a number: not NULL, NaN or infinite."""
    return F.abs(F.col(name)) < F.lit(float("inf"))  # NaN ranks above infinity, NULL gives NULL
