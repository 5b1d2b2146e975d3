"""Reduce candle updates to candles and roll candles up to coarser periods.

A stored row is one update of a candle, and volumes and trade counts are cumulative within the candle, so every
measure is taken from the candle's final update. The reduction is a ``max_by`` over the update order, which Spark
aggregates partially before the shuffle: a hot candle or a hot asset collapses to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.functions.recency import candle_recency
from candlestream.functions.timebuckets import DAY, FIVE_MINUTES, HOUR, floor_time

CANDLE_COLUMNS = (
    "asset_name",
    "timestamp",
    "id",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "trades",
    "is_closed",
    "close_time",
    "collected_at",
)
_CARRIED = [c for c in CANDLE_COLUMNS if c not in ("asset_name", "timestamp")]


def final_candles(updates: DataFrame) -> DataFrame:
    """One row per (asset_name, timestamp): the candle's greatest update, and the number of its updates.

    Rows without a timestamp belong to no candle and are left out.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in _CARRIED]), candle_recency())
    return (
        updates.where(F.col("timestamp").isNotNull())
        .groupBy("asset_name", "timestamp")
        .agg(best.alias("u"), F.count(F.lit(1)).alias("updates"))
        .select("asset_name", "timestamp", *[F.col(f"u.{c}").alias(c) for c in _CARRIED], "updates")
    )


def thinned(updates: DataFrame, keep_days: int = 30) -> DataFrame:
    """Every update of candles from the last ``keep_days`` before the latest collection time, and of each older candle
    only its final update. Updates without a candle start stay."""
    start = updates.agg(F.max("collected_at") - F.make_dt_interval(F.lit(keep_days))).scalar()
    old = F.coalesce(F.col("timestamp") < start, F.lit(False))
    final = updates.where(old).groupBy("asset_name", "timestamp").agg(
        F.max_by(F.struct(*updates.columns), candle_recency()).alias("row"))
    return updates.where(~old).unionByName(final.select("row.*"))


def closed_candles(updates: DataFrame) -> DataFrame:
    """One row per candle that received a closing update, taken from its greatest closing update."""
    cols = [c for c in _CARRIED if c != "is_closed"]
    order = F.struct(F.col("trades"), F.col("collected_at"), F.col("id"))
    return (
        updates.where(F.col("timestamp").isNotNull() & (F.col("is_closed") == F.lit(True)))
        .groupBy("asset_name", "timestamp")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("u"))
        .select("asset_name", "timestamp", *[F.col(f"u.{c}").alias(c) for c in cols])
    )


def _first_valued(value: str, order: str) -> Column:
    """Value at the least ``order`` among rows where ``value`` is not NULL (NULL orderings are skipped)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _last_valued(value: str, order: str) -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def rollup_candles(candles: DataFrame, seconds: int) -> DataFrame:
    """Combine final candles into UTC buckets of ``seconds`` length (aligned to the epoch, so to the hour and day).

    open is the first non-NULL open, close the last non-NULL close, high and low the extremes, volumes and trades
    sums; each is NULL when no value qualifies. Empty buckets give no row.
    """
    return (
        candles.withColumn("bucket", floor_time("timestamp", seconds))
        .groupBy("asset_name", "bucket")
        .agg(
            _first_valued("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            _last_valued("close", "timestamp").alias("close"),
            F.sum(F.col("volume").cast("double")).alias("volume"),
            F.sum(F.col("quote_volume").cast("double")).alias("quote_volume"),
            F.sum(F.col("trades").cast("bigint")).alias("trades"),
            F.count(F.lit(1)).alias("candles"),
            F.count_if(F.col("is_closed") == F.lit(True)).alias("closed"),
        )
    )


def candles_5m(candles: DataFrame) -> DataFrame:
    return rollup_candles(candles, FIVE_MINUTES)


def candles_hourly(candles: DataFrame) -> DataFrame:
    return rollup_candles(candles, HOUR)


def candles_daily(candles: DataFrame) -> DataFrame:
    return rollup_candles(candles, DAY)


def candle_volume_totals(candles: DataFrame) -> DataFrame:
    """Per-asset totals over final candles, so that cumulative updates are counted once."""
    return candles.groupBy("asset_name").agg(
        F.count(F.lit(1)).alias("candles"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
        F.sum(F.col("quote_volume").cast("double")).alias("quote_volume"),
        F.sum(F.col("trades").cast("bigint")).alias("trades"),
        F.min("timestamp").alias("first_candle"),
        F.max("timestamp").alias("last_candle"),
    )


def trading_activity(candles: DataFrame) -> DataFrame:
    """Per asset and UTC hour: updates received, candles, closed candles and trades of the final candles.

    A candle's final update is closed exactly when any of its updates is, so counting closed final candles counts
    the distinct candle starts that have a closing update.
    """
    return (
        candles.withColumn("bucket", floor_time("timestamp", HOUR))
        .groupBy("asset_name", "bucket")
        .agg(
            F.sum("updates").cast("bigint").alias("updates"),
            F.count(F.lit(1)).alias("candles"),
            F.count_if(F.col("is_closed") == F.lit(True)).alias("closed_candles"),
            F.coalesce(F.sum(F.col("trades").cast("bigint")), F.lit(0).cast("bigint")).alias("trades"),
        )
    )


def candle_update_counts(candles: DataFrame) -> DataFrame:
    """Per asset: candles, updates, the most updates of one candle, the mean, and how many candles never closed."""
    closed = F.count_if(F.col("is_closed") == F.lit(True))
    return (
        candles.groupBy("asset_name")
        .agg(
            F.count(F.lit(1)).alias("candles"),
            F.sum("updates").cast("bigint").alias("updates"),
            F.max("updates").cast("bigint").alias("max_updates"),
            closed.alias("closed_candles"),
        )
        .select(
            "asset_name",
            "candles",
            "updates",
            "max_updates",
            (F.col("updates") / F.col("candles")).cast("double").alias("avg_updates"),
            "closed_candles",
            (F.col("candles") - F.col("closed_candles")).alias("never_closed"),
        )
    )


def vwap_hourly(candles: DataFrame) -> DataFrame:
    """Volume-weighted price per asset and UTC hour from candles that carry both volumes."""
    both = F.col("volume").isNotNull() & F.col("quote_volume").isNotNull()
    agg = (
        candles.withColumn("bucket", floor_time("timestamp", HOUR))
        .groupBy("asset_name", "bucket")
        .agg(
            F.sum(F.when(both, F.col("volume").cast("double"))).alias("volume"),
            F.sum(F.when(both, F.col("quote_volume").cast("double"))).alias("quote_volume"),
            F.count_if(both).alias("candles"),
        )
    )
    vwap = F.when(F.col("volume") != F.lit(0.0), F.col("quote_volume") / F.col("volume"))
    return agg.select("asset_name", "bucket", "volume", "quote_volume", vwap.alias("vwap"), "candles")
