"""Prices of all assets measured in one base asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.recency import finite
from candlestream.functions.timebuckets import HOUR, floor_time
from candlestream.operators.candles import final_candles

#: The assets of an hour are dealt into so many lanes, each with its own copy of the hour's few base candles.
LANES = 16


def prices_in_base(updates: DataFrame, base: str = "bitcoin") -> DataFrame:
    """Every final candle of the other assets with its close in units of the latest base candle not after it.

    Candles without a finite close above zero take no part on either side; a candle before the first base candle has a
    NULL price. The two series meet per hour and lane of assets, never per base asset: an hour's rows are ordered by
    time with the base candles among them and take the last one seen, and an hour also starts with the last base candle
    of the hours before. Only that list, one row per hour, is ordered as a whole.
    """
    def candles(rows: DataFrame) -> DataFrame:
        found = final_candles(rows).where(finite("close") & (F.col("close") > 0))
        return found.select("asset_name", "timestamp", "close", floor_time("timestamp", HOUR).alias("hour"))

    others = candles(updates.where(F.col("asset_name") != base))
    priced = candles(updates.where(F.col("asset_name") == base)).select(
        "hour", F.struct("timestamp", "close").alias("base"))
    hours = priced.groupBy("hour").agg(F.max("base").alias("base"))
    earlier = F.last("base", ignorenulls=True).over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    at_start = (
        others.select("hour").distinct().join(hours, "hour", "full")
        .select("hour", earlier.alias("base")).where("base is not null")
    )
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    shared = priced.union(at_start).select(
        "hour", lanes.alias("lane"), F.lit(None).cast("string").alias("asset_name"),
        F.col("base.timestamp").alias("timestamp"), F.lit(None).cast("float").alias("close"), "base")
    own = others.select(
        "hour", F.pmod(F.hash("asset_name"), F.lit(LANES)).alias("lane"), "asset_name", "timestamp", "close",
        F.lit(None).cast(priced.schema["base"].dataType).alias("base"))
    so_far = Window.partitionBy("hour", "lane").orderBy("timestamp", F.col("base").isNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    return (
        shared.unionByName(own).withColumn("base", F.last("base", ignorenulls=True).over(so_far))
        .where("asset_name is not null")
        .select("asset_name", "timestamp", "close", F.col("base.timestamp").alias("base_timestamp"),
                (F.col("close").cast("double") / F.col("base.close").cast("double")).alias("price_in_base"))
    )
