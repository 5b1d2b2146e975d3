"""Prices prepared for drawing: a price chart at screen size and the volume traded at each price level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.recency import finite

CHART_WIDTH = 1000
PROFILE_LEVELS = 50


def chart_prices(
    updates: DataFrame, width: int = CHART_WIDTH, start: Column | None = None, end: Column | None = None
) -> DataFrame:
    """Per asset and chart column (``bar``) the first, last, lowest and highest price with their collection times.

    The range from ``start`` to ``end`` (by default all collection times) is cut into ``width`` equal bars, exact to the
    microsecond; the end itself belongs to the last bar. Only finite prices with a collection time are drawn. A chart
    line through the four prices of every bar looks like one through all updates, so no spike is lost. One aggregation,
    combined before the shuffle, leaves at most ``width`` rows per asset whatever the number of updates.
    """
    if width < 1:
        raise ValueError("a chart needs at least one column")
    start = updates.agg(F.min("collected_at")).scalar() if start is None else start
    end = updates.agg(F.max("collected_at")).scalar() if end is None else end
    drawn = updates.where(finite("close") & F.col("collected_at").between(start, end)).select(
        "asset_name", "close", "collected_at",
        F.struct("collected_at", "timestamp", "is_closed", "trades", "id").alias("place"),
        (F.unix_micros("collected_at") - F.unix_micros(start)).alias("passed"),
        (F.unix_micros(end) - F.unix_micros(start)).alias("span"))
    bar = F.when(F.col("span") == 0, 0).otherwise(F.least(F.lit(width - 1), F.expr(f"{width} * passed div span")))
    price = F.struct("close", "collected_at")
    highest = F.struct(F.col("close"), -F.unix_micros("collected_at"))  # the earliest of equal prices
    return (
        drawn.groupBy("asset_name", bar.cast("int").alias("bar"))
        .agg(F.min_by(price, "place").alias("first"), F.max_by(price, "place").alias("last"),
             F.min(price).alias("low"), F.max_by(price, highest).alias("high"), F.count("*").alias("updates"))
        .select("asset_name", "bar", *[F.col(f"{part}.{field}").alias(f"{part}_{name}")
                                       for part in ("first", "last", "low", "high")
                                       for field, name in (("close", "price"), ("collected_at", "at"))], "updates")
    )


def volume_profile(updates: DataFrame, levels: int = PROFILE_LEVELS) -> DataFrame:
    """How much of each asset was traded at which price: volume per price level between its lowest and highest close.

    An update's volume is its candle's total so far, so an update traded what its candle grew by since the update
    before it (by volume, collection time and id). Updates without a candle time, a finite close or a finite volume of
    at least zero are left out; a repeated update adds nothing. Volumes are first summed per asset and price, so that
    the join with the assets' price ranges moves one row per different price.
    """
    close, volume = F.col("close").cast("double"), F.col("volume").cast("double")
    rows = updates.where(F.col("timestamp").isNotNull() & finite("close") & finite("volume") & (volume >= 0)).select(
        "asset_name", "timestamp", "close", volume.alias("volume"), "collected_at", "id")
    in_candle = Window.partitionBy("asset_name", "timestamp").orderBy("volume", "collected_at", "id")
    traded = F.col("volume") - F.coalesce(F.lag("volume").over(in_candle), F.lit(0.0))
    prices = rows.withColumn("traded", traded).groupBy("asset_name", "close").agg(F.sum("traded").alias("volume"))
    ranges = rows.groupBy("asset_name").agg(F.min("close").cast("double").alias("low"),
                                            F.max("close").cast("double").alias("high"))
    level = (
        F.when(F.col("high") == F.col("low"), 0).when(close == F.col("high"), levels - 1)
        .otherwise(F.floor(F.lit(float(levels)) * (close - F.col("low")) / (F.col("high") - F.col("low"))))
    )
    return (
        prices.join(ranges, "asset_name").groupBy("asset_name", level.cast("int").alias("level"))
        .agg(F.min("close").alias("low_price"), F.max("close").alias("high_price"), F.sum("volume").alias("volume"))
    )
