"""Dashboard panels over the stored assets table: price history, latest price, distribution and quick looks.

The panels read the price as ``close``. "Latest" is per asset and by the update order of
:mod:`candlestream.functions.recency`; every limit has an order on a unique key, so results repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.recency import recency
from candlestream.functions.text import time_text
from candlestream.functions.timebuckets import DAY, HOUR, MICROS_PER_SECOND, MINUTE, floor_time, whole_units_between
from candlestream.operators.candles import candles_daily
from candlestream.schema import TYPED_COLUMNS


def latest_collected(updates: DataFrame) -> Column:
    """The greatest collected_at of the table, as a scalar subquery (computed once, never collected)."""
    return updates.agg(F.max("collected_at")).scalar()


def _minus(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(seconds * MICROS_PER_SECOND))


def price_series(updates: DataFrame) -> DataFrame:
    """Every stored update's price against its collection time; nothing filtered or merged."""
    return updates.select("id", "asset_name", F.col("close").alias("asset_price"), "collected_at")


def recent_prices(updates: DataFrame, now: Column | None = None, span_seconds: int = HOUR) -> DataFrame:
    """The price series within ``[now - span, now]``; ``now`` defaults to the latest collection time.

    The default range has no end to check, and its start is one value before the scan begins, so that it reaches the
    file reader as a filter.
    """
    if now is None:
        start = updates.agg(_minus(F.max("collected_at"), span_seconds)).scalar()
        return price_series(updates).where(F.col("collected_at") >= start)
    return price_series(updates).where(F.col("collected_at").between(_minus(now, span_seconds), now))


def latest_price(updates: DataFrame) -> DataFrame:
    """Per asset, the close and collection time of its greatest update that has a price.

    Rows without a close are removed first, because ``max_by`` would otherwise return their NULL.
    """
    best = F.max_by(F.struct(F.col("close").alias("asset_price"), F.col("collected_at")), recency())
    return (
        updates.where(F.col("close").isNotNull())
        .groupBy("asset_name")
        .agg(best.alias("p"))
        .select("asset_name", "p.asset_price", "p.collected_at")
    )


def exact_float_total(values: DataFrame, col: str) -> Column:
    """Scalar subquery of a FLOAT column's greatest absolute value ``scale`` and its sum in units of that, ``total``.

    Finite values are divided by the greatest one and added as decimals, so neither tiny nor huge values are lost; NaN
    and infinities give the IEEE result of the exact sum, with a scale of 1.
    """
    c = F.col(col).cast("double")
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    scale = values.agg(F.max(F.abs(finite))).scalar()
    totals = values.agg(
        F.sum(F.when(scale > 0, finite / scale).cast("decimal(28,18)")).alias("s"),
        F.count_if(F.isnan(c)).alias("nan"),
        F.count_if(c == F.lit(float("inf"))).alias("pos"),
        F.count_if(c == F.lit(float("-inf"))).alias("neg"),
    )
    total = (
        F.when((F.col("nan") > 0) | ((F.col("pos") > 0) & (F.col("neg") > 0)), F.lit(float("nan")))
        .when(F.col("pos") > 0, F.lit(float("inf")))
        .when(F.col("neg") > 0, F.lit(float("-inf")))
        .otherwise(F.col("s").cast("double"))
    )
    return totals.select(F.struct(scale.alias("scale"), total.alias("total"))).scalar()


def asset_distribution(updates: DataFrame) -> DataFrame:
    """Each asset's latest price and its share of the sum of all latest prices (NULL when the sum is zero)."""
    latest = latest_price(updates)
    sum_of_all = exact_float_total(latest, "asset_price")
    total = sum_of_all["total"]
    share = F.when(total != F.lit(0.0), F.col("asset_price").cast("double") / sum_of_all["scale"] / total)
    return latest.select("asset_name", "asset_price", share.alias("share"))


def latest_row(updates: DataFrame) -> DataFrame:
    """The single greatest priced update over all assets; no row when no update has a price."""
    row = F.struct(
        F.col("id"), F.col("asset_name"), F.col("close").alias("asset_price"), F.col("collected_at")
    )
    return (
        updates.where(F.col("close").isNotNull())
        .agg(F.max_by(row, recency()).alias("r"))
        .where(F.col("r").isNotNull())
        .select("r.*")
    )


def sample_ohlc(updates: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids: id, asset and the four prices."""
    return updates.select("id", "asset_name", "open", "high", "low", "close").orderBy("id").limit(n)


def sample_rows(updates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ids, all columns."""
    return updates.select(*TYPED_COLUMNS).orderBy("id").limit(n)


def asset_samples(updates: DataFrame, k: int = 20) -> DataFrame:
    """``k`` updates of every asset (all if it has fewer), evenly chosen and the same on every run: those whose ids have
    the smallest hashes. Each task keeps its own ``k`` per asset before the shuffle, so a busy asset costs no more."""
    by_hash = Window.partitionBy("asset_name").orderBy(F.xxhash64("id"), "id")
    place = F.row_number().over(by_hash).alias("place")
    return updates.select(*TYPED_COLUMNS, place).where(F.col("place") <= k)


def asset_lookup(updates: DataFrame, asset: str = "bitcoin") -> DataFrame:
    """All updates of one asset, matched exactly; on a table partitioned by asset_name the read is pruned."""
    return updates.where(F.col("asset_name") == F.lit(asset)).select(*TYPED_COLUMNS)


def text_time_layout(updates: DataFrame) -> DataFrame:
    """The table with its four times as 'yyyy-MM-dd HH:mm:ss' text, as the deployed table stores them."""
    times = ("timestamp", "close_time", "collected_at", "consumed_at")
    return updates.select(*[time_text(c).alias(c) if c in times else F.col(c) for c in TYPED_COLUMNS])


def stale_assets(updates: DataFrame, now: Column | None = None, threshold_seconds: int = 15 * MINUTE) -> DataFrame:
    """Assets whose last collected update is older than ``now - threshold``."""
    now = latest_collected(updates) if now is None else now
    last = updates.groupBy("asset_name").agg(F.max("collected_at").alias("last_collected_at"))
    return last.where(F.col("last_collected_at") < _minus(now, threshold_seconds)).select(
        "asset_name",
        "last_collected_at",
        whole_units_between(F.col("last_collected_at"), now, MINUTE).alias("minutes_stale"),
    )


def price_change_24h(updates: DataFrame, now: Column | None = None) -> DataFrame:
    """24-hour ticker per asset: latest price, the price a day earlier, change, range and volume of the day.

    One aggregation computes the prices and the range with conditional orderings; the day's volume comes from the
    final candles that start within the day, reduced from only the updates of those candles.
    """
    from candlestream.operators.candles import final_candles

    now = latest_collected(updates) if now is None else now
    day_ago = _minus(now, DAY)
    priced = F.col("close").isNotNull()
    until_now = priced & (F.col("collected_at") <= now)
    until_day_ago = priced & (F.col("collected_at") <= day_ago)
    in_day = priced & (F.col("collected_at") > day_ago) & (F.col("collected_at") <= now)
    prices = updates.groupBy("asset_name").agg(
        F.max_by("close", F.when(until_now, recency())).alias("last_price"),
        F.max_by("close", F.when(until_day_ago, recency())).alias("open_price"),
        F.max(F.when(in_day, F.col("close"))).alias("high_24h"),
        F.min(F.when(in_day, F.col("close"))).alias("low_24h"),
        F.count_if(until_now).alias("_priced"),
    )
    recent = updates.where((F.col("timestamp") > day_ago) & (F.col("timestamp") <= now))
    volume = final_candles(recent).groupBy("asset_name").agg(
        F.sum(F.col("volume").cast("double")).alias("volume_24h")
    )
    change = F.when(
        F.col("open_price").isNotNull() & (F.col("open_price") != F.lit(0.0)),
        F.lit(100.0) * (F.col("last_price").cast("double") / F.col("open_price").cast("double") - F.lit(1.0)),
    )
    return (
        prices.where(F.col("_priced") > 0)
        .join(volume, "asset_name", "left")
        .select("asset_name", "last_price", "open_price", change.alias("change_pct"), "high_24h", "low_24h", "volume_24h")
    )


def _top_per_day(daily: DataFrame, value: Column, name: str, k: int) -> DataFrame:
    ranked = daily.select(F.col("bucket").alias("day"), "asset_name", value.alias(name)).where(F.col(name).isNotNull())
    w = Window.partitionBy("day").orderBy(F.col(name).desc(), F.col("asset_name").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "asset_name", name)
    )


def top_movers_daily(candles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` assets with the largest daily return on each UTC day.

    ``row_number() <= k`` lets Spark keep only the top rows of each day before the shuffle.
    """
    daily = candles_daily(candles)
    ret = F.when(
        F.col("open").isNotNull() & (F.col("open") != F.lit(0.0)) & F.col("close").isNotNull(),
        F.col("close").cast("double") / F.col("open").cast("double") - F.lit(1.0),
    )
    return _top_per_day(daily, ret, "daily_return", k)


def top_volume_daily(candles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` assets with the largest quote volume of final candles on each UTC day."""
    return _top_per_day(candles_daily(candles), F.col("quote_volume"), "quote_volume", k)
