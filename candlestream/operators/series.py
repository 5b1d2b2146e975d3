"""Per-asset candle series: returns, moving windows, gaps and recursive smoothing.

Every series is ordered per asset, and one asset may hold a large share of all candles, so no operator here puts a
whole asset into one window partition. Candles are numbered per asset from per-day counts, cut into chunks of
``CHUNK_ROWS`` consecutive candles, and each chunk also receives the few candles before it (its halo) that a
look-back window needs. Windows then run per (asset, chunk). Values that depend on the whole earlier history (the
last known close, the exponential average) are carried from chunk to chunk through small per-chunk summaries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.timebuckets import DAY, MICROS_PER_SECOND, MINUTE, plus_seconds, whole_units_between

CHUNK_ROWS = 16_384
KEY = "asset_name"
ORDER = "timestamp"


def number_candles(candles: DataFrame, block_seconds: int = DAY) -> DataFrame:
    """Add ``_seq``, the 0-based position of each candle in its asset's timestamp order.

    Positions come from per-(asset, day) counts and a running sum over days, so the only per-asset window runs over
    one row per day; the row numbers themselves are computed per (asset, day).
    """
    step = F.lit(block_seconds * MICROS_PER_SECOND)
    blocked = candles.withColumn("_blk", F.floor(F.unix_micros(F.col(ORDER)) / step))
    counts = blocked.groupBy(KEY, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(KEY).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(KEY, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy(KEY, "_blk").orderBy(ORDER)
    return (
        blocked.join(starts, [KEY, "_blk"])
        .withColumn("_seq", F.col("_start") + F.row_number().over(in_block) - F.lit(1))
        .drop("_blk", "_start")
    )


def chunk_with_halo(candles: DataFrame, halo: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number candles and place each in its chunk ``_part``; the last ``halo`` candles of a chunk are also copied
    into the next chunk with ``_halo`` true, so a window of ``halo`` preceding rows is complete for every own row."""
    if not 0 <= halo < chunk_rows:
        raise ValueError("halo must be smaller than the chunk")
    numbered = number_candles(candles)
    chunk = F.floor(F.col("_seq") / F.lit(chunk_rows))
    if halo == 0:
        return numbered.withColumn("_part", chunk).withColumn("_halo", F.lit(False))
    tail = (F.col("_seq") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    parts = F.when(tail, F.array(chunk, chunk + F.lit(1))).otherwise(F.array(chunk))
    return (
        numbered.withColumn("_chunk", chunk)
        .withColumn("_part", F.explode(parts))
        .withColumn("_halo", F.col("_part") != F.col("_chunk"))
        .drop("_chunk")
    )


def _in_part() -> Window:
    return Window.partitionBy(KEY, "_part").orderBy("_seq")


def _positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))


def candle_returns(candles: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return of each candle against the immediately preceding candle of the asset, whatever the gap."""
    w = _in_part()
    chunked = chunk_with_halo(candles.select(KEY, ORDER, "close"), halo=1, chunk_rows=chunk_rows)
    prev_close = F.lag("close").over(w)
    prev_time = F.lag(ORDER).over(w)
    out = chunked.select(KEY, ORDER, "close", prev_close.alias("prev_close"), prev_time.alias("_prev_time"), "_halo")
    ok = _positive(F.col("close")) & _positive(F.col("prev_close"))
    ratio = F.col("close").cast("double") / F.col("prev_close").cast("double")
    return out.where(~F.col("_halo")).select(
        KEY,
        ORDER,
        "close",
        "prev_close",
        F.when(ok, ratio - F.lit(1.0)).alias("simple_return"),
        F.when(ok, F.ln(ratio)).alias("log_return"),
        whole_units_between("_prev_time", ORDER, MINUTE).alias("gap_minutes"),
    )


def moving_average_close(candles: DataFrame, length: int = 20, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of the non-NULL closes over each candle and the ``length - 1`` candles before it."""
    frame = _in_part().rowsBetween(-(length - 1), 0)
    chunked = chunk_with_halo(candles.select(KEY, ORDER, "close"), halo=length - 1, chunk_rows=chunk_rows)
    return chunked.select(
        KEY,
        ORDER,
        "close",
        F.avg(F.col("close").cast("double")).over(frame).alias(f"sma_{length}"),
        F.count("close").over(frame).cast("int").alias("n"),
        "_halo",
    ).where(~F.col("_halo")).drop("_halo")


def rolling_volatility(candles: DataFrame, length: int = 60, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Sample standard deviation of the last ``length`` candle-to-candle log returns per asset.

    One chunking serves both steps: the halo of ``length`` candles covers the window and the return of its first row.
    """
    w = _in_part()
    frame = w.rowsBetween(-(length - 1), 0)
    chunked = chunk_with_halo(candles.select(KEY, ORDER, "close"), halo=length, chunk_rows=chunk_rows)
    prev_close = F.lag("close").over(w)
    ok = _positive(F.col("close")) & _positive(prev_close)
    log_return = F.when(ok, F.ln(F.col("close").cast("double") / prev_close.cast("double")))
    with_returns = chunked.withColumn("_r", log_return)
    vol = F.stddev_samp("_r").over(frame)
    n = F.count("_r").over(frame)
    return (
        with_returns.select(KEY, ORDER, vol.alias("_vol"), n.cast("int").alias("n"), "_halo")
        .where(~F.col("_halo"))
        .select(KEY, ORDER, F.when(F.col("n") >= 2, F.col("_vol")).alias(f"vol_{length}"), "n")
    )


def price_jumps(candles: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Candles whose open differs from the previous candle's close by more than ``threshold``."""
    w = _in_part()
    chunked = chunk_with_halo(candles.select(KEY, ORDER, "open", "close"), halo=1)
    out = chunked.select(KEY, ORDER, "open", F.lag("close").over(w).alias("prev_close"), "_halo").where(~F.col("_halo"))
    jump = F.col("open").cast("double") / F.col("prev_close").cast("double") - F.lit(1.0)
    keep = F.col("open").isNotNull() & ~F.isnan("open") & _positive(F.col("prev_close")) & (F.abs(jump) > F.lit(threshold))
    return out.where(keep).select(KEY, ORDER, "prev_close", "open", jump.alias("jump"))


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Each asset's deepest fall of the close from an earlier peak, with the times of peak, trough and recovery.

    The peak so far is the greatest of the day's running maximum and the maximum of all earlier days, so no window
    holds more than a day of candles or one row per day. Without a fall all three times are NULL.
    """
    close = F.col("close").cast("double")
    priced = candles.where(_positive(F.col("close")) & (close < float("inf"))).select(
        KEY, ORDER, close.alias("close"), F.floor(F.unix_micros(ORDER) / F.lit(DAY * MICROS_PER_SECOND)).alias("_day"))
    earlier = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = priced.groupBy(KEY, "_day").agg(F.max("close").alias("_top")).select(
        KEY, "_day", F.max("_top").over(earlier).alias("_before"))
    today = Window.partitionBy(KEY, "_day").orderBy(ORDER).rowsBetween(Window.unboundedPreceding, 0)
    peaks = priced.join(days, [KEY, "_day"]).withColumn("peak", F.greatest(F.max("close").over(today), "_before"))
    fall = F.struct((F.col("close") / F.col("peak") - 1).alias("fall"), F.col(ORDER).alias("at"), "peak")
    troughs = peaks.groupBy(KEY).agg(F.min(fall).alias("trough"))
    trough = F.col("trough")
    fell = trough["fall"] < 0
    return priced.join(troughs, KEY).groupBy(KEY, "trough").agg(
        F.min(F.when(F.col("close") == trough["peak"], F.col(ORDER))).alias("peak_at"),
        F.min(F.when((F.col(ORDER) > trough["at"]) & (F.col("close") >= trough["peak"]), F.col(ORDER))).alias("again"),
    ).select(
        KEY, trough["fall"].alias("max_drawdown"), F.when(fell, F.col("peak_at")).alias("peak_at"),
        F.when(fell, trough["at"]).alias("trough_at"), F.when(fell, F.col("again")).alias("recovered_at"))


def crossover_backtest(candles: DataFrame, short: int = 20, long: int = 60, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Growth of holding an asset only while its short moving average is above its long one, against holding it always.

    A candle is held if the signal was on at the candle before it, so the first judged candle is number ``long + 1``;
    assets with fewer candles have no row. The averages count as equal within one part in 10^9. There are no fees.
    """
    close = F.col("close").cast("double")
    priced = candles.where(_positive(F.col("close")) & (close < float("inf"))).select(KEY, ORDER, close.alias("close"))
    w = _in_part()
    short_mean, long_mean = (F.avg("close").over(w.rowsBetween(1 - length, 0)) for length in (short, long))
    # The halo reaches two candles further than the long average: whether the candle before was held depends on it.
    signals = chunk_with_halo(priced, halo=long + 1, chunk_rows=chunk_rows).withColumn(
        "_on", (short_mean > long_mean * (1 + 1e-9)) & (F.col("_seq") >= long - 1))
    judged = signals.select(
        KEY, "_seq", "close", "_halo", F.lag("_on").over(w).alias("held"),
        F.lag("_on", 2).over(w).alias("_held_before"), F.ln(F.col("close") / F.lag("close").over(w)).alias("_gain"),
    ).where(~F.col("_halo") & (F.col("_seq") >= long - 1))
    is_judged = F.col("_seq") >= long
    held = is_judged & F.col("held")
    return judged.groupBy(KEY).agg(
        F.count_if(is_judged).alias("candles"), F.count_if(held).alias("held"),
        F.count_if(held & ~F.col("_held_before")).alias("buys"),
        F.exp(F.coalesce(F.sum(F.when(held, F.col("_gain"))), F.lit(0.0))).alias("strategy_growth"),
        (F.max_by("close", "_seq") / F.min_by("close", "_seq")).alias("hold_growth"),
    ).where(F.col("candles") > 0)


def missing_candles(candles: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Runs of minutes without a candle between two candles of the same asset."""
    w = _in_part()
    chunked = chunk_with_halo(candles.select(KEY, ORDER), halo=1, chunk_rows=chunk_rows)
    out = chunked.select(KEY, ORDER, F.lag(ORDER).over(w).alias("_prev"), "_halo").where(~F.col("_halo"))
    gap = F.unix_micros(ORDER) - F.unix_micros("_prev")
    return out.where(gap > F.lit(MINUTE * MICROS_PER_SECOND)).select(
        KEY,
        plus_seconds("_prev", MINUTE).alias("gap_start"),
        plus_seconds(ORDER, -MINUTE).alias("gap_end"),
        (whole_units_between("_prev", ORDER, MINUTE) - F.lit(1)).alias("missing"),
    )


def _carry_in_last_close(chunked: DataFrame) -> DataFrame:
    """For each chunk, the close of the asset's latest candle with a close in all earlier chunks."""
    own = chunked.where(~F.col("_halo"))
    per_chunk = own.groupBy(KEY, "_part").agg(
        F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("_seq"))).alias("_last")
    )
    earlier = Window.partitionBy(KEY).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(KEY, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))


def filled_minute_candles(candles: DataFrame) -> DataFrame:
    """Every minute of each asset's span: candles copied, missing minutes filled flat from the last known close."""
    cols = [KEY, ORDER, "open", "high", "low", "close", "volume", "trades"]
    chunked = chunk_with_halo(candles.select(*cols), halo=1)
    carried = chunked.join(_carry_in_last_close(chunked), [KEY, "_part"])
    w = _in_part()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce(F.last("close", ignorenulls=True).over(upto), F.col("_carry"))
    staged = carried.select(*cols, "_seq", "_part", "_halo", known.alias("_known"))
    prev = staged.select(
        *cols,
        "_halo",
        F.lag(ORDER).over(w).alias("_prev"),
        F.lag("_known").over(w).alias("_fill"),
    ).where(~F.col("_halo"))
    own = F.struct(
        F.col(ORDER).alias("minute"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
        F.lit(False).alias("is_filled"),
    )
    gap_minutes = F.sequence(
        plus_seconds("_prev", MINUTE), plus_seconds(ORDER, -MINUTE), F.expr("INTERVAL 1 MINUTE")
    )
    fill = F.col("_fill")

    def filled(m: Column) -> Column:
        return F.struct(
            m.alias("minute"),
            fill.alias("open"),
            fill.alias("high"),
            fill.alias("low"),
            fill.alias("close"),
            F.lit(0.0).cast("float").alias("volume"),
            F.lit(0).cast("int").alias("trades"),
            F.lit(True).alias("is_filled"),
        )

    # Only a gap of two minutes or more has room for a missing one.
    has_gap = F.unix_micros(ORDER) - F.unix_micros("_prev") >= F.lit(2 * MINUTE * MICROS_PER_SECOND)
    rows = F.when(has_gap, F.concat(F.transform(gap_minutes, filled), F.array(own))).otherwise(F.array(own))
    return prev.select(KEY, F.explode(rows).alias("c")).select(KEY, "c.*")


def _ewma_chunk_carry(alpha: float):
    """Sequential pass over one summary row per chunk: the level each chunk starts from.

    NaN levels travel as a flag, because a NaN in a pandas column would come back to Spark as NULL.
    """
    decay = 1.0 - alpha

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_part")
        carry_in = np.zeros(len(pdf))
        known = np.zeros(len(pdf), dtype=bool)
        level = None
        for i, (n, first, tail) in enumerate(zip(pdf["_n"], pdf["_first"], pdf["_tail"])):
            if level is not None:
                carry_in[i] = level
                known[i] = True
            if n > 0:
                start = level if level is not None else first
                level = decay**n * start + tail
        is_nan = np.isnan(carry_in)
        return pd.DataFrame(
            {
                KEY: pdf[KEY].to_numpy(),
                "_part": pdf["_part"].to_numpy(),
                "_known": known,
                "_isnan": is_nan,
                "_level": np.where(is_nan, 0.0, carry_in),
            }
        )

    return scan


def ewma_close(candles: DataFrame, alpha: float = 2.0 / 21.0, chunk_rows: int = 2048) -> DataFrame:
    """Exponential moving average of the close per asset: the first close starts it, later closes update it with
    weight ``alpha``, NULL closes carry it.

    Within a chunk the recursion is unrolled into running sums, ``ema_t = d^n_t * (start + sum_j alpha * x_j *
    d^-n_j)`` with ``d = 1 - alpha`` and ``n`` the closes seen in the chunk, which stays inside double range for
    ``chunk_rows`` candles. The start of each chunk is the level at the end of the one before; those levels come
    from a sequential pass over one summary row per chunk.
    """
    decay = 1.0 - alpha
    if chunk_rows * -math.log(decay) > 600:
        raise ValueError("chunk too long for the unrolled recursion")
    x = F.col("close").cast("double")
    chunked = chunk_with_halo(candles.select(KEY, ORDER, "close"), halo=0, chunk_rows=chunk_rows)
    w = _in_part().rowsBetween(Window.unboundedPreceding, 0)
    n_t = F.count("close").over(w)
    weighted = F.when(x.isNotNull(), F.lit(alpha) * x * F.pow(F.lit(decay), -n_t))
    staged = chunked.withColumn("_nt", n_t).withColumn("_s", F.sum(weighted).over(w))
    summary = staged.groupBy(KEY, "_part").agg(
        F.max("_nt").alias("_n"),
        F.min_by(x, F.when(x.isNotNull(), F.col("_seq"))).alias("_first"),
        F.max_by(F.col("_s") * F.pow(F.lit(decay), F.col("_nt")), F.col("_seq")).alias("_tail"),
    )
    carry = summary.groupBy(KEY).applyInPandas(
        _ewma_chunk_carry(alpha),
        schema=f"{KEY} string, _part bigint, _known boolean, _isnan boolean, _level double",
    ).select(
        KEY,
        "_part",
        F.when(F.col("_isnan"), F.lit(float("nan"))).when(F.col("_known"), F.col("_level")).alias("_carry"),
    )
    joined = staged.join(carry, [KEY, "_part"])
    first_in_chunk = F.first(x, ignorenulls=True).over(w)
    start = F.coalesce(F.col("_carry"), first_in_chunk)
    tail = F.coalesce(F.col("_s"), F.lit(0.0))
    ema = F.when(
        F.col("_carry").isNotNull() | (F.col("_nt") > 0),
        F.pow(F.lit(decay), F.col("_nt")) * (start + tail),
    )
    return joined.select(KEY, ORDER, "close", ema.alias("ema_20"))
