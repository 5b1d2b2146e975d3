"""Small price summaries per asset and day that answer percentile questions for any range of days.

A summary holds the number of prices, the least and greatest one, and a KLL sketch, a sample of prices kept such that
sketches of several days or of later arrivals merge into one with the same error. With ``SKETCH_K`` a percentile read
from any merged sketch lies within about 0.3% of the asked rank.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.functions.recency import finite
from candlestream.functions.timebuckets import DAY, floor_time

SKETCH_K = 1024
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
KEY = ("asset_name", "day")
SUMMARY_SCHEMA = T.StructType([
    T.StructField("asset_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("min_close", T.FloatType()),
    T.StructField("max_close", T.FloatType()),
    T.StructField("sketch", T.BinaryType()),
])


def daily_summaries(updates: DataFrame) -> DataFrame:
    """One summary per asset and UTC day of ``timestamp``, over all updates with a finite close."""
    priced = updates.where(F.col("timestamp").isNotNull() & finite("close"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(DAY * 1_000_000)).cast("int"))
    return priced.groupBy("asset_name", day.alias("day")).agg(
        F.count("*").alias("n"), F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.kll_sketch_agg_float("close", SKETCH_K).alias("sketch"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries put together per ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("min_close").alias("min_close"), F.max("max_close").alias("max_close"),
        F.kll_merge_agg_float("sketch", SKETCH_K).alias("sketch"))


def range_percentiles(summaries: DataFrame, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Number, least and greatest price and percentiles per asset over the days from ``first_day`` to ``last_day``."""
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    found = [F.kll_sketch_get_quantile_float("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged(summaries, "asset_name").select("asset_name", "n", "min_close", *found, "max_close")
