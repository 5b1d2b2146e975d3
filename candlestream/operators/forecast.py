"""Forecast of each asset's next hourly price range, learned from the hours of all assets before a cut.

The features of an hour come from the same asset's earlier hours only: the latest range, the mean of the last six and
of the last day's worth of hours, and the mean of all. The windows hold one row per asset and hour with trades.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last_pct", "_mean_6", "_mean_24", "_mean_all"]


def hourly_ranges(hours: DataFrame) -> DataFrame:
    """Range of each hour in percent of its low, with the features; an asset's first hour has none and is left out."""
    low, high = F.col("low").cast("double"), F.col("high").cast("double")
    finite = (low > 0) & (low < float("inf")) & ~F.isnan(high) & (F.abs(high) < float("inf"))
    ranges = hours.where(finite).select("asset_name", "bucket", ((high / low - 1) * 100).alias("actual_pct"))
    past = Window.partitionBy("asset_name").orderBy("bucket")
    return ranges.select(
        "*", F.lag("actual_pct").over(past).alias("last_pct"),
        F.avg("actual_pct").over(past.rowsBetween(-6, -1)).alias("_mean_6"),
        F.avg("actual_pct").over(past.rowsBetween(-24, -1)).alias("_mean_24"),
        F.avg("actual_pct").over(past.rowsBetween(Window.unboundedPreceding, -1)).alias("_mean_all"),
    ).where(F.col("last_pct").isNotNull())


def learn_range_model(ranges: DataFrame, until: datetime) -> PipelineModel:
    """Linear model of the range, fitted on every hour up to ``until``; there must be at least one."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="_features"),
             LinearRegression(featuresCol="_features", labelCol="actual_pct", predictionCol="_forecast", regParam=1e-6)]
    return Pipeline(stages=steps).fit(ranges.where(F.col("bucket") <= F.lit(until)))


def forecast_ranges(ranges: DataFrame, model: PipelineModel, after: datetime) -> DataFrame:
    """Each hour later than ``after`` with its range, the range before it and the forecast, which is never negative."""
    return model.transform(ranges.where(F.col("bucket") > F.lit(after))).select(
        "asset_name", "bucket", "actual_pct", "last_pct", F.greatest("_forecast", F.lit(0.0)).alias("forecast_pct"))


def repeated_ranges(ranges: DataFrame) -> DataFrame:
    """Each hour with its range and the range before it, which is also the forecast."""
    return ranges.select("asset_name", "bucket", "actual_pct", "last_pct", F.col("last_pct").alias("forecast_pct"))
