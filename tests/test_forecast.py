"""The range forecast beats repeating the last range, covers every later hour and never looks ahead."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from candlestream.operators import forecast
from candlestream.plans import reports


def test_forecast_covers_the_last_weeks_and_beats_the_last_range(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    found = reports.range_forecast(spark, tables_dir).toPandas()
    hours = reports.candles_hourly(spark, tables_dir).toPandas().sort_values(["asset_name", "bucket"])
    hours = hours[(hours.low > 0) & (hours.high < float("inf"))]
    hours["actual"] = (hours.high.astype(float) / hours.low.astype(float) - 1) * 100
    hours["last"] = hours.groupby("asset_name").actual.shift()
    expected = hours[(hours.bucket > hours.bucket.max() - pd.Timedelta(days=21)) & hours["last"].notna()]
    both = expected.merge(found, on=["asset_name", "bucket"])
    assert len(both) == len(found) == len(expected) > 0
    assert (both.actual - both.actual_pct).abs().max() < 1e-9 and (both["last"] - both.last_pct).abs().max() < 1e-9
    error = ((found.forecast_pct - found.actual_pct) ** 2).mean() ** 0.5
    assert error <= 0.95 * ((found.last_pct - found.actual_pct) ** 2).mean() ** 0.5
    assert (found.forecast_pct >= 0).all()


def test_features_of_an_hour_ignore_it_and_later_hours(spark):
    hours = spark.range(30).select(
        F.lit("a").alias("asset_name"), F.timestamp_seconds(F.col("id") * 3600).alias("bucket"),
        F.lit(100.0).alias("low"), (F.lit(101.0) + F.col("id") % 5).alias("high"))
    changed = hours.withColumn("high", F.when(F.unix_timestamp("bucket") >= 20 * 3600, 500.0).otherwise(F.col("high")))
    until = F.unix_timestamp("bucket") <= 20 * 3600
    rows = [forecast.hourly_ranges(x).where(until).select("bucket", *forecast.FEATURES).orderBy("bucket").collect()
            for x in (hours, changed)]
    assert len(rows[0]) == 20 and rows[0] == rows[1]


def test_short_and_empty_tables_repeat_the_last_range(spark, data_dir, tmp_path):
    updates = spark.read.parquet(f"{data_dir}/sf0.001/asset_updates.parquet")
    first = updates.agg(F.min("timestamp")).scalar()
    week = updates.where(F.col("timestamp") < first + F.expr("INTERVAL 7 DAYS"))
    for name, rows in (("week", week), ("empty", updates.where("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/asset_updates.parquet")
    found = reports.range_forecast(spark, f"{tmp_path}/week").toPandas()
    assert len(found) and (found.forecast_pct == found.last_pct).all()
    assert reports.range_forecast(spark, f"{tmp_path}/empty").count() == 0
