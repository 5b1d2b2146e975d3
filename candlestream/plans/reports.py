"""Dashboard, candle analytics and audit jobs over the stored assets table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators import audit, candles, charts, dashboard, forecast, relative, series, summaries
from candlestream.session import new_run_folder, use_utc
from candlestream.sources import store
from candlestream.sources.tables import assets


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assets(use_utc(spark), tables_dir)


def _moment(value: datetime | str | None) -> Column | None:
    return None if value is None else F.lit(value).cast("timestamp")


def final_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candle, from its final update, with the number of updates it received."""
    return candles.final_candles(_updates(spark, tables_dir))


def stored_candles(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Final candles written once and read back, for series that go over them several times."""
    folder = new_run_folder(spark, "final-candles")
    final_candles(spark, tables_dir).select("asset_name", "timestamp", *columns).write.parquet(folder)
    return spark.read.parquet(folder)


def closed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candle that received a closing update."""
    return candles.closed_candles(_updates(spark, tables_dir))


def candle_volume_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset volume, quote volume and trades summed over final candles."""
    return candles.candle_volume_totals(final_candles(spark, tables_dir))


def candles_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute OHLCV candles built from final minute candles."""
    return candles.candles_5m(final_candles(spark, tables_dir))


def candles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV candles built from final minute candles."""
    return candles.candles_hourly(final_candles(spark, tables_dir))


def candles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV candles built from final minute candles."""
    return candles.candles_daily(final_candles(spark, tables_dir))


def trading_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates, candles, closed candles and trades per asset and hour."""
    return candles.trading_activity(final_candles(spark, tables_dir))


def candle_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many updates each asset's candles received and how many never closed."""
    return candles.candle_update_counts(final_candles(spark, tables_dir))


def vwap_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per asset and hour."""
    return candles.vwap_hourly(final_candles(spark, tables_dir))


def candle_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple and log return of each candle against the previous one of its asset."""
    return series.candle_returns(stored_candles(spark, tables_dir, "close"))


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-candle simple moving average of the close per asset."""
    return series.moving_average_close(stored_candles(spark, tables_dir, "close"), 20)


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the last 60 log returns per asset."""
    return series.rolling_volatility(stored_candles(spark, tables_dir, "close"), 60)


def ewma_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential moving average of the close per asset, alpha 2/21."""
    return series.ewma_close(stored_candles(spark, tables_dir, "close"))


def price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles that open more than one percent away from the previous close."""
    return series.price_jumps(stored_candles(spark, tables_dir, "open", "close"))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's deepest fall from an earlier peak."""
    return series.max_drawdown(stored_candles(spark, tables_dir, "close"))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading on the crossing of two moving averages against holding, per asset."""
    return series.crossover_backtest(stored_candles(spark, tables_dir, "close"))


def range_forecast(spark: SparkSession, tables_dir: str, days: int = 21) -> DataFrame:
    """Forecasts of the hourly price ranges of the last ``days`` days by a stored model of all hours before them.

    A table without earlier hours has nothing to learn from; there the forecast is the last range.
    """
    folder = new_run_folder(spark, "range-forecast")
    forecast.hourly_ranges(candles_hourly(spark, tables_dir)).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    cut = ranges.select(F.max("bucket") - F.make_dt_interval(F.lit(days))).first()[0]
    if ranges.where(F.col("bucket") <= F.lit(cut)).isEmpty():
        return forecast.repeated_ranges(ranges)
    forecast.learn_range_model(ranges, cut).save(f"{folder}/model")
    return forecast.forecast_ranges(ranges, PipelineModel.load(f"{folder}/model"), cut)


def missing_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes without candles inside each asset's span."""
    return series.missing_candles(stored_candles(spark, tables_dir))


def filled_minute_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A candle for every minute of each asset's span, gaps filled flat from the last close."""
    return series.filled_minute_candles(stored_candles(spark, tables_dir, "open", "high", "low", "close", "volume", "trades"))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five assets with the largest daily return per UTC day."""
    return dashboard.top_movers_daily(final_candles(spark, tables_dir))


def top_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten assets with the largest daily quote volume per UTC day."""
    return dashboard.top_volume_daily(final_candles(spark, tables_dir))


def price_change_24h(spark: SparkSession, tables_dir: str, now: datetime | str | None = None) -> DataFrame:
    """24-hour ticker per asset; ``now`` defaults to the latest collection time."""
    return dashboard.price_change_24h(_updates(spark, tables_dir), _moment(now))


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard panel: every stored price against its collection time."""
    return dashboard.price_series(_updates(spark, tables_dir))


def recent_prices(
    spark: SparkSession, tables_dir: str, now: datetime | str | None = None, span_seconds: int = 3600
) -> DataFrame:
    """Dashboard range: the price series of the hour before ``now``."""
    return dashboard.recent_prices(_updates(spark, tables_dir), _moment(now), span_seconds)


def chart_prices(
    spark: SparkSession, tables_dir: str, width: int = charts.CHART_WIDTH, start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Price chart at screen size: first, last, lowest and highest price per asset and chart column."""
    return charts.chart_prices(_updates(spark, tables_dir), width, _moment(start), _moment(end))


def volume_profile(spark: SparkSession, tables_dir: str, levels: int = charts.PROFILE_LEVELS) -> DataFrame:
    """Volume traded per asset and price level."""
    return charts.volume_profile(_updates(spark, tables_dir), levels)


def prices_in_bitcoin(spark: SparkSession, tables_dir: str, base: str = "bitcoin") -> DataFrame:
    """Every asset's candles priced in bitcoin, by the latest bitcoin candle not after each."""
    return relative.prices_in_base(_updates(spark, tables_dir), base)


def summarise_days(spark: SparkSession, updates: DataFrame, summaries_dir: str) -> None:
    """Adds ``updates`` to the stored daily summaries; only the summaries of their own assets and days are replaced."""
    stored = store.read_latest(spark, summaries_dir, summaries.SUMMARY_SCHEMA, summaries.KEY)
    new = summaries.daily_summaries(updates)
    touched = stored.join(new.select(*summaries.KEY), list(summaries.KEY), "left_semi")
    batch = store.next_batch_id(spark, summaries_dir, summaries.SUMMARY_SCHEMA)
    store.write_batch(summaries.merged(touched.unionByName(new), *summaries.KEY), summaries_dir, batch)


def range_price_percentiles(
    spark: SparkSession, tables_dir: str, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Price percentiles per asset over a range of days, read from stored daily summaries alone."""
    folder = new_run_folder(spark, "price-summaries")
    summarise_days(spark, _updates(spark, tables_dir), folder)
    stored = store.read_latest(spark, folder, summaries.SUMMARY_SCHEMA, summaries.KEY)
    return summaries.range_percentiles(stored, first_day, last_day)


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard stat: each asset's latest price."""
    return dashboard.latest_price(_updates(spark, tables_dir))


def asset_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard pie: each asset's latest price and its share of their sum."""
    return dashboard.asset_distribution(_updates(spark, tables_dir))


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most recent priced update."""
    return dashboard.latest_row(_updates(spark, tables_dir))


def sample_ohlc(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Five rows of ids and prices in id order."""
    return dashboard.sample_ohlc(_updates(spark, tables_dir), n)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten full rows in id order."""
    return dashboard.sample_rows(_updates(spark, tables_dir), n)


def asset_samples(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """A repeatable, even sample of every asset's updates."""
    return dashboard.asset_samples(_updates(spark, tables_dir), k)


def asset_lookup(spark: SparkSession, tables_dir: str, asset: str = "bitcoin") -> DataFrame:
    """All stored updates of one asset."""
    return dashboard.asset_lookup(_updates(spark, tables_dir), asset)


def text_time_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table with its times as text."""
    return dashboard.text_time_layout(_updates(spark, tables_dir))


def stale_assets(
    spark: SparkSession, tables_dir: str, now: datetime | str | None = None, threshold_seconds: int = 900
) -> DataFrame:
    """Assets without a collected update in the last ``threshold_seconds``."""
    return dashboard.stale_assets(_updates(spark, tables_dir), _moment(now), threshold_seconds)


def late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates collected more than an hour after their candle closed."""
    return audit.late_updates(_updates(spark, tables_dir))


def duplicate_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates stored more than once under different ids."""
    return audit.duplicate_updates(_updates(spark, tables_dir))


def dedup_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table with repeated updates removed."""
    return audit.dedup_updates(_updates(spark, tables_dir))


def ingest_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the delay from collection to storage, per asset."""
    return audit.ingest_delay_percentiles(_updates(spark, tables_dir))


def collection_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the delay from candle end to its closing update, per asset."""
    return audit.collection_delay_percentiles(_updates(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of update closes per asset and day."""
    return audit.approx_price_quantiles(_updates(spark, tables_dir))


def approx_distinct_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct candles and exact updates per asset."""
    return audit.approx_distinct_candles(_updates(spark, tables_dir))


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored updates, assets and late rows per minute of processing time."""
    return audit.ingest_throughput(_updates(spark, tables_dir))


def candle_sanity_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule violations of stored updates, written as a violations table and read back."""
    out = out_dir or new_run_folder(spark, "violations")
    audit.candle_sanity_check(_updates(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
