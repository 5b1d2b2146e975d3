"""The report jobs against SQL statements of their results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from candlestream.plans import reports, storage
from candlestream.plans.reports_sql import REPORT_SQL
from candlestream.plans.storage_sql import STORAGE_SQL
from compare import assert_same_rows

KEYS = {
    "final_candles": ["asset_name", "timestamp"],
    "closed_candles": ["asset_name", "timestamp"],
    "candle_volume_totals": ["asset_name"],
    "candles_5m": ["asset_name", "bucket"],
    "candles_hourly": ["asset_name", "bucket"],
    "candles_daily": ["asset_name", "bucket"],
    "price_series": ["id"],
    "latest_price": ["asset_name"],
    "asset_distribution": ["asset_name"],
    "dedup_updates": ["id"],
    "trading_activity": ["asset_name", "bucket"],
    "vwap_hourly": ["asset_name", "bucket"],
    "candle_update_counts": ["asset_name"],
    "candle_returns": ["asset_name", "timestamp"],
    "moving_average_close": ["asset_name", "timestamp"],
    "rolling_volatility": ["asset_name", "timestamp"],
    "late_updates": ["id"],
    "duplicate_updates": ["id"],
    "price_jumps": ["asset_name", "timestamp"],
    "missing_candles": ["asset_name", "gap_start"],
    "top_movers_daily": ["day", "rank"],
    "top_volume_daily": ["day", "rank"],
    "latest_row": ["id"],
    "stale_assets": ["asset_name"],
    "ingest_throughput": ["minute"],
    "candle_sanity_check": ["id", "rule", "asset_name"],
    "asset_lookup": ["id", "collected_at", "consumed_at"],
    "text_time_layout": ["id", "collected_at", "consumed_at"],
    "sample_ohlc": ["id"],
    "sample_rows": ["id", "collected_at", "consumed_at"],
    "recent_prices": ["id", "collected_at"],
    "price_change_24h": ["asset_name"],
    "filled_minute_candles": ["asset_name", "minute"],
    "chart_prices": ["asset_name", "bar"],
    "volume_profile": ["asset_name", "level"],
    "prices_in_bitcoin": ["asset_name", "timestamp"],
    "asset_changes": ["id", "batch_id"],
    "lost_messages": ["msg_partition", "first_offset"],
    "live_hour_range": ["asset_name"],
}


def _duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("asset_updates", "asset_batches", "asset_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_dir, scale, name):
    # "odd" is the small copy of the tables with NULLs, repeated rows and repeated keys.
    tables_dir = f"{data_dir}/{scale}"
    if not os.path.exists(f"{tables_dir}/asset_updates.parquet"):
        pytest.skip(f"no asset_updates in {tables_dir}")
    actual = getattr(reports, name)(spark, tables_dir).toPandas()
    expected = _duckdb(tables_dir, REPORT_SQL[name])
    assert_same_rows(actual, expected, KEYS[name])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STORAGE_SQL))
def test_storage_job_matches_sql(spark, data_dir, scale, name):
    tables_dir = f"{data_dir}/{scale}"
    if not os.path.exists(f"{tables_dir}/asset_batches.parquet"):
        pytest.skip(f"no asset_batches in {tables_dir}")
    actual = getattr(storage, name)(spark, tables_dir).toPandas()
    assert_same_rows(actual, _duckdb(tables_dir, STORAGE_SQL[name]), KEYS[name])
