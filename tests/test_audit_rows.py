"""Audit and report jobs on hand-built updates with NaN prices, NULLs, exact thresholds and twin rows.

The rows are made up for the test. Each job is compared with its SQL statement run by DuckDB over the same file.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlestream.plans import reports
from candlestream.plans.reports_sql import REPORT_SQL
from compare import assert_same_rows

NAN = math.nan
T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)

SCHEMA = pa.schema(
    [
        ("id", pa.string()),
        ("asset_name", pa.string()),
        ("open", pa.float32()),
        ("high", pa.float32()),
        ("low", pa.float32()),
        ("close", pa.float32()),
        ("volume", pa.float32()),
        ("quote_volume", pa.float32()),
        ("trades", pa.int32()),
        ("is_closed", pa.bool_()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("close_time", pa.timestamp("us", tz="UTC")),
        ("collected_at", pa.timestamp("us", tz="UTC")),
        ("consumed_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _row(id_, asset, minute, o=1.0, h=2.0, lo=0.5, c=1.5, vol=10.0, qv=15.0, trades=3, closed=True,
         close_after=59, collected_after=70, consumed_after=71):
    ts = None if minute is None else T0 + timedelta(minutes=minute)
    ct = None if ts is None or close_after is None else ts + timedelta(seconds=close_after)
    col = None if ts is None or collected_after is None else ts + timedelta(seconds=collected_after)
    con = None if ts is None else ts + timedelta(seconds=consumed_after)
    return dict(id=id_, asset_name=asset, open=o, high=h, low=lo, close=c, volume=vol, quote_volume=qv, trades=trades,
                is_closed=closed, timestamp=ts, close_time=ct, collected_at=col, consumed_at=con)


ROWS = [
    _row("a01", "alpha", 0),
    # NaN low: no comparison with it breaks the range rule.
    _row("a02", "alpha", 1, lo=NAN),
    # NaN close, but low above high still breaks the range rule.
    _row("a03", "alpha", 2, lo=3.0, h=2.0, c=NAN),
    _row("a04", "alpha", 3, vol=NAN, qv=-1.0),
    _row("a05", "alpha", 4, c=None),
    _row("a06", "alpha", 5, close_after=60),
    # Collected exactly one hour after close: not late; one second more is late.
    _row("a07", "alpha", 6, collected_after=59 + 3600),
    _row("a08", "alpha", 7, collected_after=60 + 3600),
    # A jump of more than one percent after a gap of three minutes.
    _row("a09", "alpha", 11, o=1.6, c=1.7),
    # Twins: equal outside id and consumed_at, NaN and NULL in the same places.
    _row("b01", "beta", 0, o=NAN, vol=None, consumed_after=80),
    _row("b02", "beta", 0, o=NAN, vol=None, consumed_after=95),
    _row("b03", "beta", 0, o=NAN, vol=None, consumed_after=200),
    _row("b04", "beta", 1, o=None, trades=-2),
    # An asset whose last update is far behind the newest one.
    _row("c01", "gamma", -120),
    _row("c02", "gamma", None, collected_after=None),
    _row("d01", "delta", 0, collected_after=None, close_after=None),
]

NAMES = ["candle_sanity_check", "duplicate_updates", "late_updates", "final_candles", "price_jumps", "missing_candles",
         "latest_row", "stale_assets", "ingest_throughput", "candle_update_counts", "price_change_24h",
         "filled_minute_candles"]

KEYS = {
    "candle_sanity_check": ["id", "rule", "asset_name"],
    "duplicate_updates": ["id"],
    "late_updates": ["id"],
    "final_candles": ["asset_name", "timestamp"],
    "price_jumps": ["asset_name", "timestamp"],
    "missing_candles": ["asset_name", "gap_start"],
    "latest_row": ["id"],
    "stale_assets": ["asset_name"],
    "ingest_throughput": ["minute"],
    "candle_update_counts": ["asset_name"],
    "price_change_24h": ["asset_name"],
    "filled_minute_candles": ["asset_name", "minute"],
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hand-built")
    pq.write_table(pa.Table.from_pylist(ROWS, schema=SCHEMA), folder / "asset_updates.parquet")
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_hand_built_rows(spark, tables_dir, name):
    actual = getattr(reports, name)(spark, tables_dir).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW asset_updates AS SELECT * FROM read_parquet('{tables_dir}/asset_updates.parquet')")
    expected = con.execute(REPORT_SQL[name]).fetchdf()
    assert_same_rows(actual, expected, KEYS[name])


def test_rules_on_hand_built_rows(spark, tables_dir):
    got = {(r["id"], r["rule"]) for r in reports.candle_sanity_check(spark, tables_dir).collect()}
    assert ("a02", "range") not in got
    assert ("a03", "range") in got
    assert ("a04", "negative") in got
    assert ("a05", "missing_price") in got
    assert ("a06", "close_time") in got
    assert ("a07", "late") not in got
    assert ("a08", "late") in got
    assert ("b04", "negative") in got
    assert ("a01", "range") not in got


def test_twins_on_hand_built_rows(spark, tables_dir):
    got = {r["id"]: (r["group_first_id"], r["copies"]) for r in reports.duplicate_updates(spark, tables_dir).collect()}
    assert got == {"b01": ("b01", 3), "b02": ("b01", 3), "b03": ("b01", 3)}
