"""Table maintenance, stream coverage, drawdowns, backtests and swing alerts against plain pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from candlestream.operators import candles, series
from candlestream.plans import ingest, reports, storage
from candlestream.sources import tables


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def test_compaction_keeps_the_latest_row_of_every_id(spark, small):
    rows = pd.read_parquet(f"{small}/asset_batches.parquet").sort_values("batch_id").drop_duplicates("id", keep="last")
    found = storage.compact_assets_table(spark, small).toPandas().set_index("id")
    assert len(found) == len(rows)
    expected = rows.set_index("id").loc[found.index]
    assert (found.asset_name == expected.asset_name).all()
    assert (found.close.fillna(-1) == expected.close.fillna(-1)).all()
    pruned = storage.asset_read_pruned(spark, small)
    assert {r.id for r in pruned.collect()} == set(rows.id[rows.asset_name == "bitcoin"])
    assert "PartitionFilters: [isnotnull(asset_bucket" in pruned._jdf.queryExecution().executedPlan().toString()


def test_thinning_keeps_recent_updates_and_final_candles(spark, small):
    updates = tables.assets(spark, small)
    kept = storage.thin_old_updates(spark, small)
    rows, left = updates.toPandas(), kept.toPandas()
    old = rows.timestamp < rows.collected_at.max() - pd.Timedelta(days=30)
    assert set(rows.id[~old]) <= set(left.id) and left.id.is_unique
    assert len(left) == (~old).sum() + len(rows[old].drop_duplicates(["asset_name", "timestamp"]))
    columns = [c for c in candles.final_candles(updates).columns if c != "updates"]
    before, after = (candles.final_candles(x).select(columns) for x in (updates, kept))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_coverage_has_a_row_for_every_watched_stream(spark, small):
    found = ingest.stream_coverage(spark, small).toPandas()
    watched = pd.read_parquet(f"{small}/watch_list.parquet")
    assert sorted(found.stream) == sorted(watched.stream)
    accepted = ingest.subscription_filter(spark, small).toPandas().recv_seq.nunique()
    assert found.frames.sum() == accepted > 0
    assert found.last_received_at[found.frames == 0].isna().all() and (found.candles <= found.frames).all()


def test_drawdown_equals_walking_every_price(spark, small):
    prices = reports.final_candles(spark, small).toPandas()
    prices = prices[prices.close > 0].sort_values(["asset_name", "timestamp"])
    found = reports.max_drawdown(spark, small).toPandas().set_index("asset_name")
    assert sorted(found.index) == sorted(prices.asset_name.unique())
    for name, part in prices.groupby("asset_name"):
        closes, times = part.close.astype(float).tolist(), part.timestamp.tolist()
        peak, worst, expected = 0.0, 0.0, (None, None, None)
        for i, close in enumerate(closes):
            peak = max(peak, close)
            if close / peak - 1 < worst:
                worst = close / peak - 1
                later = [t for t, c in zip(times[i + 1:], closes[i + 1:]) if c >= peak]
                expected = times[closes.index(peak)], times[i], later[0] if later else None
        row = found.loc[name]
        assert row.max_drawdown == pytest.approx(worst)
        assert tuple(None if pd.isna(x) else x for x in row[["peak_at", "trough_at", "recovered_at"]]) == expected


def test_backtest_equals_trading_candle_by_candle(spark, small):
    final = reports.final_candles(spark, small)
    prices = final.toPandas()
    prices = prices[prices.close > 0].sort_values(["asset_name", "timestamp"])
    found = series.crossover_backtest(final, short=3, long=6, chunk_rows=11).toPandas().set_index("asset_name")
    expected = {}
    for name, part in prices.groupby("asset_name"):
        closes = part.close.astype(float).tolist()
        candle_count, held, buys, growth, was_held = 0, 0, 0, 1.0, False
        for i in range(6, len(closes)):
            short, long = sum(closes[i - 3:i]) / 3, sum(closes[i - 6:i]) / 6
            hold = short > long * (1 + 1e-9)
            candle_count, held, buys = candle_count + 1, held + hold, buys + (hold and not was_held)
            growth *= closes[i] / closes[i - 1] if hold else 1.0
            was_held = hold
        if candle_count:
            expected[name] = candle_count, held, buys, growth, closes[-1] / closes[5]
    assert len(expected) > 1 and sorted(found.index) == sorted(expected)
    for name, row in expected.items():
        assert tuple(found.loc[name]) == pytest.approx(row)


def test_swing_alerts_equal_grouping_every_update_into_its_windows(spark, small):
    updates = tables.assets(spark, small).select("asset_name", "timestamp", "close").toPandas()
    updates = updates[updates.timestamp.notna() & (updates.close > 0) & (updates.close < float("inf"))]
    windows = pd.concat([updates.assign(window_start=updates.timestamp.dt.floor("min") - pd.Timedelta(minutes=back))
                         for back in range(5)])
    spans = windows.groupby(["asset_name", "window_start"]).close.agg(["min", "max"]).astype(float)
    swings = (spans["max"] / spans["min"] - 1) * 100
    expected = swings[swings > 1]
    found = storage.live_price_swings(spark, small).toPandas().set_index(["asset_name", "window_start"]).swing_pct
    assert len(expected) > 0 and found.sort_index().to_dict() == pytest.approx(expected.sort_index().to_dict())
