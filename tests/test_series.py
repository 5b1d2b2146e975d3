"""Per-asset series against brute-force pandas versions, with chunks small enough that chunk borders are crossed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from candlestream.operators import series
from candlestream.plans import reports
from compare import assert_same_rows

SMALL_CHUNK = 7


@pytest.fixture(scope="module")
def candles(spark, data_dir):
    final = reports.final_candles(spark, f"{data_dir}/sf0.001").select("asset_name", "timestamp", "close")
    return final.cache()


@pytest.fixture(scope="module")
def candles_pd(candles):
    pdf = candles.toPandas().sort_values(["asset_name", "timestamp"]).reset_index(drop=True)
    pdf["close"] = pdf["close"].astype("float64")
    return pdf


def _positive(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v)) and v > 0


def _brute_returns(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for name, g in pdf.groupby("asset_name", sort=False):
        prev_c, prev_t = None, None
        for t, c in zip(g["timestamp"], g["close"]):
            c = None if pd.isna(c) else float(c)
            ok = _positive(c) and _positive(prev_c)
            simple = c / prev_c - 1 if ok else None
            log = math.log(c / prev_c) if ok else None
            gap = None if prev_t is None else int((t - prev_t).total_seconds() // 60)
            rows.append((name, t, c, prev_c, simple, log, gap))
            prev_c, prev_t = c, t
    return pd.DataFrame(rows, columns=["asset_name", "timestamp", "close", "prev_close", "simple_return",
                                       "log_return", "gap_minutes"])


def test_candle_returns(candles, candles_pd):
    actual = series.candle_returns(candles, chunk_rows=SMALL_CHUNK).toPandas()
    assert_same_rows(actual, _brute_returns(candles_pd), ["asset_name", "timestamp"])


def test_moving_average(candles, candles_pd):
    actual = series.moving_average_close(candles, 20, chunk_rows=SMALL_CHUNK * 3).toPandas()
    rows = []
    for name, g in candles_pd.groupby("asset_name", sort=False):
        closes = g["close"].tolist()
        for i, (t, c) in enumerate(zip(g["timestamp"], closes)):
            window = [v for v in closes[max(0, i - 19): i + 1] if not pd.isna(v)]
            rows.append((name, t, c, float(np.mean(window)) if window else None, len(window)))
    expected = pd.DataFrame(rows, columns=["asset_name", "timestamp", "close", "sma_20", "n"])
    assert_same_rows(actual, expected, ["asset_name", "timestamp"])


def test_rolling_volatility(candles, candles_pd):
    actual = series.rolling_volatility(candles, 60, chunk_rows=SMALL_CHUNK * 10).toPandas()
    returns = _brute_returns(candles_pd)
    rows = []
    for name, g in returns.groupby("asset_name", sort=False):
        logs = g["log_return"].tolist()
        for i, t in enumerate(g["timestamp"]):
            window = [v for v in logs[max(0, i - 59): i + 1] if v is not None and not pd.isna(v)]
            vol = float(np.std(window, ddof=1)) if len(window) >= 2 else None
            rows.append((name, t, vol, len(window)))
    expected = pd.DataFrame(rows, columns=["asset_name", "timestamp", "vol_60", "n"])
    assert_same_rows(actual, expected, ["asset_name", "timestamp"])


def test_ewma(candles, candles_pd):
    alpha = 2.0 / 21.0
    actual = series.ewma_close(candles, alpha, chunk_rows=SMALL_CHUNK).toPandas()
    rows = []
    for name, g in candles_pd.groupby("asset_name", sort=False):
        ema = None
        for t, c in zip(g["timestamp"], g["close"]):
            if not pd.isna(c):
                ema = float(c) if ema is None else alpha * float(c) + (1 - alpha) * ema
            rows.append((name, t, c, ema))
    expected = pd.DataFrame(rows, columns=["asset_name", "timestamp", "close", "ema_20"])
    assert_same_rows(actual, expected, ["asset_name", "timestamp"])
