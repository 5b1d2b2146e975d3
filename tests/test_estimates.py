"""Approximate percentiles and counts against the exact ones of the same rows."""

from __future__ import annotations

import pandas as pd
import pytest

from candlestream.plans import reports


@pytest.fixture(scope="module")
def tables_dir(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def updates(tables_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/asset_updates.parquet")


def assert_ranks(found: pd.DataFrame, values: pd.Series, keys: list[str], shares: dict[str, float]) -> None:
    """``values`` is indexed by ``keys``; every estimate lies within 1% of its rank, and every group has a row."""
    groups = dict(list(values.groupby(level=keys if len(keys) > 1 else keys[0])))
    assert len(found) == len(groups) > 0
    for row in found.to_dict("records"):
        group = groups[tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]]
        assert row["n"] == len(group)
        for column, share in shares.items():
            assert (group < row[column]).mean() <= share + 0.01 and (group <= row[column]).mean() >= share - 0.01


def test_delays(spark, tables_dir, updates):
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    rows = updates.set_index("asset_name")
    stored = (rows.consumed_at - rows.collected_at).dt.total_seconds().dropna()
    found = reports.ingest_delay_percentiles(spark, tables_dir).toPandas()
    assert_ranks(found, stored, ["asset_name"], shares)
    exact = stored.groupby(level=0).agg(["min", "max"])
    found = found.set_index("asset_name").sort_index()
    assert (found.min_delay == exact["min"]).all() and (found.max_delay == exact["max"]).all()
    closed = rows[rows.is_closed.eq(True)]
    arrived = (closed.collected_at - closed.close_time).dt.total_seconds().dropna()
    assert_ranks(reports.collection_delay_percentiles(spark, tables_dir).toPandas(), arrived, ["asset_name"], shares)


def test_price_quartiles_per_day(spark, tables_dir, updates):
    rows = updates[updates.timestamp.notna() & updates.close.notna()]
    day = rows.timestamp.dt.tz_localize(None).dt.floor("D").rename("day")
    prices = rows.close.set_axis(pd.MultiIndex.from_arrays([rows.asset_name, day]))
    found = reports.approx_price_quantiles(spark, tables_dir).toPandas()
    assert_ranks(found, prices, ["asset_name", "day"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def test_distinct_candles(spark, tables_dir, updates):
    exact = updates[updates.timestamp.notna()].groupby("asset_name").timestamp.agg(["size", "nunique"])
    found = reports.approx_distinct_candles(spark, tables_dir).toPandas().set_index("asset_name").sort_index()
    assert (found.updates == exact["size"]).all()
    assert ((found.candles - exact["nunique"]).abs() <= 0.05 * exact["nunique"] + 1).all()
