"""Symbol to asset-name lookup: exact, case-sensitive, with the lower-cased symbol as fallback."""

from __future__ import annotations

from candlestream.operators import frames as fr


def test_lookup_is_case_sensitive_with_lower_case_fallback(spark):
    symbol_map = spark.createDataFrame(
        [("BTCUSDT", "bitcoin"), ("ETHUSDT", "ethereum"), ("ÄÖUSDT", "umlaut-coin")], "symbol STRING, asset_name STRING"
    )
    pairs = spark.createDataFrame(
        [("BTCUSDT",), ("btcusdt",), ("ÄÖUSDT",), ("NEWUSDT",), (" BTCUSDT",)], "symbol STRING"
    )
    got = {r["symbol"]: (r["asset_name"], r["mapped"]) for r in fr.resolve_names(pairs, symbol_map).collect()}
    assert got == {
        "BTCUSDT": ("bitcoin", True),
        "btcusdt": ("btcusdt", False),
        "ÄÖUSDT": ("umlaut-coin", True),
        "NEWUSDT": ("newusdt", False),
        " BTCUSDT": (" btcusdt", False),
    }


def test_resolve_keeps_every_row(spark):
    symbol_map = spark.createDataFrame([("BTCUSDT", "bitcoin")], "symbol STRING, asset_name STRING")
    pairs = spark.createDataFrame([("BTCUSDT",)] * 5 + [(None,)], "symbol STRING")
    rows = fr.resolve_names(pairs, symbol_map).collect()
    assert len(rows) == 6
    assert [r["asset_name"] for r in rows if r["symbol"] is None] == [None]
