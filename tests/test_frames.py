"""Frame parsing, the kline filter and wire validation on hand-written frames, odd ones included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from candlestream.operators import frames as fr


def kline(**k_over) -> dict:
    k = {"t": 1736121600000, "T": 1736121659999, "s": "BTCUSDT", "i": "1m", "f": 1, "L": 9, "o": "42000.5",
         "c": "42050.75", "h": "42100.0", "l": "41900.25", "v": "12.5", "n": 321, "x": False, "q": "525000.0",
         "V": "6.0", "Q": "250000.0", "B": "0"}
    k.update(k_over)
    return {"stream": "btcusdt@kline_1m", "data": {"e": "kline", "E": 1736121630000, "s": "BTCUSDT", "k": k}}


def text(doc: dict) -> str:
    return json.dumps(doc, separators=(",", ":"))


def without(key: str) -> str:
    doc = kline()
    del doc["data"]["k"][key]
    return text(doc)


# Made-up frames for the test, one per case: (text, valid JSON, kept as kline, accepted).
CASES = [
    (text(kline()), True, True, True),
    ("  \n" + text(kline()) + "\t ", True, True, True),
    (text(kline())[:-7], False, False, False),
    (text(kline()) + " {}", False, False, False),
    ('{"a":1,"a":2}', False, False, False),
    ('{"data":{"k":{"o":NaN}}}', False, False, False),
    ("", False, False, False),
    ("1, 2", False, False, False),
    ('1,"y":2', False, False, False),
    ("1] [2", False, False, False),
    ('1} {"y":2', False, False, False),
    ('{"a":"\\x"}', False, False, False),
    ("Infinity", False, False, False),
    ("42", True, False, False),
    ('{"result":null,"id":1}', True, False, False),
    ('{"data":{"e":"trade","s":"BTCUSDT","p":"1.0"}}', True, False, False),
    ('{"data":{}}', True, False, False),
    ('{"data":{"K":{}}}', True, False, False),
    ('{"data":{"s":"BTCUSDT","k":null}}', True, True, False),
    (text({"data": {"k": kline()["data"]["k"]}}), True, True, False),
    (text(kline(t="1736121600000")), True, True, False),
    (text(kline(o=42000.5)), True, True, False),
    (text(kline(c="abc")), True, True, True),
    (without("n"), True, True, True),
    (without("x"), True, True, True),
    (without("l"), True, True, False),
    (text(kline(T=253402300799999 + 1)), True, True, False),
    (text(kline(t=-1)), True, True, False),
]


def _frames(spark):
    schema = T.StructType(
        [
            T.StructField("recv_seq", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("value", T.StringType()),
        ]
    )
    at = dt.datetime(2025, 1, 6, 0, 0, 30)
    return spark.createDataFrame([(i, at, c[0]) for i, c in enumerate(CASES)], schema)


def test_parse_frames(spark):
    got = {r["recv_seq"]: r["valid"] for r in fr.parse_frames(_frames(spark)).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_kline_filter(spark):
    got = sorted(r["recv_seq"] for r in fr.kline_filter(_frames(spark)).collect())
    assert got == [i for i, c in enumerate(CASES) if c[2]]


def test_wire_validation(spark):
    rows = fr.wire_validation(fr.classified_frames(_frames(spark))).collect()
    got = {r["recv_seq"]: r["accepted"] for r in rows}
    assert got == {i: c[3] for i, c in enumerate(CASES) if c[2]}
    for r in rows:
        assert (r["reject_reason"] is None) == r["accepted"]
        assert r["reject_reason"] is None or r["reject_reason"].strip()


# Made-up klines for the test and the first rule that each fails.
REASONS = [
    ({"k": [{"t": 1}], "s": "A"}, "data.k is not an object"),
    ({"k": "t", "s": "A"}, "data.k is not an object"),
    ({"k": None, "s": "A"}, "data.k is not an object"),
    ({"k": {}, "s": "A"}, "k.t is not a number"),
    ({"k": {"t": None}, "s": "A"}, "k.t is not a number"),
    ({"k": {"t": {"a": 1.5}}, "s": "A"}, "k.t is not a number"),
    ({"k": {"t": True}, "s": "A"}, "k.t is not a number"),
    ({"k": {"t": "1"}, "s": 1}, "data.s is not a string"),
    ({"k": {"t": 1.5, "T": 1e300}, "s": "A"}, "k.T is out of the epoch millisecond range"),
    ({"k": {"t": -0.5, "T": 1}, "s": "A"}, "k.t is out of the epoch millisecond range"),
    ({"k": {"t": 1.25, "T": 12345678901234567890, "o": None}, "s": "A"}, "k.T is out of the epoch millisecond range"),
    ({"k": {"t": 1.25, "T": 2, "o": None}, "s": "A"}, "k.o is not a string"),
]


def test_first_failed_rule_of_odd_klines(spark):
    rows = [(i, None, text({"data": data})) for i, (data, _) in enumerate(REASONS)]
    frames = spark.createDataFrame([*rows, (len(rows), None, None)], "recv_seq long, received_at timestamp, value string")
    classified = fr.classified_frames(frames)
    expected = {i: reason for i, (_, reason) in enumerate(REASONS)}
    for rejects in (fr.frame_rejects(classified), fr.frame_rejects(fr.kept_frames(classified))):
        found = rejects.collect()
        assert {r.recv_seq: r.reject_reason for r in found} == expected
        assert {r.recv_seq: r.value for r in found} == {i: value for i, _, value in rows}


def test_outcomes_account_for_every_frame(spark):
    counts = {r["outcome"]: r["frames"] for r in fr.frame_outcome_counts(
        fr.with_subscription(fr.classified_frames(_frames(spark)), _watch_list(spark))).collect()}
    assert sum(counts.values()) == len(CASES)
    assert counts[fr.MALFORMED] == sum(1 for c in CASES if not c[1])


def _watch_list(spark):
    return spark.createDataFrame(
        [("btcusdt@kline_1m", "BTCUSDT", "1m", 60)],
        "stream STRING, symbol STRING, kline_interval STRING, interval_seconds INT",
    )
