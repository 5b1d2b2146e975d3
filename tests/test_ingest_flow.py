"""The ingest flow value by value: wire strings, typing, streams of several files with a restart, and both sinks."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlestream.functions import casts
from candlestream.operators import candles, dashboard, digests, wire
from candlestream.operators import frames as fr
from candlestream.plans import reports, storage
from candlestream.schema import ASSETS_SCHEMA, FRAME_SCHEMA, WIRE_FIELDS
from candlestream.session import new_run_folder
from candlestream.settings import StreamSettings, TopicSettings
from candlestream.sources import tables
from candlestream.streaming import ingest as streams
from candlestream.streaming import live
from compare import assert_same_rows

RECEIVED = datetime(2025, 1, 6, 0, 1, 0, 250_000)
DRAIN = StreamSettings(output_mode="update", available_now=True)


def frame(symbol="BTCUSDT", **changes) -> str:
    """A frame made up for the test; a change to ``...`` leaves the key out."""
    k = {"t": 1736121600000, "T": 1736121659999, "o": "1.50", "h": "2.5", "l": "1.0", "c": "2.0", "v": "10", "q": "20",
         "n": 3, "x": True, "L": 9, "V": "7"} | changes
    return json.dumps({"data": {"s": symbol, "k": {key: value for key, value in k.items() if value is not ...}}})


def landed(spark, values, first=0):
    return spark.createDataFrame([(first + i, RECEIVED, v) for i, v in enumerate(values)], FRAME_SCHEMA)


@pytest.fixture(scope="module")
def watched(spark):
    return spark.createDataFrame([("btcusdt@kline_1m", "BTCUSDT", "1m", 60), ("solusdt@kline_1m", "SOLUSDT", "1m", 60)],
                                 "stream string, symbol string, kline_interval string, interval_seconds int")


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([("BTCUSDT", "bitcoin")], "symbol string, asset_name string")


def test_all_wire_strings_of_a_frame(spark, watched, names):
    odd = [frame(), frame("SOLUSDT", x=False), frame("btcusdt", n=...), frame(x=..., n=None), frame(x=None, c="abc")]
    rows = fr.flatten_frames(fr.classified_frames(landed(spark, odd)), watched, names).orderBy("recv_seq").collect()
    same = ["1.50", "2.5", "1.0", "2.0", "10", "20"]
    times = ["2025-01-06 00:00:00", "2025-01-06 00:00:59", "2025-01-06 00:01:00"]
    assert [list(r[2:]) for r in rows] == [
        ["bitcoin", *same, "3", "true", *times],
        ["solusdt", *same, "3", "false", *times],
        ["btcusdt", *same, "None", "true", *times],
        ["bitcoin", *same, "None", "none", *times],
        ["bitcoin", "1.50", "2.5", "1.0", "abc", "10", "20", "3", "none", *times],
    ]
    ids = [r.id for r in rows]
    assert len(set(ids)) == 5 and all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", x) for x in ids)


def test_preview_and_its_json(spark):
    preview = fr.ohlcv_preview(fr.classified_frames(landed(spark, [frame(), frame(c="abc"), frame(n=..., x=None)])))
    expected = {"timestamp": "2025-01-06 00:00:00", "open": 1.5, "high": 2.5, "low": 1.0, "close": 2.0, "volume": 10.0,
                "close_time": "2025-01-06 00:00:59", "quote_volume": 20.0, "trades": 3, "is_closed": True}
    found = {r.recv_seq: r.asDict() for r in preview.collect()}
    assert found == {0: {"recv_seq": 0} | expected, 2: {"recv_seq": 2} | expected | {"trades": None, "is_closed": None}}
    lines = [json.loads(r[-1]) for r in fr.ohlcv_json(preview).orderBy("recv_seq").collect()]
    assert lines == [expected, expected | {"trades": None, "is_closed": None}]


NAN = "NaN"
TYPED = [  # text, as a float, as a whole number, as a flag
    ("12", 12.0, 12, None), ("12.7", 12.699999809265137, 12, None), (" 12 ", 12.0, 12, None), ("1e3", 1000.0, None, None),
    ("16777217", 16777216.0, 16777217, None), ("2147483648", 2147483648.0, None, None), ("-1", -1.0, -1, None),
    ("1e400", float("inf"), None, None), ("-1e50", float("-inf"), None, None), ("NaN", NAN, None, None),
    ("None", None, None, None), ("none", None, None, None), ("", None, None, None), ("abc", None, None, None),
    ("12f", None, None, None), ("TRUE", None, None, True), ("False", None, None, False), (" true", None, None, None),
    ("yes", None, None, None), ("1", 1.0, 1, None), (None, None, None, None),
]


def test_typing_of_odd_texts(spark):
    rows = spark.createDataFrame([(i, row[0]) for i, row in enumerate(TYPED)], "i int, t string")
    found = rows.select("i", casts.text_to_float("t"), casts.text_to_int("t"), casts.text_to_bool("t")).orderBy("i").collect()
    assert [tuple(NAN if x != x else x for x in r[1:]) for r in found] == [row[1:] for row in TYPED]
    record = spark.createDataFrame([("12",) * len(WIRE_FIELDS)], list(WIRE_FIELDS))
    clock = F.timestamp_micros(F.lit(1_736_121_600_999_999))
    assert record.select(wire.typed_columns(record, clock)[-1]).first()[0] == "2025-01-06 00:00:00"


def test_streamed_frames_with_a_restart_equal_one_batch(spark, watched, names):
    parts = [[frame(), frame("SOLUSDT"), '{"id":1}', frame(o=1.5)], [frame(c="abc"), '{"data":'],
             [frame(t=1736035200000, T=1736035259999, x=False), frame("ETHUSDT")]]  # a day late; a pair nobody watches
    run = new_run_folder(spark, "flow")
    topic = TopicSettings(fmt="parquet", path=f"{run}/topic")
    for number, part in enumerate(parts):  # a new query on the same checkpoint for every part is a restart
        landed(spark, part, 10 * number).coalesce(1).write.parquet(f"{run}/frames/{number}")
        source = spark.readStream.schema(FRAME_SCHEMA).option("recursiveFileLookup", True).parquet(f"{run}/frames")
        streams.start_frames_to_table(source, watched, names, topic, f"{run}/table", f"{run}/rejects", f"{run}/checkpoint",
                                      StreamSettings(available_now=True)).awaitTermination()
    values = [c for c in ASSETS_SCHEMA.fieldNames() if c not in ("id", "consumed_at")]
    every = spark.read.schema(FRAME_SCHEMA).option("recursiveFileLookup", True).parquet(f"{run}/frames")
    stored = streams.read_assets_table(spark, f"{run}/table")
    batch = storage.backfill_rows(every, watched, names)
    rows = sorted(map(repr, stored.select(*values).collect()))
    assert rows == sorted(map(repr, batch.select(*values).collect())) and len(rows) == 4
    assert spark.read.parquet(f"{run}/rejects/frames").select("recv_seq").collect() == [(3,)]
    published = spark.read.parquet(topic.path).select("recv_seq", "id")
    assert sorted(r.recv_seq for r in published.collect()) == [0, 1, 10, 20]
    assert {r.id for r in published.collect()} == {r.id for r in stored.collect()}


def test_a_batch_is_parsed_once_for_records_and_rejects(spark, watched, names, monkeypatch):
    plans = []

    def seen(write):
        def wrapped(rows, *place):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            write(rows, *place)
        return wrapped

    monkeypatch.setattr(streams, "publish_batch", seen(streams.publish_batch))
    monkeypatch.setattr(streams.store, "write_batch", seen(streams.store.write_batch))
    run = new_run_folder(spark, "published")
    topic = TopicSettings(fmt="parquet", path=f"{run}/topic")
    frames = landed(spark, [frame(), frame(o=1.5), None, "", frame()])
    streams.TopicPublisher(topic, watched, names, f"{run}/rejects")(frames, 0)
    assert len(plans) == 2
    for plan in plans:
        stored, _, source = plan.partition("InMemoryRelation")
        assert source and "parseJson" not in stored
    assert sorted(r.recv_seq for r in spark.read.parquet(topic.path).collect()) == [0, 4]
    assert [r.value for r in spark.read.parquet(f"{run}/rejects").collect()] == [frame(o=1.5)]


def test_live_results_over_several_files_equal_the_batch(spark, data_dir):
    updates = tables.assets(spark, f"{data_dir}/sf0.001")
    run = new_run_folder(spark, "live")
    updates.repartition(3, "close_time").write.parquet(f"{run}/updates")  # in no order of time
    stream = spark.readStream.schema(ASSETS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/updates")
    live.start_live_latest_price(stream, f"{run}/latest", f"{run}/c1", DRAIN).awaitTermination()
    live.start_hourly_candles(stream, f"{run}/candles", f"{run}/hours", f"{run}/c2", DRAIN).awaitTermination()
    final = candles.final_candles(updates)
    for found, expected, key in (
        (live.read_latest_price(spark, f"{run}/latest"), dashboard.latest_price(updates), ["asset_name"]),
        (live.read_final_candles(spark, f"{run}/candles"), final, ["asset_name", "timestamp"]),
        (live.read_hourly_candles(spark, f"{run}/hours"), candles.candles_hourly(final), ["asset_name", "bucket"]),
    ):
        assert_same_rows(found.toPandas(), expected.select(*found.columns).toPandas(), key)


def test_both_sinks_hold_the_same_rows_and_a_change_shows(spark, data_dir):
    found = storage.sink_digests(spark, f"{data_dir}/sf0.001")
    whole = {r.sink: tuple(r)[1:] for r in digests.combined(found, "sink").collect()}
    assert whole["table"] == whole["console"] and whole["table"][0] > 0
    rows = tables.wire_records(spark, f"{data_dir}/sf0.001")
    one = rows.agg(F.min("id")).first()[0]
    fields = digests.digest_columns(list(WIRE_FIELDS))
    changed = rows.withColumn("close", F.when(F.col("id") == one, "0.1").otherwise(F.col("close")))
    swapped = rows.withColumn("open", F.col("close")).withColumn("close", F.lit(None).cast("string"))
    plain = rows.agg(*fields).first()
    assert plain == rows.repartition(5).agg(*fields).first()
    for other in (changed, swapped, rows.union(rows.where(F.col("id") == one)), rows.where(F.col("id") != one)):
        assert other.agg(*fields).first() != plain


def test_a_table_clustered_by_time_is_read_in_part(spark, data_dir):
    source, table = f"{data_dir}/sf0.01", new_run_folder(spark, "by-time")
    updates = tables.assets(spark, source)
    storage.store_by_time(updates, table, rows_per_file=500)
    start = updates.agg(F.max("collected_at") - F.expr("interval 1 hour")).first()[0]
    latest = []
    for part in pq.ParquetDataset(table).fragments:
        groups = part.metadata
        at = groups.schema.to_arrow_schema().get_field_index("collected_at")
        latest.append(max((groups.row_group(i).column(at).statistics.max for i in range(groups.num_row_groups)
                           if groups.row_group(i).column(at).statistics.has_min_max), default=None))
    reached = [x for x in latest if x is not None and x.replace(tzinfo=None) >= start]
    assert len(latest) >= 10 and len(reached) <= 2
    found = storage.recent_prices_by_time(spark, source, 500).toPandas()
    assert_same_rows(found, reports.recent_prices(spark, source).toPandas(), ["id"])


def test_samples_are_even_and_repeatable(spark, data_dir):
    updates = tables.assets(spark, f"{data_dir}/sf0.01")
    found = dashboard.asset_samples(updates, 5)
    sizes = {r.asset_name: r["count"] for r in updates.groupBy("asset_name").count().collect()}
    assert {r.asset_name: r["count"] for r in found.groupBy("asset_name").count().collect()} == {
        name: min(n, 5) for name, n in sizes.items()}
    again = dashboard.asset_samples(updates.repartition(7), 5)
    assert {r.id for r in found.collect()} == {r.id for r in again.collect()}
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()  # cut down before the shuffle
