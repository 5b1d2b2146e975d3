"""Jobs that write, on small made-up messages and frames: rejects, repeated runs, both sinks and the named table."""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from candlestream.functions.casts import text_to_timestamp
from candlestream.operators import digests, publish, wire
from candlestream.operators.dashboard import asset_distribution, recent_prices
from candlestream.operators.series import candle_returns, filled_minute_candles, price_jumps
from candlestream.plans import ingest, storage
from candlestream.schema import ASSETS_SCHEMA, MESSAGE_SCHEMA, STREAM_SCHEMA
from candlestream.session import new_run_folder
from candlestream.settings import StreamSettings
from candlestream.sources import catalog, store, tables
from candlestream.streaming import ingest as streams


def updates(spark, rows):
    """Rows with the given columns; all others are NULL."""
    made = spark.createDataFrame([tuple(r.get(f.name) for f in ASSETS_SCHEMA) for r in rows], ASSETS_SCHEMA)
    return made


def test_only_the_listed_time_forms_are_read(spark):
    texts = ["2025-01-06", "2025-01-06 01:02:03", "2025-01-06T01:02:03+01:00", "2025-01-06 01:02", " 2025-01-06",
             "2025-01-06 01:02:03+01:00", "2025-02-30", ""]
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    found = [r[0] for r in rows.select(F.date_format(text_to_timestamp("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert found == ["2025-01-06 00:00:00", "2025-01-06 01:02:03", "2025-01-06 00:02:03", None, None, None, None, None]


@pytest.mark.parametrize("prices", [[1e-20, 3e-20], [1e30, 3e30], [1.0, 3.0]])
def test_shares_of_tiny_and_huge_prices(spark, prices):
    at = datetime(2025, 1, 6)
    rows = [{"id": str(i), "asset_name": f"a{i}", "close": p, "timestamp": at, "collected_at": at, "consumed_at": at}
            for i, p in enumerate(prices)]
    shares = {r.asset_name: r.share for r in asset_distribution(updates(spark, rows)).collect()}
    assert shares == pytest.approx({"a0": 0.25, "a1": 0.75}, rel=1e-6)


def test_candles_off_the_minute_and_without_a_number(spark):
    times = [datetime(2025, 1, 6, 0, 0), datetime(2025, 1, 6, 0, 1, 30), datetime(2025, 1, 6, 0, 4, 30)]
    rows = [("a", t, *[c] * 4, 1.0, 1) for t, c in zip(times, [1.0, float("nan"), 2.0])]
    candles = spark.createDataFrame(
        rows, "asset_name string, timestamp timestamp, open float, high float, low float, close float, volume float, "
              "trades int")
    assert filled_minute_candles(candles).where("is_filled").count() == 2
    assert {r.simple_return for r in candle_returns(candles).collect()} == {None}
    assert price_jumps(candles).count() == 0


def test_recent_prices_filter_while_reading(spark, data_dir):
    plan = recent_prices(tables.assets(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"DataFilters: \[isnotnull\(collected_at#\d+\), \(collected_at#\d+ >= Subquery", plan)


def test_records_with_a_null_field_are_rejected(spark, data_dir):
    rejects = new_run_folder(spark, "rejects")
    records = tables.wire_records(spark, f"{data_dir}/sf0.01").count()
    encoded = ingest.encode_records(spark, f"{data_dir}/sf0.01", rejects).count()
    assert encoded + spark.read.parquet(rejects).count() == records > encoded


def test_second_backfill_changes_nothing(spark, data_dir):
    run = new_run_folder(spark, "backfill")
    counts = []
    for _ in range(2):
        storage.backfill(spark, f"{data_dir}/sf0.001", f"{run}/table", f"{run}/rejects")
        counts.append([spark.read.parquet(f"{run}/{part}").count() for part in ("table", "rejects")])
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_backfill_parses_frames_once_for_rows_and_rejects(spark, data_dir, monkeypatch):
    plans = []

    def written(rows, *place, write=store.write_batch):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, *place)

    monkeypatch.setattr(store, "write_batch", written)
    storage.backfill_frames_to_table(spark, f"{data_dir}/sf0.001")
    assert len(plans) == 2
    for plan in plans:
        stored, _, source = plan.partition("InMemoryRelation")
        assert source and "parseJson" not in stored


def test_console_prints_every_row(capsys):
    rows = [(f"line {i}",) for i in range(2 * streams.PRINTED_AT_ONCE + 7)]
    streams._print_rows(iter(rows))
    streams._print_rows(iter([]))
    assert capsys.readouterr().out.splitlines() == [row[0] for row in rows]


def test_sinks_end_together_after_an_earlier_stream(spark, data_dir):
    storage.topic_to_table(spark, f"{data_dir}/sf0.001")
    run = new_run_folder(spark, "both")
    often = StreamSettings(processing_time="1 second")
    sinks = streams.start_fan_out(spark, storage.landed_topic(f"{data_dir}/sf0.001"), f"{run}/table", f"{run}/rejects",
                                  f"{run}/shown", f"{run}/checkpoint", console=often, table=often)
    for sink in sinks:
        sink.processAllAvailable()
    assert all(sink.isActive for sink in sinks)
    sinks[1].stop()
    streams.await_fan_out(sinks, drain=False)
    assert not any(sink.isActive for sink in sinks)
    shown = spark.read.parquet(f"{run}/shown")
    stored = streams.read_assets_table(spark, f"{run}/table")
    assert shown.count() == tables.asset_messages(spark, f"{data_dir}/sf0.001").count()
    assert {r[0] for r in shown.select("id").collect()} - {None} == {r[0] for r in stored.select("id").collect()}


def landed_folders(spark, source, name, parts):
    """A folder of tables where ``name`` is a folder of that many files, beside another table that must not be read."""
    folder = new_run_folder(spark, "landed")
    rows = tables.read_table(spark, source, name)
    for part, some in enumerate(rows.randomSplit([1.0] * parts, 1)):
        some.write.parquet(f"{tables.table_path(folder, name)}/part={part}")
    rows.limit(5).write.parquet(tables.table_path(folder, f"{name}_old"))
    return folder


def test_console_shows_a_topic_landed_in_several_files(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    landed = landed_folders(spark, source, "asset_messages", 3)
    shown, expected = (storage.fan_out_sinks(spark, x).drop("consumed_at") for x in (landed, source))
    assert shown.count() == tables.asset_messages(spark, source).count() > 0
    assert shown.exceptAll(expected).count() == 0
    stored = storage.topic_to_table(spark, landed)
    assert {r.id for r in shown.select("id").collect()} - {None} == {r.id for r in stored.select("id").collect()}


def test_console_of_an_empty_topic_is_empty(spark):
    folder = new_run_folder(spark, "quiet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/asset_messages.parquet/day=1")
    quiet = storage.fan_out_sinks(spark, folder)
    assert quiet.columns == STREAM_SCHEMA.fieldNames() and quiet.count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        storage.fan_out_sinks(spark, f"{folder}/missing")


def test_digests_of_a_topic_landed_in_several_files(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    whole = [sorted(digests.combined(storage.sink_digests(spark, x), "sink").collect())
             for x in (landed_folders(spark, source, "asset_messages", 3), source)]
    assert whole[0] == whole[1] and [r.sink for r in whole[0]] == ["console", "table"]
    assert whole[0][0][1:] == whole[0][1][1:] and whole[0][0].n_rows > 0


def test_digests_of_a_topic_with_corrupt_messages_only(spark):
    folder = new_run_folder(spark, "corrupt")
    # Made up for the test: a value that is no datum.
    spark.createDataFrame([(0, 0, datetime(2025, 1, 6), None, b"x")], MESSAGE_SCHEMA).write.parquet(
        f"{folder}/asset_messages.parquet")
    assert storage.sink_digests(spark, folder).count() == 0


def test_streams_read_tables_stored_in_several_files(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    landed = landed_folders(spark, source, "asset_updates", 3)
    for job in (storage.live_hour_range, storage.live_latest_price):
        assert sorted(job(spark, landed).collect()) == sorted(job(spark, source).collect()) != []


def test_last_hour_before_any_update(spark, tmp_path):
    (tmp_path / "asset_updates.parquet").mkdir()
    found = storage.live_hour_range(spark, str(tmp_path))
    assert found.columns == ["asset_name", "low_price", "high_price", "updates"] and found.count() == 0


def test_named_table_keeps_rows_and_replaces_by_id(spark):
    at = datetime(2025, 1, 6)
    old = [{"id": i, "asset_name": " Ä b", "close": 1.0, "consumed_at": at} for i in "ab"]
    new = [{"id": i, "asset_name": "x", "consumed_at": at} for i in "bc"]
    folder = new_run_folder(spark, "database")
    for rows in (old, new, new):
        name = catalog.create_assets_table(spark, database="assets_test", location=folder)
        catalog.store_rows(spark, updates(spark, rows), name)
    found = {r.id: (r.asset_name, r.close) for r in spark.table(name).collect()}
    assert found == {"a": (" Ä b", 1.0), "b": ("x", None), "c": ("x", None)}
    assert [r.col_name for r in catalog.describe(spark, name).collect()] == ASSETS_SCHEMA.fieldNames()
    spark.sql("DROP DATABASE assets_test CASCADE")


def test_upserted_messages_replace_rows_by_id(spark, data_dir, tmp_path):
    messages = tables.asset_messages(spark, f"{data_dir}/sf0.001")
    rows = publish.stored_rows(messages).toPandas().sort_values("_version").drop_duplicates("id", keep="last")
    assert len(rows) > 3
    # Made up for the test: three stored rows get the ids of messages.
    table = tables.assets(spark, f"{data_dir}/sf0.001").orderBy("id").limit(50)
    renamed = dict(zip([r.id for r in table.limit(3).collect()], rows.id))
    table.replace(renamed, subset=["id"]).write.parquet(f"{tmp_path}/stored")
    stored = spark.read.parquet(f"{tmp_path}/stored")
    old = stored.toPandas()
    assert old.id.isin(rows.id).sum() == 3
    for _ in range(2):  # a second run changes no row
        found = storage.upsert_messages(stored, messages, f"{tmp_path}/changes", f"{tmp_path}/rejects").toPandas()
        found = found.set_index("id").sort_index()
        expected = pd.concat([old[~old.id.isin(rows.id)], rows[old.columns]]).set_index("id").sort_index()
        assert found.index.tolist() == expected.index.tolist()
        for name in expected.columns.drop("consumed_at"):
            same = (found[name] == expected[name]) | (found[name].isna() & expected[name].isna())
            assert same.all(), name
        kept = old[~old.id.isin(rows.id)].set_index("id").consumed_at
        assert (found.consumed_at[kept.index] == kept).all()
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == wire.corrupt_records(messages).count()
