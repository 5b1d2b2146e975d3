"""Charts, relative prices, percentiles, the change feed, lost offsets, the live hour and repairs on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.operators import changes, charts, offsets, relative, summaries
from candlestream.plans import reports, storage
from candlestream.schema import ASSETS_SCHEMA
from candlestream.session import new_run_folder
from candlestream.settings import StreamSettings
from candlestream.sources import store, tables
from candlestream.streaming import live

START = datetime(2025, 1, 6)
DRAIN = StreamSettings(output_mode="update", available_now=True)


def updates(spark, rows):
    """Rows with the given columns; an id and the time columns are filled in, all others are NULL."""
    made = []
    for number, row in enumerate(rows):
        row = {"id": f"{number:06}", "asset_name": "a", "consumed_at": START, **row}
        made.append(tuple(row.get(f.name) for f in ASSETS_SCHEMA))
    return spark.createDataFrame(made, ASSETS_SCHEMA)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_chart_keeps_spikes_and_exact_borders(spark):
    prices = [(0, 5.0), (9.999999, 6.0), (10, 7.0), (15, 900.0), (16, 900.0), (19, 1.0), (40, 8.0), (50, float("nan"))]
    rows = updates(spark, [{"close": p, "collected_at": at(t), "timestamp": START} for t, p in prices]
                   + [{"close": None, "collected_at": at(50)}, {"close": 3.0}])
    found = {r.bar: r for r in charts.chart_prices(rows, width=5).collect()}
    assert sorted(found) == [0, 1, 4]
    assert (found[0].first_price, found[0].last_price, found[0].updates) == (5.0, 6.0, 2)
    assert (found[1].first_price, found[1].last_price) == (7.0, 1.0)
    assert (found[1].low_price, found[1].high_price, found[1].high_at) == (1.0, 900.0, at(15))
    end = charts.chart_prices(rows, 4, F.lit(at(10)), F.lit(at(40))).collect()
    assert {r.bar: r.updates for r in end} == {0: 3, 1: 1, 3: 1}
    assert charts.chart_prices(rows, 3, F.lit(at(15)), F.lit(at(15))).first().bar == 0
    assert charts.chart_prices(rows.where("close > 1e6")).count() == 0


def test_volume_at_price_adds_up_to_the_candles(spark):
    deal = random.Random(4)
    rows = [{"timestamp": at(60 * (i // 5)), "volume": float(deal.randrange(40)), "close": float(deal.randrange(1, 90)),
             "collected_at": at(i)} for i in range(200)]
    made = updates(spark, rows + rows[:50] + [{"volume": 5.0, "close": 1.0}, {"volume": -1.0, "timestamp": START}])
    profile = charts.volume_profile(made, levels=7).collect()
    greatest: dict = {}
    for row in rows:
        greatest[row["timestamp"]] = max(greatest.get(row["timestamp"], 0), row["volume"])
    assert sum(r.volume for r in profile) == pytest.approx(sum(greatest.values()))
    assert {r.level for r in profile} <= set(range(7)) and max(r.level for r in profile) == 6


def test_prices_take_the_latest_base_candle_not_after_them(spark):
    base = [(at(3600 * 5), 10.0), (at(3600 * 5 + 60), 20.0), (at(3600 * 9), float("nan"))]
    other = [0, 3600 * 5, 3600 * 5 + 59, 3600 * 5 + 60, 3600 * 30]
    rows = updates(spark, [{"asset_name": "bitcoin", "timestamp": t, "close": p} for t, p in base]
                   + [{"asset_name": f"asset {i}", "timestamp": at(t), "close": 40.0} for t in other for i in range(20)]
                   + [{"asset_name": "asset 0", "timestamp": at(7), "close": 0.0}])
    found = relative.prices_in_base(rows).collect()
    assert len(found) == 100
    expected = dict(zip(map(at, other), [None, 4.0, 4.0, 2.0, 2.0]))
    assert all(r.price_in_base == expected[r.timestamp] for r in found)
    assert {r.base_timestamp for r in found} == {None, base[0][0], base[1][0]}
    assert {r.price_in_base for r in relative.prices_in_base(rows, "none").collect()} == {None}


def rank_error(values: list[float], value: float, q: float) -> float:
    """How far the ranks of ``value`` lie from the asked one."""
    low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
    asked = q * len(values)
    return max(0.0, low - asked, asked - high)


def test_percentiles_from_stored_days_and_late_updates(spark):
    deal = random.Random(5)
    rows = [{"timestamp": at(86400 * (i % 6)), "close": deal.lognormvariate(0, 2)} for i in range(20_000)]
    made = updates(spark, rows)
    on_time, late = made.where("id < '012000'"), made.where("id >= '012000' and timestamp < '2025-01-08'")
    folder = new_run_folder(spark, "summaries")
    for part in (on_time, late):
        reports.summarise_days(spark, part, folder)
    sizes = {r.batch_id: r["count"] for r in store.read_all(
        spark, folder, summaries.SUMMARY_SCHEMA).groupBy("batch_id").count().collect()}
    assert sizes == {0: 6, 1: 2}  # late updates of two days replace two summaries
    stored = store.read_latest(spark, folder, summaries.SUMMARY_SCHEMA, summaries.KEY)
    kept = [(r["timestamp"].date(), r["close"]) for n, r in enumerate(rows) if n < 12_000 or n % 6 < 2]
    for first, last in ((None, None), (date(2025, 1, 7), date(2025, 1, 7)), (date(2025, 1, 7), date(2025, 1, 9))):
        values = [float(np.float32(c)) for d, c in kept if (first is None or d >= first) and (last is None or d <= last)]
        found = summaries.range_percentiles(stored, first, last).first()
        assert (found.n, found.min_close, found.max_close) == (len(values), min(values), max(values))
        for name, q in summaries.PERCENTILES.items():
            assert rank_error(values, found[name], q) <= 0.01 * len(values) + 1


def test_changes_rebuild_the_table_at_every_batch(spark):
    deal = random.Random(6)
    values = [None, float("nan"), 1.0, 2.0]
    rows = []
    for batch in range(6):
        for key in deal.sample("abcdefgh", 5):
            row = {"id": key, "asset_name": deal.choice(["x", "y"]), "open": deal.choice(values),
                   "high": deal.choice(values), "trades": deal.choice([None, 1]), "consumed_at": at(batch)}
            rows += [(batch, row)] * deal.choice([1, 1, 3])  # some rows are written twice within a batch
    schema = T.StructType([*ASSETS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    batches = spark.createDataFrame([(*map(row.get, ASSETS_SCHEMA.names), batch) for batch, row in rows], schema)
    feed = changes.asset_changes(batches)

    def content(table):
        return sorted(map(repr, table.select("id", *changes.COMPARED).collect()))

    for batch in range(6):
        stored = store.latest(batches.where(F.col("batch_id") <= batch), ("id",), ASSETS_SCHEMA.fieldNames())
        empty = stored.where("false")
        assert content(changes.apply_changes(empty, feed.where(F.col("batch_id") <= batch))) == content(stored)
    later = changes.asset_changes(batches, since=2)
    assert sorted(map(repr, later.collect())) == sorted(map(repr, feed.where("batch_id > 2").collect()))
    replay = batches.where("batch_id = 5").withColumn("batch_id", F.lit(6).cast("long"))
    assert changes.asset_changes(batches.unionByName(replay), since=5).count() == 0


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    rows = updates(spark, [{"id": "k", "open": 1.0}, {"id": "k", "high": 1.0}]).withColumn(
        "batch_id", F.when(F.col("open").isNull(), 2).otherwise(1).cast("long"))
    assert [r.change for r in changes.asset_changes(rows).orderBy("batch_id").collect()] == ["insert", "update"]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_runs_of_offsets_across_blocks(spark, block):
    deal = random.Random(block)
    present = {0: [x for x in range(300) if deal.random() < 0.8], 1: list(range(5, 200)), 2: [40], 3: [3, 90, 91, 500]}
    rows = [(p, x, at(x)) for p, found in present.items() for x in found]
    rows += deal.sample(rows, 100)
    deal.shuffle(rows)
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset long, broker_time timestamp")
    expected = []
    for partition, found in present.items():
        before = None
        for x in found:
            if before is None or x > before + 1:
                expected.append([partition, x, x, 0 if before is None else x - before - 1])
            expected[-1][2] = before = x
    runs = offsets.offset_runs(messages, block).collect()
    assert sorted([r.msg_partition, r.first_offset, r.last_offset, r.missing_before] for r in runs) == sorted(expected)
    assert all((r.first_time, r.last_time) == (at(r.first_offset), at(r.last_offset)) for r in runs)


def test_live_hour_survives_restarts_and_forgets(spark):
    folder, checkpoint = new_run_folder(spark, "hour-input"), new_run_folder(spark, "hour-checkpoint")
    parts = [
        [("silent", 0, 1.0), ("a", 10, 5.0), ("a", 20, 9.0)],
        [("a", 3600, 7.0), ("b", 3000, 2.0), ("b", 100, 8.0)],  # updates of 100 s arrive late and still count
        [("b", 3620, float("nan")), ("b", 15, 1.0)],  # a row without a price moves the clock; 15 s is over by now
        [("b", 19, 1.0), ("a", None, 1.0)],
    ]
    seen = []
    for number, part in enumerate(parts):
        rows = [{"asset_name": name, "collected_at": None if t is None else at(t), "close": p} for name, t, p in part]
        updates(spark, rows).coalesce(1).write.parquet(f"{folder}/{number}")
        stream = spark.readStream.schema(ASSETS_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
        live.start_hour_range(stream, checkpoint, DRAIN).awaitTermination()
        found = live.read_hour_range(spark, checkpoint).collect()
        seen.append({r.asset_name: (r.low_price, r.high_price, r.updates) for r in found})
    assert seen[0] == {"silent": (1.0, 1.0, 1), "a": (5.0, 9.0, 2)}
    assert seen[1] == {"silent": (1.0, 1.0, 1), "a": (5.0, 9.0, 3), "b": (2.0, 8.0, 2)}
    assert seen[2] == seen[3] == {"a": (7.0, 9.0, 2), "b": (2.0, 8.0, 2)}
    times = [r.collected_at for r in live.read_hour_state(spark, checkpoint).collect()]
    assert min(times) >= at(3620 - 3601) and len(times) <= 6  # expired updates have left the stored state


def test_repair_adds_missing_candles_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    table = new_run_folder(spark, "repaired")
    stored = tables.assets(spark, source)
    store.write_batch(stored, table, 0)
    candles = ["asset_name", "timestamp"]
    counts = []
    for _ in range(2):
        added = storage.repair(spark, source, table)
        rows = store.read_all(spark, table, ASSETS_SCHEMA)
        counts.append(rows.where(F.col(store.BATCH) == added).count())
    assert counts[0] > 0 and counts[1] == 0
    new = rows.where(F.col(store.BATCH) > 0)
    assert new.select(*candles).distinct().count() == counts[0] == new.select("id").distinct().count()
    assert new.join(stored, candles, "left_semi").count() == 0
    frames = storage.candle_rows(*[read(spark, source) for read in (tables.kline_frames, tables.watch_list,
                                                                    tables.symbol_map)])
    assert frames.join(rows, candles, "left_anti").count() == 0
    assert rows.where(F.col(store.BATCH) == 0).select(*stored.columns).exceptAll(stored).count() == 0
