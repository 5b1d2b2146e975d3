"""The keyed Parquet table: replays, late batches and versions give the same table."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from candlestream.session import new_run_folder
from candlestream.sources import store

SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("asset_name", T.StringType()), T.StructField("v", T.IntegerType())]
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(spark, path, version=None):
    return sorted(tuple(r) for r in store.read_latest(spark, path, SCHEMA, ("id",), version).collect())


def test_later_batch_wins_and_replay_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    store.write_batch(_rows(spark, [("a", "bitcoin", 1), ("b", "ether", 1), ("c", None, 1)]), path, 0)
    store.write_batch(_rows(spark, [("a", "bitcoin", 2)]), path, 1)
    expected = [("a", "bitcoin", 2), ("b", "ether", 1), ("c", None, 1)]
    assert _table(spark, path) == expected
    # A replayed batch overwrites its own folder: same table.
    store.write_batch(_rows(spark, [("a", "bitcoin", 2)]), path, 1)
    assert _table(spark, path) == expected


def test_missing_table_reads_empty(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/none"
    assert _table(spark, path) == []


def test_version_orders_copies_whatever_the_batch_order(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    schema = T.StructType(SCHEMA.fields + [T.StructField(store.VERSION, T.LongType())])
    store.write_batch(spark.createDataFrame([("a", "x", 9, 20)], schema), path, 0)
    store.write_batch(spark.createDataFrame([("a", "x", 1, 10)], schema), path, 1)
    assert _table(spark, path, T.LongType()) == [("a", "x", 9)]


def test_insert_new_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    rows = _rows(spark, [("a", "bitcoin", 1), ("b", "ether", 1)])
    store.insert_new(spark, rows, path, SCHEMA, ("id",))
    store.insert_new(spark, _rows(spark, [("a", "bitcoin", 5), ("d", "doge", 1)]), path, SCHEMA, ("id",))
    store.insert_new(spark, rows, path, SCHEMA, ("id",))
    assert _table(spark, path) == [("a", "bitcoin", 1), ("b", "ether", 1), ("d", "doge", 1)]


def test_read_asset_prunes_to_its_bucket(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    store.write_batch(_rows(spark, [("a", "bitcoin", 1), ("b", "ether", 1), ("c", "bitcoin", 2)]), path, 0)
    one = store.read_asset(spark, path, SCHEMA, ("id",), "bitcoin")
    assert sorted(tuple(r) for r in one.collect()) == [("a", "bitcoin", 1), ("c", "bitcoin", 2)]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and store.PARTITION in plan


def test_small_batch_has_one_file_per_bucket_and_compacts(spark):
    root = new_run_folder(spark, "files")
    schema = "id STRING, asset_name STRING, price INT"
    for batch in range(3):
        rows = spark.createDataFrame([(f"{i}", f"asset {i % 40}", i + batch) for i in range(batch, 400)], schema)
        store.write_batch(rows.repartition(8), f"{root}/old", batch)
    stored = spark.read.parquet(f"{root}/old/batch_id=0")
    assert len(stored.inputFiles()) == stored.select(store.PARTITION).distinct().count()
    store.compact(spark, f"{root}/old", f"{root}/new", rows.schema, ("id",))
    before, after = (store.read_latest(spark, f"{root}/{x}", rows.schema, ("id",)) for x in ("old", "new"))
    assert sorted(before.collect()) == sorted(after.collect())
    assert store.read_all(spark, f"{root}/new", rows.schema).count() == 400
