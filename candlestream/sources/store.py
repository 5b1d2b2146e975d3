"""A keyed table on plain Parquet files that stays correct under replays, restarts and re-runs.

Parquet has no ``MERGE``. The table is therefore a folder of write batches, ``<table>/batch_id=N/``, each partitioned
by ``asset_bucket``, a hash of ``asset_name`` into ``ASSET_BUCKETS`` folders, so that a read for one asset prunes to
one folder per batch whatever the name holds (folder names stay short and plain). A writer overwrites its own batch
folder, so a replayed micro-batch replaces exactly what it wrote before. A reader keeps, for every key, the copy with the greatest
``(version, batch_id)``: ``version`` is an optional ordering column written with the rows (for topic messages, the
broker time and position), so the winner does not depend on the order in which batches ran.

The read is one aggregation on the key with map-side partial aggregation; long-lived tables are compacted by
``compact``, which rewrites the winners as a single batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
VERSION = "_version"
PARTITION = "asset_bucket"
ASSET_BUCKETS = 64


def asset_bucket(name: Column) -> Column:
    """The storage bucket of an asset name; NULL names share bucket -1."""
    return F.coalesce(F.pmod(F.xxhash64(name), F.lit(ASSET_BUCKETS)), F.lit(-1).cast("bigint"))


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes ``rows`` as batch ``batch_id``, replacing that batch if it was written before."""
    if "asset_name" in rows.columns:
        # Rows are brought together by bucket, so a small batch has one file per bucket; a large bucket is split again.
        bucketed = rows.withColumn(PARTITION, asset_bucket(F.col("asset_name"))).hint("rebalance", F.col(PARTITION))
        writer = bucketed.write.partitionBy(PARTITION)
    else:
        writer = rows.write
    writer.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def stored_schema(schema: T.StructType, version: T.DataType | None = None) -> T.StructType:
    """Schema of the files of a table of ``schema`` rows, with the batch number and the optional version."""
    fields = list(schema.fields)
    if version is not None:
        fields.append(T.StructField(VERSION, version, True))
    if "asset_name" in schema.fieldNames():
        fields.append(T.StructField(PARTITION, T.LongType(), True))
    fields.append(T.StructField(BATCH, T.LongType(), True))
    return T.StructType(fields)


def read_all(spark: SparkSession, table_dir: str, schema: T.StructType, version: T.DataType | None = None) -> DataFrame:
    """Every stored copy, with ``batch_id`` (and ``_version``); an empty or missing table reads as no rows."""
    full = stored_schema(schema, version)
    try:
        return spark.read.schema(full).parquet(table_dir)
    except Exception as err:  # a table folder that no batch has created yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest(stored: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the copy with the greatest ``(_version, batch_id)``."""
    order = [F.col(BATCH)]
    if VERSION in stored.columns:
        order = [F.col(VERSION), F.col(BATCH)]
    value_cols = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order))
    return stored.groupBy(*keys).agg(best.alias("_row")).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns]
    )


def read_latest(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    version: T.DataType | None = None,
) -> DataFrame:
    """The table as readers see it: one row per key, in ``schema`` column order."""
    return latest(read_all(spark, table_dir, schema, version), keys, schema.fieldNames())


def read_asset(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: Sequence[str],
    name: str,
    version: T.DataType | None = None,
) -> DataFrame:
    """The current rows of one asset; the bucket predicate prunes the scan to that asset's folders."""
    stored = read_all(spark, table_dir, schema, version).where(
        (F.col(PARTITION) == asset_bucket(F.lit(name))) & (F.col("asset_name") == F.lit(name))
    )
    return latest(stored, keys, schema.fieldNames())


def next_batch_id(spark: SparkSession, table_dir: str, schema: T.StructType) -> int:
    """One more than the greatest batch number written so far (0 for a new table)."""
    top = read_all(spark, table_dir, schema).agg(F.max(BATCH)).head()[0]
    return 0 if top is None else int(top) + 1


def insert_new(
    spark: SparkSession, rows: DataFrame, table_dir: str, schema: T.StructType, keys: Sequence[str]
) -> int:
    """Appends the rows whose key the table does not hold yet, as a new batch; returns its number.

    Existing keys are left exactly as they are, so running the same insert again adds and changes nothing.
    The anti join shuffles only the key columns of the table.
    """
    existing = read_all(spark, table_dir, schema).select(*keys).distinct()
    fresh = rows.join(existing, list(keys), "left_anti").select(*schema.fieldNames())
    batch_id = next_batch_id(spark, table_dir, schema)
    write_batch(fresh, table_dir, batch_id)
    return batch_id


def merge(stored: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``stored``, which has one row per key, with ``changes`` upserted: a change replaces the stored row of its key.

    ``changes`` is a batch as ``read_all`` gives it and may hold several copies of a key; the greatest version wins.
    Other stored rows pass through an anti join on the keys, so a small batch never shuffles the table.
    """
    untouched = stored.select(*columns).join(changes.select(*keys), list(keys), "left_anti")
    return untouched.select(*columns).unionByName(latest(changes, keys, columns))


def compact(spark: SparkSession, table_dir: str, out_dir: str, schema: T.StructType, keys: Sequence[str],
            version: T.DataType | None = None) -> None:
    """Writes the current winners of ``table_dir`` as batch 0 of a new table at ``out_dir``."""
    stored = read_all(spark, table_dir, schema, version)
    winners = latest(stored, keys, schema.fieldNames() + ([VERSION] if version is not None else []))
    write_batch(winners, out_dir, 0)
