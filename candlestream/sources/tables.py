"""Named tables in a folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.schema import ASSETS_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options of a streaming read of one named table, whether it is one file or a folder of files.

    The path is a pattern that only this table matches, because a file source takes a single file by a pattern alone;
    with a pattern, partition folders are found by naming the folder above.
    """
    folder = tables_dir.rstrip("/")
    return f"{folder}/{{{name}}}.parquet", {"basePath": folder}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one named table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_updates")


def kline_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_frames")


def asset_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_messages")


def wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_records")


def asset_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_batches")


def symbol_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "symbol_map")


def watch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_list")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """Streaming read of one named table, one file or a folder of files; a missing table is an error."""
    path, options = stream_source(tables_dir, name)
    spark.read.schema(schema).parquet(path)  # raises if nothing is there, where a stream over a pattern would stay empty
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_assets(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "asset_updates", ASSETS_SCHEMA, max_files_per_trigger)


def stream_frames(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "kline_frames", FRAME_SCHEMA, max_files_per_trigger)


def stream_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "asset_messages", MESSAGE_SCHEMA, max_files_per_trigger)
