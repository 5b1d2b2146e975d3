"""Producer-side and topic-side jobs over landed frames, wire records and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.operators import frames as fr
from candlestream.operators import wire
from candlestream.session import new_run_folder, use_utc
from candlestream.sources import tables


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.classified_frames(tables.kline_frames(use_utc(spark), tables_dir))


def parse_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed frame is one valid JSON document."""
    return fr.parse_frames(tables.kline_frames(use_utc(spark), tables_dir))


def kline_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid frames that carry a kline payload."""
    return fr.kline_filter(tables.kline_frames(use_utc(spark), tables_dir))


def wire_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance and reject reason of every kline frame."""
    return fr.wire_validation(_classified(spark, tables_dir))


def subscription_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted frames of watched pairs and intervals."""
    return fr.subscription_filter(_classified(spark, tables_dir), tables.watch_list(spark, tables_dir))


def flatten_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 wire strings of every accepted, subscribed frame."""
    return fr.flatten_frames(
        _classified(spark, tables_dir), tables.watch_list(spark, tables_dir), tables.symbol_map(spark, tables_dir)
    )


def asset_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset name of every pair symbol seen in accepted frames."""
    return fr.asset_names(_classified(spark, tables_dir), tables.symbol_map(spark, tables_dir))


def ohlcv_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-field OHLCV preview record of every accepted frame with numeric measures."""
    return fr.ohlcv_preview(_classified(spark, tables_dir))


def ohlcv_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preview records as JSON Lines."""
    return fr.ohlcv_json(ohlcv_preview(spark, tables_dir))


def frame_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the rejected kline frames with their reasons as a rejects table and reads it back."""
    out = out_dir or new_run_folder(spark, "frame-rejects")
    fr.frame_rejects(_classified(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def frame_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames counted by outcome: malformed, ignored, rejected, unsubscribed, accepted."""
    outcomes = fr.with_subscription(_classified(spark, tables_dir), tables.watch_list(spark, tables_dir))
    return fr.frame_outcome_counts(outcomes)


def stream_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each watched stream has delivered, silent streams included."""
    return fr.stream_coverage(_classified(spark, tables_dir), tables.watch_list(spark, tables_dir),
                              tables.symbol_map(spark, tables_dir))


def encode_records(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Bare Avro datum of every encodable wire record; records with a NULL field go to a rejects table."""
    records = tables.wire_records(use_utc(spark), tables_dir)
    wire.unencodable_records(records).write.parquet(rejects_dir or new_run_folder(spark, "unencodable-records"))
    return wire.encode_records(records)


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 wire strings of every topic message."""
    return wire.decode_records(tables.asset_messages(use_utc(spark), tables_dir))


def corrupt_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the undecodable messages with raw bytes and reason as a rejects table and reads it back."""
    out = out_dir or new_run_folder(spark, "corrupt-records")
    wire.corrupt_records(tables.asset_messages(use_utc(spark), tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def typed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message typed into the 14 stream columns."""
    return wire.typed_candles(tables.asset_messages(use_utc(spark), tables_dir))


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields carried as text that type to NULL, per message."""
    return wire.cast_failures(tables.asset_messages(use_utc(spark), tables_dir))


def wire_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode then decode every encodable wire record and compare."""
    return wire.wire_roundtrip(tables.wire_records(use_utc(spark), tables_dir))


def first_messages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct topic messages."""
    return wire.first_messages(tables.asset_messages(use_utc(spark), tables_dir), n)


def message_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message accounted for as replayed, corrupt, republished or stored."""
    return wire.message_reconciliation(tables.asset_messages(use_utc(spark), tables_dir))
