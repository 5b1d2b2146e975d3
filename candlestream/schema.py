"""The one field list of a candle update, and every schema derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 string fields of a wire record, in wire order. The Avro datum is positional, so this order is the format.
WIRE_FIELDS: tuple[str, ...] = (
    "id",
    "asset_name",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "trades",
    "is_closed",
    "timestamp",
    "close_time",
    "collected_at",
)

PRICE_FIELDS: tuple[str, ...] = ("open", "high", "low", "close")
MEASURE_FIELDS: tuple[str, ...] = ("open", "high", "low", "close", "volume", "quote_volume")
TIME_FIELDS: tuple[str, ...] = ("timestamp", "close_time", "collected_at")

# Columns of the typed stream and of the stored assets table, in table order.
TYPED_COLUMNS: tuple[str, ...] = WIRE_FIELDS + ("consumed_at",)

WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in WIRE_FIELDS])

_TYPED_TYPES: dict[str, T.DataType] = {
    "id": T.StringType(),
    "asset_name": T.StringType(),
    **{name: T.FloatType() for name in MEASURE_FIELDS},
    "trades": T.IntegerType(),
    "is_closed": T.BooleanType(),
    **{name: T.TimestampType() for name in TIME_FIELDS},
    "consumed_at": T.TimestampType(),
}

# The stored assets table.
ASSETS_SCHEMA = T.StructType([T.StructField(name, _TYPED_TYPES[name], True) for name in TYPED_COLUMNS])

# The typed stream, where the processing clock is still text.
STREAM_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType() if name == "consumed_at" else _TYPED_TYPES[name], True)
        for name in TYPED_COLUMNS
    ]
)

# Landed raw frames and topic messages.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("recv_seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Text layout of times on the wire and in the deployed table.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
