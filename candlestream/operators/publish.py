"""Producer and consumer steps between landed frames, the topic and the assets table.

``published_records`` is what the producer sends for a set of frames; ``stored_rows`` is what the consumer stores for a
set of topic messages. Both are narrow: no shuffle, so a micro-batch and a backfill of months run the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.operators import frames as fr
from candlestream.operators import wire
from candlestream.schema import ASSETS_SCHEMA, WIRE_FIELDS


def frame_row_id(*key: Column) -> Column:
    """A UUID-shaped text id derived from the frame's key, equal on every run over the same frame row."""
    h = F.sha2(F.concat_ws("\u0001", F.lit("frame"), *[c.cast("string") for c in key]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def published_records(
    classified: DataFrame, watch_list: DataFrame, symbol_map: DataFrame, ids: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The records a set of classified frames publishes, ``(recv_seq, id, value)``, and the rejected frames.

    Malformed, non-kline and unsubscribed frames publish nothing and are dropped; rejected frames go to the second
    result with the failed rule. ``ids`` defaults to a fresh UUID per record.
    """
    strings = fr.flatten_frames(classified, watch_list, symbol_map, ids)
    records = strings.select("recv_seq", "id", wire.encode_datum([F.col(c) for c in WIRE_FIELDS]).alias("value"))
    return records, fr.frame_rejects(classified)


def message_version() -> Column:
    """Order among copies of one id on the topic: later broker time, then partition and offset."""
    return F.struct(F.col("broker_time"), F.col("msg_partition"), F.col("msg_offset"))


def stored_rows(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decodable messages typed into the 14 table columns, ``consumed_at`` as a timestamp in whole seconds, with
    ``_version`` so the store keeps the latest copy of an id."""
    return table_rows(wire.with_decoded(messages.select("msg_partition", "msg_offset", "broker_time", "value")), clock)


def table_rows(decoded: DataFrame, clock: Column | None = None) -> DataFrame:
    """The same for messages that are decoded already."""
    clock = F.date_trunc("second", F.current_timestamp()) if clock is None else clock
    typed = wire.typed_columns(decoded)[: len(WIRE_FIELDS)]
    return decoded.where(F.col("decode_error").isNull()).select(
        *typed, clock.cast("timestamp").alias("consumed_at"), message_version().alias("_version")
    )


VERSION_TYPE = T.StructType(
    [
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
    ]
)
TABLE_COLUMNS = tuple(ASSETS_SCHEMA.fieldNames())
