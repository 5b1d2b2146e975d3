"""Bare Avro datums of the 13-string wire record: encoding and decoding.

A datum is the 13 fields in wire order, each a zig-zag varint of its UTF-8 byte length followed by the bytes;
there is no header, schema id or padding. Encoding is a plain column expression. Decoding reads all datums of an Arrow
batch together, field by field, with array operations. Both match what an Avro library writes and reads for this one
flat, all-string schema.

Decoding walks the datum field by field: the start of field ``i + 1`` is the end of field ``i``. A value that
does not decode (NULL, empty, truncated, a negative length, a length past the end, bytes that are not UTF-8)
gives 13 NULLs and a ``decode_error`` naming the first failure, instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.functions.casts import text_to_bool, text_to_float, text_to_int, text_to_timestamp
from candlestream.operators.datums import read_fields
from candlestream.schema import MEASURE_FIELDS, TEXT_TIME_FORMAT, TIME_FIELDS, WIRE_FIELDS

# A varint of a Spark string length (under 2^31 bytes, so 2L under 2^32) needs at most five 7-bit groups.
ENCODE_GROUPS = 5


def varint_length_prefix(length: Column) -> Column:
    """The zig-zag varint of a non-negative byte length ``L`` (the number ``2L``) as BINARY."""
    n = length.cast("bigint") * F.lit(2)
    parts = []
    for k in range(ENCODE_GROUPS):
        rest = F.shiftright(n, 7 * k)
        group = rest.bitwiseAND(F.lit(127))
        more = F.shiftright(n, 7 * (k + 1)) > F.lit(0)
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        present = F.lit(True) if k == 0 else rest > F.lit(0)
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")))
    return F.unhex(F.concat_ws("", *parts))


def encode_field(text: Column) -> Column:
    """One field of a datum: the varint byte length, then the UTF-8 bytes."""
    data = F.encode(text, "UTF-8")
    return F.concat(varint_length_prefix(F.octet_length(data)), data)


def encode_datum(fields: list[Column]) -> Column:
    """The datum of one record; NULL when any field is NULL (such a record cannot be encoded)."""
    return F.concat(*[encode_field(f) for f in fields])


def encodable(df: DataFrame) -> Column:
    """True when all 13 wire fields are non-NULL."""
    cond = F.lit(True)
    for name in WIRE_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def encode_records(records: DataFrame) -> DataFrame:
    """``id`` and the datum of every record whose 13 fields are all non-NULL."""
    return records.where(encodable(records)).select(
        "id", encode_datum([F.col(c) for c in WIRE_FIELDS]).alias("value")
    )


def unencodable_records(records: DataFrame) -> DataFrame:
    """Records that cannot be encoded, by id, with the first NULL field."""
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in WIRE_FIELDS])
    return records.where(~encodable(records)).select("id", first_null.alias("null_field"))


def with_decoded(messages: DataFrame) -> DataFrame:
    """Adds the 13 wire strings and ``decode_error`` (NULL when the datum decodes) to rows with a BINARY ``value``.

    Wire field names that the input already has are replaced; bytes after the 13th field are ignored.
    """
    base = messages.drop(*WIRE_FIELDS, "decode_error")
    at = base.columns.index("value")
    added = [T.StructField(name, T.StringType()) for name in (*WIRE_FIELDS, "decode_error")]
    schema = T.StructType([*base.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields, error = read_fields(batch.column(at), len(WIRE_FIELDS))
            yield pa.RecordBatch.from_arrays([*batch.columns, *fields, error], names=schema.names)

    return base.mapInArrow(run, schema)


def decode_records(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and the 13 decoded strings (all NULL when it does not decode)."""
    return with_decoded(messages.select("msg_partition", "msg_offset", "value")).select(
        "msg_partition", "msg_offset", *WIRE_FIELDS
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset); rows with equal keys are copies, so any copy serves."""
    return messages.dropDuplicates(["msg_partition", "msg_offset"])


def corrupt_records(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode, once each, with raw bytes and the reason.

    Decoding is narrow, so only the corrupt rows reach the shuffle that removes their copies.
    """
    return corrupt_rows(with_decoded(messages.select("msg_partition", "msg_offset", "broker_time", "value")))


def corrupt_rows(decoded: DataFrame) -> DataFrame:
    """The corrupt ones of messages that are decoded already."""
    bad = decoded.where(F.col("decode_error").isNotNull()).select(
        "msg_partition", "msg_offset", "broker_time", "value", F.col("decode_error").alias("reason")
    )
    return distinct_messages(bad)


def typed_columns(decoded: DataFrame, clock: Column | None = None) -> list[Column]:
    """The 14 typed columns from the 13 wire strings; ``consumed_at`` is ``clock`` (default: now) as text."""
    clock = F.current_timestamp() if clock is None else clock
    typed = {
        "id": F.col("id"),
        "asset_name": F.col("asset_name"),
        **{m: text_to_float(F.col(m)) for m in MEASURE_FIELDS},
        "trades": text_to_int(F.col("trades")),
        "is_closed": text_to_bool(F.col("is_closed")),
        **{t: text_to_timestamp(F.col(t)) for t in TIME_FIELDS},
    }
    cols = [typed[name].alias(name) for name in WIRE_FIELDS]
    return cols + [F.date_format(clock, TEXT_TIME_FORMAT).alias("consumed_at")]


def typed_candles(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decoded messages typed into the 14 stream columns; corrupt rows stay as 13 NULLs and consumed_at."""
    decoded = with_decoded(messages.select("msg_partition", "msg_offset", "value"))
    return decoded.select("msg_partition", "msg_offset", *typed_columns(decoded, clock))


TYPED_CHECKED = tuple(c for c in WIRE_FIELDS if c not in ("id", "asset_name"))


def cast_failures(messages: DataFrame) -> DataFrame:
    """One row per decodable message and field whose text is non-NULL but types to NULL, with the raw text.

    Failures are found row by row, then only they are de-duplicated over message copies.
    """
    decoded = with_decoded(messages.select("msg_partition", "msg_offset", "value")).where(
        F.col("decode_error").isNull()
    )
    typed = dict(zip(WIRE_FIELDS, typed_columns(decoded)[: len(WIRE_FIELDS)]))
    failures = F.array(
        *[
            F.when(F.col(c).isNotNull() & typed[c].isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")))
            for c in TYPED_CHECKED
        ]
    )
    rows = decoded.select(
        "msg_partition", "msg_offset", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")
    ).select("msg_partition", "msg_offset", "f.field", "f.raw")
    return rows.dropDuplicates(["msg_partition", "msg_offset", "field"])


def wire_roundtrip(records: DataFrame) -> DataFrame:
    """Encodes each encodable record and decodes it again: ``same`` when all 13 fields return byte for byte."""
    originals = records.where(encodable(records)).select(
        *[F.col(c).alias(f"_in_{c}") for c in WIRE_FIELDS],
        encode_datum([F.col(c) for c in WIRE_FIELDS]).alias("value"),
    )
    back = with_decoded(originals)
    same = F.lit(True)
    for c in WIRE_FIELDS:
        same = same & F.coalesce(F.encode(F.col(c), "UTF-8") == F.encode(F.col(f"_in_{c}"), "UTF-8"), F.lit(False))
    return back.select(
        F.col("_in_id").alias("id"), same.alias("same"), F.octet_length("value").cast("int").alias("encoded_bytes")
    )


def _local_first_keys(n: int):
    """Per partition, the ``n`` least distinct (msg_offset, msg_partition) keys, kept as a running set over batches."""

    def run(batches):
        import pandas as pd

        best = pd.DataFrame({"msg_offset": pd.Series(dtype="int64"), "msg_partition": pd.Series(dtype="int32")})
        for batch in batches:
            both = pd.concat([best, batch[["msg_offset", "msg_partition"]]], ignore_index=True)
            best = both.drop_duplicates().sort_values(["msg_offset", "msg_partition"]).head(n)
        yield best

    return run


def first_messages(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct messages first in (msg_offset, msg_partition) order.

    The ``n`` least distinct keys overall are among the ``n`` least distinct keys of each partition, so every
    partition reduces its keys to at most ``n`` in place and only those are shuffled and ranked; the bounded set is
    broadcast back against the messages to fetch their time and bytes. Nothing grows with the topic but the scan.
    """
    local = messages.select("msg_offset", "msg_partition").mapInPandas(
        _local_first_keys(n), "msg_offset BIGINT, msg_partition INT"
    )
    keys = local.distinct().orderBy("msg_offset", "msg_partition").limit(n)
    picked = messages.join(F.broadcast(keys), ["msg_offset", "msg_partition"], "left_semi")
    return (
        distinct_messages(picked.select("msg_partition", "msg_offset", "broker_time", "value"))
        .orderBy("msg_offset", "msg_partition")
    )


def message_reconciliation(messages: DataFrame) -> DataFrame:
    """One row accounting for every message: replayed copies, corrupt datums, republished ids, stored ids.

    The decode is narrow; only (partition, offset, id, corrupt) travel to the shuffles that count distinct keys.
    """
    decoded = with_decoded(messages.select("msg_partition", "msg_offset", "value")).select(
        "msg_partition", "msg_offset", "id", F.col("decode_error").isNotNull().alias("corrupt")
    )
    per_message = decoded.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("id").alias("id"), F.first("corrupt").alias("corrupt")
    )
    counts = per_message.agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count_if("corrupt").alias("corrupt"),
        F.count_distinct(F.when(~F.col("corrupt"), F.col("id"))).alias("distinct_ids"),
    )
    return counts.select(
        F.coalesce(F.col("messages"), F.lit(0).cast("bigint")).alias("messages"),
        "distinct_messages",
        (F.coalesce(F.col("messages"), F.lit(0).cast("bigint")) - F.col("distinct_messages")).alias("replayed_rows"),
        "corrupt",
        (F.col("distinct_messages") - F.col("corrupt")).alias("decoded"),
        "distinct_ids",
        (F.col("distinct_messages") - F.col("corrupt") - F.col("distinct_ids")).alias("republished"),
    )
