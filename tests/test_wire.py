"""The Avro wire codec against a plain Python writer and reader of the same flat 13-string record."""

from __future__ import annotations

from pyspark.sql import types as T

from candlestream.operators import wire
from candlestream.schema import WIRE_FIELDS, WIRE_SCHEMA


def zigzag_varint(n: int) -> bytes:
    """Avro's long encoding: zig-zag, then little-endian 7-bit groups."""
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def python_datum(record: tuple[str, ...]) -> bytes:
    out = b""
    for text in record:
        data = text.encode("utf-8")
        out += zigzag_varint(len(data)) + data
    return out


def record(i: int, **overrides) -> tuple[str, ...]:
    base = {
        "id": f"id-{i:04d}",
        "asset_name": "bitcoin",
        "open": "42000.5",
        "high": "42100.0",
        "low": "41900.25",
        "close": "42050.75",
        "volume": "12.5",
        "quote_volume": "525000.0",
        "trades": "321",
        "is_closed": "false",
        "timestamp": "2025-01-06 00:00:00",
        "close_time": "2025-01-06 00:00:59",
        "collected_at": "2025-01-06 00:00:30",
    }
    base.update(overrides)
    return tuple(base[name] for name in WIRE_FIELDS)


# Made-up records for the test: plain, empty fields, non-ASCII text, and fields long enough for 2- and 3-byte lengths.
RECORDS = [
    record(1),
    record(2, asset_name="", trades="", is_closed="None"),
    record(3, asset_name="bitcoin-ünïcødé-€-日本"),
    record(4, asset_name="x" * 64),
    record(5, asset_name="y" * 200),
    record(6, id="z" * 9000),
]


def _records_df(spark, rows):
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_encode_matches_python_writer(spark):
    encoded = wire.encode_records(_records_df(spark, RECORDS)).collect()
    by_id = {r["id"]: bytes(r["value"]) for r in encoded}
    assert len(by_id) == len(RECORDS)
    for rec in RECORDS:
        assert by_id[rec[0]] == python_datum(rec)


def test_encode_rejects_records_with_null_fields(spark):
    rows = [record(7), tuple(None if name == "close" else v for name, v in zip(WIRE_FIELDS, record(8)))]
    df = _records_df(spark, rows)
    assert [r["id"] for r in wire.encode_records(df).collect()] == ["id-0007"]
    assert [(r["id"], r["null_field"]) for r in wire.unencodable_records(df).collect()] == [("id-0008", "close")]


def _messages(spark, values):
    schema = T.StructType(
        [
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("broker_time", T.TimestampType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], schema)


def test_decode_reads_python_datums(spark):
    decoded = wire.decode_records(_messages(spark, [python_datum(r) for r in RECORDS])).orderBy("msg_offset")
    rows = decoded.collect()
    assert [tuple(r[name] for name in WIRE_FIELDS) for r in rows] == RECORDS


# Deliberately corrupted datums, made up for the test.
CORRUPT = {
    "null": None,
    "empty": b"",
    "truncated": python_datum(record(9))[:-3],
    "negative_length": zigzag_varint(-5) + b"abcde",
    "length_past_end": zigzag_varint(50) + b"short",
    "bad_utf8": zigzag_varint(2) + b"\xff\xfe" + python_datum(record(10))[len(zigzag_varint(10)) + 10:],
    "unterminated_varint": b"\xff" * 12,
}


def test_corrupt_values_decode_to_nulls_and_are_routed(spark):
    values = list(CORRUPT.values()) + [python_datum(record(11))]
    messages = _messages(spark, values)
    rows = wire.decode_records(messages).orderBy("msg_offset").collect()
    for row in rows[:-1]:
        assert all(row[name] is None for name in WIRE_FIELDS)
    assert rows[-1]["id"] == "id-0011"
    bad = wire.corrupt_records(messages).collect()
    assert sorted(r["msg_offset"] for r in bad) == list(range(len(CORRUPT)))
    assert all(r["reason"] for r in bad)


def test_trailing_bytes_after_the_last_field_are_ignored(spark):
    rows = wire.decode_records(_messages(spark, [python_datum(record(12)) + b"\x00\x01"])).collect()
    assert rows[0]["id"] == "id-0012" and rows[0]["collected_at"] == "2025-01-06 00:00:30"


def test_roundtrip_across_varint_widths(spark):
    lengths = [0, 1, 63, 64, 127, 128, 8191, 8192, 70000]
    recs = [record(100 + i, asset_name="a" * n) for i, n in enumerate(lengths)]
    encoded = wire.encode_records(_records_df(spark, recs))
    back = wire.decode_records(encoded.selectExpr("0 AS msg_partition", "0L AS msg_offset", "value")).collect()
    assert sorted(tuple(r[name] for name in WIRE_FIELDS) for r in back) == sorted(recs)


def test_first_messages_are_the_least_distinct_keys(spark):
    # Copies of the least keys sit in every partition, so a per-partition cut that kept copies would lose keys.
    rows = [(p, off, None, python_datum(record(off))) for off in range(40) for p in (0, 1)]
    rows += [(0, off, None, python_datum(record(off))) for off in range(5)] * 6
    schema = "msg_partition INT, msg_offset BIGINT, broker_time TIMESTAMP, value BINARY"
    messages = spark.createDataFrame(rows, schema).repartition(4)
    got = [(r["msg_offset"], r["msg_partition"]) for r in wire.first_messages(messages, 10).collect()]
    assert got == sorted({(off, p) for p, off, _, _ in rows})[:10]
