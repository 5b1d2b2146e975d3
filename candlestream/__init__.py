"""Spark-native processing of exchange candle updates (klines).

The package turns raw kline frames into wire records, encodes and decodes them as bare Avro datums, types them into
the assets table, keeps that table idempotent under replays, and answers dashboard and candle analytics queries.
Every operator is a ``DataFrame -> DataFrame`` function, so the same code serves batch jobs and Structured Streaming.
"""

from candlestream.schema import TYPED_COLUMNS, WIRE_FIELDS

__all__ = ["TYPED_COLUMNS", "WIRE_FIELDS"]
