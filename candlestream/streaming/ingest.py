"""Streaming ingest: landed frames to the topic, the topic to the assets table, and both at once.

Each job is a ``foreachBatch`` writer around the batch operators, so a backfill calls the very same function on a
batch DataFrame. Writers overwrite their own batch folders (see ``candlestream.sources.store``), which makes a
replayed micro-batch harmless; progress lives in one durable checkpoint per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlestream.operators import wire
from candlestream.operators.frames import classified_frames, kept_frames
from candlestream.operators.publish import VERSION_TYPE, published_records, table_rows
from candlestream.schema import ASSETS_SCHEMA, MESSAGE_SCHEMA
from candlestream.settings import CONSOLE_STREAM, TABLE_STREAM, StreamSettings, TopicSettings
from candlestream.sources import store
from candlestream.sources.topic import publish_batch, read_topic_stream

ID_KEY = ("id",)
#: How often two running sinks are looked at, to end one when the other has stopped.
POLL_SECONDS = 1
PRINTED_AT_ONCE = 1000


class TopicPublisher:
    """Micro-batch writer of the producer: publishes the records of valid, subscribed klines and lands the
    rejected frames with their reason in ``rejects_dir``. A batch is read and parsed once for both."""

    def __init__(self, topic: TopicSettings, watch_list: DataFrame, symbol_map: DataFrame, rejects_dir: str):
        self.topic, self.watch_list, self.symbol_map, self.rejects_dir = topic, watch_list, symbol_map, rejects_dir

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        classified = kept_frames(classified_frames(frames)).persist(StorageLevel.DISK_ONLY)
        try:
            records, rejects = published_records(classified, self.watch_list, self.symbol_map)
            publish_batch(records, self.topic, batch_id)
            store.write_batch(rejects, self.rejects_dir, batch_id)
        finally:
            classified.unpersist()


def _print_rows(rows: Iterable[Row]) -> None:
    """Prints the rows in blocks of whole lines."""
    lines = iter(rows)
    while block := [row[0] for row in islice(lines, PRINTED_AT_ONCE)]:
        print("\n".join(block), flush=True)


def print_all(rows: DataFrame) -> None:
    """Prints every row whole, as one JSON line, where it is processed; nothing is fetched to the driver."""
    rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreachPartition(_print_rows)


def shown_columns(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the 14 typed columns of the console."""
    return decoded.select(*wire.typed_columns(decoded))


class TableWriter:
    """Micro-batch writer of the consumer: stores every decodable message keyed by id, lands corrupt datums with
    their raw bytes in ``rejects_dir`` and, if ``console`` is set, prints the typed batch. A batch is decoded once."""

    def __init__(self, table_dir: str, rejects_dir: str, console: bool = False):
        self.table_dir, self.rejects_dir, self.console = table_dir, rejects_dir, console

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        decoded = wire.with_decoded(messages.select("msg_partition", "msg_offset", "broker_time", "value"))
        # Only corrupt datums are needed as raw bytes, so the others don't take up disk twice.
        raw = F.when(F.col("decode_error").isNotNull(), F.col("value"))
        decoded = decoded.withColumn("value", raw).persist(StorageLevel.DISK_ONLY)
        try:
            store.write_batch(table_rows(decoded), self.table_dir, batch_id)
            store.write_batch(wire.corrupt_rows(decoded), self.rejects_dir, batch_id)
            if self.console:
                print_all(shown_columns(decoded))
        finally:
            decoded.unpersist()


def read_assets_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The assets table as readers see it: one row per id, the latest copy on the topic."""
    return store.read_latest(spark, table_dir, ASSETS_SCHEMA, ID_KEY, VERSION_TYPE)


def _start(stream: DataFrame, writer, checkpoint: str, name: str, settings: StreamSettings) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName(name)
    return settings.apply(w).start()


def start_frames_to_topic(
    frames: DataFrame,
    topic: TopicSettings,
    watch_list: DataFrame,
    symbol_map: DataFrame,
    rejects_dir: str,
    checkpoint: str,
    settings: StreamSettings = TABLE_STREAM,
) -> StreamingQuery:
    """Starts the producer over a stream of landed frames (``recv_seq, received_at, value``)."""
    publisher = TopicPublisher(topic, watch_list, symbol_map, rejects_dir)
    return _start(frames, publisher, checkpoint, "frames_to_topic", settings)


def start_topic_to_table(
    spark: SparkSession,
    topic: TopicSettings,
    table_dir: str,
    rejects_dir: str,
    checkpoint: str,
    settings: StreamSettings = TABLE_STREAM,
    console: bool = False,
) -> StreamingQuery:
    """Starts the consumer: reads only the message columns, decodes, types and upserts by id."""
    messages = read_topic_stream(spark, topic).select("msg_partition", "msg_offset", "broker_time", "value")
    return _start(messages, TableWriter(table_dir, rejects_dir, console), checkpoint, "topic_to_table", settings)


class ConsolePreview:
    """Micro-batch writer of the console sink: prints every row of the typed batch whole and lands the same rows in
    ``shown_dir`` so that a run can be audited afterwards."""

    def __init__(self, shown_dir: str):
        self.shown_dir = shown_dir

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        path = store.batch_path(self.shown_dir, batch_id)
        shown_columns(wire.with_decoded(messages)).write.mode("overwrite").parquet(path)
        print_all(messages.sparkSession.read.parquet(path))


def start_fan_out(
    spark: SparkSession,
    topic: TopicSettings,
    table_dir: str,
    rejects_dir: str,
    shown_dir: str,
    checkpoint_root: str,
    console: StreamSettings = CONSOLE_STREAM,
    table: StreamSettings = TABLE_STREAM,
) -> list[StreamingQuery]:
    """Starts the console preview and the table sink over one decoded topic stream, each with its own checkpoint."""
    messages = read_topic_stream(spark, topic).select("msg_partition", "msg_offset", "broker_time", "value")
    root = checkpoint_root.rstrip("/")
    return [
        _start(messages, ConsolePreview(shown_dir), f"{root}/console", "console_preview", console),
        _start(messages, TableWriter(table_dir, rejects_dir), f"{root}/table", "assets_table", table),
    ]


def await_fan_out(queries: Sequence[StreamingQuery], drain: bool) -> None:
    """Waits for the queries: all of them when they drain their input and stop, else until either stops, and then
    stops the others. A failed query raises."""
    if drain:
        for q in queries:
            q.awaitTermination()
    else:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(POLL_SECONDS)
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def ingest_frames_batch(
    frames: DataFrame,
    watch_list: DataFrame,
    symbol_map: DataFrame,
    topic: TopicSettings,
    table_dir: str,
    rejects_dir: str,
    batch_id: int,
) -> None:
    """Both stages on one batch of frames: publish to the topic, then consume what was published into the table.

    The consumer reads the published batch back from the topic, so ids are fixed once, when they are published.
    """
    spark = frames.sparkSession
    TopicPublisher(topic, watch_list, symbol_map, f"{rejects_dir}/frames")(frames, batch_id)
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(store.batch_path(topic.path, batch_id))
    TableWriter(table_dir, f"{rejects_dir}/datums")(landed, batch_id)


class FramesToTable:
    """Micro-batch writer of the whole ingest flow (see ``ingest_frames_batch``)."""

    def __init__(self, watch_list, symbol_map, topic: TopicSettings, table_dir: str, rejects_dir: str):
        self.args = (watch_list, symbol_map, topic, table_dir, rejects_dir)

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        ingest_frames_batch(frames, *self.args, batch_id)


def start_frames_to_table(
    frames: DataFrame,
    watch_list: DataFrame,
    symbol_map: DataFrame,
    topic: TopicSettings,
    table_dir: str,
    rejects_dir: str,
    checkpoint: str,
    settings: StreamSettings = TABLE_STREAM,
) -> StreamingQuery:
    """Starts the whole flow over a stream of landed frames; the topic must be a folder topic."""
    writer = FramesToTable(watch_list, symbol_map, topic, table_dir, rejects_dir)
    return _start(frames, writer, checkpoint, "frames_to_table", settings)
