"""Jobs that write: the producer, the consumer, the whole ingest flow, backfill, merge and the streaming results.

Each job writes under a fresh folder of the shared work root (``spark.checkpoint.dir``), with its own checkpoint
per streaming query, and returns a read of what it wrote. Streaming jobs run with ``availableNow`` here: they
drain what has landed and stop, so the same job serves backfill and tests; a deployment passes its own trigger
settings to the ``start_*`` functions in ``candlestream.streaming``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators import candles, changes, dashboard, digests
from candlestream.operators import frames as fr
from candlestream.operators import offsets, publish
from candlestream.operators import wire
from candlestream.schema import ASSETS_SCHEMA, STREAM_SCHEMA, WIRE_FIELDS
from candlestream.functions.timebuckets import MINUTE
from candlestream.session import new_run_folder, use_utc
from candlestream.settings import StreamSettings, TopicSettings
from candlestream.sources import catalog, store, tables
from candlestream.streaming import ingest as si
from candlestream.streaming import live

DRAIN = StreamSettings(output_mode="append", available_now=True)
DRAIN_UPDATES = StreamSettings(output_mode="update", available_now=True)


def landed_topic(tables_dir: str, name: str = "asset_messages") -> TopicSettings:
    """A topic landed as Parquet messages in ``tables_dir`` (the table ``name``, one file or a folder of files)."""
    path, options = tables.stream_source(tables_dir, name)
    return TopicSettings(fmt="parquet", path=path, options=options)


def frames_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every valid, subscribed kline frame as a bare Avro datum to a folder topic; rejects are landed."""
    use_utc(spark)
    run = new_run_folder(spark, "frames-to-topic")
    topic = TopicSettings(fmt="parquet", path=f"{run}/topic")
    frames = tables.kline_frames(spark, tables_dir)
    si.TopicPublisher(topic, tables.watch_list(spark, tables_dir), tables.symbol_map(spark, tables_dir),
                      f"{run}/rejects")(frames, 0)
    return spark.read.parquet(topic.path).select("recv_seq", "id", "value")


def consume_topic(
    spark: SparkSession, topic: TopicSettings, run: str, settings: StreamSettings = DRAIN, console: bool = False
) -> str:
    """Runs the consumer over ``topic`` into ``<run>/table`` with its checkpoint in ``<run>/checkpoint``."""
    q = si.start_topic_to_table(spark, topic, f"{run}/table", f"{run}/rejects", f"{run}/checkpoint", settings, console)
    q.awaitTermination()
    return f"{run}/table"


def topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumes the whole topic into the assets table keyed by id and reads the table."""
    use_utc(spark)
    table = consume_topic(spark, landed_topic(tables_dir), new_run_folder(spark, "topic-to-table"), console=True)
    return si.read_assets_table(spark, table)


def frames_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams landed frames through validation, naming, encoding, the topic and typing into the assets table."""
    use_utc(spark)
    run = new_run_folder(spark, "frames-to-table")
    q = si.start_frames_to_table(
        tables.stream_frames(spark, tables_dir),
        tables.watch_list(spark, tables_dir),
        tables.symbol_map(spark, tables_dir),
        TopicSettings(fmt="parquet", path=f"{run}/topic"),
        f"{run}/table",
        f"{run}/rejects",
        f"{run}/checkpoint",
        DRAIN,
    )
    q.awaitTermination()
    return si.read_assets_table(spark, f"{run}/table")


def backfill_rows(
    frames: DataFrame, watch_list: DataFrame, symbol_map: DataFrame, classified: DataFrame | None = None
) -> DataFrame:
    """Typed table rows of landed frames with ids derived from ``recv_seq``, one row per frame row.

    Copies of one landed row share ``recv_seq`` and so their id; they are collapsed after validation, when only the
    narrow typed rows of published frames are left to shuffle. ``classified`` is given if the frames are classified
    already.
    """
    classified = fr.classified_frames(frames) if classified is None else classified
    strings = fr.flatten_frames(classified, watch_list, symbol_map, publish.frame_row_id(F.col("recv_seq")))
    typed = wire.typed_columns(strings)[: len(WIRE_FIELDS)]
    clock = F.date_trunc("second", F.current_timestamp())
    return strings.select(*typed, clock.alias("consumed_at")).dropDuplicates(["id"])


def backfill(spark: SparkSession, tables_dir: str, table_dir: str, rejects_dir: str) -> int:
    """Adds the frames of ``tables_dir`` to the table at ``table_dir``; frames already stored are left alone.

    Rejected frames are kept once each, by ``recv_seq``, however often the backfill runs. Frames are parsed once for both.
    """
    frames = tables.kline_frames(spark, tables_dir)
    classified = fr.kept_frames(fr.classified_frames(frames)).persist(StorageLevel.DISK_ONLY)
    try:
        rows = backfill_rows(frames, tables.watch_list(spark, tables_dir), tables.symbol_map(spark, tables_dir), classified)
        batch_id = store.insert_new(spark, rows, table_dir, ASSETS_SCHEMA, ("id",))
        rejects = fr.frame_rejects(classified).dropDuplicates(["recv_seq"])
        store.insert_new(spark, rejects, rejects_dir, rejects.schema, ("recv_seq",))
    finally:
        classified.unpersist()
    return batch_id


def backfill_frames_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills landed frames into a new assets table; running the backfill again adds and changes nothing."""
    use_utc(spark)
    run = new_run_folder(spark, "backfill")
    backfill(spark, tables_dir, f"{run}/table", f"{run}/rejects")
    return store.read_latest(spark, f"{run}/table", ASSETS_SCHEMA, ("id",))


def upsert_messages(stored: DataFrame, messages: DataFrame, changes_dir: str, rejects_dir: str) -> DataFrame:
    """The table after upserting the decodable messages into ``stored`` by id (latest broker copy wins).

    Only the messages' rows are written, as a batch at ``changes_dir``, and corrupt datums at ``rejects_dir``; running it
    again replaces both. Readers see ``stored`` with the batch laid over it.
    """
    store.write_batch(publish.stored_rows(messages), changes_dir, 0)
    store.write_batch(wire.corrupt_records(messages), rejects_dir, 0)
    written = store.read_all(stored.sparkSession, changes_dir, ASSETS_SCHEMA, publish.VERSION_TYPE)
    return store.merge(stored, written, ("id",), publish.TABLE_COLUMNS)


def upsert_messages_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the topic's typed updates into the stored assets table; corrupt datums go to a rejects table."""
    use_utc(spark)
    run = new_run_folder(spark, "upsert")
    return upsert_messages(tables.assets(spark, tables_dir), tables.asset_messages(spark, tables_dir),
                           f"{run}/changes", f"{run}/rejects")


def fan_out_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the console preview and the table sink over one topic stream and returns what the console showed."""
    use_utc(spark)
    run = new_run_folder(spark, "fan-out")
    queries = si.start_fan_out(
        spark, landed_topic(tables_dir), f"{run}/table", f"{run}/rejects", f"{run}/shown", f"{run}/checkpoint",
        console=DRAIN, table=DRAIN,
    )
    si.await_fan_out(queries, drain=True)
    return store.read_all(spark, f"{run}/shown", STREAM_SCHEMA).select(*STREAM_SCHEMA.fieldNames())


def sink_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs both sinks over one topic stream and returns a digest of the decoded rows that each batch of each sink holds.

    The processing clock differs between sinks and is left out. Digests add up over batches, so the sinks agree if their
    sums do, however the stream was cut into batches.
    """
    use_utc(spark)
    run = new_run_folder(spark, "sink-digests")
    queries = si.start_fan_out(
        spark, landed_topic(tables_dir), f"{run}/table", f"{run}/rejects", f"{run}/shown", f"{run}/checkpoint",
        console=DRAIN, table=DRAIN,
    )
    si.await_fan_out(queries, drain=True)
    table = batch_digests(store.read_all(spark, f"{run}/table", ASSETS_SCHEMA), "table")
    return table.unionByName(batch_digests(store.read_all(spark, f"{run}/shown", STREAM_SCHEMA), "console"))


def batch_digests(stored: DataFrame, sink: str) -> DataFrame:
    """One digest per batch of what a sink has stored, over its rows with an id."""
    rows = stored.where(F.col("id").isNotNull())
    return rows.groupBy(store.BATCH).agg(*digests.digest_columns(list(WIRE_FIELDS))).select(
        F.lit(sink).alias("sink"), store.BATCH, "n_rows", "hash_sum", "hash_xor")


def store_by_time(updates: DataFrame, table_dir: str, rows_per_file: int = 1_000_000) -> None:
    """Writes the table in files that each hold one range of collection times, so that a reader of a time range skips
    all other files by their least and greatest values."""
    files = max(1, updates.count() // rows_per_file)
    updates.repartitionByRange(files, "collected_at", "id").sortWithinPartitions("collected_at").write.parquet(table_dir)


def recent_prices_by_time(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """The prices of the last hour from a table clustered by collection time."""
    use_utc(spark)
    table = new_run_folder(spark, "by-time")
    store_by_time(tables.assets(spark, tables_dir), table, rows_per_file)
    return dashboard.recent_prices(spark.read.parquet(table))


def _drain(query) -> None:
    query.awaitTermination()


def live_latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps each asset's latest priced update current over the update stream; reads the final state."""
    use_utc(spark)
    run = new_run_folder(spark, "live-latest-price")
    _drain(live.start_live_latest_price(tables.stream_assets(spark, tables_dir), f"{run}/table",
                                        f"{run}/checkpoint", DRAIN_UPDATES))
    return live.read_latest_price(spark, f"{run}/table")


def streaming_final_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the final update of every candle current over the update stream; reads the final state."""
    use_utc(spark)
    run = new_run_folder(spark, "stream-final-candles")
    _drain(live.start_final_candles(tables.stream_assets(spark, tables_dir), f"{run}/table", f"{run}/checkpoint",
                                    DRAIN_UPDATES))
    return live.read_final_candles(spark, f"{run}/table")


def streaming_hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintains hourly candles over the update stream, rewriting an hour whenever late data changes it."""
    use_utc(spark)
    run = new_run_folder(spark, "stream-hourly")
    _drain(live.start_hourly_candles(tables.stream_assets(spark, tables_dir), f"{run}/candles", f"{run}/hours",
                                     f"{run}/checkpoint", DRAIN_UPDATES))
    return live.read_hourly_candles(spark, f"{run}/hours")


def live_price_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises an alert for each five-minute window with a price swing above one percent over the update stream."""
    use_utc(spark)
    run = new_run_folder(spark, "price-swings")
    _drain(live.start_price_swings(tables.stream_assets(spark, tables_dir), f"{run}/table", f"{run}/checkpoint",
                                   DRAIN_UPDATES))
    return live.read_price_swings(spark, f"{run}/table")


def live_hour_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps each asset's lowest and highest price of the last hour current over the update stream."""
    use_utc(spark)
    checkpoint = new_run_folder(spark, "hour-range")
    _drain(live.start_hour_range(tables.stream_assets(spark, tables_dir), checkpoint, DRAIN_UPDATES))
    return live.read_hour_range(spark, checkpoint)


def asset_changes(spark: SparkSession, tables_dir: str, since: int | None = None) -> DataFrame:
    """Change feed of the keyed table: the rows that each write batch inserted or really changed."""
    return changes.asset_changes(tables.asset_batches(use_utc(spark), tables_dir), since)


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of offsets per topic partition, and how many messages are missing before each."""
    return offsets.offset_runs(tables.asset_messages(use_utc(spark), tables_dir))


def candle_rows(frames: DataFrame, watch_list: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """One typed table row, with a new id, per minute candle that landed frames hold: from its greatest frame by closed
    flag, trades, collection time and receive sequence."""
    classified = fr.classified_frames(frames).where(F.col("close_ms") - F.col("t_ms") + 1 == MINUTE * 1000)
    strings = fr.flatten_frames(classified, watch_list, symbol_map, F.lit(None).cast("string"))
    typed = wire.typed_columns(strings)[1:len(WIRE_FIELDS)]
    values = [name for name in ASSETS_SCHEMA.fieldNames() if name not in ("id", "asset_name", "timestamp")]
    clock = F.date_trunc("second", F.current_timestamp()).alias("consumed_at")
    place = F.struct("is_closed", "trades", "collected_at", "recv_seq")
    best = strings.select("recv_seq", *typed, clock).groupBy("asset_name", "timestamp").agg(
        F.max_by(F.struct(*values), place).alias("row"))
    return best.select(fr.record_id().alias("id"), "asset_name", "timestamp", "row.*").select(
        *ASSETS_SCHEMA.fieldNames())


def repair(spark: SparkSession, tables_dir: str, table_dir: str) -> int:
    """Adds the candles that the table at ``table_dir`` lacks from the frames of ``tables_dir``; returns their batch.

    Candles that the table has in any form are left alone, so a second run adds nothing.
    """
    found = candle_rows(tables.kline_frames(spark, tables_dir), tables.watch_list(spark, tables_dir),
                        tables.symbol_map(spark, tables_dir))
    return store.insert_new(spark, found, table_dir, ASSETS_SCHEMA, ("asset_name", "timestamp"))


def repair_missing_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs a copy of the assets table from the landed frames and returns the rows that this added."""
    use_utc(spark)
    table = new_run_folder(spark, "repaired")
    store.write_batch(tables.assets(spark, tables_dir), table, 0)
    added = repair(spark, tables_dir, table)
    return store.read_all(spark, table, ASSETS_SCHEMA).where(F.col(store.BATCH) == added).select(
        *ASSETS_SCHEMA.fieldNames())


def remap_asset_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with fallback asset names replaced by the names the symbol map now gives."""
    use_utc(spark)
    return fr.remap_fallback_names(tables.assets(spark, tables_dir), tables.symbol_map(spark, tables_dir))


def assets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the assets database and table, stores every update by id and reads the table by its name.

    Each run has a database of its own in a fresh folder, so it starts without a table.
    """
    use_utc(spark)
    folder = new_run_folder(spark, "assets-database")
    name = catalog.create_assets_table(spark, database=f"assets_{folder[-12:]}", location=folder)
    catalog.store_rows(spark, tables.assets(spark, tables_dir), name)
    return spark.table(name)


def thin_old_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the table anew with only the final update of every candle older than 30 days, and reads it."""
    use_utc(spark)
    out = new_run_folder(spark, "thinned")
    store.write_batch(candles.thinned(tables.assets(spark, tables_dir)), out, 0)
    return store.read_all(spark, out, ASSETS_SCHEMA).select(*ASSETS_SCHEMA.fieldNames())


def compacted(spark: SparkSession, tables_dir: str) -> str:
    """Writes the current row of every id as the single batch of a new table and returns the table's folder."""
    use_utc(spark)
    out = new_run_folder(spark, "compacted")
    current = store.latest(tables.asset_batches(spark, tables_dir), ("id",), ASSETS_SCHEMA.fieldNames())
    store.write_batch(current, out, 0)
    return out


def compact_assets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the batches of a long-running stream as one batch of current rows and reads the table."""
    return store.read_latest(spark, compacted(spark, tables_dir), ASSETS_SCHEMA, ("id",))


def asset_read_pruned(spark: SparkSession, tables_dir: str, asset: str = "bitcoin") -> DataFrame:
    """The current rows of one asset, read from its own storage bucket of the compacted table alone.

    Compaction comes first because an id can have moved between assets, which one bucket of several batches cannot show.
    """
    return store.read_asset(spark, compacted(spark, tables_dir), ASSETS_SCHEMA, ("id",), asset)
