"""Incrementally maintained results over the update stream: latest prices, final and hourly candles, price swings and
the price range of the last hour.

The stream is aggregated in ``update`` mode without a watermark, so late updates are applied however late they are;
the state holds one entry per asset (latest price), per candle (final candles) or per window (price swings). Each
micro-batch's changed rows are upserted into a keyed table (``candlestream.sources.store``), where the latest batch wins
per key, so the table always equals the batch result over everything read so far. State that grows with the candles should use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which the cluster session sets.

The last hour is the exception: its state has a watermark, so Spark itself removes what has expired, and the state is
read from the stream's checkpoint instead of a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlestream.functions.recency import candle_recency, finite, recency
from candlestream.functions.timebuckets import HOUR, floor_time, plus_seconds
from candlestream.operators import candles as cd
from candlestream.settings import StreamSettings
from candlestream.sources import store

UPDATE_STREAM = StreamSettings(output_mode="update")

LATEST_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("asset_price", T.FloatType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
FINAL_CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        *[T.StructField(c, T.FloatType()) for c in ("open", "high", "low", "close", "volume", "quote_volume")],
        T.StructField("trades", T.IntegerType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("close_time", T.TimestampType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("updates", T.LongType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
        *[T.StructField(c, T.FloatType()) for c in ("open", "high", "low", "close")],
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("candles", T.LongType()),
        T.StructField("closed", T.LongType()),
    ]
)

SWING_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("low_price", T.FloatType()),
        T.StructField("high_price", T.FloatType()),
        T.StructField("swing_pct", T.DoubleType()),
    ]
)

HOUR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("asset_name", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        *[T.StructField(c, T.FloatType()) for c in ("low_price", "high_price")],
        T.StructField("updates", T.LongType()),
    ]
)


def latest_price_state(updates: DataFrame) -> DataFrame:
    """Per asset, the close and collection time of its greatest priced update; one state row per asset."""
    best = F.max_by(F.struct(F.col("close"), F.col("collected_at")), recency())
    return (
        updates.where(F.col("close").isNotNull())
        .groupBy("asset_name")
        .agg(best.alias("p"))
        .select("asset_name", F.col("p.close").alias("asset_price"), F.col("p.collected_at").alias("collected_at"))
    )


def price_swings(updates: DataFrame, above_pct: float = 1.0) -> DataFrame:
    """Five-minute windows, one from every minute, in which an asset's close swings by more than ``above_pct`` percent.

    A swing can only widen as updates arrive, so an alert once raised never has to be taken back.
    """
    close = F.col("close")
    priced = updates.where(F.col("timestamp").isNotNull() & (close > 0) & ~F.isnan(close) & (close < float("inf")))
    swing = (F.col("high_price").cast("double") / F.col("low_price").cast("double") - 1) * 100
    return (
        priced.groupBy("asset_name", F.window("timestamp", "5 minutes", "1 minute").alias("w"))
        .agg(F.min("close").alias("low_price"), F.max("close").alias("high_price"))
        .select("asset_name", F.col("w.start").alias("window_start"), "low_price", "high_price",
                swing.alias("swing_pct"))
        .where(F.col("swing_pct") > above_pct)
    )


def prices_by_time(updates: DataFrame, span_seconds: int = HOUR) -> DataFrame:
    """Lowest and highest finite price and their number per asset and collection time, kept while they can still count.

    The watermark trails the greatest collection time by the span and one second more, because Spark drops what equals
    the watermark and an update exactly ``span_seconds`` old still counts. A late update within the span is added like
    any other; an older one is dropped and would have expired anyway. Rows without a price still move the clock.
    """
    price = F.when(finite("close"), F.col("close"))
    return (
        updates.where(F.col("collected_at").isNotNull()).withWatermark("collected_at", f"{span_seconds + 1} seconds")
        .groupBy("asset_name", "collected_at")
        .agg(F.min(price).alias("low_price"), F.max(price).alias("high_price"), F.count(price).alias("updates"))
    )


class KeyedUpsert:
    """Micro-batch writer that upserts the changed rows of an update-mode aggregation into a keyed table."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        store.write_batch(changed, self.table_dir, batch_id)


class HourlyFromCandles:
    """Micro-batch writer that upserts changed final candles, then rebuilds every hour they touch from the stored
    final candles and upserts those hours. Only the touched hours are rolled up, and files or row groups of candles
    outside the time they span are skipped."""

    def __init__(self, candles_dir: str, hours_dir: str):
        self.candles_dir, self.hours_dir = candles_dir, hours_dir

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        store.write_batch(changed, self.candles_dir, batch_id)
        # The hours to rebuild come from the batch folder just written, so the micro-batch is computed once.
        written = spark.read.schema(store.stored_schema(FINAL_CANDLE_SCHEMA)).parquet(
            store.batch_path(self.candles_dir, batch_id)
        )
        # Joining on the storage bucket too lets dynamic partition pruning skip the buckets no changed candle is in.
        touched = written.select(
            store.PARTITION, "asset_name", floor_time("timestamp", HOUR).alias("_hour")
        ).distinct()
        first = touched.agg(F.min("_hour")).scalar()
        end = touched.agg(plus_seconds(F.max("_hour"), HOUR)).scalar()
        stored = store.read_all(spark, self.candles_dir, FINAL_CANDLE_SCHEMA).where(
            (F.col("timestamp") >= first) & (F.col("timestamp") < end)
        ).withColumn("_hour", floor_time("timestamp", HOUR))
        relevant = stored.join(touched, [store.PARTITION, "asset_name", "_hour"], "left_semi")
        current = store.latest(relevant, ("asset_name", "timestamp"), FINAL_CANDLE_SCHEMA.fieldNames())
        hours = cd.candles_hourly(current).select(*HOURLY_SCHEMA.fieldNames())
        store.write_batch(hours, self.hours_dir, batch_id)


def _start(stream: DataFrame, writer, checkpoint: str, name: str, settings: StreamSettings) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName(name)
    return settings.apply(w).start()


def start_live_latest_price(updates: DataFrame, table_dir: str, checkpoint: str,
                            settings: StreamSettings = UPDATE_STREAM) -> StreamingQuery:
    return _start(latest_price_state(updates), KeyedUpsert(table_dir), checkpoint, "live_latest_price", settings)


def start_final_candles(updates: DataFrame, table_dir: str, checkpoint: str,
                        settings: StreamSettings = UPDATE_STREAM) -> StreamingQuery:
    return _start(cd.final_candles(updates), KeyedUpsert(table_dir), checkpoint, "final_candles", settings)


def start_hourly_candles(updates: DataFrame, candles_dir: str, hours_dir: str, checkpoint: str,
                         settings: StreamSettings = UPDATE_STREAM) -> StreamingQuery:
    writer = HourlyFromCandles(candles_dir, hours_dir)
    return _start(cd.final_candles(updates), writer, checkpoint, "hourly_candles", settings)


def start_price_swings(updates: DataFrame, table_dir: str, checkpoint: str,
                       settings: StreamSettings = UPDATE_STREAM) -> StreamingQuery:
    return _start(price_swings(updates), KeyedUpsert(table_dir), checkpoint, "price_swings", settings)


def start_hour_range(updates: DataFrame, checkpoint: str, settings: StreamSettings = UPDATE_STREAM,
                     span_seconds: int = HOUR) -> StreamingQuery:
    """Keeps the prices of the last ``span_seconds`` as the state of a query with this checkpoint."""
    writer = prices_by_time(updates, span_seconds).writeStream.format("noop")
    return settings.apply(writer.option("checkpointLocation", checkpoint).queryName("hour_range")).start()


def read_hour_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What the hour-range query holds after its latest finished batch: one row per asset and collection time.

    Before its first batch has finished there are no rows.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except Exception as err:
        if "STDS_COMMITTED_BATCH_UNAVAILABLE" not in str(err):
            raise
        return spark.createDataFrame([], HOUR_STATE_SCHEMA)
    return state.select("key.*", "value.*").toDF(*HOUR_STATE_SCHEMA.fieldNames())


def read_hour_range(spark: SparkSession, checkpoint: str, span_seconds: int = HOUR) -> DataFrame:
    """Each asset's lowest and highest price within ``span_seconds`` of the greatest collection time, and their number.

    It can be read while the stream runs. An asset without such a price has no row.
    """
    state = read_hour_state(spark, checkpoint)
    start = state.agg(plus_seconds(F.max("collected_at"), -span_seconds)).scalar()
    return (
        state.where((F.col("collected_at") >= start) & (F.col("updates") > 0)).groupBy("asset_name")
        .agg(F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price"),
             F.sum("updates").alias("updates"))
    )


def read_latest_price(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_latest(spark, table_dir, LATEST_PRICE_SCHEMA, ("asset_name",))


def read_final_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_latest(spark, table_dir, FINAL_CANDLE_SCHEMA, ("asset_name", "timestamp"))


def read_hourly_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_latest(spark, table_dir, HOURLY_SCHEMA, ("asset_name", "bucket"))


def read_price_swings(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_latest(spark, table_dir, SWING_SCHEMA, ("asset_name", "window_start"))
