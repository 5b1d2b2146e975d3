"""The update topic: Kafka where the connector is installed, else a folder of landed message files.

Both forms give the same columns, ``msg_partition, msg_offset, broker_time, msg_key, value``, so every consumer
operator works on either. Publishing writes records with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.schema import MESSAGE_SCHEMA
from candlestream.settings import TopicSettings

MESSAGE_COLUMNS = tuple(MESSAGE_SCHEMA.fieldNames())


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, topic: TopicSettings) -> DataFrame:
    """Batch read of the whole topic."""
    if topic.fmt == "kafka":
        opts = {k: v for k, v in topic.reader_options().items() if k != "startingOffsets"}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(MESSAGE_SCHEMA).options(**topic.reader_options()).format(topic.fmt).load(topic.path)


def read_topic_stream(spark: SparkSession, topic: TopicSettings) -> DataFrame:
    """Streaming read of the topic; with Kafka, the starting offset applies only when there is no checkpoint."""
    if topic.fmt == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**topic.reader_options()).load())
    read_topic(spark, topic)  # raises if nothing is there, where a stream over a pattern would stay empty
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**topic.reader_options()).format(topic.fmt)
    if topic.max_offsets_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_offsets_per_trigger))
    return reader.load(topic.path)


def publish_batch(records: DataFrame, topic: TopicSettings, batch_id: int) -> None:
    """Publishes ``value`` of each record with no key.

    In a folder topic the batch becomes ``batch_id=N`` (a replayed batch replaces itself) and each record gets a
    partition (its task), an offset unique within the batch and the append time.
    """
    if topic.fmt == "kafka":
        records.select("value").write.format("kafka").options(**topic.writer_options()).save()
        return
    landed = records.select(
        F.spark_partition_id().alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("broker_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value"),
        *[F.col(c) for c in records.columns if c not in ("value",)],
    )
    landed.write.mode("overwrite").format(topic.fmt).options(**topic.writer_options()).save(
        f"{topic.path.rstrip('/')}/batch_id={int(batch_id)}"
    )
