"""Unbroken runs of topic offsets, and the messages missing between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per block; a topic partition is worked on block by block, so that a busy one is spread over many tasks.
BLOCK_OFFSETS = 1_000_000


def runs_in_blocks(messages: DataFrame, block_offsets: int) -> DataFrame:
    """The unbroken runs inside each block: their ends, and the last offset before them in the same block."""
    in_block = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    previous = F.lag("msg_offset").over(in_block)
    starts = (previous.isNull() | (previous < F.col("msg_offset") - 1)).cast("long")  # a copy starts no run
    return (
        messages.select("msg_partition", F.expr(f"msg_offset div {block_offsets}").alias("block"), "msg_offset",
                        "broker_time")
        .withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_block))
        .groupBy("msg_partition", "block", "run")
        .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
             F.min_by("broker_time", "msg_offset").alias("first_time"),
             F.max_by("broker_time", "msg_offset").alias("last_time"))
        .withColumn("before", F.lag("last_offset").over(Window.partitionBy("msg_partition", "block").orderBy("run")))
    )


def offset_runs(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per unbroken run of offsets in each topic partition, with the number of offsets missing before it.

    Messages equal in partition and offset count once, and order does not matter. Runs are found per block of offsets.
    A run that reaches into later blocks is put together from one summary row per block: the last run of each block
    either starts there or goes on from the block before. Only these summaries are ordered per topic partition.
    """
    runs = runs_in_blocks(messages, block_offsets)
    blocks = runs.groupBy("msg_partition", "block").agg(
        F.min("first_offset").alias("first"), F.max("last_offset").alias("last"),
        F.max("first_offset").alias("last_run"))
    by_block = Window.partitionBy("msg_partition").orderBy("block")
    earlier = F.lag("last").over(by_block)
    goes_on = F.coalesce(F.col("earlier") == F.col("first") - 1, F.lit(False))
    own_start = F.when(~(goes_on & (F.col("last_run") == F.col("first"))), F.col("last_run"))
    carried = F.last("own_start", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    borders = (
        blocks.withColumn("earlier", earlier).withColumn("own_start", own_start)
        .select("msg_partition", "block", "earlier", F.when(goes_on, carried).alias("carried"))
    )
    is_first = F.col("before").isNull()
    whole = runs.join(borders, ["msg_partition", "block"]).select(
        "msg_partition", "first_offset", "last_offset", "first_time", "last_time",
        F.when(is_first, F.coalesce("carried", "first_offset")).otherwise(F.col("first_offset")).alias("start"),
        F.coalesce(F.col("first_offset") - F.coalesce("before", "earlier") - 1, F.lit(0)).alias("missing"))
    return (
        whole.groupBy("msg_partition", "start")
        .agg(F.max("last_offset").alias("last_offset"), F.min_by("first_time", "first_offset").alias("first_time"),
             F.max_by("last_time", "last_offset").alias("last_time"),
             F.min_by("missing", "first_offset").alias("missing_before"))
        .select("msg_partition", F.col("start").alias("first_offset"), "last_offset", "first_time", "last_time",
                "missing_before")
    )
