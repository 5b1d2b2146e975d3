"""Data-quality and feed-health reports over the stored assets table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.functions.timebuckets import DAY, HOUR, MINUTE, floor_time, plus_seconds, seconds_between
from candlestream.schema import TYPED_COLUMNS

# The columns that make two stored rows the same update; id and consumed_at are given by the store.
CONTENT_COLUMNS = tuple(c for c in TYPED_COLUMNS if c not in ("id", "consumed_at"))

# Percentile accuracy: ranks are within n / accuracy of the exact ones.
PERCENTILE_ACCURACY = 2_000


def _gt(a: Column, b: Column) -> Column:
    """a > b, false when either side is NaN (Spark orders NaN above every number)."""
    return (a > b) & ~F.isnan(a) & ~F.isnan(b)


def candle_sanity_check(updates: DataFrame) -> DataFrame:
    """One row per stored update and candle rule it breaks: missing_price, range, negative, close_time, late."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    all_prices = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    out_of_range = _gt(lo, h) | _gt(lo, o) | _gt(o, h) | _gt(lo, c) | _gt(c, h)
    zero = F.lit(0.0)
    negative = (
        _gt(zero, F.col("volume").cast("double"))
        | _gt(zero, F.col("quote_volume").cast("double"))
        | (F.col("trades") < F.lit(0))
    )
    bad_close_time = F.col("close_time") != plus_seconds("timestamp", 59)
    late = F.col("collected_at") > plus_seconds("close_time", HOUR)
    rules = F.array(
        F.when(c.isNull() | F.col("timestamp").isNull(), F.lit("missing_price")),
        F.when(all_prices & out_of_range, F.lit("range")),
        F.when(negative, F.lit("negative")),
        F.when(F.coalesce(bad_close_time, F.lit(False)), F.lit("close_time")),
        F.when(F.coalesce(late, F.lit(False)), F.lit("late")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return updates.select("id", "asset_name", F.explode(broken).alias("rule")).select("id", "rule", "asset_name")


def late_updates(updates: DataFrame, lateness_seconds: int = HOUR) -> DataFrame:
    """Updates collected more than ``lateness_seconds`` after their candle closed."""
    late = F.col("collected_at") > plus_seconds("close_time", lateness_seconds)
    return updates.where(late).select(
        "id",
        "asset_name",
        "timestamp",
        "close_time",
        "collected_at",
        F.floor(seconds_between("close_time", "collected_at")).cast("bigint").alias("delay_seconds"),
    )


def _copy_groups(updates: DataFrame) -> DataFrame:
    """Groups of rows equal outside id and consumed_at; NULL equals NULL and NaN equals NaN in Spark's grouping.

    The groups are aggregated before anything is joined, so even a group holding a large share of the table is
    reduced map-side to one row per task.
    """
    return updates.groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("group_first_id")
    )


def duplicate_updates(updates: DataFrame) -> DataFrame:
    """Every member of a group of two or more identical updates, with the group's smallest id and size."""
    groups = _copy_groups(updates).where(F.col("copies") >= 2)
    on = [updates[c].eqNullSafe(groups[c]) for c in CONTENT_COLUMNS]
    return updates.join(groups, on, "inner").select(updates["id"], "group_first_id", "copies")


def dedup_updates(updates: DataFrame) -> DataFrame:
    """One row per group of identical updates: the member with the smallest id, every column as stored."""
    first = F.min(F.struct(*[F.col(c) for c in TYPED_COLUMNS]))
    return updates.groupBy(*CONTENT_COLUMNS).agg(first.alias("r")).select("r.*")


def _percentiles(values: Column, qs: tuple[float, ...]) -> Column:
    return F.percentile_approx(values, list(qs), PERCENTILE_ACCURACY)


def ingest_delay_percentiles(updates: DataFrame) -> DataFrame:
    """Per asset, approximate p50, p90 and p99 of the seconds from collection to storage, exact min and max."""
    d = seconds_between("collected_at", "consumed_at")
    rows = updates.where(F.col("collected_at").isNotNull() & F.col("consumed_at").isNotNull())
    agg = rows.withColumn("d", d).groupBy("asset_name").agg(
        F.count(F.lit(1)).alias("n"),
        _percentiles(F.col("d"), (0.5, 0.9, 0.99)).alias("p"),
        F.min("d").alias("min_delay"),
        F.max("d").alias("max_delay"),
    )
    return agg.select(
        "asset_name", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
        "min_delay", "max_delay",
    )


def collection_delay_percentiles(updates: DataFrame) -> DataFrame:
    """Per asset, approximate percentiles of the seconds from a candle's end to the arrival of its closing update."""
    rows = updates.where(
        (F.col("is_closed") == F.lit(True)) & F.col("collected_at").isNotNull() & F.col("close_time").isNotNull()
    )
    agg = rows.withColumn("d", seconds_between("close_time", "collected_at")).groupBy("asset_name").agg(
        F.count(F.lit(1)).alias("n"),
        _percentiles(F.col("d"), (0.5, 0.9, 0.99)).alias("p"),
        F.max("d").alias("max_delay"),
    )
    return agg.select(
        "asset_name", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"),
        "max_delay",
    )


def approx_price_quantiles(updates: DataFrame) -> DataFrame:
    """Per asset and UTC day of the candle, approximate quartiles of the update closes, exact extremes."""
    rows = updates.where(F.col("timestamp").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))
    agg = rows.withColumn("day", floor_time("timestamp", DAY)).groupBy("asset_name", "day").agg(
        F.count(F.lit(1)).alias("n"),
        _percentiles(F.col("close"), (0.25, 0.5, 0.75)).alias("q"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return agg.select(
        "asset_name", "day", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "min_close", "max_close",
    )


def approx_distinct_candles(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per asset, the exact number of updates and a HyperLogLog estimate of the distinct candle starts."""
    return (
        updates.where(F.col("timestamp").isNotNull())
        .groupBy("asset_name")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.approx_count_distinct("timestamp", rsd).cast("bigint").alias("candles"),
        )
    )


def ingest_throughput(updates: DataFrame, lateness_seconds: int = HOUR) -> DataFrame:
    """Per minute of processing time: updates stored, distinct assets, and rows collected over an hour earlier."""
    late = F.col("collected_at") < F.timestamp_micros(
        F.unix_micros("consumed_at") - F.lit(lateness_seconds * 1_000_000)
    )
    return (
        updates.withColumn("minute", floor_time("consumed_at", MINUTE))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_distinct("asset_name").alias("assets"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        )
    )
