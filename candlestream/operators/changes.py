"""Change feed of the keyed assets table: what each write batch inserted or really changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.schema import ASSETS_SCHEMA

#: Columns whose values make a row a different one; the processing clock alone does not.
COMPARED = [name for name in ASSETS_SCHEMA.fieldNames() if name not in ("id", "consumed_at")]


def digest(columns: list[str]) -> Column:
    """128 bits that are equal for equal rows (NULL equals NULL, NaN equals NaN); hashes skip NULLs, so these count."""
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts))


def asset_changes(batches: DataFrame, since: int | None = None) -> DataFrame:
    """One row per stored row that has no earlier row of its id or differs from it in a value.

    ``batches`` holds ``id``, ``batch_id`` and the asset columns; rows equal in both are copies and count once. With
    ``since``, only changes of later batches are returned. Rows are compared by digest in one window per id, and rows
    of batches up to ``since`` travel to it as digest and name only, so a reader that follows the feed does not move
    the history's values again.
    """
    wanted = F.lit(True) if since is None else F.col("batch_id") > since
    rows = batches.select(
        "id", "batch_id", digest(COMPARED).alias("digest"), F.col("asset_name").alias("name"),
        F.when(wanted, F.struct(*COMPARED)).alias("row"))
    before = Window.partitionBy("id").orderBy("batch_id")
    previous = F.lag(F.struct("batch_id", "digest", "name")).over(before)
    changed = (
        F.col("previous").isNull()
        | ((F.col("previous.batch_id") < F.col("batch_id")) & (F.col("previous.digest") != F.col("digest")))
    )
    return (
        rows.withColumn("previous", previous).where(F.col("row").isNotNull() & changed)
        .select("id", "batch_id", F.when(F.col("previous").isNull(), "insert").otherwise("update").alias("change"),
                F.col("previous.name").alias("previous_asset_name"), "row.*")
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``table`` after the latest change of every id; ``consumed_at`` is not part of the feed."""
    columns = ["id", *COMPARED]
    old = table.select(F.lit(None).cast("bigint").alias("batch_id"), *columns)
    latest = F.max_by(F.struct(*COMPARED), F.struct("batch_id"))
    merged = old.unionByName(changes.select("batch_id", *columns)).groupBy("id").agg(latest.alias("row"))
    return merged.select("id", "row.*")
