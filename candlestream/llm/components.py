"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's checkpoint folder, so that a lost executor costs no earlier step."""
    context = df.sparkSession.sparkContext
    folder = work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def _only_stars(links: DataFrame) -> bool:
    """Whether every vertex either has one link to a smaller one, or only links from larger ones."""
    ends = links.select(F.col("high").alias("vertex"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    tangled = (
        ends.groupBy("vertex").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        .where("up > 0 and up + down > 1")
    )
    return tangled.limit(1).count() == 0


def smallest_reachable(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every vertex of an edge its ``root``, the smallest vertex that it can reach (columns ``vertex``, ``root``).

    Each step links the neighbours of a vertex to the smallest of them: first the larger neighbours, then the smaller
    ones. Both keep the components and end in one star per component, after a number of steps that grows with the
    logarithm of the graph. Only one yes or no a step passes the driver. Loops and repeated edges do no harm.
    """
    links = saved(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct())
    while not _only_stars(links):
        both = links.union(links.select("low", "high")).toDF("vertex", "near")
        least = both.groupBy("vertex").agg(F.min("near").alias("least"))
        large = (
            both.join(least, "vertex").where("near > vertex")
            .select(F.col("near").alias("high"), F.least("least", "vertex").alias("low")).distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        links = saved(
            small.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(lowest.select("high", F.col("least").alias("low"))).distinct())
    roots = links.select(F.col("high").alias("vertex"), F.col("low").alias("root"))
    return roots.union(links.select("low", "low").distinct())
