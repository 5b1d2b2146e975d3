"""Padding-optimal length buckets and token-budget batches.

Documents become sequences of at most ``max_length`` tokens; a longer document is cut into full pieces and a rest, so
no token is lost. The histogram of all sequence lengths (at most ``max_length`` rows) goes through a dynamic program
that places the bucket boundaries where total padding is least. Inside a bucket every sequence is padded to the
boundary, and batches take as many sequences as the token budget allows.

Null and negative lengths count as zero; such documents give no sequence row unless ``keep_empty`` asks for one of
zero tokens in batch 0 of bucket 0. Ties are numbered by id, so the result does not depend on how rows are split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import saved

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65536
#: Lanes into which a bucket's rows are dealt for numbering, so that no task sorts a whole bucket.
LANES = 256


def optimal_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The bucket boundaries (largest length of each bucket) with the least total padding.

    ``best[j]`` is the least padded total over the first j lengths; a bucket over lengths i..j-1 costs the last length
    times its number of sequences. One pass for each further bucket tries every last cut with array operations.
    """
    order = np.argsort(lengths)
    size = np.asarray(lengths, dtype=np.int64)[order]
    before = np.concatenate([[0], np.cumsum(np.asarray(counts, dtype=np.int64)[order])])
    n = len(size)
    best = np.concatenate([[0], size * before[1:]]).astype(np.float64)
    cuts = []
    for _ in range(min(buckets, n) - 1):
        cut = np.zeros(n + 1, dtype=np.int64)
        improved = best.copy()
        for j in range(1, n + 1):
            cost = best[:j] + float(size[j - 1]) * (before[j] - before[:j])
            cut[j] = np.argmin(cost)
            improved[j] = cost[cut[j]]
        cuts.append(cut)
        best = improved
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(int(size[j - 1]))
            j = int(cut[j])
    if j:
        ends.append(int(size[j - 1]))
    return sorted(ends)


def sequences(docs: DataFrame, row_id: str, length: Column, max_length: int, keep_empty: bool) -> DataFrame:
    """``id``, ``piece``, ``start`` and ``n_tokens`` of every sequence."""
    total = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    last = F.greatest(F.ceil(total / max_length) - 1, F.lit(0 if keep_empty else -1)).cast("long")
    pieces = docs.select(F.col(row_id).alias("id"), total.alias("total"), last.alias("last")).where("last >= 0")
    return pieces.select("id", "total", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("piece")).select(
        "id", "piece", (F.col("piece") * max_length).alias("start"),
        F.least(F.lit(max_length), F.col("total") - F.col("piece") * max_length).alias("n_tokens"))


def pack(
    docs: DataFrame,
    length: Column,
    row_id: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    keep_empty: bool = True,
) -> DataFrame:
    """One row per sequence: id, piece, start, n_tokens, bucket_length, batch (numbered in its bucket) and padding."""
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one sequence of the greatest length")
    # The lengths are read twice; written once, texts need not be measured again.
    rows = saved(sequences(docs, row_id, length, max_length, keep_empty))
    lanes = rows.withColumn("lane", F.pmod(F.xxhash64("id", "piece"), F.lit(LANES)))
    histogram = rows.groupBy("n_tokens").count().collect()  # one row per length, at most max_length + 1
    filled = [(r.n_tokens, r["count"]) for r in histogram if r.n_tokens]
    ends = optimal_boundaries(*map(list, zip(*filled)), buckets) if filled else []
    bucket = F.lit(0)
    for end in reversed(ends):
        bucket = F.when(F.col("n_tokens") <= end, end).otherwise(bucket)
    bucket = F.when(F.col("n_tokens") == 0, 0).otherwise(bucket).cast("long")
    lanes = lanes.withColumn("bucket_length", bucket)
    in_lane = Window.partitionBy("bucket_length", "lane").orderBy("id", "piece")
    sizes = lanes.groupBy("bucket_length", "lane").count()
    before = Window.partitionBy("bucket_length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("bucket_length", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    capacity = F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1)))
    return (
        lanes.withColumn("place", F.row_number().over(in_lane) - 1)
        .join(F.broadcast(firsts), ["bucket_length", "lane"])  # at most buckets * LANES rows
        .select("id", "piece", "start", "n_tokens", "bucket_length",
                F.when(F.col("bucket_length") == 0, 0)
                .otherwise(F.floor((F.col("first") + F.col("place")) / capacity)).cast("long").alias("batch"),
                (F.col("bucket_length") - F.col("n_tokens")).alias("padding"))
    )
