"""Clusters of vectors around centroids, with a file of vector approximations that spares most exact distances.

Components become whole numbers, ``floor(scale * x)``, so that distances and means are exact. Every dimension is cut into
16 cells at quantiles of a bounded sample, and a vector is also stored as its cells, four bits a dimension. For each
centroid a table gives the least and the greatest squared distance from any cell; their sums over all dimensions bound the
distance of a vector. Only where the bounds of several centroids overlap is the full vector compared, and only with those.
New means need all components, so each round also reads them once; only one row per centroid and task is shuffled.

Vectors of another length, or with a component that is null, not finite or beyond ``LARGEST`` (its squares would not fit
a long), are left out. Equal vectors share a cluster; repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import saved

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
DIMENSIONS = 64
LARGEST = 2.0**20
CELLS = 16
#: Vectors from which the cell borders are taken; borders change the speed, never a result.
SAMPLE = 2048
BLOCK_ROWS = 4096


class Cells:
    """Cell borders per dimension: cell ``i`` of a dimension holds the whole numbers from ``low[i]`` to ``high[i]``."""

    def __init__(self, sample: np.ndarray) -> None:
        marks = np.quantile(sample, np.linspace(0, 1, CELLS + 1), axis=0, method="nearest").T
        self.low = marks[:, :-1].copy()
        self.high = np.maximum(marks[:, 1:] - 1, self.low)
        self.high[:, -1] = marks[:, -1]

    def approximate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two cells a byte, and whether a vector lies within all of its cells (others have no bounds)."""
        cells = np.stack([np.searchsorted(low, x, side="right") - 1 for low, x in zip(self.low, vectors.T)], axis=1)
        cells = np.clip(cells, 0, CELLS - 1)
        dims = np.arange(vectors.shape[1])
        inside = ((self.low[dims, cells] <= vectors) & (vectors <= self.high[dims, cells])).all(axis=1)
        cells = np.pad(cells, ((0, 0), (0, vectors.shape[1] % 2)))
        return (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.uint8), inside

    def bounds(self, centroids: np.ndarray) -> np.ndarray:
        """For every pair of dimensions and byte of cells, the least, then the greatest squared distances to the
        centroids."""
        low, high = self.low[:, :, None], self.high[:, :, None]
        middle = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - middle, middle - high), 0) ** 2
        greatest = np.maximum(np.abs(low - middle), np.abs(high - middle)) ** 2
        single = np.concatenate([least, greatest], axis=2)
        if len(single) % 2:
            single = np.concatenate([single, np.zeros_like(single[:1])])
        pairs = single[::2, :, None, :] + single[1::2, None, :, :]
        return pairs.reshape(len(pairs), CELLS * CELLS, -1)


def nearest(
    vectors: np.ndarray, cells: np.ndarray, inside: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """The nearest centroid of every vector, the first of equally near ones."""
    k = len(centroids)
    sums = np.zeros((len(vectors), 2 * k), dtype=np.int64)
    for table, column in zip(bounds, cells.T):
        sums += table[column]
    possible = (sums[:, :k] <= sums[:, k:].min(axis=1, keepdims=True)) | ~inside[:, None]
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    exact = np.full((len(open_rows), k), np.iinfo(np.int64).max)
    exact[row, centroid] = ((vectors[open_rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
    found[open_rows] = exact.argmin(axis=1)
    return found


def whole_vectors(rows: DataFrame, row_id: str, vector: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` as whole numbers, of the rows that take part."""
    values = F.col(vector).cast("array<double>")
    fits = F.forall(values, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return rows.where((F.size(vector) == dimensions) & fits).select(
        F.col(row_id).alias("id"), F.transform(values, lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))


def matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of stored batches with their vectors, cells and whether the cells bound them."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            cells = np.frombuffer(b"".join(part.column(2).to_pylist()), dtype=np.uint8).reshape(part.num_rows, -1)
            yield part, matrix(part.column(1)), cells, part.column(3).to_numpy(zero_copy_only=False)


def with_cells(vectors: DataFrame, borders: Cells) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, inside = borders.approximate(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([row.tobytes() for row in cells]), pa.array(inside)],
                    names=["id", "vector", "cells", "inside"])

    return vectors.mapInArrow(run, f"id {vectors.schema[0].dataType.simpleString()}, vector array<int>, cells binary, "
                                   "inside boolean")


def cluster_sums(stored: DataFrame, borders: Cells, centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """Number and component sums of the vectors nearest to each centroid that has any."""
    bounds = borders.bounds(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for _, vectors, cells, inside in blocks(batches):
            found = nearest(vectors, cells, inside, centroids, bounds)
            counts += np.bincount(found, minlength=len(centroids))
            for cluster in np.unique(found):
                sums[cluster] += vectors[found == cluster].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(centroids)), pa.int32()),
                                          "n": counts, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = stored.mapInArrow(run, "cluster int, n long, sums array<long>").where("n > 0")
    totals = parts.groupBy("cluster").agg(
        F.sum("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]))
    return [tuple(row) for row in totals.collect()]  # one row per centroid


def assigned(stored: DataFrame, borders: Cells, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and the squared ``distance`` of every vector to its centroid."""
    bounds = borders.bounds(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors, cells, inside in blocks(batches):
            found = nearest(vectors, cells, inside, centroids, bounds)
            distance = ((vectors - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    return stored.mapInArrow(run, f"id {stored.schema[0].dataType.simpleString()}, cluster int, distance long")


def clusters(
    rows: DataFrame, seed_order: Column, row_id: str = "vec_id", vector: str = "embedding", k: int = CLUSTERS,
    rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector (``id``, ``cluster``, ``distance``) and the centroids.

    The first ``k`` vectors by ``seed_order``, a column over ``id``, are the first centroids. Each round moves every
    centroid that has vectors to their mean, rounded down; at the end vectors are assigned once more.
    """
    whole = whole_vectors(rows, row_id, vector, dimensions)
    sample = np.array([row.vector for row in whole.orderBy(seed_order, "id", "vector").limit(max(SAMPLE, k)).collect()],
                      dtype=np.int64)
    if not len(sample):
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), sample
    borders, centroids = Cells(sample), sample[:k].copy()
    stored = saved(with_cells(whole, borders))
    for _ in range(rounds):
        for cluster, n, sums in cluster_sums(stored, borders, centroids):
            centroids[cluster] = [total // n for total in sums]
    return saved(assigned(stored, borders, centroids)), centroids


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """The SHA-256 of each centroid's components as decimal numbers joined by commas."""
    return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
