"""Text quality by nearest-neighbour voting in a latent-semantic space.

Texts are counted as hashed byte trigrams, weighted by how rare a trigram is, and projected on the leading singular
directions of a bounded sample of labelled texts. Trigrams do not show a word said over and over, so the share of words
that repeat the word before joins the vector as a further direction. The sample's vectors and labels are sent to every task, which compares
every document with all of them, block by block, by exact cosine. The most similar neighbours vote with their
similarity as weight; the score is the share of label 1.

A text without a trigram (null, empty, under three bytes) has no neighbours and gets the sample's share of label 1.
Repeated rows get the same score. Without labelled texts every score is 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import append_struct
from .textblocks import Block, per_text, span_hashes, text_blocks, words_of

#: Labelled texts that the neighbours are taken from, at most, for each label.
NEIGHBOURS_PER_LABEL = 1500
FEATURES = 4096
DIMENSIONS = 48
VOTERS = 15
#: Similarities are raised to this power as weights, so that near neighbours outvote distant ones.
SHARPNESS = 8
DECISION = 0.3
#: Length of the direction for repeated words, where the latent-semantic vector has length 1.
REPEAT_WEIGHT = 2.0
ROWS_AT_ONCE = 512
PREDICTION = "score double, predicted int"


class Neighbours(NamedTuple):
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def trigram_counts(block: Block) -> np.ndarray:
    """Counts of hashed byte trigrams, one row per text."""
    data = block.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros((block.rows, FEATURES), dtype=np.float32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    owner = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    inside = owner[:-2] == owner[2:]
    cells = owner[:-2][inside] * FEATURES + bucket[inside]
    return np.bincount(cells, minlength=block.rows * FEATURES).reshape(block.rows, FEATURES).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * rarity)


def repeated_share(block: Block) -> np.ndarray:
    """The share of each text's words that equal the word before them."""
    words = words_of(block)
    (hashes,) = span_hashes(block.data, (words.starts, words.ends))
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.bounds[:-1][words.bounds[:-1] < words.bounds[1:]]] = False
    return per_text(same, words.bounds) / np.maximum(np.diff(words.bounds), 1)


def embedded(counts: np.ndarray, repeated: np.ndarray, rarity: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Unit vectors of texts: their latent-semantic direction and their share of repeated words."""
    latent = unit_rows(weighted(counts, rarity) @ directions)
    return unit_rows(np.column_stack([latent, REPEAT_WEIGHT * repeated]).astype(np.float32))


def leading_directions(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(7).standard_normal((matrix.shape[1], min(dimensions + 8, *matrix.shape)))
    basis = basis.astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, turn = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dimensions]


def labelled_sample(labelled: DataFrame, row_id: str, label: str, per_label: int = NEIGHBOURS_PER_LABEL) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of the id (columns ``sample_id`` and ``label``)."""
    rows = labelled.select(F.col(row_id).alias("sample_id"), F.col(label).cast("int").alias("label"))
    parts = [rows.where(F.col("label") == value).orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_label)
             for value in (0, 1)]
    return parts[0].union(parts[1])


def fit_neighbours(texts: list[str], labels: list[int], shares: tuple[float, float]) -> Neighbours | None:
    """Vectors of the labelled texts. ``shares`` are the frequencies of labels 0 and 1 among all labelled rows; they
    weight the votes, since the sample holds rare labels more often."""
    if not texts:
        return None
    blocks = list(text_blocks(pa.array(texts, pa.string())))
    counts = np.concatenate([trigram_counts(block) for block in blocks])
    repeated = np.concatenate([repeated_share(block) for block in blocks])
    rarity = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    directions = leading_directions(weighted(counts, rarity), DIMENSIONS)
    labels = np.asarray(labels, dtype=np.float32)
    held = np.array([(labels == 0).mean(), (labels == 1).mean()])
    weights = (np.asarray(shares) / np.where(held > 0, held, 1))[labels.astype(int)].astype(np.float32)
    return Neighbours(rarity, directions, embedded(counts, repeated, rarity, directions), labels, weights)


def vote(block: Block, near: Neighbours) -> np.ndarray:
    """The score of every text of the block."""
    base = float((near.labels * near.weights).sum() / near.weights.sum())
    vectors = embedded(trigram_counts(block), repeated_share(block), near.rarity, near.directions)
    scores = np.full(block.rows, base)
    voters = min(VOTERS, len(near.labels))
    for at in range(0, block.rows, ROWS_AT_ONCE):
        part = vectors[at:at + ROWS_AT_ONCE]
        likeness = part @ near.vectors.T
        best = np.argpartition(-likeness, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(likeness, best, axis=1), 0) ** SHARPNESS * near.weights[best]
        total = weight.sum(axis=1)
        seen = total > 0
        scores[at:at + len(part)][seen] = ((weight * near.labels[best]).sum(axis=1)[seen] / total[seen])
    return np.clip(scores, 0, 1)


def with_quality_score(
    docs: DataFrame, near: Neighbours | None, text: str = "text", result: str = "quality", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a struct column ``result`` of the score of label 1 and the decision, from whole texts alone."""
    at = docs.columns.index(text)
    table = docs.sparkSession.sparkContext.broadcast(near)
    fields = StructType.fromDDL(PREDICTION)

    def predict(batch: pa.RecordBatch) -> pa.StructArray:
        if table.value is None:
            scores = np.zeros(batch.num_rows)
        else:
            scores = np.concatenate([vote(block, table.value) for block in text_blocks(batch.column(at))])
        decided = (scores >= DECISION).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(decided)], names=fields.names)

    return append_struct(docs, result, fields, predict, keep)
