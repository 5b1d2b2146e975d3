"""Sequences of a fixed token capacity by bounded-space online best fit.

Documents become pieces of at most ``capacity`` tokens: only a longer document is cut, into full pieces behind a first one
that holds the rest. Pieces are dealt to tasks by their key, some ten thousand each. A task keeps at most ``OPEN_BINS``
sequences open, in a bitset with one bit per free space: the lowest set bit that is large enough is the best fit, and when
one sequence too many is open, the fullest closes. Each Arrow batch arrives with its longest pieces first, so that the
short ones fill what the long ones leave.

No piece is dropped. A null or empty text is its end id alone; repeated rows are packed as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textblocks import text_blocks
from .token_files import BLOCK_BYTES, piece_encoder, with_end

CAPACITY = 1024
OPEN_BINS = 8192
PIECES_PER_TASK = 32_768
#: Pieces in one Arrow batch of tokens.
PIECES_AT_ONCE = 4096


def piece_lengths(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the length of every piece of texts with so many tokens."""
    pieces = -(-sizes // capacity)
    text = np.repeat(np.arange(len(sizes)), pieces)
    lengths = np.full(len(text), capacity)
    lengths[np.cumsum(pieces) - pieces] = sizes - (pieces - 1) * capacity
    return text, lengths


def token_pieces(
    docs: DataFrame, tokenizer_file: bytes, end_id: int, row_id: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """``row_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``tokens`` (its ids as
    little-endian unsigned 32-bit numbers) of every piece of every row, ``end_id`` behind each text's ids."""
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_file)
    source = docs.select(row_id, text)
    schema = T.StructType([source.schema[0], *T.StructType.fromDDL(
        "piece int, start long, length long, tokens binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(table.value)
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, sizes = with_end(encoder.encode(block), end_id)
                row, lengths = piece_lengths(sizes, capacity)
                ends = np.append(0, np.cumsum(lengths))
                start = ends[:-1] - (np.cumsum(sizes) - sizes)[row]
                piece = np.arange(len(row)) - np.searchsorted(row, row)
                for at in range(0, len(row), PIECES_AT_ONCE):
                    part = slice(at, min(at + PIECES_AT_ONCE, len(row)))
                    bounds = ends[part.start:part.stop + 1]
                    offsets = (4 * (bounds - bounds[0])).astype(np.int32)
                    tokens = pa.Array.from_buffers(pa.binary(), part.stop - at, [
                        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids[bounds[0]:bounds[-1]].astype("<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row[part] + block.first)), pa.array(piece[part], pa.int32()),
                         pa.array(start[part]), pa.array(lengths[part]), tokens], names=schema.names)

    return source.mapInArrow(run, schema)


class OpenBins:
    """The open sequences of a task by free space; bit ``f`` of ``free`` is set while one with ``f`` free is open."""

    def __init__(self, capacity: int, limit: int = OPEN_BINS) -> None:
        self.capacity, self.limit = capacity, limit
        self.free = self.opened = self.open = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def take(self, space: int) -> int:
        """Removes an open sequence with so much free space."""
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of this size goes into and its offset there."""
        if size > self.capacity:
            raise ValueError(f"a piece of {size} tokens does not fit into {self.capacity}")
        large_enough = self.free >> size
        if large_enough:
            space = size + (large_enough & -large_enough).bit_length() - 1
            chosen = self.take(space)
        else:
            space, chosen = self.capacity, self.opened
            self.opened += 1
        rest = space - size
        if rest:
            self.free |= 1 << rest
            self.bins[rest].append(chosen)
            self.open += 1
            if self.open > self.limit:
                self.take((self.free & -self.free).bit_length() - 1)
        return chosen, self.capacity - space


def best_fit(
    pieces: DataFrame, key: list[str], length: str = "length", capacity: int = CAPACITY, open_bins: int = OPEN_BINS,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``; a null length counts as zero.

    ``key`` names columns that tell the rows apart; rows equal in them may trade places. ``pieces`` is read twice, so
    costly ones should be stored first.
    """
    tasks = max(1, pieces.count() // pieces_per_task)
    at = pieces.columns.index(length)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch.column(at).fill_null(0).to_numpy()
            order = np.argsort(-sizes, kind="stable")
            placed = np.empty((len(sizes), 2), dtype=np.int64)
            placed[order] = np.array([bins.place(size) for size in sizes[order].tolist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], names=schema.names)

    mixed = F.xxhash64(*key)  # an order of arrival that does not depend on which task sent a row first
    return pieces.repartition(tasks, *key).sortWithinPartitions(mixed, *key, length).mapInArrow(run, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from placed pieces with their ``tokens``; at most ``capacity`` pieces each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda so_far, part: F.concat(so_far, part["tokens"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("tokens"))
