"""Texts of Arrow batches as flat byte buffers, so that words and lines of many texts are handled by array operations.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``. Hashes are 64-bit polynomial hashes over random byte
codes with fixed seeds: equal spans have equal hashes in every task, and different spans collide with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_CODES = np.random.default_rng(20250106).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


class Block(NamedTuple):
    """Some rows of a batch: the UTF-8 bytes of their texts, one after the other, and where each text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word spans of a block; the words of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in blocks of about ``max_bytes`` (a longer text is a block of its own); null counts as empty."""
    texts = pc.fill_null(texts, "")
    large = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64 if large else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield Block(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


def words_of(block: Block) -> Words:
    inside = ~SPACE[block.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = block.offsets[1:] > block.offsets[:-1]
    first, last = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    begin = np.flatnonzero(starts)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, block.offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each pair of span starts and ends, the 64-bit hashes of those byte spans."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return [mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
            for starts, ends in spans]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact sums of whole numbers (or flags) over each text's range of ``values``."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_of_each(bounds: np.ndarray) -> np.ndarray:
    """The text index of every item, given each text's range of items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
