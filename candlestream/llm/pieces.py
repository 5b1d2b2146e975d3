"""Encoding texts piece by piece with a bounded memory of pieces seen before.

Byte-level tokenizers of this kind split a text into words before they merge anything, and no word spans certain places:
before white space that a visible character follows, behind such white space unless it is a space, and between a letter or
digit and a sign. Texts are cut there by array operations on their bytes, each different piece is encoded once, and the
ids are put together again: the result is that of the whole text.

Pieces are known by 64-bit hashes, of which two different pieces share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from .textblocks import SPACE, Block, per_text, span_hashes

#: Pieces that a worker remembers, at most; the older half is dropped beyond it, which changes speed but no result.
REMEMBERED = 1_000_000
#: Longer pieces, such as texts without any space, are encoded anew each time and not remembered.
LONG_PIECE = 64
CHUNK_BYTES = 1 << 20

_BYTE = np.arange(256)
_WORD = ((_BYTE | 32) >= ord("a")) & ((_BYTE | 32) <= ord("z")) | (_BYTE >= ord("0")) & (_BYTE <= ord("9"))
_SIGN = (_BYTE > 32) & (_BYTE < 127) & ~_WORD
#: First bytes of visible characters; all others, such as 0xC2 of a no-break space, are left uncut.
_VISIBLE = _WORD | _SIGN | (_BYTE >= 0xC3) & ~np.isin(_BYTE, [0xE1, 0xE2, 0xE3])


class Encoded(NamedTuple):
    """The ids of some texts, one after the other, and the number of each text's ids."""

    ids: np.ndarray
    sizes: np.ndarray


def piece_starts(block: Block) -> np.ndarray:
    """Where the pieces of a block begin; every text that is not empty begins one."""
    data = block.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    before_space = SPACE[data[:-1]] & _VISIBLE[data[1:]]
    filled = block.offsets[1:] > block.offsets[:-1]
    last = block.offsets[1:][filled] - 1
    before_space[last[last < len(before_space)]] = False  # the next byte is another text's
    cut[:-2] = before_space
    cut[1:-1] |= before_space & (data[:-1] != ord(" "))
    cut[1:-1] |= _WORD[data[:-1]] & _SIGN[data[1:]]
    cut[block.offsets[:-1][filled]] = True
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """Turns texts into token ids; ``encode_new`` gives the ids of pieces not yet remembered."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[np.ndarray]], dtype: type = np.int32) -> None:
        self.encode_new = encode_new
        self.dtype = dtype
        self.keys = np.zeros(0, dtype=np.uint64)  # sorted; the ids of a key are pool[first:first + size]
        self.first = self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=dtype)

    def encode(self, block: Block) -> Encoded:
        """The ids of each text of the block."""
        found = [self.chunk(block.data, *spans) for spans in self.chunks(block)]
        ids = np.concatenate([ids for ids, _ in found]) if found else np.zeros(0, dtype=self.dtype)
        return Encoded(ids, self.text_sizes(block, [sizes for _, sizes in found]))

    def count(self, block: Block) -> np.ndarray:
        """The number of ids of each text, without putting the ids together."""
        return self.text_sizes(block, [self.sizes(block.data, *spans)[0] for spans in self.chunks(block)])

    def chunks(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and ends of the pieces, in parts of about ``CHUNK_BYTES``."""
        if not len(block.data):
            return []
        starts = self.starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        cuts = np.unique(np.searchsorted(starts, np.arange(CHUNK_BYTES, len(block.data), CHUNK_BYTES)))
        return [part for part in zip(np.split(starts, cuts), np.split(ends, cuts)) if len(part[0])]

    def text_sizes(self, block: Block, sizes: list[np.ndarray]) -> np.ndarray:
        if not sizes:
            return np.zeros(block.rows, dtype=np.int64)
        return per_text(np.concatenate(sizes), np.searchsorted(self.starts, block.offsets))

    def sizes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """The number of ids of every piece; also which pieces are short, their places in the memory and long ones' ids."""
        short = ends - starts <= LONG_PIECE
        place = self.places(data, starts[short], ends[short])
        sizes = np.zeros(len(starts), dtype=np.int64)
        sizes[short] = self.size[place]
        long = []
        if not short.all():
            long = list(self.encode_new(texts_of(data, starts[~short], ends[~short])))
            sizes[~short] = [len(x) for x in long]
        return sizes, short, place, long

    def chunk(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes, short, place, long = self.sizes(data, starts, ends)
        begin = np.cumsum(sizes) - sizes
        ids = np.empty(int(sizes.sum()), dtype=self.dtype)
        shift = np.repeat(self.first[place] - begin[short], self.size[place])
        if long:
            taken = np.repeat(short, sizes)
            spots = np.flatnonzero(taken)
            ids[spots] = self.pool[spots + shift]
            ids[~taken] = np.concatenate(long)
        else:
            np.take(self.pool, np.arange(len(ids)) + shift, out=ids)
        return ids, sizes

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where in the memory each piece is, after adding those that were not."""
        if not len(starts):
            return np.zeros(0, dtype=np.int64)
        base, end = starts[0], ends[-1]
        hashes, = span_hashes(data[base:end], (starts - base, ends - base))
        different, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, different)
        new = np.ones(len(different), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != different[inside]
        if new.any():
            self.add(different[new], at[new], texts_of(data, starts[one[new]], ends[one[new]]))
            at = np.searchsorted(self.keys, different)
        return at[which]

    def add(self, keys: np.ndarray, at: np.ndarray, texts: list[str]) -> None:
        ids = list(self.encode_new(texts))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        firsts = len(self.pool) + np.cumsum(sizes) - sizes
        self.keys, self.first, self.size = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, firsts), (self.size, sizes)))
        self.pool = np.concatenate([self.pool, *ids]).astype(self.dtype, copy=False)

    def forget(self) -> None:
        """Drops the half of the pieces that came first."""
        border = int(np.median(self.first))
        kept = self.first >= border
        self.keys, self.first, self.size = self.keys[kept], self.first[kept] - border, self.size[kept]
        self.pool = self.pool[border:].copy()


def texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The pieces as text; only the bytes between the first and the last piece are copied."""
    if not len(starts):
        return []
    base = int(starts.min())
    raw = data[base:int(ends.max())].tobytes()
    return [raw[a:b].decode() for a, b in zip((starts - base).tolist(), (ends - base).tolist())]


def id_lists(encoded: Encoded) -> pa.ListArray:
    """The ids of each text as an Arrow list."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(encoded.sizes)), pa.int32()), pa.array(encoded.ids))
