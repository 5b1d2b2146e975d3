"""Reading the fields of many bare Avro datums at once, by array operations over an Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Avro reads a long from at most ten bytes; the tenth may only carry bit 63.
VARINT_BYTES = 10


def _varints(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number at each position, where it ends, and whether the datum ends first or the number is too long."""
    number, stop = np.zeros(len(at), dtype=np.uint64), at.copy()
    bad, left = np.zeros(len(at), dtype=bool), np.arange(len(at))
    for k in range(VARINT_BYTES):
        spot = at[left] + k
        short = spot >= end[left]
        bad[left[short]] = True
        left, spot = left[~short], spot[~short]
        byte = data[spot].astype(np.uint64)
        number[left] |= (byte & np.uint64(127)) << np.uint64(7 * k)
        stop[left] = spot + 1
        left = left[byte > (127 if k < VARINT_BYTES - 1 else 1)]
        if not len(left):
            break
    bad[left] = True
    return number, stop, bad


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans, one after the other, and where each begins."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    return data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)], offsets


def _not_utf8(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows whose bytes are not UTF-8; only rows with a byte beyond ASCII are looked at."""
    wrong = np.zeros(len(offsets) - 1, dtype=bool)
    high = np.unique(np.searchsorted(offsets, np.flatnonzero(text > 127), side="right") - 1)
    for row in high:
        try:
            text[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8")
        except UnicodeDecodeError:
            wrong[row] = True
    return wrong


def read_fields(values: pa.BinaryArray, count: int) -> tuple[list[pa.Array], pa.Array]:
    """The first ``count`` strings of every datum, and why a datum does not decode (NULL where it does).

    A datum that does not decode gives NULL for every field; bytes after the last field are ignored.
    """
    given = values.is_valid().to_numpy(zero_copy_only=False)
    filled = pc.fill_null(values, b"")
    ends = np.frombuffer(filled.buffers()[1], dtype=np.int64 if pa.types.is_large_binary(filled.type) else np.int32)
    ends = ends[filled.offset:filled.offset + len(filled) + 1].astype(np.int64)
    data = np.frombuffer(filled.buffers()[2] or b"", dtype=np.uint8)
    at, end = ends[:-1].copy(), ends[1:]
    reason = np.full(len(values), None, dtype=object)
    reason[at == end] = "value is empty"
    reason[~given] = "value is NULL"
    good = given & (at < end)
    found = []
    for field in range(1, count + 1):
        rows = np.flatnonzero(good)
        number, start, bad = _varints(data, at[rows], end[rows])
        size = (number >> np.uint64(1)).astype(np.int64)
        negative = (number & np.uint64(1)) == 1
        over = size > end[rows] - start
        for wrong, why in ((over, "runs past the end"), (negative, "length negative"), (bad, "length truncated")):
            reason[rows[wrong]] = f"field {field} {why}"
        fits = ~(over | negative | bad)
        rows, start, size = rows[fits], start[fits], size[fits]
        text, offsets = _spans(data, start, start + size)
        wrong = _not_utf8(text, offsets)
        reason[rows[wrong]] = f"field {field} is not valid UTF-8"
        good[:] = False
        good[rows[~wrong]] = True
        at[rows] = start + size
        found.append((rows, text, offsets))
    columns = []
    for rows, text, offsets in found:
        size = np.zeros(len(values), dtype=np.int64)
        size[rows] = np.diff(offsets)
        if not good[rows].all():  # a later field failed: the row is NULL throughout
            size[~good] = 0
            kept = good[rows]
            text, _ = _spans(text, offsets[:-1][kept], offsets[1:][kept])
        places = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        mask = np.packbits(good, bitorder="little")
        columns.append(pa.Array.from_buffers(
            pa.string(), len(values), [pa.py_buffer(mask.tobytes()), pa.py_buffer(places.tobytes()),
                                       pa.py_buffer(text.tobytes())]))
    return columns, pa.array(reason, pa.string())
