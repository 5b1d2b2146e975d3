"""Near-duplicate groups by SimHash fingerprints and an inverted index over their byte positions.

A text's fingerprint has a bit set where more than half of its shingle hashes have it set. Two fingerprints that
differ in at most d bits differ in at most d of their eight bytes, so they share at least 8 - d positional bytes. The
index therefore posts each different fingerprint under every choice of 8 - d positions together with the bytes there:
a pair meets in a posting list exactly if its tally of shared positional bytes reaches that minimum, and lists hold no
pair below it. Only the remaining d bytes vary within a list, so its size is bounded by 256**d whatever the input.
Lists verify the bit distance and return links of a spanning forest instead of all pairs; the forests of all lists
have the same connected components as all links.

Null, empty and blank texts have fingerprint zero and are linked like any other. Texts with fewer words than a shingle
are hashed whole. Equal fingerprints are grouped first, so copies do not multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import saved, smallest_reachable

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BYTES = 8
VOTE_ROWS = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(line, SEED)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
    stops = ends[shingle_words - 1:].tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTE_ROWS):
        bits = np.unpackbits(hashes[at:at + VOTE_ROWS].view(np.uint8).reshape(-1, BYTES), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, row_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["id", "fingerprint"])

    return docs.select(F.col(row_id).cast("long"), F.col(text)).mapInArrow(run, "id long, fingerprint long")


def posting_keys(fingerprint: Column, max_bits: int) -> Column:
    """An array with, for each choice of positions, the choice's number and the fingerprint's bytes there."""
    keys = []
    for number, chosen in enumerate(combinations(range(BYTES), BYTES - max_bits)):
        mask = sum(0xFF << (8 * i) for i in chosen)
        mask = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).cast("byte").alias("choice"),
                             fingerprint.bitwiseAND(F.lit(mask)).alias("shared")))
    return F.array(*keys)


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``max_bits`` differing bits that connect all values which such links can connect.

    Values are visited from one to the next nearest unvisited ones, each value once, so at most n - 1 links result.
    """
    left = np.sort(values)
    near, far = [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.bitwise_count(left ^ at) <= max_bits
            if close.any():
                found = left[close]
                near.append(np.full(len(found), at))
                far.append(found)
                frontier.extend(found)
                left = left[~close]
    empty = np.zeros(0, dtype=values.dtype)
    return np.concatenate([empty, *near]), np.concatenate([empty, *far])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between different values of ``fingerprint`` that connect all near ones."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            found = [forest(values[a:b], max_bits) for a, b in zip(ends[:-1], ends[1:])]
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        fingerprints.select("fingerprint", F.explode(posting_keys(F.col("fingerprint"), max_bits)).alias("key"))
        .groupBy("key.choice", "key.shared")
        .agg(F.collect_list("fingerprint").alias("members"))  # at most 256**max_bits different values
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(verify, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    row_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits (0 to 7; the index grows with the
    number of ways to choose that many of eight bytes).
    """
    marked = saved(with_fingerprint(docs, row_id, text, shingle_words))
    smallest = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = smallest_reachable(fingerprint_links(smallest.select("fingerprint"), max_bits))
    grouped = smallest.join(roots, smallest.fingerprint == roots.vertex, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owner = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(owner, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
