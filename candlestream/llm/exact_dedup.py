"""Exact duplicate removal with radix tries, on texts compared without white space.

Every task first folds equal texts of a batch into one, so a text that makes up a large share of all rows reaches the
next step as a few rows. The folded texts are then dealt out by length and content hash. Each partition inserts its
texts, byte for byte, into one compressed radix trie whose terminal nodes hold the owner: the row with the most code
points in its original text, then the smallest id. Texts arrive in byte order, so every subtree beside the path of the
latest text is finished; when the trie grows beyond its memory, finished subtrees leave it as results. At last each
document looks up its owner by the text's digest.

Null counts as the empty text. Every row is returned, dropped ones too; repeated rows of one id form a group, and a row
without an id comes after all others of its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"


#: Memory of the trie's edges and nodes at which finished subtrees leave it.
HELD_BYTES = 32 << 20
NODE_BYTES = 500


def place(chars: int, row_id: int | None) -> tuple:
    """Sorts the rows of one text; the first is the owner."""
    return -chars, row_id is None, row_id or 0


class RadixTrie:
    """A compressed trie of byte strings; each terminal node holds [code points, id, rows] of the best row so far."""

    def __init__(self) -> None:
        self.root: list = [{}, None]
        self.held = 0

    def add(self, key: bytes, chars: int, row_id: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            edge = node[0].get(key[at])
            if edge is None:
                leaf = [{}, None]
                node[0][key[at]] = (key[at:], leaf)
                self.held += len(key) - at + NODE_BYTES
                node, at = leaf, len(key)
                break
            label, child = edge
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            shared = shared_length(label, key[at:at + len(label)])
            split = [{label[shared]: (label[shared:], child)}, None]
            node[0][key[at]] = (label[:shared], split)
            self.held += NODE_BYTES
            node, at = split, at + shared
        best = node[1]
        if best is None:
            node[1] = [chars, row_id, rows]
        else:
            if place(chars, row_id) < place(*best[:2]):
                best[:2] = chars, row_id
            best[2] += rows

    def take(self, latest: bytes | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Removes the stored strings but ``latest``; gives each one's SHA-256 digest, owner and number of rows.

        A shared edge is hashed once for all strings below it. The path to ``latest`` stays, so that later strings can
        still join it.
        """
        off = -1
        stack = [(hashlib.sha256(), self.root, off if latest is None else 0)]
        while stack:
            state, node, at = stack.pop()
            edges, best = node
            if best is not None and (at == off or at < len(latest)):
                yield state.digest(), best[1], best[2]
                node[1] = None
            for first, (label, child) in list(edges.items()):
                below = state.copy()
                below.update(label)
                if at != off and latest.startswith(label, at):
                    stack.append((below, child, at + len(label)))
                else:
                    stack.append((below, child, off))
                    del edges[first]
                    self.held -= len(label) + NODE_BYTES


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def squeezed(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, SPACES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([hashlib.sha256(squeezed(x.as_py())).digest() for x in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "digest"])


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch, with its best row and its number of rows."""
    for batch in batches:
        best: dict[bytes, list[int]] = {}
        for row_id, text, chars in zip(batch.column(0).to_pylist(), batch.column(1),
                                       pc.utf8_length(batch.column(1)).to_pylist()):
            held = best.setdefault(squeezed(text.as_py()), [-1, 0, 0])
            if held[0] < 0 or place(chars or 0, row_id) < place(*held[:2]):
                held[0], held[1] = chars or 0, row_id
            held[2] += 1
        keys = list(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), *(pa.array(list(x), pa.int64()) for x in zip(*best.values()))],
            names=["squeezed", "chars", "id", "n"])


def trie_owners(batches: Iterator[pa.RecordBatch], held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """Owners of the texts of a partition in byte order, through one trie that sheds its finished subtrees."""

    def made(found: list[tuple[bytes, int | None, int]]) -> pa.RecordBatch:
        digests, ids, sizes = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())],
            names=["digest", "keep_id", "group_size"])

    trie, limit = RadixTrie(), held_bytes
    for batch in batches:
        for key, chars, row_id, n in zip(*(batch.column(i).to_pylist() for i in range(4))):
            trie.add(key, chars, row_id, n)
            if trie.held > limit:
                done = list(trie.take(key))
                if done:
                    yield made(done)
                limit = max(held_bytes, 2 * trie.held)  # a text longer than the limit is not walked at every step
    rest = list(trie.take())
    if rest:
        yield made(rest)


def text_owners(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each different text: its digest, the id of the row that stays and the number of rows."""
    return (
        docs.select(F.col(row_id).cast("long"), F.col(text))
        .mapInArrow(_folded, "squeezed binary, chars long, id long, n long")
        .repartition(F.octet_length("squeezed"), F.xxhash64("squeezed")).sortWithinPartitions("squeezed")
        .mapInArrow(trie_owners, "digest binary, keep_id long, group_size long")
    )


def exact_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, the row that stays, its group's size, whether it is kept, and the text's digest."""
    digests = docs.select(F.col(row_id).cast("long"), F.col(text)).mapInArrow(_digests, "id long, digest binary")
    return digests.join(text_owners(docs, row_id, text), "digest").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
