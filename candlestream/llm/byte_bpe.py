"""Byte-level BPE: encoding by recursive queries over token positions, decoding by ordered aggregation.

Spark deals out the documents. In each task DuckDB holds the merge table, and a recursive query works on one row per
token position of every new word: neighbours are joined with the merge table, each word's leftmost pair of least rank
is contracted, and words without such a pair drop out. A step of the query passes over the whole word, so words longer
than ``LONG_WORD`` bytes, such as lines without any break, take their pairs from a heap in the same order instead; their
cost grows nearly in proportion to their length. Ids are decoded in parts of ``DECODE_TOKENS``, whatever a text's length.

Null and empty texts have no ids and decode to nothing. Repeated rows get the same ids.
"""

from __future__ import annotations

import base64
import heapq
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .pieces import PieceEncoder, id_lists
from .textblocks import text_blocks

#: A text's words: contractions, letters, digits or other signs, each with at most one space before, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_WORD = 64
MERGED_AT_ONCE = 20_000
BLOCK_BYTES = 1 << 20
DECODE_TOKENS = 1 << 18

#: A row's spot is its word's number times 2**32 plus the token's place in the word.
MERGE_WORDS_SQL = """
WITH RECURSIVE merging(spot, id, step) AS (
    SELECT spot, id, 0 FROM tokens
    UNION ALL (
        WITH least AS (
            SELECT a.spot >> 32 AS word, min((m.merged_id::BIGINT << 32) | (a.spot & 4294967295)) AS best
            FROM merging a
            JOIN merging b ON b.spot = a.spot + 1
            JOIN merges m ON m.left_id = a.id AND m.right_id = b.id
            GROUP BY 1
        )
        SELECT spot - ((spot & 4294967295) > (best & 4294967295))::INT,
               CASE WHEN (spot & 4294967295) = (best & 4294967295) THEN (best >> 32)::INT ELSE id END,
               step + 1
        FROM merging JOIN least ON word = spot >> 32
        WHERE (spot & 4294967295) <> (best & 4294967295) + 1
    )
), final AS (
    SELECT spot >> 32 AS word, max(step) AS step FROM merging GROUP BY 1
)
SELECT m.spot, m.id FROM merging m JOIN final f ON f.word = m.spot >> 32 AND f.step = m.step ORDER BY m.spot
"""

DECODE_SQL = """
SELECT t.row, string_agg(v.piece, '' ORDER BY t.place) AS decoded
FROM tokens t JOIN vocabulary v ON v.id = t.id GROUP BY t.row ORDER BY t.row
"""


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    rows = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def connected() -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    db.execute("SET threads = 1")
    db.execute("SET memory_limit = '250MB'")
    db.execute(f"SET temp_directory = '{tempfile.gettempdir()}'")  # the task's own scratch folder
    return db


def load(db: duckdb.DuckDBPyConnection, name: str, **columns) -> None:
    db.register("loaded", pa.table(columns))
    db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
    db.unregister("loaded")


class Merger:
    """One worker's DuckDB connection with the merge table, made from a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = token_ranks(rank_file)
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.words = regex.compile(PATTERN)
        self.encoder = PieceEncoder(self.encode_pieces)
        parts = [
            (left, right, rank)
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        left, right, merged = np.array(parts, dtype=np.int32).reshape(-1, 3).T
        self.db = connected()
        load(self.db, "merges", left_id=left, right_id=right, merged_id=merged)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of every word, each merged by itself."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        number = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(number)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        spot, ids = (number << 32) | place, self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        load(self.db, "tokens", spot=spot, id=ids)
        spot, ids = map(np.asarray, self.db.execute(MERGE_WORDS_SQL).fetchnumpy().values())
        return np.split(ids.astype(np.int32), np.searchsorted(spot >> 32, np.arange(1, len(words))))

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word: the leftmost pair of least rank is the top of a heap of all pairs.

        Tokens are known by where they begin; ``ends`` has where they end. A pair on the heap is out of date if one of its
        tokens has changed since.
        """
        n = len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n))

        def pair(left: int) -> tuple[int, int, int, int] | None:
            right = ends[left]
            rank = self.ranks.get(word[left:ends[right]]) if right < n else None
            return None if rank is None else (rank, left, right, ends[right])

        heap = [found for i in range(n - 1) if (found := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right] = end, -1
            before[end] = left
            for start in (before[left], left):
                if start >= 0 and (found := pair(start)):
                    heapq.heappush(heap, found)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at:ends[at]]])
            at = ends[at]
        return np.array(ids, dtype=np.int32)

    def encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts, each cut into words; a word that is a token needs no merging."""
        cut = [[word.encode() for word in self.words.findall(text)] for text in texts]
        known = {word: np.array([self.ranks[word]], dtype=np.int32) if word in self.ranks else None
                 for word in set().union(*cut)}
        some = [word for word, ids in known.items() if ids is None and len(word) <= LONG_WORD]
        for at in range(0, len(some), MERGED_AT_ONCE):
            known.update(zip(some[at:at + MERGED_AT_ONCE], self.merge(some[at:at + MERGED_AT_ONCE])))
        known.update((word, self.merge_long(word)) for word, ids in known.items() if ids is None)
        return [known[words[0]] if len(words) == 1 else np.concatenate([known[word] for word in words]) for words in cut]


class Decoder:
    """One worker's DuckDB connection with the bytes of every id."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = token_ranks(rank_file)
        self.db = connected()
        load(self.db, "vocabulary", id=np.array(list(ranks.values()), dtype=np.int32), piece=[x.hex() for x in ranks])

    def decode(self, lists: pa.ListArray) -> list[bytes]:
        """The bytes of every list of ids."""
        ends = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[ends[0]:ends[-1]]
        lengths = np.diff(ends)
        row = np.repeat(np.arange(len(lengths)), lengths)
        parts: list[list[bytes]] = [[] for _ in lengths]
        for at in range(0, len(ids), DECODE_TOKENS):
            some = slice(at, at + DECODE_TOKENS)
            load(self.db, "tokens", row=row[some], place=np.arange(len(ids[some])), id=ids[some])
            for number, text in self.db.execute(DECODE_SQL).fetchall():
                parts[number].append(bytes.fromhex(text))
        return [b"".join(x) for x in parts]


@lru_cache(maxsize=1)
def merger(rank_file: bytes) -> Merger:
    """The worker's connection, kept from task to task."""
    return Merger(rank_file)


@lru_cache(maxsize=1)
def decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def encode(
    docs: DataFrame, rank_file: bytes, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_id`` and ``ids`` (array of int) of every row's whole text."""
    table = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merger(table.value).encoder
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([ids, id_lists(encoder.encode(block))], names=[row_id, "ids"])

    source = docs.select(row_id, text)
    return source.mapInArrow(run, T.StructType([source.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with the bytes that ``ids`` stand for, as ``decoded`` (replacing a column so named)."""
    table = encoded.sparkSession.sparkContext.broadcast(rank_file)
    source = encoded.drop("decoded")
    at = source.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, lists = 0, batch.column(at)
            ends = lists.offsets.to_numpy()
            while first < batch.num_rows:
                stop = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODE_TOKENS, side="right")) - 1)
                part = batch.slice(first, stop - first)
                found = decoder(table.value).decode(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                                 names=[*batch.schema.names, "decoded"])
                first = stop

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField("decoded", T.BinaryType())]))
