"""Token ids of a corpus as Arrow files of equal-length sequences with masks, open to random access without copying.

Documents are dealt out by ranges of their id and sorted, so the files together hold all ids in ascending id order.
Each task writes one pair of files: ``sequences``, whose record batches have fixed-size lists ``ids`` and ``mask``
(false only behind a file's last token), and ``documents``, with every document's first position and length. A list of
the finished files, one row each, names what belongs to the corpus, so files of lost or repeated tasks are ignored.

A null or empty text is its end id alone. Rows with equal ids are ordered by text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pieces import Encoded, PieceEncoder
from .textblocks import text_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
BLOCK_BYTES = 2 << 20
ENCODED_AT_ONCE = 4096
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])
FILES = "path string, first_id long, n_docs long, n_tokens long"


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """The tokenizer file's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def opened_tokenizer(tokenizer_file: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: bytes) -> PieceEncoder:
    """The worker's encoder, kept from task to task. Ids take two bytes each where the vocabulary allows."""
    tokenizer = opened_tokenizer(tokenizer_file)
    dtype = id_type(tokenizer.get_vocab_size())

    def encode_new(texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            for found in tokenizer.encode_batch_fast(texts[at:at + ENCODED_AT_ONCE], add_special_tokens=False):
                yield np.array(found.ids, dtype=dtype)

    return PieceEncoder(encode_new, dtype)


def with_end(encoded: Encoded, end_id: int) -> Encoded:
    """The same ids with ``end_id`` behind those of every text."""
    return Encoded(np.insert(encoded.ids, np.cumsum(encoded.sizes), end_id), encoded.sizes + 1)


def id_type(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def token_counts(docs: DataFrame, tokenizer_file: bytes, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row_id`` and ``n_tokens``, the number of ids of every row's whole text without an end id."""
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(table.value)
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(encoder.count(block))],
                    names=[row_id, "n_tokens"])

    source = docs.select(row_id, text)
    return source.mapInArrow(run, T.StructType([source.schema[0], T.StructField("n_tokens", T.LongType())]))


class SequenceWriter:
    """Writes a stream of ids as fixed-size lists; only one record batch is held in memory."""

    def __init__(self, store: fs.FileSystem, path: str, dtype: type, length: int) -> None:
        self.length, self.rest = length, np.zeros(0, dtype=dtype)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        step = self.length * BATCH_SEQUENCES
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            self.write(ids[at:at + step], step)
        self.rest = ids[whole:].copy()

    def write(self, ids: np.ndarray, size: int) -> None:
        mask = np.arange(size) < len(ids)
        padded = np.zeros(size, dtype=ids.dtype)
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self.write(self.rest, -(-len(self.rest) // self.length) * self.length)
        self.file.close()
        self.sink.close()


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: bytes,
    end_id: int,
    row_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Writes the ids of ``docs`` under ``folder`` and returns the list of files, itself kept there as Parquet.

    ``folder`` must be one that all executors reach.
    """
    table = docs.sparkSession.sparkContext.broadcast(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        total = n_docs = 0
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                if writer is None:
                    encoder = piece_encoder(table.value)
                    store, base = fs.FileSystem.from_uri(folder)
                    name = f"{base}/{uuid.uuid4().hex}"
                    store.create_dir(base, recursive=True)
                    writer = SequenceWriter(store, f"{name}.sequences.arrow", encoder.dtype, length)
                    index_sink = store.open_output_stream(f"{name}.documents.arrow")
                    index = pa.ipc.new_file(index_sink, DOCUMENTS)
                    first_id = batch.column(0)[block.first].as_py()
                ids, sizes = with_end(encoder.encode(block), end_id)
                writer.add(ids)
                index.write_batch(pa.record_batch(
                    [batch.column(0).slice(block.first, block.rows), pa.array(total + np.cumsum(sizes) - sizes),
                     pa.array(sizes)], schema=DOCUMENTS))
                total += int(sizes.sum())
                n_docs += block.rows
        if writer is not None:
            writer.close()
            index.close()
            index_sink.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [name.removeprefix(base + "/")], "first_id": [first_id], "n_docs": [n_docs],
                 "n_tokens": [total]})

    (
        docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(run, FILES)
        .write.parquet(f"{folder}/files")
    )
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files under ``folder``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (the ids as little-endian unsigned 32-bit numbers)."""
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))  # a row a file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from documents_of(store, f"{base}/{path}", start)

    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, tokens binary")


def opened(store: fs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    """The file for random access; a local one is mapped into memory, so its lists are read in place."""
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else
                            store.open_input_file(path))


def documents_of(store: fs.FileSystem, path: str, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one pair of files, cut from its sequences."""
    sequences, index = (opened(store, f"{path}.{kind}.arrow") for kind in ("sequences", "documents"))
    loaded, at = {}, 0
    for number in range(index.num_record_batches):
        rows = index.get_batch(number)
        first, size = rows.column(1).to_numpy(), rows.column(2).to_numpy()
        step = sequences.get_batch(0).column(0).type.list_size * BATCH_SEQUENCES
        wanted = range(int(first[0]) // step, int(first[-1] + size[-1] - 1) // step + 1)
        loaded = {i: loaded[i] if i in loaded else sequences.get_batch(i).column(0).flatten().to_numpy()
                  for i in wanted}
        ids = np.concatenate(list(loaded.values())).astype("<u4")
        at = wanted[0] * step
        ends = 4 * np.append(first - at, first[-1] + size[-1] - at)
        tokens = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32).tobytes()),
                                                                  pa.py_buffer(ids.tobytes())])
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(first + start), rows.column(2), tokens],
                                         names=["doc_id", "start", "n_tokens", "tokens"])
