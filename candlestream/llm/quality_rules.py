"""Document quality rules: base counts, then a hashed n-gram likelihood ratio between trusted and raw text.

Words and word pairs of all documents are hashed into a fixed number of buckets. Two multinomials over the buckets,
one of trusted documents and one of the whole corpus, give every bucket a log-likelihood ratio; a document's score is
the mean ratio of its n-grams, so it does not grow with length. Ratios are stored as whole numbers, so a score does not depend on how rows are split.

Null or empty texts have no words and fail the base rules. Repeated rows are judged alike. Without trusted documents
every ratio is zero and only the base rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import append_struct
from .textblocks import SPACE, Block, Words, mixed, per_text, span_hashes, text_blocks, text_of_each, words_of

BUCKETS = 1 << 17
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Mean log ratio under which a document is rejected.
THRESHOLD = -0.08
SCALE = 1 << 20
#: Added to both counts of a bucket, so that n-grams too rare to tell anything, in a corpus of any size, count as neutral.
PRIOR_COUNT = 100

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, score double")


def ngram_buckets(hashes: np.ndarray, words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and of each word with the next one (-1 at the last word of a text)."""
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    single = (hashes >> shift).astype(np.int64)
    pairs = np.full(len(hashes), -1, dtype=np.int64)
    if len(hashes) > 1:
        pairs[:-1] = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) >> shift
        ends = words.bounds[1:][words.bounds[1:] > words.bounds[:-1]] - 1
        pairs[ends] = -1
    return single, pairs


def repeated_lines(block: Block, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, counted per text."""
    if not len(words.starts):
        return np.zeros(block.rows, dtype=np.int64)
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    stops = np.append(starts[1:], len(block.data))
    stops = stops - (block.data[stops - 1] == 0x0A)
    worded = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[worded], stops[worded]
    owner = np.searchsorted(block.offsets, starts, side="right") - 1
    (hashes,) = span_hashes(block.data, (starts, stops))
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][1:][same], minlength=block.rows)


def repeated_words(hashes: np.ndarray, words: Words, rows: int) -> np.ndarray:
    """Words that lie in a window of eight words found more than once in the text, counted per text."""
    if len(hashes) < WINDOW:
        return np.zeros(rows, dtype=np.int64)
    owner = text_of_each(words.bounds)
    n = len(hashes) - WINDOW + 1
    window = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        window *= np.uint64(0x9E3779B97F4A7C15)
        window += hashes[k:k + n]
    window = mixed(window + mixed(owner[:n].astype(np.uint64) + np.uint64(1)))
    whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    window = window[whole]
    ordered = np.sort(window)
    repeats = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeats):
        return np.zeros(rows, dtype=np.int64)
    at = np.minimum(np.searchsorted(repeats, window), len(repeats) - 1)
    found = whole[repeats[at] == window]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return per_text(np.cumsum(edges[:-1]) > 0, words.bounds)


def corpus_ratios(docs: DataFrame, text: str, trusted: str, buckets: int = BUCKETS) -> np.ndarray:
    """The log ratio of each n-gram bucket, trusted against all documents, from counts over every document.

    ``trusted`` is a boolean column. Tasks send one row per bucket; the result has ``buckets`` whole numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            flags = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            for block in text_blocks(batch.column(0)):
                words = words_of(block)
                (hashes,) = span_hashes(block.data, (words.starts, words.ends))
                single, pairs = ngram_buckets(hashes, words, buckets)
                good = flags[block.first:block.first + block.rows][text_of_each(words.bounds)]
                for part, chosen in ((single, good), (pairs[pairs >= 0], good[pairs >= 0])):
                    sums[0] += np.bincount(part, minlength=buckets)
                    sums[1] += np.bincount(part[chosen], minlength=buckets)
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x[seen]) for x in sums)],
                                         names=["bucket", "n", "n_trusted"])

    counts = (
        docs.select(F.col(text), F.col(trusted))
        .mapInArrow(count, "bucket long, n long, n_trusted long")
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
        .toArrow()  # one row per bucket
    )
    raw, good = np.zeros(buckets), np.zeros(buckets)
    at = counts["bucket"].to_numpy()
    raw[at], good[at] = counts["n"].to_numpy(), counts["n_trusted"].to_numpy()
    if not good.sum():
        return np.zeros(buckets, dtype=np.int64)
    expected = good * (raw.sum() / good.sum())
    return np.round(np.log((expected + PRIOR_COUNT) / (raw + PRIOR_COUNT)) * SCALE).astype(np.int64)


def judge_block(block: Block, ratios: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The columns of ``VERDICT`` for the texts of one block."""
    words = words_of(block)
    (hashes,) = span_hashes(block.data, (words.starts, words.ends))
    n_words = np.diff(words.bounds)
    chars = per_text(~SPACE[block.data] & ~CONTINUATION[block.data], block.offsets)
    symbols = per_text(SYMBOL[block.data], block.offsets)
    repeats = repeated_words(hashes, words, block.rows)
    single, pairs = ngram_buckets(hashes, words, len(ratios))
    total = per_text(ratios[single] + np.where(pairs >= 0, ratios[pairs], 0), words.bounds)
    grams = np.maximum(2 * n_words - 1, 1)
    score = total / grams / SCALE
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    lines = repeated_lines(block, words)
    return [n_words, chars, symbols, lines, repeats, failed, ~failed & (score >= threshold), score]


def quality_verdicts(
    docs: DataFrame,
    ratios: np.ndarray,
    text: str = "text",
    result: str = "quality",
    threshold: float = THRESHOLD,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with a struct column ``result`` of counts, ``base_failed``, ``score`` and the verdict ``kept``."""
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(VERDICT)
    at = docs.columns.index(text)
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batch: pa.RecordBatch) -> pa.StructArray:
        parts = [judge_block(block, table.value, threshold) for block in text_blocks(batch.column(at))]
        columns = [np.concatenate(column) for column in zip(*parts)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=fields.names)

    return append_struct(docs, result, fields, judge, keep)
