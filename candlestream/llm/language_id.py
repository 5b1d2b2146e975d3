"""Language identification by rank order: a text's most frequent letter n-grams against each language's profile.

A profile lists a language's most frequent n-grams (one to three characters, words padded with a space) in order. A
text's own list is compared with it by the out-of-place distance: the sum over the text's n-grams of how far each lies
from its place in the profile, with a fixed penalty where the profile lacks it. The nearest profile names the language.

The nearest profile can still be far away. ``distance_limits`` learns how far labelled texts lie from theirs, by the number
of different n-grams; with these limits, a text in a language that no label teaches gives ``und`` too.

A text without a letter, an empty text and null give ``und`` with score 0. Equal distances go to the language that is
first in alphabetical order. Repeated rows get the same answer. Without any labelled text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import append_struct

PROFILE_SIZE = 300
UNKNOWN = "und"
CHAR_BITS = 21
BATCH_CHARS = 1 << 20
PREDICTION = "lang_pred string, score double"
#: How much farther than any labelled text of its size a text may lie from the nearest profile.
MARGIN = 1.15


class Profiles(NamedTuple):
    """``grams`` sorted by value; ``places[i, k]`` is the place of gram i in language k (``size`` if it lacks it)."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int


_letters = np.zeros(0, dtype=bool)


def letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text with one space for every run of other characters, none if no letter."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = codes[keep]
    return np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]]) if letter[0] else np.append(codes, np.uint64(32))


def ngrams(codes: np.ndarray) -> np.ndarray:
    """All one-, two- and three-character n-grams as whole numbers; those of spaces alone are left out."""
    bits = np.uint64(CHAR_BITS)
    pairs = (codes[:-1] << bits) | codes[1:]
    triples = (pairs[:-1] << bits) | codes[2:]
    middle = codes[1:-1] != 32
    return np.concatenate([codes[codes != 32], pairs[(codes[:-1] != 32) | (codes[1:] != 32)], triples[middle]])


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with their counts."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``docs``, from n-gram counts over all rows with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for name, codes in waiting.items():
                grams, n = counted(ngrams(np.concatenate(codes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

        waiting: dict[str, list[np.ndarray]] = {}
        held = 0
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1)):
                codes = letter_codes(value.as_py())
                if len(codes):
                    waiting.setdefault(name.as_py(), []).append(codes)
                    held += len(codes)
                if held > BATCH_CHARS:
                    yield from flush()
                    waiting, held = {}, 0
        yield from flush()

    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    rows = (
        docs.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
        .select("lang", "gram", "place")
        .collect()  # at most `size` rows for each language
    )
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.uint64))
    places = np.full((len(grams) + 1, len(languages)), size, dtype=np.int64)
    for r in rows:
        places[np.searchsorted(grams, np.uint64(r.gram)), languages.index(r.lang)] = r.place - 1
    return Profiles(languages, grams, places, size)


def distances(text: str | None, profiles: Profiles) -> tuple[np.ndarray, int]:
    """The out-of-place distance to every language and the number of n-grams compared; none for a text without letters."""
    codes = letter_codes(text or "")
    if not len(codes) or not profiles.languages:
        return np.zeros(0, dtype=np.int64), 0
    grams, n = counted(ngrams(codes))
    if len(n) > profiles.size:
        least = np.partition(n, len(n) - profiles.size)[len(n) - profiles.size]
        kept = n >= least
        grams, n = grams[kept], n[kept]
    order = np.argsort(-n, kind="stable")[:profiles.size]  # ties in n-gram order
    grams = grams[order]
    at = np.searchsorted(profiles.grams, grams)
    at[(at == len(profiles.grams)) | (profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != grams)] = len(
        profiles.grams)
    places = profiles.places[at]
    away = np.abs(places - np.arange(len(grams))[:, None])
    return np.where(places == profiles.size, profiles.size, away).sum(axis=0), len(grams)


def nearest_language(text: str | None, profiles: Profiles, limits: np.ndarray | None = None) -> tuple[str, float]:
    """The language with the least out-of-place distance; the score is how far the runner-up lies behind, 0 to 1."""
    distance, grams = distances(text, profiles)
    if not grams:
        return UNKNOWN, 0.0
    best = int(np.argmin(distance))
    if limits is not None and distance[best] > limits[grams.bit_length()] * grams * profiles.size:
        return UNKNOWN, 0.0
    if len(distance) == 1:
        return profiles.languages[best], 1.0
    second = np.partition(distance, 1)[1]
    return profiles.languages[best], float(1 - distance[best] / second) if second else 0.0


def distance_limits(docs: DataFrame, profiles: Profiles, text: str = "text", lang: str = "lang") -> np.ndarray:
    """For texts with up to 1, 3, 7, ... n-grams, the share of the greatest possible distance beyond which they are in no
    language of ``profiles``: ``MARGIN`` times the greatest of all labelled texts, and no limit where there are none."""
    table = docs.sparkSession.sparkContext.broadcast(profiles)
    sizes = profiles.size.bit_length() + 1

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(sizes)
        for batch in batches:
            for value in batch.column(0):
                distance, grams = distances(value.as_py(), table.value)
                if grams:
                    at = grams.bit_length()
                    found[at] = max(found[at], distance.min() / (grams * table.value.size))
        yield pa.RecordBatch.from_pydict({"size": np.arange(sizes), "away": found})

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text)
    rows = labelled.mapInArrow(farthest, "size long, away double").groupBy("size").agg(F.max("away").alias("away"))
    limits = np.ones(sizes)
    for row in rows.collect():  # one row per power of two
        if row.away:
            limits[row.size] = MARGIN * row.away
    return limits


def with_language(
    docs: DataFrame, profiles: Profiles, text: str = "text", result: str = "language", keep: list[str] | None = None,
    limits: np.ndarray | None = None,
) -> DataFrame:
    """``docs`` with a struct column ``result`` of the predicted language and its score, from whole texts alone."""
    at = docs.columns.index(text)
    table = docs.sparkSession.sparkContext.broadcast(profiles)
    fields = StructType.fromDDL(PREDICTION)

    def predict(batch: pa.RecordBatch) -> pa.StructArray:
        texts = pc.fill_null(batch.column(at), "")
        found = [nearest_language(x.as_py(), table.value, limits) for x in texts]
        languages, scores = zip(*found)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          names=fields.names)

    return append_struct(docs, result, fields, predict, keep)
