"""Main text of web pages: flat text blocks, judged by a decision tree over their own and their neighbours' features.

A page is cut at block elements. Every block knows its number of words and its link density (the share of its words in
links), those of the blocks before and after it, and whether it lies inside an element for page furniture (menus,
headers, footers, sidebars, notices, adverts, forms, comments) or inside the article element. A small tree, grown from
a table of labelled blocks, decides which blocks are text.

Scripts, styles, drawings, controls, comments in the markup and titles never are; formulas are. Null, empty and
markup-only pages give an empty text; unclosed and truncated elements are read as far as they go. Repeated rows give
the same text.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .rows import append_struct
from .sample_pages import SAMPLE_PAGES

ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
#: Elements that are never text. The first kind hides all up to its end tag or, without one, the page's end; the second
#: kind only what an end tag closes, with elements of its own name inside. A self-closed tag of either is empty.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|iframe|textarea)(?=[\s/>]|\Z)(?:{ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(noscript|template|svg|select|button|object|annotation(?:-xml)?)(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>"
    rf"|>(?:[^<]++|<(?!/?\2[\s/>])|<\2(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|>(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>))*+</\2\s*>)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr "
                   # Formulas, and elements whose end tag is missing.
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics "
                   "noscript template svg select button object annotation annotation-xml".split())
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())
FURNITURE = frozenset("aside footer form nav".split())
#: Words in class, id or role that mark furniture; those of reader comments hold for everything inside.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies copyright dialog footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words that go with such names; inside an article, a name with any other word ("related-work") marks its subject.
FILLER_NAMES = frozenset(
    "area banner bar block body bottom box button buttons card cards column container content form frame group head inline "
    "inner item items left link links list main more news notice outer page panel post posts right row section site slot "
    "stories story text title top unit wrap wrapper".split())
COMMENT_NAMES = frozenset("comment comments commentlist discussion disqus replies reply respond".split())

MAX_DEPTH = 6
MIN_BLOCKS = 2


class TextBlock(NamedTuple):
    text: str
    words: int
    linked: int
    furniture: bool
    article: bool


class Container(NamedTuple):
    """An open element: its name, whether it is furniture (2: for all inside, 1: an article inside ends it), article."""

    name: str
    furniture: int
    article: bool


def entered(outer: Container, name: str, attributes: str) -> Container:
    """The state inside a container element that opens in ``outer``."""
    labels = [WORD.findall(label) for found in NAMED.findall(attributes) for label in "".join(found).lower().split()]
    named = {w for words in labels for w in words}
    if outer.article:
        marks = any(set(words) & FURNITURE_NAMES and set(words) <= FURNITURE_NAMES | FILLER_NAMES for words in labels)
    else:
        marks = bool(named & FURNITURE_NAMES)
    article = outer.article or name in ("article", "main")
    furniture = outer.furniture
    if name in ("article", "main", "body") and furniture < 2:
        furniture = 0
    elif name in FURNITURE or (name == "header" and not outer.article):
        furniture = 2
    elif marks and name != "body" and not (outer.article and name == "header"):
        furniture = max(furniture, 1)
    if named & COMMENT_NAMES and name != "body":
        furniture = 2
    return Container(name, furniture, article)


def text_blocks_of(html: str) -> list[TextBlock]:
    """The page's blocks in order, white space folded and character references decoded."""
    blocks: list[TextBlock] = []
    open_elements = [Container("", 0, False)]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            inside = open_elements[-1]
            blocks.append(TextBlock(" ".join(words), len(words), min(linked, len(words)), inside.furniture > 0,
                                    inside.article))
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += len(parts[-1].split()) if in_link else 0
        at = found.end()
        name = (found[4] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not found[3]
        elif name in ("br", "mtd"):
            parts.append(" ")
        elif name not in INLINE:
            close()
            in_link = False
            if name in CONTAINERS:
                if not found[3]:
                    open_elements.append(entered(open_elements[-1], name, found[5]))
                elif any(x.name == name for x in open_elements):
                    while open_elements.pop().name != name:
                        pass
    parts.append(html[at:])
    close()
    return blocks


def features(blocks: list[TextBlock]) -> np.ndarray:
    """One row per block: words and link density of the block, the one before and the one after, whether it is furniture
    or in the article, and whether it lies outside an article that the page has."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    marked = any(b.article and not b.furniture for b in blocks)
    place = np.array([(b.furniture, b.article, marked and not b.article) for b in blocks], dtype=float).reshape(-1, 3)
    return np.column_stack([own, np.vstack([edge, own[:-1]])[:len(own)], np.vstack([own[1:], edge])[:len(own)], place])


def grown(rows: np.ndarray, kept: np.ndarray, depth: int = 0):
    """A tree of (feature, limit, below, above) that splits where Gini impurity falls most; leaves are True or False."""
    best = None
    if depth < MAX_DEPTH and len(kept) >= 2 * MIN_BLOCKS and 0 < kept.sum() < len(kept):
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                below = rows[:, feature] < limit
                sides = kept[below], kept[~below]
                if min(map(len, sides)) >= MIN_BLOCKS:
                    impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in sides)
                    if best is None or impurity < best[0] - 1e-9:
                        best = impurity, feature, limit, below
    if best is None:
        return bool(kept.mean() >= 0.5)
    _, feature, limit, below = best
    return feature, limit, grown(rows[below], kept[below], depth + 1), grown(rows[~below], kept[~below], depth + 1)


def labelled_blocks(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of the labelled pages."""
    rows, labels = [], []
    for page in pages:
        blocks = text_blocks_of(page)
        kept = [b.text.startswith("+") for b in blocks]
        rows.append(features([b._replace(words=b.words - k) for b, k in zip(blocks, kept)]))
        labels += kept
    return np.vstack(rows), np.array(labels)


def is_text(tree, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, below, above = tree
        tree = below if row[feature] < limit else above
    return tree


def main_text(html: str | None, tree) -> str:
    """The blocks that the tree keeps, in page order, with an empty line between them."""
    blocks = text_blocks_of(html or "")
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks).tolist()) if is_text(tree, row))


def with_main_text(
    pages: DataFrame,
    html: str = "html",
    result: str = "main",
    keep: list[str] | None = None,
    labelled: list[str] = SAMPLE_PAGES,
) -> DataFrame:
    """``pages`` with a struct column ``result`` of the main ``text`` and its ``n_chars``."""
    at = pages.columns.index(html)
    tree = grown(*labelled_blocks(labelled))
    fields = StructType.fromDDL("text string, n_chars long")

    def extract(batch: pa.RecordBatch) -> pa.StructArray:
        texts = [main_text(x.as_py(), tree) for x in batch.column(at)]
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=fields.names)

    return append_struct(pages, result, fields, extract, keep)
