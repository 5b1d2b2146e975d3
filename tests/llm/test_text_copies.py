"""Exact and near copies against plain versions, with copies in bulk, blank texts and chains of links."""

import hashlib
import random
import re

import pandas as pd
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from candlestream.llm import exact_dedup, jobs, simhash_dedup
from candlestream.llm.components import smallest_reachable

SPACE = re.compile(r"[\x20\x09-\x0D]")


@pytest.fixture(scope="module")
def texts() -> list:
    """Made up for the test: random words, many copies, copies with other white space and near copies."""
    deal = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(deal.choices(words, k=deal.choice([1, 2, 5, 60, 400]))) for _ in range(80)]
    near = [x + " more" for x in base[:40]]
    return [None, "", " \n", "A a", "a A", *base, *near, *["hot copy"] * 200, *[x.replace(" ", "\n\t") for x in base[:30]]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, 0, "k") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, keep_id string").repartition(5)


def test_exact_copies_equal_grouping_of_squeezed_texts(docs, texts):
    plain = pd.DataFrame({"id": range(len(texts)), "text": [SPACE.sub("", x or "") for x in texts],
                          "order": [-len(x or "") for x in texts]}).sort_values(["text", "order", "id"])
    plain["keep_id"] = plain.groupby("text").id.transform("first")
    plain["group_size"] = plain.groupby("text").id.transform("size")
    plain = plain.set_index("id").sort_index()
    found = exact_dedup.exact_duplicates(docs).toPandas().set_index("id").sort_index()
    assert found.keep_id.tolist() == plain.keep_id.tolist()
    assert found.group_size.tolist() == plain.group_size.tolist()
    assert found.kept.tolist() == (plain.index == plain.keep_id).tolist()
    assert found.text_sha256.tolist() == [hashlib.sha256(x.encode()).hexdigest() for x in plain.text]


def test_trie_splits_edges_and_keeps_the_best_row():
    trie = exact_dedup.RadixTrie()
    keys = [b"", b"road", b"roads", b"ro", b"river", b"road", b"x" * 100_000, b"x" * 99_999]
    for row_id, key in enumerate(keys):
        trie.add(key, 9 - row_id if key == b"road" else 1, row_id, 1)
    owners = {b"": (0, 1), b"road": (1, 2), b"roads": (2, 1), b"ro": (3, 1), b"river": (4, 1), b"x" * 100_000: (6, 1),
              b"x" * 99_999: (7, 1)}
    assert trie.held < 100_000 + 20 * exact_dedup.NODE_BYTES  # the two long strings share their edge
    assert {digest: (row_id, n) for digest, row_id, n in trie.take()} == {
        hashlib.sha256(key).digest(): found for key, found in owners.items()}
    assert trie.held == 0


def test_finished_subtrees_leave_the_trie_and_no_row_is_lost():
    deal = random.Random(8)
    openings = [bytes(deal.choices(b"abc", k=400)) for _ in range(20)]
    keys = sorted(deal.choice(openings)[:deal.randint(0, 400)] + bytes(deal.choices(b"ab", k=3)) for _ in range(5000))
    rows = [(key, 5, deal.choice([None, *range(50)]), 1) for key in keys]
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i:i + 700])], names=["k", "c", "i", "n"])
               for i in range(0, len(rows), 700)]
    found = list(exact_dedup.trie_owners(iter(batches), held_bytes=20_000))
    assert len(found) > 10  # subtrees left before the end
    owners: dict = {}
    for key, _, row_id, _ in rows:
        best, n = owners.get(key, (None, 0))
        owners[key] = (row_id if best is None else min(best, best if row_id is None else row_id), n + 1)
    assert sorted((x["digest"], x["keep_id"], x["group_size"]) for batch in found for x in batch.to_pylist()) == sorted(
        (hashlib.sha256(key).digest(), *best) for key, best in owners.items())


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_comparing_all_pairs(docs, texts):
    prints = [plain_fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash_dedup.near_duplicates(docs).toPandas().sort_values("id")
    assert found.fingerprint.tolist() == [f"{x:016x}" for x in prints]
    assert found.component_id.tolist() == group


def test_links_across_all_byte_positions(spark):
    deal = random.Random(3)
    base = [deal.getrandbits(64) for _ in range(40)]
    near = [x ^ (1 << deal.randrange(64)) ^ (1 << deal.randrange(64)) for x in base]
    signed = [x - (1 << 64) if x >= 1 << 63 else x for x in {*base, *near}]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"))
    roots = smallest_reachable(links).toPandas()
    root = dict(zip(roots.vertex, roots.root))
    for a, b in zip(base, near):
        a, b = (x - (1 << 64) if x >= 1 << 63 else x for x in (a, b))
        assert a == b or root[a] == root[b]


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.vertex: r.root for r in smallest_reachable(chain).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}
    assert smallest_reachable(chain.where("a < 0")).count() == 0


def test_empty_tables(docs):
    assert exact_dedup.exact_duplicates(docs.where("doc_id < 0")).count() == 0
    assert simhash_dedup.near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_stages_keep_one_row_of_each_text_whatever_the_ids(spark):
    # Made up for the test: a row loaded twice, two texts under one id, and rows without an id.
    rows = [(1, "loaded twice"), (1, "loaded twice"), (2, "a copied line"), (3, "a copied line"), (3, "only here"),
            (None, "no id at all"), (None, "no id at all"), (None, "a copied line"), (9, "longer  with space"),
            (4, "longer with space"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(1, "loaded twice"), (2, "a copied line"), (3, "only here"), (9, "longer  with space"),
            (None, "no id at all"), (None, None)]
    found = jobs.without_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(kept, key=str)
    near = [(4, "longer with space") if row_id == 9 else (row_id, text) for row_id, text in kept]
    assert sorted(map(tuple, jobs.without_near_copies(spark, docs, "").collect()), key=str) == sorted(near, key=str)
