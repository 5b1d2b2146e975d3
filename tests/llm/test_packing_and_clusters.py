"""Best-fit packing against a plain search of all open sequences, and vector clusters against plain Lloyd steps."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlestream.llm import bestfit_packing as packing
from candlestream.llm import jobs, token_files, vector_clusters
from candlestream.session import new_run_folder


@pytest.mark.parametrize("limit", [1, 5, 1000])
def test_open_bins_choose_the_fullest_that_fits(limit):
    deal = random.Random(limit)
    bins, free = packing.OpenBins(50, limit), {}
    for number in range(3000):
        size = deal.randrange(51)
        chosen, offset = bins.place(size)
        room = [space for space in free.values() if space >= size]
        if room:
            assert free[chosen] == min(room)
        else:
            assert chosen not in free and offset == 0
        assert offset == 50 - free.get(chosen, 50)
        free[chosen] = free.get(chosen, 50) - size
        if not free[chosen]:
            del free[chosen]
        if len(free) > limit:
            closed = min(free.values())
            candidates = [k for k, space in free.items() if space == closed]
            del free[next(k for k in candidates if not any(k in x for x in bins.bins))]
    with pytest.raises(ValueError):
        bins.place(51)


def test_sequences_hold_every_token_once(spark):
    # Made up for the test.
    texts = [None, "", " ", "word " * 3000, "日本語" * 900, *[f"some words {i} " * (i % 40) for i in range(400)], "same", "same"]
    docs = spark.createDataFrame([(i, x, 7) for i, x in enumerate(texts)], "doc_id long, text string, piece int")
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    folder = new_run_folder(spark, "pieces")
    content = token_files.read_tokenizer()
    packing.token_pieces(docs, content, end_id=2, capacity=100).write.parquet(folder)
    placed = packing.best_fit(spark.read.parquet(folder), ["doc_id", "piece"], capacity=100, pieces_per_task=300)
    rows = placed.toPandas()
    tokenizer = token_files.opened_tokenizer(content)
    total = 0
    for doc_id, found in rows.sort_values(["piece"]).groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        copies = 2 if doc_id == 3 else 1
        total += copies * len(ids)
        assert len(found) == copies * math.ceil(len(ids) / 100)
        for row in found.itertuples():
            assert np.frombuffer(row.tokens, "<u4").tolist() == ids[row.start:row.start + row.length]
        assert (found[found.piece > 0].length == 100).all()
    assert rows.length.sum() == total
    for _, found in rows.sort_values("offset").groupby("sequence_id"):
        assert found.offset.tolist() == [0, *found.length.cumsum().tolist()[:-1]] and found.length.sum() <= 100
    assert rows.sequence_id.nunique() <= 1.05 * total / 100
    whole = packing.sequences(placed).collect()
    assert sum(r.length for r in whole) == total and all(len(r.tokens) == 4 * r.length for r in whole)


def test_packing_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert packing.best_fit(none, ["doc_id", "piece"]).count() == 0


def plain_clusters(vectors: dict, first: list, rounds: int):
    """Every vector compared with every centroid."""
    centroids = [vectors[i] for i in first]

    def assign():
        found = {}
        for key, vector in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
            found[key] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [vectors[k] for k, (c, _) in found.items() if c == number]
            if members:
                centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


@pytest.mark.parametrize("spread", [0.01, 0.2, 40.0])
def test_clusters_equal_plain_steps(spark, spread):
    deal = random.Random(9)
    rows = {i: [float(np.float32(deal.gauss(deal.choice([-1, 1]) * spread, spread))) for _ in range(5)] for i in range(700)}
    rows |= {i: rows[0] for i in range(700, 760)}  # equal vectors, some of them first centroids
    rows |= {760: [1000.0, 0.0, -1000.0, 0.0, 0.5]}
    odd = {900: None, 901: [], 902: [1.0] * 4, 903: [1.0] * 6, 904: [1.0, None, 1.0, 1.0, 1.0],
           905: [float("nan")] * 5, 906: [1.0, float("inf"), 1.0, 1.0, 1.0]}
    table = spark.createDataFrame([(i, x, "x") for i, x in (rows | odd).items()],
                                  "vec_id long, embedding array<float>, cluster string").repartition(5)
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    found, centroids = vector_clusters.clusters(table, order, k=7, dimensions=5)
    whole = {i: [math.floor(64 * x) for x in vector] for i, vector in rows.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:7]
    expected, expected_centroids = plain_clusters(whole, first, 3)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == expected_centroids


def test_cluster_job_and_empty_table(spark):
    folder = new_run_folder(spark, "vectors")
    deal = random.Random(10)
    rows = [(i, [deal.gauss(0, 0.1) for _ in range(64)], 1) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    found = jobs.clustered_vectors(spark, folder).toPandas()
    assert len(found) == 300 and (found.inertia == found.distance.sum()).all()
    assert (found.groupby("cluster").distance.transform("sum") == found.cluster_inertia).all()
    assert found.groupby("cluster").centroid_sha256.nunique().eq(1).all()
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_clusters.clusters(empty, F.col("id"))[0].count() == 0
