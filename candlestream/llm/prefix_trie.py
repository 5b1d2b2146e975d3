"""The trie of conversations by their shared openings: who shares a prefix, and how many words sharing it saves.

A node is a distinct sequence of first turns (role and text). Turns are sorted over all tasks by conversation and place, so
that even one huge conversation is spread, and each row learns the hash of the prefix that it ends. Nodes are then groups
of equal hashes. Nodes without a fork or an end between them have the same members and form one edge.

Leaves and savings below a node come from shards of the sorted, distinct conversations. A shard writes the edges of its
conversations as balanced parentheses. The close of a node, found by the least excess of whole blocks, delimits its subtree;
the rank of leaf pairs and cumulative savings between both ends give its share. Nodes on the border of shards are open in
several of them, and their shares add up. A saving counts only in the shard of the node's smallest conversation.

A null role or text counts as empty, a null turn comes first, and turns with equal numbers are in order of their hashes.
Repeated rows are turns of their own; rows without a conversation id are left out; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import saved

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["n1", "n2"]  # a prefix is known by two 64-bit hashes
PARENT = ["p1", "p2"]
BASE = 0x9E3779B97F4A7C15
BLOCK = 256
#: Conversations in a shard.
SHARD = 4096
#: Bytes of conversation ids that travel as one row.
IDS_AT_ONCE = 1 << 20


class Run(NamedTuple):
    """How far a conversation has come: its turns, their two hashes and words so far."""

    conv: int | None = None
    turns: int = 0
    one: int = 0
    two: int = 0
    words: int = 0

    def then(self, later: Run) -> Run:
        """This run and one that follows it in the same conversation."""
        shift = pow(BASE, self.turns, 2**64)
        return Run(later.conv, self.turns + later.turns, (self.one + shift * later.one) % 2**64,
                   (self.two + shift * later.two) % 2**64, self.words + later.words)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def prefixes(batch: pa.RecordBatch, before: Run) -> tuple[dict[str, np.ndarray], Run]:
    """Depth, hashes and words of the prefix that ends with each sorted turn, and the run that the batch ends in."""
    conv = batch.column(0).to_numpy()
    n = len(conv)
    begins = np.append(True, conv[1:] != conv[:-1])
    start = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    carried = (start == 0) & (conv[0] == before.conv)
    turns = np.arange(n) - start + 1 + np.where(carried, before.turns, 0)
    up, down = powers(BASE, n), powers(pow(BASE, -1, 2**64), n)
    shift = np.uint64(pow(BASE, before.turns, 2**64))
    found = {"conv_id": conv, "depth": turns}
    parents = {}
    for name, column, old in (("1", 1, before.one), ("2", 2, before.two)):
        sums = np.append(np.uint64(0), np.cumsum(batch.column(column).to_numpy().view(np.uint64) * up))
        own = (sums[1:] - sums[start]) * down[start]
        found["n" + name] = np.where(carried, np.uint64(old) + own * shift, own)
        parents["p" + name] = np.where(begins, np.uint64(0), np.roll(found["n" + name], 1))
        if carried[0]:
            parents["p" + name][0] = old
    own_words = batch.column(3).to_numpy().astype(np.int64)
    sums = np.append(0, np.cumsum(own_words))
    total = sums[1:] - sums[start] + np.where(carried, before.words, 0)
    last = Run(int(conv[-1]), int(turns[-1]), int(found["n1"][-1]), int(found["n2"][-1]), int(total[-1]))
    return {**found, **parents, "words": own_words, "so_far": total}, last


def turn_prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One narrow row per turn: ``conv_id``, ``depth``, the node and its parent, its words and those of the prefix."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    narrow = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words"),
        F.col(turn).alias("turn"))
    order = ["conv_id", "turn", "a", "b"]
    rows = saved(narrow.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn")
                 .withColumn("part", F.spark_partition_id()))

    def last_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, first, part = Run(), None, None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                part = batch.column(4)[0].as_py()
                run = prefixes(batch, run)[1]
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "alone": first == run.conv, "run": [str(x) for x in run]}])

    # One row per task; a conversation that goes on in the next task takes its run there.
    ends = sorted(rows.mapInArrow(last_runs, "part long, alone boolean, run array<string>").collect())
    before, run = {}, Run()
    for part, alone, values in ends:
        before[part], last = run, Run(*map(int, values))
        run = run.then(last) if alone and last.conv == run.conv else last

    def run_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = None
        for batch in batches:
            if batch.num_rows:
                run = before[batch.column(4)[0].as_py()] if run is None else run
                found, run = prefixes(batch, run)
                yield pa.RecordBatch.from_pydict({k: v.view(np.int64) for k, v in found.items()})

    return rows.mapInArrow(run_on, "conv_id long, depth long, n1 long, n2 long, p1 long, p2 long, words long, so_far long")


def id_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are joined by ranges first, so the copies of one conversation are spread, and only long texts meet at a node.
    """
    schema = "n1 long, n2 long, first long, ids binary"

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, conv = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            starts = np.append(0, cuts)[:len(one)]
            texts = [",".join(map(str, part.tolist())).encode() for part in np.split(conv, cuts)] if len(one) else []
            yield pa.RecordBatch.from_arrays([pa.array(x[starts]) for x in (one, two, conv)] + [pa.array(texts, pa.binary())],
                                             names=["n1", "n2", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (one, two) == node:
                    sha.update(b"," + ids)
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (one, two), hashlib.sha256(ids)
            yield digests(done)
        if node:
            yield digests([(*node, sha.hexdigest())])

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        one, two, found = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(found, pa.string())],
                                          names=[*NODE, "ends_sha256"])

    order = [*NODE, "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, schema)
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        digest, "n1 long, n2 long, ends_sha256 string")


class Parentheses:
    """A tree as one opening and one closing sign per node, with the least excess of every block of ``BLOCK`` signs."""

    def __init__(self, opens: np.ndarray) -> None:
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opens), BLOCK)) if len(opens) else self.excess

    def findclose(self, opened: int) -> int:
        """Where the node that opens at ``opened`` closes: the first later place with a lower excess."""
        below = self.excess[opened] - 1
        block = opened // BLOCK
        rest = self.excess[opened + 1:(block + 1) * BLOCK] == below
        if rest.any():
            return opened + 1 + int(rest.argmax())
        block += 1 + int((self.least[block + 1:] <= below).argmax())
        return block * BLOCK + int((self.excess[block * BLOCK:(block + 1) * BLOCK] == below).argmax())


def shard_shares(paths: list[list], leaves: list[bool]) -> list[tuple[int, int, int, int]]:
    """``n1``, ``n2``, leaves and savings of every edge in a shard of sorted conversations.

    A path is a list of ``(n1, n2, saving)`` from the top; the saving is zero but for the edge's smallest conversation.
    """
    opens, leaf, saving, nodes = [], [], [], {}

    def sign(opening: bool, is_leaf: bool = False) -> None:
        opens.append(opening)
        leaf.append(is_leaf)
        saving.append(0)

    stack: list[tuple[int, int]] = []
    for path, is_leaf in zip(paths, leaves):
        names = [(one, two) for one, two, _ in path]
        shared = 0
        while shared < min(len(stack), len(names)) and stack[shared] == names[shared]:
            shared += 1
        for _ in stack[shared:]:
            sign(False)
        for name in names[shared:]:
            nodes[name] = len(opens)
            sign(True)
        for name, (_, _, value) in zip(names, path):
            saving[nodes[name]] += value
        if is_leaf:
            sign(True, True)
            sign(False)
        stack = names
    for _ in stack:
        sign(False)
    tree = Parentheses(np.array(opens, dtype=bool))
    rank, total = np.cumsum(leaf), np.cumsum(np.array(saving, dtype=np.int64))
    found = []
    for (one, two), opened in nodes.items():
        close = tree.findclose(opened)
        found.append((one, two, int(rank[close] - rank[opened]), int(total[close] - total[opened] + saving[opened])))
    return found


def edge_shares(paths: DataFrame) -> DataFrame:
    """Leaves and savings below the top of every edge, from ``path`` and ``leaf`` of every distinct conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                paths = [[(x["n1"], x["n2"], x["saving"]) for x in path] for path in part.column(0).to_pylist()]
                found = shard_shares(paths, part.column(1).to_pylist())
                columns = zip(*found) if found else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                                 names=[*NODE, "n_leaves", "saved"])

    order = F.transform("path", lambda edge: edge["n1"]).alias("order")
    # Many conversations can share all their edges; the id lets a range end among them.
    by_path = paths.select("path", "leaf", "conv_id", order).repartitionByRange("order", "conv_id").sortWithinPartitions(
        "order", "conv_id")
    shares = by_path.select("path", "leaf").mapInArrow(run, "n1 long, n2 long, n_leaves long, saved long")
    return shares.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per node of the trie of all conversations, the textless root included.

    ``conversations`` names all ids in a column called like ``conv``, also of conversations without turns; by default
    those of ``turns``. A node is known by ``conv_id``, the smallest conversation that starts with its turns, and
    ``depth``. Further columns: ``parent_conv_id`` (null for the root), ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` below it, ``saved_tokens`` (over its subtree, a node's words times the conversations that need not repeat
    them) and ``ends_sha256`` of the ids of the conversations that end there.
    """
    rows = saved(turn_prefixes(turns, conv, turn, role, text))
    ids = (turns if conversations is None else conversations).select(F.col(conv).cast("long").alias("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    last = F.max_by(F.struct(*NODE), "depth").alias("node")
    at_root = F.struct(F.lit(0).cast("long").alias("n1"), F.lit(0).cast("long").alias("n2"))
    ends = saved(ids.join(rows.groupBy("conv_id").agg(last), "conv_id", "left").select(
        "conv_id", F.coalesce("node", at_root).alias("node")).select("conv_id", "node.*"))

    # Equal members, equal edge: their number and the exclusive or of their hashes tell.
    members = [F.count("*").alias("n_convs"), F.bit_xor(F.xxhash64("conv_id")).alias("members"),
               F.min("conv_id").alias("conv_id")]
    grouped = rows.groupBy(*NODE).agg(*members, *[F.first(c).alias(c) for c in ("depth", *PARENT, "words", "so_far")])
    zero = F.lit(0).cast("long")
    root = ends.agg(*members).where("n_convs > 0").select(
        *[zero.alias(c) for c in NODE], *["n_convs", "members", "conv_id"], zero.alias("depth"),
        *[F.lit(None).cast("long").alias(c) for c in PARENT], zero.alias("words"), zero.alias("so_far"))
    nodes = saved(grouped.unionByName(root))
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.count("*").alias("n_children"))

    edges = saved(
        nodes.where("n_convs > 1 and depth > 0").groupBy("members", "n_convs").agg(
            F.min_by(F.struct(*NODE, (F.col("so_far") - F.col("words")).alias("before")), "depth").alias("top"),
            F.min("conv_id").alias("smallest"), F.sum("words").alias("words"))
        .select("members", "n_convs", "smallest", "top.*", ((F.col("n_convs") - 1) * F.col("words")).alias("saving")))
    distinct = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id")).join(children, NODE, "left").select(
        "conv_id", F.col("n_children").isNull().alias("leaf"))
    saving = F.when(F.col("conv_id") == F.col("smallest"), F.col("saving")).otherwise(0).alias("saving")
    steps = rows.select("conv_id", "depth", *NODE).join(edges, NODE).select(
        "conv_id", F.struct("depth", *NODE, saving).alias("edge"))
    on_way = distinct.join(steps, "conv_id").groupBy("conv_id").agg(F.array_sort(F.collect_list("edge")).alias("path"))
    paths = saved(distinct.join(on_way, "conv_id", "left").select(
        "conv_id", "leaf", F.coalesce("path", F.array().cast(on_way.schema["path"].dataType)).alias("path")))
    shares = edge_shares(paths.where(F.size("path") > 0)).join(edges, NODE).select(
        "members", "n_convs", "n_leaves", "saved", "before")

    # Below the top of an edge the savings of the turns above are missing; a node of one conversation has one leaf.
    passed = (F.col("n_convs") - 1) * (F.col("so_far") - F.col("words") - F.col("before"))
    shared = nodes.where("n_convs > 1 and depth > 0").join(shares, ["members", "n_convs"]).withColumn(
        "saved_tokens", F.col("saved") - passed)
    single = nodes.where("n_convs = 1 and depth > 0").withColumn("n_leaves", F.lit(1).cast("long")).withColumn(
        "saved_tokens", zero)
    top = nodes.where("depth = 0").withColumn("n_leaves", paths.agg(F.count_if("leaf")).scalar()).withColumn(
        "saved_tokens", F.coalesce(edges.agg(F.sum("saving")).scalar(), zero))
    columns = [*nodes.columns, "n_leaves", "saved_tokens"]
    every = shared.select(*columns).union(single.select(*columns)).union(top.select(*columns))
    parents = nodes.select(F.col("n1").alias("p1"), F.col("n2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        every.join(children, NODE, "left").join(id_digests(ends), NODE, "left").join(parents, PARENT, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
