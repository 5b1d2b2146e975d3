"""The conversation trie against one built in plain Python, on conversations made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from candlestream.llm import prefix_trie


def plain_trie(convs: dict) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[child] for child in children[path])
        ends = ",".join(str(conv) for conv in members[path] if len(convs[conv]) == len(path))
        found[members[path][0], len(path)] = (
            members[path[:-1]][0] if path else None, len(members[path]), len(children[path]), leaves[path], saved[path],
            hashlib.sha256(ends.encode()).hexdigest())
    return found


def trie_of(spark, convs: dict) -> dict:
    turns = [(conv, i or None, role, text, 0) for conv, path in convs.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(turns)
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.conversation_trie(rows, ids).collect()}


def test_trie_equals_a_plain_one(spark):
    deal = random.Random(2)
    turns = [("user", "a b  c"), ("user", ""), ("bot", "a b  c"), ("bot", "one\n\ttwo"), ("", "x")]
    convs = {deal.randrange(10**6): deal.choices(turns[:3], k=deal.randrange(6)) for _ in range(300)}
    long = [deal.choice(turns) for _ in range(700)]  # one conversation holds most of the rows, and so does its copy
    convs |= {5: long, 9: long, 7: long[:650], 8: [*long[:20], ("user", "else")], 10**12: []}
    assert trie_of(spark, convs) == plain_trie(convs)


def test_trie_without_forks_turns_or_rows(spark):
    for convs in ({3: [("a", "b c")] * 4}, {3: [], 4: []}, {1: [("a", "b")], 2: [("a", "b")]}, {}):
        assert trie_of(spark, convs) == plain_trie(convs)


def test_null_roles_texts_and_ids(spark):
    rows = [(1, None, None, None), (1, None, "", ""), (2, 5, "", None), (None, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.conversation_trie(turns).collect()}
    assert found == plain_trie({1: [("", "")] * 2, 2: [("", "")]})


def test_closes_found_by_blocks_equal_a_stack():
    deal = random.Random(3)
    for size in (1, 2, 40, 3000):
        opens, stack, closes = [], [], {}
        left = size
        while left or stack:
            if left and (not stack or deal.random() < 0.55):
                stack.append(len(opens))
                opens.append(True)
                left -= 1
            else:
                closes[stack.pop()] = len(opens)
                opens.append(False)
        tree = prefix_trie.Parentheses(np.array(opens))
        assert all(tree.findclose(opened) == close for opened, close in closes.items())


def test_shares_of_shards_add_up():
    deal = random.Random(4)
    paths = sorted({tuple(deal.choices(range(3), k=deal.randrange(1, 6))) for _ in range(80)})
    named = [[(hash(path[:i + 1]), 0, i + 1 if path == min(p for p in paths if p[:i + 1] == path[:i + 1]) else 0)
              for i in range(len(path))] for path in paths]
    leaves = [not any(other[:len(path)] == path and other != path for other in paths) for path in paths]

    def total(size):
        sums = defaultdict(lambda: [0, 0])
        for at in range(0, len(paths), size):
            for one, _, leaf, saving in prefix_trie.shard_shares(named[at:at + size], leaves[at:at + size]):
                sums[one][0] += leaf
                sums[one][1] += saving
        return dict(sums)

    assert total(1) == total(7) == total(len(paths))
    assert total(7)[hash(paths[0][:1])][0] == sum(leaf for path, leaf in zip(paths, leaves) if path[0] == paths[0][0])
