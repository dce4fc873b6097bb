"""The trie of conversation prefixes, against nodes listed by brute force."""

import hashlib
import random

import pytest

from tenurelens.llm import trie

TURNS = "conv_id long, position int, role string, text string, depth string"


def by_brute_force(talks):
    members, children = {}, {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
        rows.append(
            (
                min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("shard", [trie.SHARD, 5])
def test_trie_equals_brute_force(spark, shard):
    """Small shards cut through equal conversations, shared beginnings and nodes without turns."""
    draw = random.Random(7)
    # Invented turns: three texts that conversations share by chance, and one long talk.
    talks = {i: tuple((draw.choice("ua"), draw.choice(["", "é" * 3, "hello"])) for _ in range(draw.randrange(5))) for i in range(-3, 150)}
    talks |= {i: (("u", "same"), ("a", "same")) for i in range(200, 260)}
    talks[300] = (("u", "x" * 300),) * 70
    talks[301] = talks[300][:40]
    rows = [(c, i, *turn, "mine") for c, turns in talks.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None, None) for c in talks] + [(None, 1, "u", "no conversation", None)]
    rows = [(c, i, role, text or None, x) for c, i, role, text, x in rows]
    draw.shuffle(rows)
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), shard=shard).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_brute_force(talks), key=str)


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_median_order_keeps_trees_flat():
    tree = trie.Tree()
    for i in trie.medians(1023):
        tree.insert([i])
    depth = [0] * 1024
    for node in range(1, 1024):
        for child in (tree.low[node], tree.high[node]):
            depth[child] = depth[node] + 1 if child else 0
    assert max(depth) == 9
