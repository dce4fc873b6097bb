"""A trie of conversations by their turns, to see which prefixes they share and what sharing saves.

Conversations are sorted by their turns and cut into shards. Each shard
encodes its turns by a dictionary of its own and builds a ternary search
tree over the codes. Every figure of a node is a sum, a least or a
concatenation over shards, so nodes on the border of two shards are merged
by grouping; all others are final in their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.session import checkpointed

#: Bytes of a turn in a sequence: 16 of its hash and 8 of its text's length.
TURN = 24
#: Turns and conversations that a shard holds at most, but for a single longer conversation.
SHARD = 200_000
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "ends_sha256 string"
)
SHARD_NODE = f"{NODE}, key binary, parent_key binary, shard long, ends string"
NOTHING = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame) -> DataFrame:
    """conv_id and path: the hashes and text lengths of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    turn = F.concat(
        F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32),
        F.lpad(F.hex(size.cast("long")), 16, "0"),
    )
    step = F.when(F.col("position").isNotNull(), F.struct("position", turn.alias("turn")))
    return (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.turn", "")).alias("path"))
    )


def as_turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, f"S{TURN}") if path else np.zeros(0, f"S{TURN}")


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two sequences have in common; -1 if one is missing."""
    if one is None or other is None:
        return -1
    n = min(len(one), len(other)) // TURN
    if one[: n * TURN] == other[: n * TURN]:
        return n
    a, b = (as_turns(x[: n * TURN]) for x in (one, other))
    return int(np.argmax(a != b))


@dataclass
class Tree:
    """A ternary search tree: each node has a turn's code, its trie parent, and places of smaller, next and larger ones."""

    code: list[int] = field(default_factory=lambda: [-1])
    parent: list[int] = field(default_factory=lambda: [-1])
    low: list[int] = field(default_factory=lambda: [0])
    next: list[int] = field(default_factory=lambda: [0])
    high: list[int] = field(default_factory=lambda: [0])

    def insert(self, codes: list[int]) -> int:
        """Add a sequence; returns the node where it ends."""
        at = 0
        for code in codes:
            links, holder, node = self.next, at, self.next[at]
            while node and self.code[node] != code:
                links, holder = (self.low if code < self.code[node] else self.high), node
                node = links[node]
            if not node:
                node = links[holder] = len(self.code)
                self.code.append(code)
                self.parent.append(at)
                for links in (self.low, self.next, self.high):
                    links.append(0)
            at = node
        return at

    def way(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every span before its halves: inserted so, sorted sequences give balanced trees."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


def shard_nodes(paths: list[bytes], ids: list[int], before: int, after: int, shard: int) -> pa.RecordBatch:
    """The trie nodes of sorted sequences, with what this shard adds to each.

    ``before`` and ``after`` tell how many turns the first sequence shares
    with the shard before, the last with the one after (-1: there is none).
    A node counts for its parent in the first shard that has it, and as a
    leaf in the last.
    """
    new = [0] + [i for i, (a, b) in enumerate(pairwise(paths), 1) if a != b]
    groups = list(zip(new, new[1:] + [len(paths)], strict=True))
    distinct = [paths[i] for i in new]
    words, codes = np.unique(as_turns(b"".join(distinct)), return_inverse=True)
    turns = [word.ljust(TURN, b"\0") for word in words.tolist()]
    sizes = [int.from_bytes(turn[16:], "big") for turn in turns]
    limits = np.cumsum([0] + [len(path) // TURN for path in distinct]).tolist()
    codes = codes.tolist()
    tree, ends = Tree(), {}
    for i in medians(len(distinct)):
        ends[tree.insert(codes[limits[i] : limits[i + 1]])] = groups[i]

    n = len(tree.code)
    first, last = (tree.way(tree.insert(codes[limits[i] : limits[i + 1]])) for i in (0, len(distinct) - 1))
    known, going = set(first[: before + 1]), set(last[: after + 1])
    members, least, children, leaves, saved, depth = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for node, (low, high) in ends.items():
        members[node], least[node] = high - low, min(ids[low:high])
    for node in range(1, n):
        depth[node] = depth[tree.parent[node]] + 1
    # Nodes are made after their parents, so backwards each is complete before it is added to its parent.
    for node in range(n - 1, -1, -1):
        if not tree.next[node] and node not in going:
            leaves[node] = 1
        if not node:
            break
        up, size = tree.parent[node], sizes[tree.code[node]]
        saved[node] += (members[node] - (node not in known)) * size
        members[up] += members[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        children[up] += node not in known
        leaves[up] += leaves[node]
        saved[up] += saved[node]

    # Nodes shared with another shard are told apart by a hash over their turns.
    keys = {}
    for way, shared in ((first, before), (last, after)):
        digest = hashlib.sha256()
        for node in way[: shared + 1]:
            if node:
                digest.update(turns[tree.code[node]])
            keys[node] = digest.digest()
    digests, texts = [], []
    for node in range(n):
        listed = ",".join(map(str, sorted(ids[slice(*ends[node])]))) if node in ends else ""
        digests.append(None if node in keys else hashlib.sha256(listed.encode()).hexdigest() if listed else NOTHING)
        texts.append(listed if node in keys and listed else None)
    up = tree.parent
    return pa.RecordBatch.from_pydict(
        {
            "conv_id": pa.array(least, pa.int64()),
            "depth": pa.array(depth, pa.int64()),
            "parent_conv_id": pa.array([None if not i or up[i] in keys else least[up[i]] for i in range(n)], pa.int64()),
            "n_convs": pa.array(members, pa.int64()),
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()),
            "saved_bytes": pa.array(saved, pa.int64()),
            "ends_sha256": pa.array(digests, pa.string()),
            "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
            "parent_key": pa.array([keys.get(up[i]) if i else None for i in range(n)], pa.binary()),
            "shard": pa.array([shard] * n, pa.int64()),
            "ends": pa.array(texts, pa.string()),
        }
    )


def border_turns(placed: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each range of sequences shares with the range before and the one after; a row per range."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, low, high, previous, following = (column.to_pylist() for column in batch.columns)
            shared = [list(map(shared_turns, *sides)) for sides in ((previous, low), (high, following))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (number, *shared)], names=["range", "before", "after"])

    order = Window.orderBy("range")
    edges = placed.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select(F.col("range").cast("long"), "low", "high", F.lag("high").over(order), F.lead("low").over(order))
    found = edges.toDF("range", "low", "high", "previous", "following").mapInArrow(compare, "range long, before long, after long")
    return {r["range"]: (r["before"], r["after"]) for r in found.collect()}


def build_shards(placed: DataFrame, most: int) -> DataFrame:
    """The nodes of every shard of (range, path, conv_id), sorted in each range; a shard holds about ``most`` turns."""
    borders = border_turns(placed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, ids, held, number, count, before = [], [], 0, 0, 0, None
        for batch in batches:
            for number, path, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if before is None:
                    before = borders[number][0]
                if held >= most:
                    after = shared_turns(paths[-1], path)
                    yield shard_nodes(paths, ids, before, after, (number << 32) + count)
                    paths, ids, held, count, before = [], [], 0, count + 1, after
                paths.append(path)
                ids.append(conv)
                held += 1 + len(path) // TURN
        if paths:
            yield shard_nodes(paths, ids, before, borders[number][1], (number << 32) + count)

    return placed.select(F.col("range").cast("long"), "path", "conv_id").mapInArrow(build, SHARD_NODE)


def listed_ends(parts: DataFrame) -> DataFrame:
    """key and ends_sha256, the hash over a node's lists of ids from all its shards, read one after the other."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [running.hexdigest()]})

        key, running = None, None
        for batch in batches:
            for other, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if other == key:
                    running.update(b",")
                else:
                    if key is not None:
                        yield found()
                    key, running = other, hashlib.sha256()
                running.update(ends.encode())
        if key is not None:
            yield found()

    parts = parts.repartition("key").sortWithinPartitions("key", "shard").select("key", "ends")
    return parts.mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    ``turns`` has conv_id, position, role and text. A node stands for the
    conversations that start with its turns: ``conv_id`` is the smallest of
    them and, with ``depth``, names the node; ``parent_conv_id`` names its
    parent (null at the root). ``n_convs`` counts them, ``n_children`` the
    turns that follow, ``n_leaves`` the nodes without children in its subtree
    and ``saved_bytes`` the text that storing each node of the subtree once
    saves. ``ends_sha256`` is the hash of the ascending, comma-joined ids of
    the conversations that end here.

    A row without a position only names its conversation, so that one without
    turns counts at the root. Turns without a conv_id are left out; null roles
    and texts count as empty; turns that share a position are ordered by their
    hashes. No conversations give no nodes. Other columns are not used.

    A conversation is handled as a whole, at 24 bytes a turn. ``shard`` is how
    many turns a task holds as a tree at once, longer conversations aside. Many equal ones
    spread over shards, as ids belong to the order.
    """
    placed = sequences(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = checkpointed(build_shards(checkpointed(placed.withColumn("range", F.spark_partition_id())), shard))
    shared = nodes.where("key is not null")
    merged = shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
    )
    merged = checkpointed(
        merged.join(listed_ends(shared.where("ends is not null")), "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    columns = [entry.split()[0] for entry in NODE.split(", ")]
    found = nodes.where("key is null").select(*columns, "parent_key").unionByName(merged.select(*columns, "parent_key"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = found.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return found.where("parent_key is null").select(columns).unionByName(below.select(columns))
