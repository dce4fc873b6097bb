"""Near-duplicate documents: SetSketch registers propose pairs, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.sketch import may_reach, registers, shingle_sets
from tenurelens.llm.tables import send_small_batches
from tenurelens.session import checkpointed

#: Similar enough: 100 times the common shingles is at least this many times all shingles.
PERCENT = 75
#: Registers per band: the 64 bits of one long.
BAND = 4
SMALL = 32
BLOCK = 512
BROADCAST_ROWS = 1_000_000


def beside(keys: DataFrame) -> DataFrame:
    """``keys`` (a few numbers a row), broadcast if they are few enough, so that the texts they meet stay in place."""
    keys = checkpointed(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def join_spread(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``labels``: one row per key, with the number of ``rows`` it meets as ``size``.

    Keys with more than a 100,000th of all rows, which are fewer than 100,000,
    are broadcast. Their rows stay in place instead of meeting in one task.
    """
    frequent = F.col("size") > max(1000, rows.count() // 100_000)
    hot = F.broadcast(checkpointed(labels.where(frequent).drop("size")))
    rest = rows.join(hot, key, "left_anti").join(labels.where(~frequent).drop("size"), key)
    return rows.join(hot, key).unionByName(rest)


def portions(lengths: list[int], most: int = 1 << 19) -> Iterator[slice]:
    """Slices of at most ``most`` characters; a longer text has one of its own."""
    start, held = 0, 0
    for i, length in enumerate(lengths):
        if held and held + length > most:
            yield slice(start, i)
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (a hash of the whole set) and bands (packed registers)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(2).to_pylist()]
            for part in portions([len(text) for text in texts]):
                hashes, sizes = shingle_sets(texts[part])
                ends = np.cumsum(sizes)
                keys = [hashlib.blake2b(hashes[e - n : e].tobytes(), digest_size=16).digest() for e, n in zip(ends, sizes, strict=True)]
                bands = registers(hashes, sizes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part], batch.column(1)[part], pa.array(sizes), pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * bands.shape[1], bands.ravel()),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sketch, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, bands array<long>"
    )


def plausible(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    def judge(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        one, other = (np.stack(x.to_numpy()).astype(np.int64).view(np.uint16) for x in (a, b))
        return pd.Series(may_reach(one, other, n_a.to_numpy(), n_b.to_numpy(), PERCENT / 100))

    return F.pandas_udf(judge, "boolean")(a, n_a, b, n_b)


def linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets, given as ascending arrays, are similar enough."""
    if len(one) > len(other):
        one, other = other, one
    place = np.searchsorted(other, one)
    common = int((other[np.minimum(place, len(other) - 1)] == one).sum()) if len(one) else 0
    return common > 0 and 100 * common >= PERCENT * (len(one) + len(other) - common)


def sets_of(texts: list[str]) -> list[np.ndarray]:
    hashes, sizes = shingle_sets(texts)
    return np.split(hashes, np.cumsum(sizes)[:-1])


def confirmed(a: Column, b: Column) -> Column:
    """Whether the full shingle sets of two texts are similar enough."""

    def judge(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for part in portions([len(x) + len(y) for x, y in zip(a, b, strict=True)]):
            found += map(linked, sets_of(list(a.iloc[part])), sets_of(list(b.iloc[part])))
        return pd.Series(found, dtype=bool)

    return F.pandas_udf(judge, "boolean")(a, b)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for every node in them.

    Each round links every node's neighbours to the smallest one, first the
    larger neighbours, then the smaller, until only stars are left. Minima
    are summed up before they are shuffled, so a hub is no burden.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.inline(F.array(F.struct("a", "b"), turned)))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = checkpointed(edges.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            own = F.struct(F.col("b").alias("node"), F.col("b").alias("component"))
            return edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")), own))).distinct()
        state = now


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """n_shingles and component_id of every document.

    Two documents are linked if their sets of distinct five-word shingles
    have a Jaccard similarity of 0.75 or more. ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.

    Documents with equal sets form a class, which is treated as one from
    then on. Classes that share a band of registers are candidates: all
    pairs of a small bucket; in a large one, each class with one hub. What
    the registers don't rule out is confirmed on the full sets. In large
    buckets whose classes aren't all connected by then, those outside the
    largest component are compared with all others, block by block: first by
    their registers, then, where those leave a partner, on the full sets.

    Null texts count as empty. Texts without words have n_shingles 0 and are
    linked with nothing. Each input row gives one row. Rows without an id
    take part; a component of such rows alone has component_id null.
    Returns doc_id, text_key (``xxhash64`` of the text), n_shingles,
    component_id and component_key: the smallest text_key under that id,
    never null, so that both together name one document of the component.
    """
    send_small_batches(docs.sparkSession)
    sketches = checkpointed(sketch_documents(docs))
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"),
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.count("*").alias("size"),
    )
    classes = checkpointed(
        classes.select(F.monotonically_increasing_id().alias("node"), "set_key", "first.*", "n", "bands", "size")
    )
    members = _bucket_members(classes)
    links = _confirm(docs, classes, _candidates(members))
    found = components(links)
    more = _large_bucket_links(docs, classes, members.where(F.col("size") > SMALL), found)
    if not more.isEmpty():
        found = components(links.unionByName(more))
    found = checkpointed(
        classes.join(found, "node", "left")
        .select("set_key", "size", "doc_id", "no_id", "text_key", F.coalesce("component", "node").alias("component"))
    )
    labels = found.groupBy("component").agg(F.min(F.struct("no_id", "doc_id", "text_key")).alias("first"), F.count("*").alias("size"))
    labels = join_spread(found.select("set_key", "component", F.col("size").alias("copies")), checkpointed(labels), "component")
    labels = checkpointed(labels.select(
        "set_key", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("component_key"), F.col("copies").alias("size")
    ))
    # Most classes have one document and are their own component; they need no join partner in one task.
    alone = sketches.where("n_shingles = 0").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.col("text_key").alias("component_key")
    )
    worded = sketches.where("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "set_key")
    return (
        join_spread(worded, labels, "set_key")
        .select("doc_id", "text_key", "n_shingles", "component_id", "component_key").unionByName(alone)
    )


def _bucket_members(classes: DataFrame) -> DataFrame:
    """band, value, node, size and hub for each class in a bucket that it shares with others."""
    bands = classes.select("node", F.posexplode("bands").alias("band", "value"))
    hub = F.min(F.struct(F.xxhash64("node", "band").alias("draw"), "node"))
    buckets = bands.groupBy("band", "value").agg(F.count("*").alias("size"), hub["node"].alias("hub")).where("size > 1")
    return checkpointed(bands.join(buckets, ["band", "value"]))


def _candidates(members: DataFrame) -> DataFrame:
    small = members.where(F.col("size") <= SMALL).select("band", "value", "node")
    pairs = small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), ["band", "value"])
    hubs = members.where((F.col("size") > SMALL) & (F.col("node") != F.col("hub")))
    return (
        pairs.where("a < b").select("a", "b")
        .unionByName(hubs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))
        .distinct()
    )


def _with_text(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of one document for each of ``nodes``."""
    wanted = beside(classes.join(nodes.distinct(), "node").select("node", "doc_id", "text_key"))
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    same = wanted["text_key"] == texts["_key"], wanted["doc_id"].eqNullSafe(texts["_id"])
    return texts.join(wanted, same[0] & same[1]).select("node", "text")


def _confirm(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    known = classes.select("node", "n", "bands")
    pairs = (
        pairs.join(known.toDF("a", "n_a", "bands_a"), "a").join(known.toDF("b", "n_b", "bands_b"), "b")
        .where(plausible(F.col("bands_a"), F.col("n_a"), F.col("bands_b"), F.col("n_b"))).select("a", "b")
    )
    pairs = checkpointed(pairs)
    texts = checkpointed(_with_text(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("node"))))
    return checkpointed(
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .where(confirmed(F.col("text_a"), F.col("text_b"))).select("a", "b").distinct()
    )


def _large_bucket_links(docs: DataFrame, classes: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """Links between different components within large buckets.

    In each bucket, the classes outside its largest component meet all
    others. Both sides are cut into blocks; a task gets one block of each.
    Texts are fetched only for classes whose registers leave a partner there.
    """
    members = members.join(found, "node", "left").select(
        "band", "value", "node", "size", F.coalesce("component", "node").alias("component")
    )
    counts = members.groupBy("band", "value", "component").count()
    largest = counts.groupBy("band", "value").agg(
        F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("size"), F.count("*").alias("parts")
    ).where("parts > 1").select("band", "value", F.col("most.component").alias("largest"), (F.col("size") - F.col("most.count")).alias("outside"))
    mixed = checkpointed(members.join(largest, ["band", "value"]))
    if mixed.isEmpty():
        return mixed.select(F.col("node").alias("a"), F.col("node").alias("b"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int"), F.ceil(F.col("outside") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    everyone = mixed.select(
        "band", "value", "node", "component", F.lit(False).alias("outsider"),
        (own % blocks[0]).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), blocks[1] - 1)).alias("j"),
    )
    outsiders = mixed.where("component != largest").select(
        "band", "value", "node", "component", F.lit(True).alias("outsider"),
        F.explode(F.sequence(F.lit(0), blocks[0] - 1)).alias("i"), (own % blocks[1]).cast("int").alias("j"),
    )
    placed = everyone.unionByName(outsiders).join(classes.select("node", "n", "bands"), "node")
    pairing = ["band", "value", "i", "j"]

    def partners(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each outsider's row number, with those of the classes that it may be linked with."""
        held = np.stack(rows["bands"].to_numpy()).astype(np.int64).view(np.uint16)
        sizes, component, outsider = (rows[c].to_numpy() for c in ("n", "component", "outsider"))
        others = np.flatnonzero(~outsider)
        for x in np.flatnonzero(outsider):
            near = others[component[others] != component[x]]
            near = near[may_reach(held[near], held[x][None], sizes[near], np.full(len(near), sizes[x]), PERCENT / 100)]
            if len(near):
                yield x, near

    def with_partner(table: pa.Table) -> pa.Table:
        stays = np.zeros(len(table), bool)
        for x, near in partners(table.to_pandas()):
            stays[x] = stays[near] = True
        return table.filter(pa.array(stays))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pandas()
        sets = [s for part in portions([len(text) for text in rows["text"]]) for s in sets_of(list(rows["text"].iloc[part]))]
        component, node = (rows[c].to_numpy() for c in ("component", "node"))
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        links = []
        for x, near in partners(rows):
            for y in near:
                one, other = root(component[x]), root(component[y])
                if one != other and linked(sets[x], sets[y]):
                    joined[one] = other
                    links.append((node[x], node[y]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    placed = checkpointed(placed.groupBy(pairing).applyInArrow(with_partner, placed.schema))
    texts = _with_text(docs, classes, placed.select("node"))
    return checkpointed(placed.join(texts, "node").groupBy(pairing).applyInArrow(compare, "a long, b long").distinct())
