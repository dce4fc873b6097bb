"""Merkle manifest of a dataset: one root hash for all rows, and a proof per row.

Rows are the leaves of one tree per source; the sources' roots are the leaves
of a tree above. A node is the SHA-256 of up to three hashes below it, as
hexadecimal text. Blocks of 243 neighbouring nodes keep each of their levels
as one string of such texts, so parents and siblings are fixed-width
substrings. Five levels up, a block is one node of the next, smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.session import checkpointed

ARITY = 3
LEVELS = 5
BLOCK = ARITY**LEVELS
WIDTH = 64
PROOF = "array<struct<left:string,right:string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; null as ``-``."""

    def entry(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 on, in each ``tree``'s ``order``.

    Rows are cut into ranges, so one large tree spreads over many tasks; each
    range starts from the number of its tree's rows in the ranges before.
    """
    placed = checkpointed(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("tree", "range").agg(F.count("*").alias("n"))
    sizes = sizes.select("tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("tree", "range").orderBy(*order)
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(sizes, ["tree", "range"])
        .withColumn("place", F.col("ahead") + F.col("nth") - 1)
        .drop("range", "nth", "ahead")
    )


def _parents(level: str) -> Column:
    runs = F.sequence(F.lit(0), ((F.length(level) - 1) / (ARITY * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * ARITY * WIDTH + 1, F.lit(ARITY * WIDTH)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of a table of (tree, place, hash, rest): their levels, and whether their tree has others beside them."""
    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", "rest"))).alias("nodes")
    )
    last = blocks.groupBy("tree").agg((F.max("block") > 0).alias("several"))
    blocks = blocks.join(last, "tree").withColumn("level0", F.array_join("nodes.hash", ""))
    for i in range(LEVELS):
        climbs = F.col("several") | (F.length(f"level{i}") > WIDTH)
        blocks = blocks.withColumn(f"level{i + 1}", F.when(climbs, _parents(f"level{i}")).otherwise(F.col(f"level{i}")))
    return checkpointed(blocks)


def _own_siblings(i: Column) -> Column:
    """The siblings of the ``i``th node of a block, up to the block's top."""
    steps = []
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        at = F.floor(i / ARITY**k).cast("int")
        nth = at % ARITY
        step = F.struct(
            F.substring(level, (at - nth) * WIDTH + 1, nth * WIDTH).alias("left"),
            F.substring(level, (at + 1) * WIDTH + 1, (ARITY - 1 - nth) * WIDTH).alias("right"),
        )
        steps.append(F.when(F.col("several") | (F.length(level) > WIDTH), step))
    return F.array_compact(F.array(*steps))


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all levels over (tree, place, hash, rest), the last with one block per tree."""
    rounds = [_blocks(nodes)]
    while not rounds[-1].where("several").isEmpty():
        rest = F.lit(None).cast("string").alias("rest")
        rounds.append(_blocks(rounds[-1].select("tree", F.col("block").alias("place"), _top().alias("hash"), rest)))
    return rounds


def _top() -> Column:
    return F.col(f"level{LEVELS}")


def _descended(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """rest, hash, tops and proof of each node, given (tree, tops, proof) of what lies above the trees."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        above = (
            blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
            .select("*", F.posexplode("nodes").alias("i", "node"))
            .select("tree", "node.*", "tops", F.concat(_own_siblings(F.col("i")), "proof").alias("proof"))
        )
        if blocks is not rounds[0]:
            above = above.drop("hash", "rest")
    return above


def merkle_manifest(
    docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), received: dict[str, str] | None = None
) -> DataFrame:
    """doc_id, source, leaf, received_leaf, subroot, root and proof of every row.

    Leaves are hashes over ``columns``, ordered by doc_id in their source;
    sources are ordered by their bytes. Null ids and sources come first, and
    rows that share an id are ordered by their hashes. ``received`` names the
    columns that hold what arrived elsewhere, such as ``{"text": "copy"}``;
    ``received_leaf`` is the hash over these. ``folded(received_leaf, proof)``
    equals ``root`` only if nothing was changed on the way.

    An empty table has no root and gives no rows. Columns beside those named
    are not used.
    """
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = docs.select(
        # Sources sort by their bytes, null first, and null stays apart from an empty text.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        "doc_id", row_hash(*map(F.col, columns)).alias("hash"), row_hash(*arrived).alias("received"),
    )
    # Stored first: cutting ranges looks at the rows twice, and should not hash the texts again.
    leaves = numbered(checkpointed(leaves), ["doc_id", "hash", "received"])
    lower = _climbed(leaves.select("tree", "place", "hash", F.struct("doc_id", "received").alias("rest")))
    subroots = lower[-1].select(F.lit("").alias("tree"), _top().alias("hash"), F.col("tree").alias("rest"))
    upper = _climbed(numbered(subroots, ["rest"]))
    root = upper[-1].select("tree", _top().alias("tops"), F.expr(f"cast(array() as {PROOF})").alias("proof"))
    sources = _descended(upper, root).select(
        F.col("rest").alias("tree"), F.struct(F.col("hash").alias("subroot"), F.col("tops").alias("root")).alias("tops"), "proof"
    )
    return _descended(lower, sources).select(
        "rest.doc_id", F.expr("if(tree = '', null, substring(tree, 2))").alias("source"), F.col("hash").alias("leaf"),
        F.col("rest.received").alias("received_leaf"), "tops.subroot", "tops.root", "proof",
    )
