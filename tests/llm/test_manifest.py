"""Merkle proofs, against a tree built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tenurelens.llm.manifest import folded, merkle_manifest, siblings

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, copy string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(nodes):
    """The root, and each node's siblings from below to above."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i, held in enumerate(under):
            run = i - i % 3
            for own in held:
                proofs[own] += "".join(nodes[run:i] + nodes[i + 1 : run + 3])
        nodes, under = [sha("".join(nodes[i : i + 3])) for i in runs], [sum(under[i : i + 3], []) for i in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"one": 1, None: 4, "": 3, "block": 243, "more": 244, "Ünï": 800, "two": 2}
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for i in range(n):
            doc_id += 7
            text = [None, "", "a\nb", f"text {i} é"][i % 4]
            rows.append((doc_id, source, "en" if i % 3 else None, i, text, "mine", (text or "").replace("\n", "") if text is not None else None))
    return rows, spark.createDataFrame(rows, DOCS)


def test_manifest_equals_a_plain_tree(docs):
    rows, table = docs
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf(r[:1] + r[1:5]) for r in rows if r[1] == s]) for s in sources}
    root, above = tree_of([trees[s][0] for s in sources])
    found = {
        r["doc_id"]: r
        for r in merkle_manifest(table, received={"text": "copy"})
        .withColumn("siblings", siblings(F.col("proof")))
        .withColumn("led_to", folded(F.col("received_leaf"), F.col("proof")))
        .collect()
    }
    assert len(found) == len(rows)
    for source, upper in zip(sources, above, strict=True):
        for row, proof in zip([r for r in rows if r[1] == source], trees[source][1], strict=True):
            r = found[row[0]]
            assert (r["source"], r["leaf"], r["subroot"], r["root"]) == (source, leaf(row[:5]), trees[source][0], root)
            assert r["siblings"] == proof + upper
            assert (r["led_to"] == root) == (row[4] == row[6])


def test_manifest_of_odd_tables(spark, docs):
    rows, table = docs
    assert merkle_manifest(table.limit(0)).count() == 0
    lone = merkle_manifest(table.limit(1)).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["proof"] == []
    twice = spark.createDataFrame([(None, *rows[0][1:])] * 2 + [rows[5], rows[5]], DOCS)
    found = merkle_manifest(twice).withColumn("led_to", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 4 and all(r["led_to"] == r["root"] for r in found)
