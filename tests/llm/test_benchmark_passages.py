"""Benchmark passages found in documents, against a plain search for every window of words."""

import random
import re

import pytest

from tenurelens.llm import decontaminate, jobs

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def by_brute_force(text, items):
    """Words in all, words hit, and items found."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        n = min(10, len(passage))
        for i in range(len(passage) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == passage[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


def invented(draw, n):
    return [draw.choice(["Ab", "ab", "cé", "d1", "É", "ff", "g"]) + draw.choice(["", "x", "y", "z"]) for _ in range(n)]


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    items = [(i, " ".join(invented(draw, n))) for i, n in enumerate((40, 11, 10, 9, 6, 5, 4, 2, 30))]
    items += [(20, None), (21, ""), (22, "?!"), (None, "no id at all but ten words or more in here"), (0, items[8][1]), (30, items[8][1])]
    docs = [(i, " ".join(invented(draw, draw.randrange(80)))) for i in range(60)]
    for i, (_, passage) in enumerate(items):
        if passage:
            cut = passage.split()
            docs.append((100 + i, ", ".join([*invented(draw, 7), *cut, *cut[3:], *invented(draw, 3)]).upper().lower()))
            docs.append((200 + i, "-".join(cut[1:])))
    docs += [(300, None), (300, None), (301, ""), (302, "..."), (None, items[1][1]), (303, " ".join(invented(draw, 500)) + items[0][1])]
    return docs, items


def test_passages_equal_brute_force(spark, tables):
    docs, items = tables
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, text string, row string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    held = {}
    for r in found:
        spans = [tuple(s) for s in r["spans"]]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))
        held.setdefault(r["doc_id"], []).append((r["n_words"], {i for s in spans for i in range(*s)}, r["items"]))
    assert len(found) == len(docs)
    for doc_id, text in docs:
        assert by_brute_force(text, items) in held[doc_id], doc_id


def test_long_texts_are_read_in_overlapping_pieces(monkeypatch, tables):
    docs, items = tables
    text = " ".join(t for _, t in docs if t) + " " + "x" * 700 + " tail " + items[0][1]
    whole = decontaminate.Words([decontaminate.lowered(text)])
    hashes, at = whole.shingles(5)

    class Everything:
        def accepts(self, hashes):
            return range(len(hashes))

    monkeypatch.setattr(decontaminate, "PORTION", 300)
    seen, words = [], 0
    for _, texts, before, more in decontaminate.parts([text]):
        piece = decontaminate.Words(texts)
        found, starts = decontaminate.scanned(piece, [5], Everything(), before, more)
        seen += zip((starts + before).tolist(), found.tolist(), strict=True)
        words += len(piece.hashes) - (2 * decontaminate.WINDOW if more else 0)
    assert seen == list(zip(at.tolist(), hashes.tolist(), strict=True))
    assert words == len(whole.hashes)


def test_empty_tables_have_no_passages(spark, scratch, tables):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(tables, ("doc_id long, text string", "item_id long, text string"), strict=True))
    assert decontaminate.find_benchmark_passages(docs.limit(0), items).count() == 0
    assert decontaminate.find_benchmark_passages(docs, items.limit(0)).where("size(spans) = 0 and size(items) = 0").count() == len(tables[0])
    docs.write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    row = jobs.benchmark_leaks(spark, scratch).where("doc_id = 100").first()
    total, hit, found = by_brute_force(dict(tables[0])[100], tables[1])
    assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (total, len(hit), len(found), True)
