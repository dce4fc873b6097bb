"""The corpus pipeline on invented documents."""

import corpus_pipeline

WORDS = {
    "en": "the river runs past a quiet village where people bake bread and mend their boats each winter",
    "de": "der Fluss zieht an einem stillen Dorf vorbei und die Leute backen Brot und flicken ihre Boote",
}


def _text(lang, number):
    words = WORDS[lang].split()
    return " ".join(f"{words[(number * k + k * k) % len(words)]}{number if k % 3 == 0 else ''}" for k in range(1, 40))


def test_stages_drop_copies_and_redact(spark, scratch):
    rows = [(i, _text(lang, i), lang, "web" if i % 3 else "books") for i in range(60) for lang in (("en", "de")[i % 2],)]
    rows += [(100, rows[4][1], "en", "web"), (101, rows[5][1] + " mail ann@example.org", None, None)]
    rows += [(102, None, None, "web"), (103, "", "en", None), (104, "12 34", "en", "web")]
    rows.append(rows[7])
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    known = stages["identify languages"](spark, docs, scratch)
    assert known.columns == docs.columns
    assert {r["doc_id"] for r in known.collect()} == {*range(60), 100, 101}
    kept = stages["remove near-duplicates"](spark, known, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(60))
    clean = stages["redact personal data"](spark, known, scratch).where("doc_id = 101").first()
    assert "ann@example.org" not in clean["text"] and clean["n_chars"] == len(clean["text"])

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p["doc_id"] for p in pieces} <= set(range(60)) and len(pieces) > 20
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 2048


def test_documents_without_known_language_stay(spark, scratch):
    identify = dict(corpus_pipeline.STAGES)["identify languages"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    texts = [*(_text("en", i) for i in range(20)), None, "", "12 34"]
    for lang in (None, "und"):
        docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts)], schema)
        assert {(r["doc_id"], r["lang"]) for r in identify(spark, docs, scratch).collect()} == {(i, lang) for i in range(20)}
    some = spark.createDataFrame([(i, t, "und" if i % 4 else "en", "web", len(t or "")) for i, t in enumerate(texts)], schema)
    assert {(r["doc_id"], r["lang"]) for r in identify(spark, some, scratch).collect()} == {(i, "en") for i in range(20)}


def test_one_near_copy_stays_without_distinct_ids(spark, scratch):
    base = _text("en", 1)
    rows = [(i, f"{_text('de', k)} end{n}") for k, i in enumerate((None, 7)) for n in range(4)] + [(3, base), (9, base + " more"), (None, base + " too")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = dict(corpus_pipeline.STAGES)["remove near-duplicates"](spark, docs, scratch).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 3, 7]
