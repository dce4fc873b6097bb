"""Corpus operators on small invented texts, against brute force and round trips."""

import gzip
import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenurelens.llm import fingerprint, jobs, langid, mixing, neardup, packing, pii, quality, sketch, topk, urlfilter, warc
from tenurelens.llm.tables import free_name

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with a column whose name operators want too."""
    return spark.createDataFrame([(*row, len(row[1] or ""), "mine") for row in rows], DOCS)


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


ODD = [(1, None, None, None), (1, None, None, None), (2, "", "en", "a"), (3, "one", "en", "a"), (None, "no id here", "en", "b")]


def test_free_name_avoids_taken_columns(spark):
    assert free_name(documents(spark, ODD), "Copy") == "Copy_"


def test_poisson_counts_follow_the_distribution(spark):
    uniform = (F.col("id") + 0.5) / 10000.0
    for rate in (0.3, 4.0, 900.0):
        found = spark.range(10000).select(mixing.poisson_count(F.lit(rate), uniform).alias("n")).toPandas()["n"]
        assert found.mean() == pytest.approx(rate, rel=0.01)
        assert found.var() == pytest.approx(rate, rel=0.05)


def test_mixing_reaches_target_weights(spark):
    rows = [(i, "x" * 99, "en", "big" if i % 10 else "small") for i in range(4000)]
    found = mixing.mix_sources(documents(spark, rows), weights={"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(2000, rel=0.1)
    assert counts["small"] == pytest.approx(2000, rel=0.1)
    assert found.columns[-2:] == ["copy", "copy_"]
    assert found.where("copy != 'mine'").isEmpty()
    again = mixing.mix_sources(documents(spark, rows), weights={"big": 1, "small": 1})
    assert found.select("doc_id", "copy_").exceptAll(again.select("doc_id", "copy_")).isEmpty()


def test_columns_named_like_helpers_stay(spark):
    names = ["_id", "_text", "_more", "_base", "_name", "_rate", "_draw", "_count", "_place"]
    docs = documents(spark, [(i, f"mail a{i}@b.cc now", "en", "a") for i in range(20)])
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for found in (pii.find_personal_data(docs), pii.redact_personal_data(docs), mixing.mix_sources(docs, epochs=5.0)):
        assert found.count() > 0
        assert found.where(" OR ".join(f"{n} != concat('{n}', doc_id)" for n in names)).isEmpty()


def test_mixing_odd_and_empty_tables(spark):
    docs = documents(spark, ODD)
    assert mixing.mix_sources(docs, epochs=50.0).select("source").distinct().count() == 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def linked_by_brute_force(texts):
    """Smallest index reachable over pairs with Jaccard similarity of 0.75 or more."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    found = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((found[a], found[b]))
            found = [low if x == high else x for x in found]
    return found, [len(s) for s in sets]


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", " \t", "One two", "one  TWO", "two one", "a\x0bb c d e", "é x y z w q"]
    base = words(0, 120)
    for i in range(90):  # a chain of edits that drifts away from its start, in a bucket of over 32
        base = [*base]
        base[(7 * i) % 120] = f"edit{i}"
        texts.append(" ".join(base))
    texts += [" ".join(words(i % 20, 60)) for i in range(30)]
    found = neardup.link_near_duplicates(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).toPandas()
    found = found.sort_values("doc_id")
    want, sizes = linked_by_brute_force(texts)
    assert list(found["component_id"]) == want
    assert list(found["n_shingles"]) == sizes


def test_large_mixed_buckets_are_compared_in_blocks(spark):
    core = words(1, 200)
    texts = []
    for i in range(60):  # pairs of alike texts, all sharing a passage that is too short to link the pairs
        own = words(100 + i, 110)
        texts += [" ".join(core + own), " ".join(core + own[:-8])]
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    found = neardup.link_near_duplicates(docs).toPandas().sort_values("doc_id")
    assert list(found["component_id"]) == linked_by_brute_force(texts)[0]


def test_small_similar_sets_share_a_band():
    sets = np.random.default_rng(5).integers(0, 1 << 64, (40000, 4), dtype=np.uint64)
    three, four = (
        sketch.registers(np.sort(sets[:, :n], 1).ravel(), np.full(len(sets), n)).view(np.int64) for n in (3, 4)
    )
    assert (~(three == four).any(1)).sum() <= 1  # about one in 200,000 is missed by chance


def test_near_duplicates_odd_and_empty_tables(spark):
    docs = documents(spark, ODD)
    assert neardup.link_near_duplicates(docs).count() == len(ODD)
    assert neardup.link_near_duplicates(docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [
        ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("com", "/a", "allow"),
        ("com", "/a", "block"), ("b.com", "/", "allow"), ("whole.org", "", "block"),
    ]
    hosts = ["whole.org", "a.whole.org", "a.whole2.org", "net", "example.net", "www.Example.NET", "a.example.net", "xexample.net", "b.com", "c.b.com", "com", "org", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/x/y?q=/a", "/a#b", "?x")] + [None, "", "no url", "x://y://z/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls + urls)], "page_id long, url string, host string")
    found = urlfilter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        m = re.match(r".*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), v, h + p) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        assert (row["host"], row["host_"], row["path"], row["rule"], row["verdict"]) == ("mine", host, path, rule, verdict)
    none = urlfilter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert none.where("verdict = 'allow' and rule is null").count() == 2 * len(urls)


def test_archives_round_trip(spark, scratch):
    long = b"caf\xc3\xa9 " * 3000 + b"\r\n\r\nWARC/1.1\r\nnot a record" * 5
    rows = [
        (1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, long), (4, "http://c/", b"small"), (5, "http://c/", b"small"),
        (6, "http://d/", None), (7, "http://e/", b"\xff\xfe\x00raw"), (7, "http://e/", b"\xff\xfe\x00raw"), (None, "http://f/", b""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    warc.write_warc(pages, f"{scratch}/archive", segment_bytes=5000)
    found = warc.read_warc(spark, f"{scratch}/archive").collect()
    assert len(found) == len(rows)
    kept = sorted(bytes(r["payload"]) for r in found if r["record_type"] == "response")
    assert kept == sorted([long, b"small", b"small", b"", b"", b"\xff\xfe\x00raw", b"\xff\xfe\x00raw"])
    revisits = [r for r in found if r["record_type"] == "revisit"]
    assert {r["refers_to"].split(":")[2] for r in revisits} == {"3"} and len(revisits) == 2


@pytest.mark.parametrize("packed", [False, True])
def test_archives_made_elsewhere_are_read(spark, scratch, packed):
    # A made-up archive as other tools write it: version 1.0, other record types, folded and oddly spelled headers.
    def entry(version, kind, name, block, *more):
        lines = [f"WARC/{version}", f"warc-type: {kind}", f"WARC-RECORD-ID:<{name}>", *more, f"Content-length:   {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    body = b"about WARC/1.0\r\n\r\nand WARC/1.1\r\nfiles"
    archive = entry("1.0", "warcinfo", "i", b"software: x", "Content-Type: application/warc-fields")
    archive += entry("1.0", "request", "q", b"GET / HTTP/1.1\r\n\r\n")
    archive += entry("1.0", "response", "r", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + body, "WARC-Target-URI: http://a.example/", " x")
    archive += entry("1.1", "response", "d", b"a.example 1.2.3.4", "Content-Type: text/dns")
    archive += entry("1.1", "revisit", "v", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <r>")
    with open(f"{scratch}/a.warc{'.gz' if packed else ''}", "wb") as f:
        f.write(gzip.compress(archive[:300]) + gzip.compress(archive[300:]) if packed else archive)
    found = {r["record_id"]: r for r in warc.read_warc(spark, scratch).collect()}
    assert {k: r["payload"] and bytes(r["payload"]) for k, r in found.items()} == {"<r>": body, "<d>": b"a.example 1.2.3.4", "<v>": None}
    assert found["<r>"]["url"] == "http://a.example/ x" and found["<v>"]["refers_to"] == "<r>"
    with open(f"{scratch}/b.warc", "wb") as f:
        f.write(archive[:-40])
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc(spark, scratch).collect()


def test_missing_segments_are_errors(spark, scratch):
    # A made-up archive that lacks the second segment of three.
    block = warc.HTTP + b"\r\n" + b"x" * 90
    parts = [
        warc.record("response", {"WARC-Record-ID": "<a>", "WARC-Segment-Number": 1}, block[:50]),
        warc.record("continuation", {"WARC-Record-ID": "<b>", "WARC-Segment-Origin-ID": "<a>", "WARC-Segment-Number": 3,
                                     "WARC-Segment-Total-Length": len(block)}, block[100:]),
    ]
    with open(f"{scratch}/a.warc", "wb") as f:
        f.write(b"".join(p + warc.GAP for p in parts))
    with pytest.raises(Exception, match="segments of record <a> are missing"):
        warc.read_warc(spark, scratch).collect()


# Invented identifiers, for these tests only.
def test_fixed_patterns_match_plain_regexes():
    draw = random.Random(3)
    parts = ["a.b@c-d.ee", "@", ".", " ", "1.2.3.4", "256.1.1.1", "4539 1488 0343 6467", "4539148803436467", "+49 (30) 123456-7", "0", "-", "x", "+", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 7)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and pii.passes_luhn(digits):
                want.append(("card", *m.span()))
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert pii.base_spans(text) == want, text


def test_labels_of_known_identifiers_reveal_others(spark):
    known = [(i, f"Say hello. Contact: user{i}@mail.example.com, thanks.", "en", "a") for i in range(12)]
    others = [(50, "Contact: 77-1234-X", "en", "a"), (51, "Version: 2024.11.7b", "en", "a"), *ODD]
    docs = documents(spark, known + others)
    clean = {r["doc_id"]: r["text"] for r in pii.redact_personal_data(docs).collect()}
    assert {tuple(s) for s in pii.find_personal_data(docs).where("doc_id = 50").first()["spans"]} == {("id", 9, 18)}
    assert clean[50] == "Contact: [id]" and clean[51] == "Version: 2024.11.7b"
    assert clean[3] == "one" and clean[1] is None
    assert clean[0] == "Say hello. Contact: [email], thanks."
    assert pii.find_personal_data(documents(spark, ODD).limit(0)).count() == 0


def test_words_beside_known_identifiers_reveal_others(spark):
    # Invented numbers.
    rows = [(i, f"Please call me at +1 (017) 555-77{i} or not. Phone: +1 (018) 555-66{i}", "en", "a") for i in range(10, 30)]
    rows += [(i, f"So +1 (019) 555-44{i} is my number, and the +1 (016) 555-33{i}, the end of the day", "en", "a") for i in range(30, 50)]
    cases = {
        60: "Just call me at 030-123 4567 today", 61: "Phone: (030) 123 4567.", 62: "Phone: 12" + "-345" * 30 + " then",
        63: "Well, 030 99 88 77 is my number", 64: "Phone: GB29 NWBK 6016 1331 9268 19", 65: "the 123456 of it",
    }
    want = {60: "Just call me at [id] today", 61: "Phone: [id].", 62: "Phone: [id] then", 63: "Well, [id] is my number", 64: "Phone: [id]", 65: cases[65]}
    docs = documents(spark, rows + [(i, text, "en", "a") for i, text in cases.items()])
    assert {r["doc_id"]: r["text"] for r in pii.redact_personal_data(docs).where("doc_id >= 60").collect()} == want


def test_phrases_are_counted_also_where_none_occur(spark):
    docs = documents(spark, [(1, "Call me  at one, call me at two", "en", "a"), *ODD])

    def counts(*phrases):
        wanted = spark.createDataFrame([(p,) for p in phrases], "phrase string")
        return {tuple(r) for r in pii.phrase_counts(docs, wanted).collect()}

    assert counts("me at", "call me at", "two", "two", "for me at") == {("me at", 2), ("call me at", 2), ("two", 1)}
    assert counts("not there") == set()


def test_phrases_beside_a_crowded_filter_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(pii, "MARKS", 64)
    monkeypatch.setattr(pii, "HELD_PHRASES", 3)
    texts = [" ".join(words(seed, 40)) for seed in range(5)] + ["call me at one"]
    wanted = spark.createDataFrame([(p,) for p in [*words(3, 9), "me at"]], "phrase string")
    found = pii.phrase_counts(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), wanted)
    assert {tuple(r) for r in found.collect()} == {(p, 1) for p in [*words(3, 9), "me at"]}


def test_languages_are_told_apart_on_unseen_texts(spark):
    # Invented languages: the same letters, in different pairs.
    def text(lang, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(("ab", "cd", "ef") if lang == "p" else ("ba", "dc", "fe"), k=3)) for _ in range(9))

    rows = [(i, text("pq"[i % 2], i), "pq"[i % 2], "a") for i in range(4, 200)]
    docs = documents(spark, [*rows, *ODD, (900, "123 ½", "p", "a")])
    model = langid.fit_language_model(docs.where("doc_id < 100 and length(text) > 10"))
    found = docs.withColumn("found", langid.identify_language(F.col("text"), spark, model)).select("doc_id", "lang", "found.*", docs["lang"].alias("own"))
    rows = found.toDF("doc_id", "lang", "guess", "score", "own").collect()
    assert all(r["guess"] == r["own"] for r in rows if 100 <= (r["doc_id"] or 0) < 200)
    assert {r["guess"] for r in rows if r["doc_id"] in (1, 2, 900)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in rows)
    empty = langid.fit_language_model(docs.limit(0))
    assert {r[0] for r in docs.select(langid.identify_language(F.col("text"), spark, empty)["lang"]).collect()} == {"und"}


def test_quality_network_learns_byte_patterns(spark):
    rows = [(i, " ".join(w + ("##" if i % 3 == 0 else "") for w in words(i, 10 + i % 90)), "en", "a") for i in range(400)]
    docs = documents(spark, [*rows, (1000, None, "en", "a"), (1001, "", "en", "a")])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(250)] + [(None, 1), (3, None)], "doc_id long, quality int")
    net = quality.fit_quality_model(docs, labels)
    found = docs.select("doc_id", quality.quality_score(F.col("text"), spark, net).alias("score")).toPandas().set_index("doc_id")["score"]
    assert np.mean([(found[i] >= 0.5) == (i % 3 != 0) for i in range(250, 400)]) > 0.95
    assert found[1000] == found[1001] and found.between(0, 1).all()


def test_quality_score_of_a_text_does_not_depend_on_its_neighbours():
    net = quality.ChunkNet.fresh(1)
    texts = ["", "a", "b" * 127, "c" * 128, "d e" * 500, "é" * 300]
    assert np.allclose(net.scores(texts), [net.scores([t])[0] for t in texts], atol=1e-6)


def test_fingerprints_estimate_similarity(spark):
    base = words(5, 600)
    rows = [(10 + i, " ".join(base[: 600 - 60 * i] + words(50 + i, 60 * i)), "en", "a") for i in range(6)] + [(9, " ".join(base), "en", "a"), *ODD]
    docs = fingerprint.add_fingerprint(documents(spark, rows), "text", "print")
    found = {r["doc_id"]: r["print"] for r in docs.collect()}
    assert found[10] == found[9] and found[1] == found[2] and len(found[3]) == fingerprint.BINS
    first = docs.where("doc_id = 10").select(F.col("print").alias("first"))
    near = {r[0]: r[1] for r in docs.join(first).select("doc_id", fingerprint.likeness(F.col("first"), F.col("print"))).collect()}
    for i in range(6):
        same = 1 - i / 10
        assert near[10 + i] == pytest.approx(same / (2 - same), abs=0.15)


def fingerprinted(text):
    """The method of ``fingerprint.add_fingerprint`` in plain Python."""

    def hashed(parts, seed=42):
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    found = [w.encode() for w in re.split(" +", re.sub(r"[\x09-\x0D]", " ", text).strip(" "))]
    hashes = {hashed(found[i : i + 5]) for i in range(len(found) - 4)} or {hashed(found)}
    signed = sorted(h - (1 << 64) if h >> 63 else h for h in hashes)
    least = {}
    for h in signed:
        least.setdefault((h % (1 << 64)) >> 57, h)
    digits = []
    for place in range(128):
        if place in least:
            digits.append(least[place] & 15)
        else:
            stride = ((place * 40503) >> 3) | 1
            lent = min((((b - place) * stride) & 127, h & ((1 << 48) - 1)) for b, h in least.items())[1]
            digits.append(hashed([lent.to_bytes(8, "little"), place.to_bytes(8, "little")]) & 15)
    return "".join(f"{d:x}" for d in digits)


def test_fingerprints_equal_plain_python(spark):
    texts = ["", "one", "a b c d", "\tfive words\nare  one shingle ", "é ü ö a b c", *[" ".join(words(n, n)) for n in (7, 40, 300, 2000)]]
    rows = spark.createDataFrame([(t, "mine") for t in texts], "text string, _words string")
    found = fingerprint.add_fingerprint(rows, "text", "print").collect()
    assert [r["print"] for r in found] == [fingerprinted(t) for t in texts]
    assert {r["_words"] for r in found} == {"mine"}


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = spark.createDataFrame([(" ".join(words(i, 3 + i % 3)),) for i in range(2000)], "text string")
    assert fingerprint.add_fingerprint(texts, "text", "print").select("print").distinct().count() == 2000


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-300, 300, (400, 8)).astype(float)
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = topk.top_k(table, F.col("id") % 50 == 0, k=5, block=3).toPandas()
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["id"]) == want and list(own["score"]) == [int(scores[i]) for i in want]
    few = topk.top_k(table.where("id < 3"), F.col("id") == 0, k=5)
    assert few.count() == 2
    assert topk.top_k(table.limit(0), F.col("id") == 0).count() == 0


def test_nearest_vectors_leave_out_non_finite_parts(spark, scratch):
    rows = [(i, [1.0, i / 256]) for i in range(8)]
    rows += [(50, [float("nan"), 1.0]), (51, [9.0, float("nan")]), (52, [float("inf"), 1.0]), (53, [1.0, float("-inf")]), (54, [None, 9.0]), (55, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.nearest_vectors(spark, scratch).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(0, i, 1 << 16) for i in range(1, 6)]


def test_packing_keeps_every_token_once(spark):
    rows = [(i, " ".join(words(i, 30 * i)), "en", "a") for i in range(60)] + [*ODD, (70, "x " * 3000 + "it's <|endoftext|> Ünï, code!", "en", "a")]
    pieces = packing.pack_documents(documents(spark, rows)).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text, *_ in rows[4:60] + rows[-1:]:
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        held = np.frombuffer(b"".join(map(bytes, own["ids"])), "<u4").tolist()
        assert held == [*plain.encode(text, add_special_tokens=False).ids, 1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    assert packing.pack_documents(documents(spark, ODD).limit(0)).count() == 0


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(0).integers(1, 512, 2000)
    found = np.bincount(packing.fill_windows(sizes, 2048), weights=sizes)
    assert found.max() <= 2048 and found.min() > 1900


def plain_shingles(text):
    held = text.lower().split()
    return {tuple(held[i : i + 5]) for i in range(max(len(held) - 4, 1))} if held else set()


def test_long_texts_are_worked_through_in_parts(monkeypatch):
    texts = [" ".join(words(1, 900)), "", "one two", "x" * 500 + " y", " ".join(words(2, 40) * 9)]
    net = quality.ChunkNet.fresh(3)
    model = langid.LanguageModel(["a", "b"], np.zeros(2), np.random.default_rng(1).normal(size=(2, 3 * 257)).astype(np.float32), 8)
    model.log_likelihood.reshape(2, 3, 257)[:, :, -1] = 0

    def results():
        hashes, sizes = sketch.shingle_sets(texts)
        return hashes, sizes, sketch.registers(hashes, sizes), net.scores(texts)

    whole = results()
    assert list(whole[1]) == [len(plain_shingles(text)) for text in texts]
    for module, size in ((sketch, 64), (quality, 256)):
        monkeypatch.setattr(module, "AT_ONCE", size)
    for one, other in zip(whole, results(), strict=True):
        np.testing.assert_array_equal(one, other)

    scores = model.scores(texts)
    for most in (1, 2, 7, 100):
        parts = langid.parts_of
        monkeypatch.setattr(langid, "parts_of", lambda texts, most=most, parts=parts: parts(texts, most))
        np.testing.assert_allclose(model.scores(texts), scores, rtol=1e-5, atol=1e-4)
        monkeypatch.setattr(langid, "parts_of", parts)


def test_frequent_keys_join_like_others(spark):
    rows = spark.range(1600).selectExpr("id", "if(id < 1500, 7, id) AS key")
    sizes = rows.groupBy("key").count().selectExpr("key", "count AS size", "key * 2 AS label").where("key != 1599")
    found = neardup.join_spread(rows, sizes, "key")
    assert found.columns == ["key", "id", "label"]
    assert {(r["id"], r["label"]) for r in found.collect()} == {(i, 14 if i < 1500 else 2 * i) for i in range(1599)}
