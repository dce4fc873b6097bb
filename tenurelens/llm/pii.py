"""Personal data in texts: fixed patterns, and identifiers found by bootstrapping from their labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.tables import free_name, send_small_batches
from tenurelens.session import checkpointed

KINDS = ("email", "ip", "card", "phone", "id")
SPANS = "array<struct<kind:string,start:int,end:int>>"
BROADCAST_ROWS = 100_000

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Runs of the characters that addresses, card and phone numbers consist of.
NUMERIC = re.compile(r"[0-9+][ ().0-9+-]{5,}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What an identifier that no fixed pattern finds has at least one of, and how it goes on from there: to the end of
#: its word, and over single blanks to further parts with digits, perhaps past short groups of capitals.
MARK = re.compile(r"[0-9@]")
REST = re.compile(r"""[^\s"'<>,;|]*(?: (?:[A-Z]{1,4} ){0,2}[(+]{0,2}[A-Z]{0,4}[0-9][^\s"'<>,;|]*)*""")
#: One or two words, then ``:``, ``=`` or ``#``, perhaps a quote.
LABEL = re.compile(r"""([^\W\d_]+(?:[ _-][^\W\d_]+)?)[\W_]{0,2}[:=#][ "'(]{0,2}$""")
NEAR = 96
WORDS = 3
#: Bits of the filter for phrases, and how many different ones a task counts before it passes them on.
MARKS = 1 << 24
#: A phrase's hash carries on with this factor from word to word, in 32 bits.
FACTOR = 1_000_003
HELD_PHRASES = 200_000


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Grown leftwards from each ``@``, which long words without one can't slow down."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, IP addresses, card and phone numbers, by kind, then start."""
    ips, cards, phones = [], [], []
    for run in NUMERIC.finditer(text):
        start, end = run.span()
        for m in IP.finditer(text, start, end):
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
                ips.append(("ip", *m.span()))
        for m in CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                cards.append(("card", *m.span()))
        for m in PHONE.finditer(text, start, end):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                phones.append(("phone", *m.span()))
    return [("email", *span) for span in emails(text)] + ips + cards + phones


def identifiers(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether a fixed pattern finds it) of all that looks like an identifier, without overlaps.

    Besides personal data in fixed patterns, these are values with at least four digits or an ``@``.
    """
    done = 0
    for known, after in [*sorted(span[1:] for span in base_spans(text)), (len(text), len(text))]:
        while done < known and (mark := MARK.search(text, done, known)):
            start = mark.start()
            while start > done and (text[start - 1].isalnum() or text[start - 1] in "+._%/-"):
                start -= 1
            while not text[start].isalnum() and text[start] != "+" and start < mark.start():
                start += 1
            done = max(REST.match(text, mark.start(), known).end(), mark.end())
            value = text[start:done].rstrip(" .:!?)]}*%$&#(+")
            if value.count(")") > value.count("(") and text[start - 1 : start] == "(":
                start, value = start - 1, "(" + value
            if len(value) >= 5 and ("@" in value or sum(c in "0123456789" for c in value) >= 4):
                yield start, start + len(value), False
        if done < after:
            yield max(known, done), after, True
            done = after


def contexts(text: str, start: int, end: int) -> list[str]:
    """The label before a value, or else the one to three words before it, and those after it.

    Words without a sign are marked by a line break on the value's side.
    """
    before = text[max(0, start - NEAR) : start].lower()
    label = LABEL.search(before)
    found = [label[1]] if label else []
    bare = before.rstrip("\"'(")
    if not label and bare[-1:].isspace():
        words = bare.split()[start > NEAR :][-WORDS:]
        found += [" ".join(words[-n:]) + "\n" for n in range(1, len(words) + 1)]
    after = text[end : end + NEAR].lower()
    if after[:1].isspace():
        words = after.split()
        words = words[: len(words) - (end + NEAR < len(text))][:WORDS]
        found += ["\n" + " ".join(words[:n]) for n in range(1, len(words) + 1)]
    return found


def _labelled(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [(contexts(text, a, b), text[a:b], a, b, seed) for a, b, seed in identifiers(text)])


def _base(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: base_spans(text or ""))


def _marks(phrases: DataFrame) -> bytes:
    """A bit for each phrase's hash, ``MARKS`` bits in all."""
    code = F.aggregate(
        F.split("phrase", " "), F.lit(0).cast("long"), lambda held, word: (held * FACTOR + F.crc32(F.encode(word, "UTF-8"))) % (1 << 32)
    )
    held = phrases.select((code % MARKS).alias("place")).groupBy(F.shiftright("place", 6).cast("int").alias("part"))
    held = held.agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
    out = np.zeros(MARKS // 64, "<i8")
    out[held["part"].to_numpy()] = held["bits"]
    return out.tobytes()


def _marked(codes: np.ndarray, n: int, marks: np.ndarray) -> list[int]:
    """Where phrases of ``n`` words with a bit in ``marks`` start, given the hashes of a text's words."""
    held = codes[: len(codes) - n + 1]
    for k in range(1, n):
        held = (held * FACTOR + codes[k : len(held) + k]) % (1 << 32)
    place = held % (8 * len(marks))
    return np.flatnonzero(marks[place >> 3] >> (place & 7) & 1).tolist()


def phrase_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each phrase (lower-case words, one blank between) occurs in the texts, if it does. Columns: phrase, n.

    Tasks get a filter of fixed size, whatever the number of phrases. The few
    others that pass it are counted too, then dropped by a join.
    """
    phrases = phrases.select("phrase").distinct()
    shared = docs.sparkSession.sparkContext.broadcast(_marks(phrases))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.frombuffer(shared.value, np.uint8)
        held = Counter()

        @lru_cache(maxsize=1 << 16)
        def code(word: str) -> int:
            return zlib.crc32(word.encode("utf-8", "surrogatepass"))

        def counted() -> pd.DataFrame:
            found = pd.DataFrame({"phrase": list(held.keys()), "n": list(held.values())}).astype({"n": "int64"})
            held.clear()
            return found

        for batch in batches:
            for text in batch["text"]:
                words = text.lower().split()
                codes = np.fromiter(map(code, words), np.int64, len(words))
                for n in range(1, min(len(words), WORDS) + 1):
                    held.update(" ".join(words[i : i + n]) for i in _marked(codes, n, marks))
                if len(held) > HELD_PHRASES:
                    yield counted()
        if held:
            yield counted()

    found = docs.where("text is not null").select("text").mapInPandas(count, "phrase string, n long")
    return found.groupBy("phrase").agg(F.sum("n").alias("n")).join(phrases, "phrase", "left_semi")


def trusted_labels(
    docs: DataFrame, labelled: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.7
) -> DataFrame:
    """Labels and phrases that mostly stand beside identifiers, found from known ones.

    ``labelled`` has label, value and seed. Labels and their distinct values
    form a graph. A label's confidence is the mean belief in its values,
    counted with one value more that isn't believed; labels with fewer than
    ``support`` values have none. For words without a sign, each place in
    ``docs`` where they stand beside something else counts as such a value
    too, so "the" is never trusted. Belief in a seed is 1, and in another value
    the chance that one of its labels is right. ``rounds`` carry belief from
    seeds to labels, to their other values, and on to the labels of those.
    Columns: label, confidence.
    """
    edges = checkpointed(
        labelled.groupBy("label", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"), F.count("*").alias("n"))
    )
    labels = edges.groupBy("label").agg(F.count("*").alias("values"), F.sum("n").alias("beside")).where(F.col("values") >= support)
    labels = checkpointed(labels.withColumn("phrase", F.when(F.col("label").contains("\n"), F.translate("label", "\n", ""))))
    phrases = labels.where("phrase is not null")
    if phrases.isEmpty():
        labels = labels.withColumn("n", F.lit(None).cast("long"))
    else:
        labels = labels.join(phrase_counts(docs, phrases), "phrase", "left")
    labels = labels.select("label", "values", F.greatest(F.coalesce(F.col("n") - F.col("beside"), F.lit(0)), F.lit(0)).alias("others"))
    # The rest can't be trusted, whatever their values are.
    labels = labels.where(F.col("values") >= confidence * (F.col("values") + 1 + F.col("others"))).drop("values")
    edges = checkpointed(edges.drop("n").join(labels, "label").withColumn("belief", F.col("seed")))
    scored = F.sum("belief") / (F.count("*") + 1 + F.max("others"))
    for _ in range(rounds - 1):
        labels = edges.groupBy("label").agg(scored.alias("confidence"))
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        values = (
            edges.join(labels, "label").groupBy("value").agg(F.greatest(F.max("seed"), 1 - doubt).alias("belief"))
        )
        edges = checkpointed(edges.drop("belief").join(values, "value"))
    return edges.groupBy("label").agg(scored.alias("confidence")).where(F.col("confidence") >= confidence)


def _with_discovered(docs: DataFrame, more: str, **graph) -> DataFrame:
    """``docs`` with column ``more``: the ``id`` spans of each text that has any, else null."""
    send_small_batches(docs.sparkSession)
    values = F.pandas_udf(_labelled, "array<struct<labels:array<string>,value:string,start:int,end:int,seed:boolean>>")
    key = (F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    labelled = docs.where("text rlike '[0-9@]'").select(*key, F.explode(values("text")).alias("v"))
    labelled = checkpointed(
        labelled.select("_id", "_text", F.explode("v.labels").alias("label"), F.xxhash64("v.value").alias("value"), "v.start", "v.end", "v.seed")
    )
    found = (
        labelled.where("not seed").join(trusted_labels(docs, labelled, **graph), "label")
        .groupBy("_id", "_text")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end"))).alias("_more"))
    )
    found = checkpointed(found)
    if found.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_text"])
    return docs.join(found, same, "left").select(*[docs[f"`{c}`"] for c in docs.columns], found["_more"].alias(more))


def find_personal_data(docs: DataFrame, **graph) -> DataFrame:
    """Add ``spans``: kind, start and end (in code points, exclusive) of all personal data.

    Kinds are email, ip, card, phone and id, in this order, then by start.
    The first four follow fixed patterns and, for cards, the Luhn check. An
    ``id`` is a value whose label (``passport no:``) or neighbouring words
    (``call me at``) were learnt from this corpus to go with personal data
    (see ``trusted_labels``, which takes the further arguments); it doesn't
    overlap the others.

    All columns and rows stay; ``spans_`` is added where ``spans`` is taken.
    Null and empty texts have no spans. Rows equal in id and text are
    treated alike.
    """
    more, base = free_name(docs, "_more"), free_name(docs, "_base")
    found = _with_discovered(docs, more, **graph).withColumn(base, F.pandas_udf(_base, SPANS)("text"))
    spans = F.coalesce(F.concat(base, more), F.col(base)).alias(free_name(docs, "spans"))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], spans)


def redact_personal_data(docs: DataFrame, **graph) -> DataFrame:
    """``docs`` with each span that ``find_personal_data`` finds replaced by its kind, like ``[email]``.

    Of overlapping spans, the first one's kind stands. Null texts stay null.
    """

    def replace(texts: pd.Series, more: pd.Series) -> pd.Series:
        found = []
        for text, ids in zip(texts, more, strict=True):
            spans = base_spans(text or "") + [(s["kind"], s["start"], s["end"]) for s in (() if ids is None else ids)]
            found.append(redacted(text, spans) if spans else text)
        return pd.Series(found, dtype=object)

    more = free_name(docs, "_more")
    clean = F.pandas_udf(replace, "string")("text", more)
    return _with_discovered(docs, more, **graph).withColumn("text", clean).select(*[F.col(f"`{c}`") for c in docs.columns])


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]
