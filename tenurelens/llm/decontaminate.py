"""Benchmark decontamination: which document words repeat passages of benchmark items.

A passage is a window of ten consecutive words of an item (the whole item, if
it is shorter). A document can hold it only if it holds each of its word
shingles, so the one that is rarest in the documents is enough to look for.
Few document positions have such a shingle; only those are joined with the
windows, bounded by their places, and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.llm.neardup import portions
from tenurelens.llm.sketch import BACK, BYTE_CODES, PLACE_CODES, SHINGLE, STEP, powers, scramble
from tenurelens.llm.tables import send_small_batches
from tenurelens.session import checkpointed

WINDOW = 10
#: Bytes of a long text that are looked at together.
PORTION = 1 << 21
#: Bits of the largest filter, 32 MB; beyond some 30 million shingles it lets more false positions pass.
FILTER_BITS = 1 << 28
#: Windows are broadcast up to this number, about 30 MB, and joined by a shuffle beyond.
BROADCAST_WINDOWS = 200_000

_codes = np.arange(256)
WORD_BYTES = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)


class Words:
    """The words of some lower-cased texts: digits, letters a-z and everything beyond ASCII."""

    def __init__(self, texts: list[bytes]):
        self.raw = b"".join(text + b" " for text in texts)
        data = np.frombuffer(self.raw, np.uint8)
        edges = np.diff(np.concatenate([[False], WORD_BYTES[data]]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(STEP, len(data)))]) if len(data) else np.zeros(1, np.uint64)
        back = powers(BACK, len(data))[self.starts] if len(data) else np.zeros(0, np.uint64)
        self.hashes = scramble((sums[self.ends] - sums[self.starts]) * back)
        limits = np.cumsum([len(text) + 1 for text in texts])
        self.owner = np.searchsorted(limits, self.starts, side="right")
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words inside one text, and the words they start at."""
        n = max(len(self.hashes) - length + 1, 0)
        found = np.full(n, np.uint64(length))
        for k in range(length):
            found += self.hashes[k : k + n] * PLACE_CODES[k]
        inside = np.flatnonzero(self.owner[:n] == self.owner[length - 1 :][:n])
        return scramble(found[inside]), inside

    def text(self, start: int, end: int) -> str:
        return b" ".join(self.raw[s:e] for s, e in zip(self.starts[start:end], self.ends[start:end], strict=True)).decode("utf-8", "replace")


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, words and length of every window, with the hashes of its shingles in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = Words([lowered(text)])
                total = len(words.hashes)
                length = min(total, WINDOW)
                if not length:
                    continue
                hashes = words.shingles(min(length, SHINGLE))[0].view(np.int64)
                held = length - min(length, SHINGLE) + 1
                for low in range(0, total - length + 1, 1000):
                    starts = range(low, min(low + 1000, total - length + 1))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": pa.array([item] * len(starts), pa.string()),
                            "words": [words.text(s, s + length) for s in starts],
                            "length": pa.array([length] * len(starts), pa.int32()),
                            "hashes": [hashes[s : s + held] for s in starts],
                        }
                    )

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, words string, length int, hashes array<long>"
    )


class Filter:
    """A fixed-size set of hashes that may also accept others: two bits per hash, gathered by Spark."""

    def __init__(self, hashes: DataFrame):
        n = hashes.count()
        self.size = 1 << min(max(16, (64 * n).bit_length()), FILTER_BITS.bit_length() - 1)
        self.bits = np.zeros(self.size >> 6, np.uint64)
        places = F.array(*[F.shiftrightunsigned("hash", shift).bitwiseAND(self.size - 1) for shift in (0, 32)])
        rows = (
            hashes.select(F.explode(places).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
            .toPandas()
        )
        self.bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that may be in the set."""
        left = np.arange(len(hashes))
        for shift in (0, 32):
            place = (hashes[left] >> np.uint64(shift)) & np.uint64(self.size - 1)
            left = left[(self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1]
        return left


def parts(texts: list[str | None]) -> Iterator[tuple[int, list[bytes], int, bool]]:
    """(first text, lower-cased texts, words already seen, whether more follows) of texts taken together.

    A text beyond ``PORTION`` comes alone, in pieces that overlap by two windows of words.
    """
    for part in portions([len(text or "") for text in texts]):
        group = [lowered(text) for text in texts[part]]
        long = [i for i, text in enumerate(group) if len(text) > PORTION]
        yield part.start, [b"" if len(text) > PORTION else text for text in group], 0, False
        for i in long:
            text, start, seen, size = group[i], 0, 0, PORTION
            while True:
                if start + size >= len(text):
                    yield part.start + i, [text[start:]], seen, False
                    break
                end = start + size
                while end > start and WORD_BYTES[text[end - 1]]:
                    end -= 1
                words = Words([text[start:end]])
                if len(words.hashes) <= 2 * WINDOW:  # few words for so many bytes: take more at once
                    size *= 2
                    continue
                yield part.start + i, [text[start:end]], seen, True
                seen += len(words.hashes) - 2 * WINDOW
                start, size = start + int(words.starts[-2 * WINDOW]), PORTION


def scanned(words: Words, lengths: list[int], wanted: Filter, seen: int, more: bool) -> tuple[np.ndarray, np.ndarray]:
    """Accepted shingles and the words they start at; each overlap of a long text counts once."""
    found, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for length in lengths:
        hashes, starts = words.shingles(length)
        kept = wanted.accepts(hashes)
        hashes, starts = hashes[kept], starts[kept]
        mine = starts < len(words.hashes) - WINDOW if more else np.ones(len(starts), bool)
        if seen:
            mine &= starts >= WINDOW
        found.append(hashes[mine])
        at.append(starts[mine])
    return np.concatenate(found), np.concatenate(at)


def shingle_counts(docs: DataFrame, lengths: list[int], wanted: Filter) -> DataFrame:
    """How often the documents hold each wanted shingle: hash, n. Some unwanted ones are among them."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts, seen, more in parts(batch.column(0).to_pylist()):
                hashes, n = np.unique(scanned(Words(texts), lengths, shared.value, seen, more)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], names=["hash", "n"])

    return docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, lengths: list[int], wanted: Filter) -> DataFrame:
    """doc_id, n_words, and the positions where a wanted shingle may start, with the words around them.

    A long text gives a row per piece; ``n_words`` is then what each adds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for low, texts, seen, more in parts(batch.column(2).to_pylist()):
                words = Words(texts)
                hashes, at = scanned(words, lengths, shared.value, seen, more)
                order = np.argsort(at, kind="stable")
                hashes, at = hashes[order], at[order]
                owner = words.owner[at]
                start = np.maximum(words.first[owner], at - WINDOW)
                end = np.minimum(words.first[owner] + words.counts[owner], at + WINDOW)
                places = pa.StructArray.from_arrays(
                    [
                        pa.array(seen + at - words.first[owner]), pa.array(hashes.view(np.int64)), pa.array(at - start),
                        pa.array([words.text(s, e) for s, e in zip(start, end, strict=True)], pa.string()),
                    ],
                    names=["at", "hash", "before", "around"],
                )
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[low : low + len(texts)], pa.array(rows[low : low + len(texts)]),
                        pa.array(words.counts - (2 * WINDOW if more else 0)), pa.ListArray.from_arrays(ends, places),
                    ],
                    names=["doc_id", "row", "n_words", "places"],
                )

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(
        look, f"doc_id {kind}, row long, n_words long, places array<struct<at:long,hash:long,before:long,around:string>>"
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, spans and items of every document.

    ``spans`` lists the words that repeat a benchmark passage, as (start,
    end) from word 0 on, end exclusive, in order and apart from each other;
    ``items`` lists the ids of the items with such passages, as sorted texts.
    Both are empty for clean documents.

    Null and empty texts have no words, on either side. Repeated rows of
    documents are judged one by one. Items that share an id count as one; one
    without an id is listed as an empty text. Other columns are not used.
    """
    send_small_batches(docs.sparkSession)
    windows = checkpointed(item_windows(benchmark))
    shingles = windows.select(F.explode("hashes").alias("hash")).distinct()
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    counts = shingle_counts(docs, lengths, Filter(shingles))

    # A window with a shingle that no document has can't occur; of the others, the rarest shingle is looked for.
    unique = windows.groupBy("words").agg(F.first("length").alias("length"), F.first("hashes").alias("hashes"))
    rarest = (
        unique.select("words", "length", F.size("hashes").alias("size"), F.posexplode("hashes").alias("offset", "hash"))
        .join(counts, "hash")
        .groupBy("words")
        .agg(
            F.first("length").alias("length"), F.first("size").alias("size"), F.count("*").alias("held"),
            F.min(F.struct("n", "offset", "hash")).alias("rarest"),
        )
        .where("held = size")
    )
    rarest = checkpointed(rarest.select("words", "length", "rarest.offset", "rarest.hash"))
    found = checkpointed(candidates(docs, lengths, Filter(rarest.select("hash").distinct())))

    fits = (F.col("before") >= F.col("offset")) & (
        F.slice(F.split("around", " "), (F.col("before") - F.col("offset") + 1).cast("int"), F.col("length")) == F.split("words", " ")
    )
    small = rarest.count() <= BROADCAST_WINDOWS
    places = found.select("row", F.inline("places"))
    matches = checkpointed(
        places.join(F.broadcast(rarest) if small else rarest, "hash")
        .where(fits)
        .select("row", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.col("length")).alias("end"), "words")
    )
    owners = windows.select("words", F.coalesce("item_id", F.lit("")).alias("item")).distinct()
    items = matches.select("row", "words").distinct().join(owners, "words").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"))
        .join(_apart(matches), "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("spans", F.expr("array()").cast("array<struct<start:long,end:long>>")).alias("spans"),
            F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items"),
        )
    )


def _apart(matches: DataFrame) -> DataFrame:
    """The matches of each row as spans that neither touch nor overlap."""
    order = Window.partitionBy("row").orderBy("start", "end")
    before: Column = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.select("row", "start", "end").distinct()
        .withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("long"))
        .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
