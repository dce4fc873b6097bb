"""A quality score for documents from a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.tables import send_small_batches

WIDTH = 5
FILTERS = 8
#: A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 128
#: Bytes that the filters pass over in one step, a multiple of ``BLOCK``.
AT_ONCE = 1 << 19


@dataclass
class ChunkNet:
    """``filters`` has a value per place in the window, byte and filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ChunkNet:
        draw = np.random.default_rng(seed)
        return cls(
            draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
            draw.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32),
        )

    def respond(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each filter's response at each byte; none where its window leaves the text."""
        found = self.filters[0][data]
        for k in range(1, WIDTH):
            found[:-k] += self.filters[k][data[k:]]
            found[ends - k] = -1e9
        return found

    def scores(self, texts: list[str]) -> np.ndarray:
        data, ends = as_blocks(texts)
        tops = []
        for at in range(0, len(data), AT_ONCE):
            # The last windows of a part look into the next one.
            part = data[at : at + AT_ONCE + WIDTH - 1]
            near = ends[(ends > at) & (ends <= at + len(part))] - at
            found = self.respond(part, near)[:AT_ONCE]
            tops.append(found.reshape(-1, BLOCK, FILTERS).max(1))
        tops = np.concatenate(tops)
        pooled, _, starts = as_chunks(tops, ends)
        held = np.maximum(pooled + self.bias, 0)
        mean = np.add.reduceat(held, starts) / np.diff(np.append(starts, len(held)))[:, None]
        return 1 / (1 + np.exp(-(mean @ self.weights + self.offset[0]).astype(float)))


def as_blocks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes, each text filled up with zeros to whole blocks, and where texts end."""
    parts = []
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass")
        parts.append(raw + bytes(WIDTH + (-len(raw) - WIDTH) % BLOCK))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def as_chunks(tops: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Highest responses per chunk, whether the second block had them, and each text's first chunk.

    A text of n blocks has n - 1 chunks, and one if it has a single block.
    """
    last = ends // BLOCK - 1
    following = np.minimum(np.arange(len(tops)) + 1, len(tops) - 1)
    following[last] = last
    pooled = np.maximum(tops, tops[following])
    sizes = np.diff(np.concatenate([[0], last + 1]))
    kept = np.ones(len(tops), bool)
    kept[last[sizes > 1]] = False
    second = tops[following] > tops
    return pooled[kept], second[kept], np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 1))[:-1]]).astype(int)


def train(texts: list[str], labels: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.02, seed: int = 5) -> ChunkNet:
    """Fit by Adam on the log loss. Only the byte that won a chunk's pooling passes its gradient on."""
    net = ChunkNet.fresh(seed)
    names = [f.name for f in fields(net)]
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    draw, step = np.random.default_rng(seed), 0
    while step < steps and len(texts):
        order = draw.permutation(len(texts))
        for rows in (order[i : i + batch] for i in range(0, len(order), batch)):
            step += 1
            data, ends = as_blocks([texts[i] for i in rows])
            found = net.respond(data, ends).reshape(-1, BLOCK, FILTERS)
            where = found.argmax(1)
            tops = np.take_along_axis(found, where[:, None], 1)[:, 0]
            pooled, second, starts = as_chunks(tops, ends)
            held = np.maximum(pooled + net.bias, 0)
            sizes = np.diff(np.append(starts, len(held)))
            mean = np.add.reduceat(held, starts) / sizes[:, None]
            error = 1 / (1 + np.exp(-(mean @ net.weights + net.offset[0]))) - labels[rows]
            error /= len(rows)
            back = np.repeat(error / sizes, sizes)[:, None] * net.weights * (held > 0)
            owner = np.repeat(np.arange(len(rows)), sizes)
            block = np.arange(len(held)) + owner - np.cumsum(np.concatenate([[0], (np.diff(np.concatenate([[0], ends])) == BLOCK)[:-1]]))[owner]
            winner = block[:, None] + second
            place = winner * BLOCK + np.take_along_axis(where, winner, 0)
            slope = {"bias": back.sum(0), "weights": error @ mean, "offset": error.sum(keepdims=True), "filters": np.zeros_like(net.filters)}
            for k in range(WIDTH):
                byte = data[np.minimum(place + k, len(data) - 1)]
                np.add.at(slope["filters"][k], (byte, np.arange(FILTERS)[None]), back)
            for n in names:
                m, v = moments[n]
                m += 0.1 * (slope[n] - m)
                v += 0.001 * (slope[n] ** 2 - v)
                change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - change).astype(np.float32))
    return net


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 1500, **training) -> ChunkNet:
    """Train on about ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls teach nothing.
    Without any labelled document the network stays untrained.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    texts = rows["text"].fillna("")
    return train(list(texts), rows["quality"].to_numpy(np.float32), **training)


def quality_score(text: Column, spark, net: ChunkNet) -> Column:
    """Probability that a whole text is of quality 1. Null counts as empty, and empty texts get a score too."""
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(net)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts, found, start, held = list(texts.fillna("")), [], 0, 0
            for i, text in enumerate(texts):
                held += len(text)
                if held >= 1 << 19 or i + 1 == len(texts):
                    found.append(shared.value.scores(texts[start : i + 1]))
                    start, held = i + 1, 0
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return F.pandas_udf(score, "double")(text)
