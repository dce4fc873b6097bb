"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.tables import send_small_batches

WORDLIKE = re.compile(r"[^\W\d_]")
ORDERS = (1, 2, 3)
#: Odd multipliers, one per place in an n-gram.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in WORDLIKE.finditer(text))


def parts_of(texts: Iterable[str], most: int = 1 << 20) -> Iterator[tuple[list[int], list[str], list[bool]]]:
    """Lower-cased texts, each with a space after it, in groups of about ``most`` characters.

    Longer texts are cut. Each part but a text's last one also shows the
    characters that its last n-grams reach into. A group has the parts' text
    numbers, the parts, and whether each goes on.
    """
    ahead = len(ORDERS) - 1
    group: tuple[list, list, list] = [], [], []
    held = 0
    for i, text in enumerate(texts):
        text = text.lower() + " "
        last = len(text) - ahead
        for at in range(0, max(last, 1), most):
            part, goes_on = text[at : at + most + ahead], at + most < last
            for column, value in zip(group, (i, part, goes_on), strict=True):
                column.append(value)
            held += len(part)
            if held >= most:
                yield group
                group, held = ([], [], []), 0
    if group[0]:
        yield group


def ngram_buckets(parts: list[str], goes_on: list[bool], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of all n-grams, one array per order, and where each part starts.

    N-grams reaching past a text's end, and those that the next part counts,
    fall in the extra last bucket, which carries no weight.
    """
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(part) for part in parts])
    starts = np.concatenate([[0], ends[:-1]])
    cut = ends[np.array(goes_on, bool)]
    for order in ORDERS:
        mixed = codes * FACTORS[0]
        for k in range(1, order):
            mixed[:-k] = (mixed[:-k] ^ (mixed[:-k] >> np.uint32(15))) * FACTORS[k] + codes[k:]
        mixed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)
        for k in range(1, len(ORDERS)):
            mixed[(ends if k < order else cut) - k] = 1 << bits
        yield mixed + np.uint32(ORDERS.index(order) * ((1 << bits) + 1)), starts


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray  # a row per language, a column per bucket
    bits: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log-posterior of each language up to a constant, a row per text."""
        total = np.tile(self.log_prior, (len(texts), 1))
        for rows, parts, goes_on in parts_of(texts):
            for buckets, starts in ngram_buckets(parts, goes_on, self.bits):
                for k, row in enumerate(self.log_likelihood):
                    np.add.at(total[:, k], rows, np.add.reduceat(row[buckets], starts, dtype=np.float64))
        return total


def fit_language_model(
    docs: DataFrame, bits: int = 15, docs_per_language: int = 2000, max_languages: int = 1000
) -> LanguageModel:
    """Count n-grams per language in at most about ``docs_per_language`` labelled documents of each.

    ``docs`` has doc_id, text and lang; rows without text or lang teach
    nothing, nor do those labelled ``und``, which is no language. The documents are chosen by a hash of their id and text.
    """
    labelled = docs.where((F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    found = labelled.groupBy("lang").count().orderBy("lang").limit(max_languages + 1).collect()
    if len(found) > max_languages:
        raise ValueError(f"more than {max_languages} languages are named")
    width = len(ORDERS) * ((1 << bits) + 1)
    counts = np.zeros((len(found), width))
    if found:
        shares = docs.sparkSession.createDataFrame(
            [(row["lang"], min(1.0, docs_per_language / row["count"])) for row in found], "lang string, share double"
        )
        chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        sample = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share"))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own: dict[str, np.ndarray] = {}
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    held = own.setdefault(lang, np.zeros(width, np.int64))
                    for _, parts, goes_on in parts_of(rows["text"]):
                        for buckets, _ in ngram_buckets(parts, goes_on, bits):
                            held += np.bincount(buckets, minlength=width)
            for lang, held in own.items():
                used = np.flatnonzero(held)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": held[used]})

        names = {row["lang"]: k for k, row in enumerate(found)}
        parts = sample.select("lang", "text").repartition(8).mapInPandas(count, "lang string, bucket int, n long")
        summed = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        counts[summed["lang"].map(names), summed["bucket"]] = summed["n"]
    blocks = counts.reshape(len(found), len(ORDERS), (1 << bits) + 1)
    blocks[:, :, -1] = 0
    smooth = np.log(blocks + 0.5) - np.log(blocks.sum(2, keepdims=True) + 0.5 * blocks.shape[2])
    smooth[:, :, -1] = 0
    sizes = np.array([row["count"] for row in found], float)
    return LanguageModel(
        [row["lang"] for row in found], np.log(sizes / sizes.sum()) if found else sizes,
        smooth.reshape(len(found), width).astype(np.float32), bits,
    )


def identify_language(text: Column, spark, model: LanguageModel) -> Column:
    """Struct (lang, score): the likeliest language of each whole text and its posterior probability.

    Null texts and those without a letter are ``und`` with score 0, as is
    every text if the model knows no language. Ties go to the first name.
    """
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        texts = texts.fillna("")
        langs = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        known = np.array([bool(model.languages) and has_letter(text) for text in texts], bool)
        if known.any():
            found = model.scores(list(texts[known]))
            found -= found.max(1, keepdims=True)
            langs[known] = np.array(model.languages, object)[found.argmax(1)]
            scores[known] = 1 / np.exp(found).sum(1)
        return pd.DataFrame({"lang": langs, "score": scores})

    # Marked nondeterministic, it isn't run again for a filter on its result.
    return F.pandas_udf(predict, "lang string, score double").asNondeterministic()(text)
