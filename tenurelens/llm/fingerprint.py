"""Document fingerprints: one-permutation MinHash with optimal densification, a few bits per bin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.tables import free_name

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT = 16  # values of a kept hexadecimal digit
LENT_BITS = 48  # of a hash that an empty bin borrows


def add_fingerprint(docs: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as a column of ``BINS`` hexadecimal digits.

    The distinct five-word shingles (the whole text, where it has fewer
    words) are hashed once. The hash's upper bits choose a bin, which keeps
    its smallest hash; of that, the fingerprint stores the lowest four bits.
    An empty bin borrows from a filled one. Each has an order of its own in
    which it asks the others, so no two texts agree on empty bins by place. A
    borrowed hash is hashed anew with the bin's number: texts of one shingle
    would otherwise repeat a single digit.

    Null texts count as empty. Equal texts have equal fingerprints.
    """

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS)

    words, hashes, least, empty, bins = (free_name(docs, c) for c in ("_words", "_hashes", "_least", "_empty", "_bins"))

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])

    def tagged(place: Column, value: Column) -> Column:
        return F.shiftleft(place, 4) + value.bitwiseAND(KEPT - 1)

    def borrowed(place: Column) -> Column:
        stride = F.shiftright(place * 40503, 3).bitwiseOR(1)

        def asked(value: Column) -> Column:
            turn = ((bin_of(value) - place) * stride).bitwiseAND(BINS - 1)
            return F.shiftleft(turn, LENT_BITS) + value.bitwiseAND((1 << LENT_BITS) - 1)

        lent = F.array_min(F.transform(least, asked)).bitwiseAND((1 << LENT_BITS) - 1)
        return tagged(place, F.xxhash64(lent, place))

    keep = [F.col(f"`{c}`") for c in docs.columns]
    text = F.col(f"`{text}`")
    places = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    return (
        docs.select(*keep, F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")), " +").alias(words))
        .select(
            *keep,
            F.when(
                F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))), shingle)
            ).otherwise(F.array(F.xxhash64(words))).alias(hashes),
        )
        .select(*keep, F.sort_array(hashes).alias(hashes))
        .select(*keep, F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, i - 1)))).alias(least))
        .select(*keep, least, F.array_except(places, F.transform(least, bin_of)).alias(empty))
        .select(*keep, F.sort_array(F.concat(F.transform(least, lambda x: tagged(bin_of(x), x)), F.transform(empty, borrowed))).alias(bins))
        .select(*keep, F.lower(F.array_join(F.transform(bins, lambda x: F.hex(x.bitwiseAND(KEPT - 1))), "")).alias(fingerprint))
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Unrelated bins still agree once in ``KEPT`` times; the estimate takes
    that share out.
    """
    same = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: (a == b).cast("int"))
    agreeing = F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(BINS))
    return F.greatest((agreeing - 1 / KEPT) / (1 - 1 / KEPT), F.lit(0.0))
