"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.tables import free_name
from tenurelens.session import checkpointed

BROADCAST_SOURCES = 100_000


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k at which the Poisson distribution with mean ``rate`` reaches ``uniform``.

    Probabilities are carried as logarithms, so large rates don't underflow.
    The sum runs 12 standard deviations past the mean, beyond which no
    53-bit ``uniform`` can point.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("logp"), F.exp(-rate).alias("reached"), F.lit(0).alias("k"))

    def step(state: Column, k: Column) -> Column:
        logp = state["logp"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(
            logp.alias("logp"),
            (state["reached"] + F.exp(logp)).alias("reached"),
            (state["k"] + (uniform > state["reached"]).cast("int")).alias("k"),
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["k"])


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """Mean repetitions per source that bring each source to its target share of the output.

    A source's size is its number of characters plus one per document. Its
    target weight is the given one or, where none is given, its size to the
    power ``smoothing`` (1 keeps the natural mix, 0 gives equal shares).
    ``epochs`` is the output's size in multiples of the input's.
    Columns: source, size, rate.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double") + 1)
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(size.alias("size"))
    weight = F.pow("size", F.lit(smoothing))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(F.element_at(given, F.coalesce("source", F.lit(""))), weight)
    sizes = checkpointed(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select("source", "size", (share * F.lit((total["size"] or 0.0) * epochs) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that each source gets its target weight, in random order.

    Every document gets a Poisson count whose mean is its source's rate (see
    ``source_rates``), read off the inverted distribution at a uniform number
    hashed from the seed, its id and its text. It appears that many times,
    perhaps never. The copies are dealt over all partitions and sorted there
    by a second hash, which is a global shuffle that a rerun repeats exactly.

    Returns the input's columns and ``copy``, from 1 (``copy_`` if the input
    has a ``copy``). Documents without a source form a source of their own.
    Null texts count as empty. Rows equal in id and text get equal counts. An
    empty table gives an empty result.
    """
    name, rate, drawn, count, place = (free_name(docs, c) for c in ("_name", "_rate", "_draw", "_count", "_place"))
    rates = source_rates(docs, weights, smoothing, epochs).select(F.col("source").alias(name), F.col("rate").alias(rate))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copy = free_name(docs, "copy")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (
        docs.join(rates, F.col("source").cast("string").eqNullSafe(F.col(name)))
        .withColumn(drawn, draw)
        .withColumn(count, poisson_count(F.col(rate), uniform))
        .where(F.col(count) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(count))))
        .withColumn(place, F.xxhash64(drawn, copy))
        .repartition(place)
        .sortWithinPartitions(place)
        .select(*[F.col(f"`{c}`") for c in docs.columns], copy)
    )
