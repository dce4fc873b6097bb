"""Running totals over a global order without funnelling rows into one task.

A window without ``partitionBy`` sends every row to a single task. Instead,
:func:`prefix_sums` cuts the order into ranges at approximate quantiles of
the ordering column, takes running sums inside each range with a partitioned
window, and adds each range's offset, computed from per-range totals (a
table of at most ``n_ranges`` rows per partition value). The result is exact;
only the balance of the ranges is approximate.

:func:`expand_counts` turns a count column back into that many rows, in
bounded chunks, so an aggregated row with a huge multiplicity is re-expanded
by many tasks rather than one.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MAX_RANGES = 4096


def _with_range(df: DataFrame, order_col: str, bounds, descending: bool) -> DataFrame:
    """Add ``_range``: the index of the interval between cut points that holds
    the row's ``order_col``; equal values share a range, and the index rises
    with the order (falls with the value when ``descending``)."""
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    splits = [-math.inf] + [float(b) for b in bounds] + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol="_bucket")
    keyed = df.withColumn("_order_value", F.col(order_col).cast("double"))
    bucket = F.col("_bucket").cast("int")
    rng = (F.lit(len(splits) - 2) - bucket) if descending else bucket
    return bucketizer.transform(keyed).withColumn("_range", rng).drop("_order_value", "_bucket")


def prefix_sums(
    df: DataFrame,
    order_col: str,
    sum_cols,
    partition_cols=(),
    descending: bool = False,
    tie_cols=(),
    n_ranges: int | None = None,
    next_cols=(),
) -> DataFrame:
    """Add ``<c>_before`` for every ``c`` in ``sum_cols``: the sum of ``c``
    over the rows that come earlier in the order (``order_col`` then
    ``tie_cols``) within the same ``partition_cols`` values.

    ``order_col`` must be numeric and non-NULL. The number of distinct
    ``partition_cols`` values must be small (they index the offsets table).
    ``n_ranges`` defaults to the session's shuffle partition count, between
    64 and 4096, so the work spreads over about as many tasks as a shuffle
    would; each row finds its range by binary search over the cut points.

    ``next_cols`` adds ``<c>_next``: the value of ``c`` in the next row of the
    order, NULL in the last. A range's last row takes it from the first row
    of the range after it. Rows must not tie then.
    """
    if n_ranges is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        n_ranges = min(MAX_RANGES, max(64, shuffle))
    sum_cols, next_cols = list(sum_cols), list(next_cols)
    partition_cols = list(partition_cols)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_ranges)))) if probs else []
    ranged = _with_range(df, order_col, bounds, descending)

    following = F.struct(order_col, *next_cols)
    first = (F.max_by if descending else F.min_by)(following, F.col(order_col))
    totals = ranged.groupBy(*partition_cols, "_range").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], *([first.alias("_first")] if next_cols else [])
    )
    ranges = Window.partitionBy(*partition_cols).orderBy("_range")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_cols,
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        *([F.lead("_first").over(ranges).alias("_beyond")] if next_cols else []),
    )

    key = F.col(order_col)
    order = [key.desc() if descending else key.asc()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    inner = Window.partitionBy(*partition_cols, "_range").orderBy(*order)
    earlier = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_l_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in sum_cols})
    if next_cols:
        local = local.withColumn("_next", F.lead(following).over(inner))
    joined = local.join(F.broadcast(offsets), [*partition_cols, "_range"], "inner")
    found = {f"{c}_before": F.col(f"_l_{c}") + F.col(f"_o_{c}") for c in sum_cols}
    found |= {f"{c}_next": F.coalesce("_next", "_beyond")[c] for c in next_cols}
    return joined.withColumns(found).drop(
        "_range", "_next", "_beyond", *[f"_l_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols]
    )


def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """One output row per unit of ``count_col`` (rows with a count of 0 or
    less vanish); ``count_col`` is dropped. Rows with counts above ``chunk``
    are split into chunks that are spread over tasks before expansion."""
    c = F.col(count_col)
    others = [x for x in df.columns if x != count_col]
    small = df.where((c > 0) & (c <= chunk)).select(
        *others, F.explode(F.sequence(F.lit(1), c.cast("int"))).alias("_unit")
    )
    big = df.where(c > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((c + chunk - 1) / chunk).cast("long") - 1))
    )
    big = big.repartition(*[F.col(x) for x in others], F.col("_chunk")).select(
        *others,
        F.explode(
            F.sequence(F.lit(1), F.least(F.lit(chunk), c - F.col("_chunk") * chunk).cast("int"))
        ).alias("_unit"),
    )
    return small.unionByName(big).drop("_unit")
