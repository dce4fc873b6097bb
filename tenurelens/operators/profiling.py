"""Workforce profiling: shares, summary statistics, turnover rates by
segment, column completeness and a quick preview.

Every statistic is one aggregation over its input; a percentage's total is
summed over the already aggregated rows, so the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions import rounding
from tenurelens.operators.ordering import prefix_sums
from tenurelens.session import checkpointed


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def value_share(df: DataFrame, column: str, places: int = 1, weight: str | None = None) -> DataFrame:
    """Percentage of non-NULL rows per value of ``column``, rounded with
    halves to even, largest share first. ``weight`` names a column that says
    how many rows each stands for."""
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(rows.alias("_n"))
    # The total is summed over the aggregated rows, one per distinct value
    # (a handful for the flags and bands this is used on), so the input is
    # read once and the unpartitioned window sees only those rows.
    total = F.sum("_n").over(Window.partitionBy())
    return counts.withColumn("_total", total).select(
        column, rounding.ratio_half_even("_n", "_total", places, 100).alias("percentage")
    ).orderBy(F.col("percentage").desc(), F.col(column))


SUMMARY_FIELDS = ("n", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, quartiles and maximum
    of each column, NULLs ignored, one row per column.

    Quartiles are exact, interpolating linearly at position p * (n - 1) of the
    sorted values. Rows are counted per distinct value, and running counts
    over ranges of values tell which values stand at those positions, so even
    a column of distinct numbers is never held by one task.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    counts = df.select(F.inline(F.array(*values))).where("value IS NOT NULL")
    counts = checkpointed(counts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    placed = prefix_sums(counts, "value", ["rows"], partition_cols=["column_name"])
    weighted = F.col("value") * F.col("rows")
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("n"), F.sum(weighted).alias("total"))
    placed = placed.join(F.broadcast(totals), "column_name").withColumn("mean", F.col("total") / F.col("n"))

    def at(position: Column) -> Column:
        here = (F.col("rows_before") <= position) & (position < F.col("rows_before") + F.col("rows"))
        return F.max(F.when(here, F.col("value")))

    def quartile(p: float) -> Column:
        position = F.lit(p) * (F.col("n") - 1)
        low = F.floor(position)
        part = F.max(position - low)
        return F.when(part == 0, at(low)).otherwise((1 - part) * at(low) + part * at(low + 1))

    squares = F.sum(F.col("rows") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
    stats = placed.groupBy("column_name").agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        F.when(F.max("n") > 1, F.sqrt(squares / F.greatest(F.max("n") - 1, F.lit(1)))).alias("std"),
        F.min("value").alias("min"),
        *[quartile(p).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))],
        F.max("value").alias("max"),
    )
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(F.broadcast(stats), "column_name", "left").fillna(0, "n").select("column_name", *SUMMARY_FIELDS)


def approx_quantiles(df: DataFrame, column: str, probabilities, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles as (p, value), each value taken from the data.

    With ``accuracy`` a, the rank error is at most n / a. The sketch is built
    per partition and merged, so memory does not grow with the row count.
    """
    sketch = df.agg(F.percentile_approx(column, list(probabilities), accuracy).alias("_q"))
    return sketch.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value"))
                    for i, p in enumerate(probabilities)
                ]
            )
        )
    )


def overall_turnover_rate(profile: DataFrame) -> DataFrame:
    """Headcount and the unrounded percentage of lines that have left."""
    return profile.agg(
        F.count(F.lit(1)).alias("headcount"),
        _count_where(F.col("is_turnover")).alias("_leavers"),
    ).select(
        "headcount",
        F.when(F.col("headcount") > 0, F.col("_leavers") * 100.0 / F.col("headcount")).alias("turnover_rate"),
    )


def turnover_rate_by(
    profile: DataFrame,
    key: str,
    places: int | None = 2,
    drop_null_key: bool = True,
    count_name: str = "headcount",
    leavers_name: str | None = None,
) -> DataFrame:
    """Headcount and turnover % per value of ``key`` (text compared exactly).

    ``places`` rounds the rate with halves to even on the exact ratio;
    ``None`` leaves it unrounded. ``leavers_name`` also returns the leaver
    count under that name.
    """
    rows = profile.where(F.col(key).isNotNull()) if drop_null_key else profile
    grouped = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        _count_where(F.col("is_turnover")).alias("_leavers"),
    )
    if places is None:
        rate = F.col("_leavers") * 100.0 / F.col(count_name)
    else:
        rate = rounding.ratio_half_even("_leavers", count_name, places, 100)
    cols = [key, count_name]
    if leavers_name:
        cols.append(F.col("_leavers").alias(leavers_name))
    return grouped.select(*cols, rate.alias("turnover_rate"))


def rank_turnover_segments(rates: DataFrame, key: str) -> DataFrame:
    """Segments by turnover rate, highest first."""
    return rates.orderBy(F.col("turnover_rate").desc(), F.col(key).asc_nulls_last())


def column_completeness(df: DataFrame) -> DataFrame:
    """Non-NULL count of every column with its type, one aggregate pass."""
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def preview_rows(df: DataFrame, columns, n: int = 50, order_by=("employee_id",)) -> DataFrame:
    """The first ``n`` rows in key order: a deterministic top-n that each
    partition computes locally before a final merge."""
    order = [F.col(c).asc_nulls_last() for c in order_by] + [F.col(c) for c in columns if c not in order_by]
    return df.select(*columns).orderBy(*order).limit(n)
