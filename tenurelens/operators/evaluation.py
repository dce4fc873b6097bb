"""Holdout split and evaluation of a scored turnover model.

Scored frames carry an actual class, a predicted class and a probability.
Every metric is an aggregate over the scored rows. A scored frame may also
hold one row per distinct tenure and outcome, with the number of lines it
stands for in the column that ``weight`` names. The ROC tables group rows
by distinct probability first (a map-side combine), so a probability shared
by a large share of rows is one row from then on.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.operators.ordering import expand_counts, prefix_sums
from tenurelens.session import checkpointed


def _count_where(cond: Column, weight: str | None = None) -> Column:
    """Rows that meet a condition; ``weight`` names the column that says how many rows each stands for."""
    return F.count(F.when(cond, F.lit(1))) if weight is None else F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0))


#: Rows of a class that share a hash range are ranked in one task, if the quota ends there.
RANKED_AT_ONCE = 100_000
MAX_RANGE_BITS = 20


def stratified_split(
    df: DataFrame,
    label: str,
    key_cols,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Mark exactly ceil(test_fraction * n) rows 'test', shared between the
    classes in proportion to their sizes (largest remainders get the extra
    rows), and the rest 'train'. Returns the ``key_cols`` and ``label`` of
    every input row plus ``split``.

    Rows are ordered inside each class by a seeded hash of their key, so the
    same input gives the same split on every run and on any partitioning.
    Counts per class and range of hashes tell in which range a class's quota
    ends; only the rows of that range are ranked. Those that agree on every
    key column are interchangeable: they are counted together and expanded
    back at the end.
    """
    key_cols = list(key_cols)
    cols = [label, *key_cols]
    # Counting, ranking and the result each read the keys: store these few columns once.
    keys = checkpointed(df.select(*cols, F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).alias("_h")))
    n = keys.count()
    bits = min(MAX_RANGE_BITS, max(1, math.ceil(n / RANKED_AT_ONCE)).bit_length())
    keys = keys.withColumn("_part", F.shiftright("_h", 64 - bits))
    last = _quota_ends(keys.groupBy(F.col(label).alias("_class"), "_part").agg(F.count(F.lit(1)).alias("n")), test_fraction)

    placed = keys.join(F.broadcast(last), F.col(label).eqNullSafe(F.col("_class")))  # one row per class
    certain = placed.where(F.col("_part") != F.col("_end")).select(
        *cols, F.when(F.col("_part") < F.col("_end"), "test").otherwise("train").alias("split")
    )
    border = placed.where(F.col("_part") == F.col("_end")).groupBy(*cols, "_h", "_left").agg(F.count(F.lit(1)).alias("_m"))
    order = Window.partitionBy(label).orderBy("_h", *[F.col(c).asc_nulls_first() for c in key_cols])
    before = F.coalesce(F.sum("_m").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tests = F.least(F.greatest(F.col("_left") - F.col("_before"), F.lit(0)), F.col("_m"))
    parts = F.array(
        F.struct(F.lit("test").alias("split"), tests.alias("_k")),
        F.struct(F.lit("train").alias("split"), (F.col("_m") - tests).alias("_k")),
    )
    ranked = border.withColumn("_before", before).select(*cols, F.inline(parts))
    return certain.unionByName(expand_counts(ranked, "_k"))


def _quota_ends(counts: DataFrame, test_fraction: float) -> DataFrame:
    """Per class, the hash range in which its share of the test rows ends, and how many it takes there.

    ``counts`` has a row per class and range (_class, _part, n)."""
    sizes = {r["_class"]: int(r["n"]) for r in counts.groupBy("_class").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    wanted = math.ceil(Fraction(str(test_fraction)) * total)
    quotas = {c: (wanted * m) // total for c, m in sizes.items()}
    by_remainder = sorted(sizes, key=lambda c: (-((wanted * sizes[c]) % total), str(c)))
    for c in by_remainder[: wanted - sum(quotas.values())]:
        quotas[c] += 1
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("_class").eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota)
    running = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    left = quota - F.coalesce(F.sum("n").over(running), F.lit(0))
    # The last range that starts before the quota is used up; its first one, for an empty quota.
    return (
        counts.withColumn("_left", left)
        .groupBy("_class")
        .agg(F.coalesce(F.max(F.when(F.col("_left") > 0, F.struct("_part", "_left"))), F.min(F.struct("_part", "_left"))).alias("_at"))
        .select("_class", F.col("_at._part").alias("_end"), F.col("_at._left").alias("_left"))
    )


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted", weight: str | None = None) -> DataFrame:
    """Rows per (actual, predicted) pair of 0/1 classes; empty cells have n = 0."""
    a, p = F.col(actual), F.col(predicted)
    cells = [(x, y) for x in (0, 1) for y in (0, 1)]
    counts = scored.agg(*[_count_where((a == x) & (p == y), weight).alias(f"n{x}{y}") for x, y in cells])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"n{x}{y}").alias("n")
                    )
                    for x, y in cells
                ]
            )
        )
    )


def model_accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted", weight: str | None = None) -> DataFrame:
    return scored.agg(
        _count_where(F.lit(True), weight).alias("n"),
        _count_where(F.col(actual) == F.col(predicted), weight).alias("_right"),
    ).select("n", F.when(F.col("n") > 0, F.col("_right") / F.col("n")).alias("accuracy"))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(
    scored: DataFrame, actual: str = "actual", predicted: str = "predicted", weight: str | None = None
) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and
    support-weighted averages. A zero denominator gives 0."""
    a, p = F.col(actual), F.col(predicted)
    counts = scored.agg(
        *[_count_where((a == x) & (p == y), weight).alias(f"n{x}{y}") for x in (0, 1) for y in (0, 1)]
    )
    metrics = {}
    for c in (0, 1):
        o = 1 - c
        tp = F.col(f"n{c}{c}").cast("double")
        predicted_c = F.col(f"n{c}{c}") + F.col(f"n{o}{c}")
        actual_c = F.col(f"n{c}{c}") + F.col(f"n{c}{o}")
        prec = _safe(tp, predicted_c)
        rec = _safe(tp, actual_c)
        metrics[c] = (prec, rec, _safe(2 * prec * rec, prec + rec), actual_c)
    total = sum((F.col(f"n{x}{y}") for x in (0, 1) for y in (0, 1)), F.lit(0))
    rows = [
        F.struct(
            F.lit(str(c)).alias("label"),
            metrics[c][0].alias("precision"),
            metrics[c][1].alias("recall"),
            metrics[c][2].alias("f1_score"),
            metrics[c][3].cast("bigint").alias("support"),
        )
        for c in (0, 1)
    ]
    rows.append(
        F.struct(
            F.lit("macro avg").alias("label"),
            ((metrics[0][0] + metrics[1][0]) / 2).alias("precision"),
            ((metrics[0][1] + metrics[1][1]) / 2).alias("recall"),
            ((metrics[0][2] + metrics[1][2]) / 2).alias("f1_score"),
            total.cast("bigint").alias("support"),
        )
    )
    weighted = [
        _safe(metrics[0][i] * metrics[0][3] + metrics[1][i] * metrics[1][3], total) for i in range(3)
    ]
    rows.append(
        F.struct(
            F.lit("weighted avg").alias("label"),
            weighted[0].alias("precision"),
            weighted[1].alias("recall"),
            weighted[2].alias("f1_score"),
            total.cast("bigint").alias("support"),
        )
    )
    return counts.select(F.inline(F.array(*rows)))


def score_histogram(scored: DataFrame, score: str, actual: str, weight: str | None = None) -> DataFrame:
    """Positives and negatives per distinct non-NULL score. The table is as
    large as the number of distinct scores; callers that read it several
    times store it in the checkpoint folder."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("score"))
        .agg(_count_where(F.col(actual) == 1, weight).alias("pos"), _count_where(F.col(actual) != 1, weight).alias("neg"))
    )


def roc_auc(
    scored: DataFrame, score: str = "turnover_probability", actual: str = "actual", weight: str | None = None
) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs
    in which the positive scores higher, ties counting one half. NULL when a
    class is absent."""
    return auc_of_histogram(prefix_sums(checkpointed(score_histogram(scored, score, actual, weight)), "score", ["neg"]))


def auc_of_histogram(hist: DataFrame) -> DataFrame:
    """The area from pos, neg and neg_before per score. Numbers of pairs are
    doubles: those of a few billion leavers and stayers exceed a bigint."""
    sums = hist.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("_wins"),
        F.sum("pos").cast("double").alias("_p"),
        F.sum("neg").cast("double").alias("_n"),
    )
    return sums.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
        .cast("double")
        .alias("roc_auc")
    )


def roc_curve(
    scored: DataFrame, score: str = "turnover_probability", actual: str = "actual", weight: str | None = None
) -> DataFrame:
    """ROC points (threshold, fpr, tpr), one per distinct score in descending
    order, dropping interior points whose step in equals their step out, with
    a first point at threshold +Infinity."""
    hist = checkpointed(score_histogram(scored, score, actual, weight))
    points = prefix_sums(hist, "score", ["pos", "neg"], descending=True, next_cols=["pos", "neg"])
    totals = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_total, n_total = (F.lit(int(totals[c] or 0)).cast("double") for c in ("P", "N"))
    keep = (
        (F.col("pos_before") + F.col("neg_before") == 0)
        | F.col("pos_next").isNull()
        | (F.col("pos") != F.col("pos_next"))
        | (F.col("neg") != F.col("neg_next"))
    )
    kept = points.where(keep).select(
        F.col("score").cast("double").alias("threshold"),
        F.try_divide((F.col("neg_before") + F.col("neg")).cast("double"), n_total).alias("fpr"),
        F.try_divide((F.col("pos_before") + F.col("pos")).cast("double"), p_total).alias("tpr"),
    )
    start = scored.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(kept)


def binned_roc_auc(
    scored: DataFrame,
    score: str = "turnover_probability",
    actual: str = "actual",
    bins: int = 1000,
    weight: str | None = None,
) -> DataFrame:
    """Area under the ROC curve from a curve down-sampled to about ``bins``
    points (Spark ML's binary evaluator); n_rows counts the scored rows."""
    rows = scored.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(actual).cast("double").alias("_label"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("_weight"),
    )
    stats = rows.agg(F.sum("_weight").alias("n"), _count_where(F.col("_label") == 1, "_weight").alias("p")).first()
    n, p = int(stats["n"] or 0), int(stats["p"])
    value = None
    if 0 < p < n:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", weightCol="_weight", metricName="areaUnderROC", numBins=bins
        )
        value = float(evaluator.evaluate(rows))
    return scored.sparkSession.createDataFrame([(n, value)], "n_rows bigint, roc_auc double")


def risk_by_tenure(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """Mean probability and headcount per tenure in days and actual outcome."""
    return scored.groupBy("tenure_days", "is_turnover").agg(
        F.avg("turnover_probability").alias("turnover_probability"), _count_where(F.lit(True), weight).alias("n")
    )
