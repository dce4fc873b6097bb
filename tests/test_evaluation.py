import math
import random
from collections import Counter

import pytest

from tenurelens.operators import evaluation
from tenurelens.operators.ordering import expand_counts, prefix_sums


def _auc_brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _roc_brute(rows):
    scores = sorted({s for s, _ in rows}, reverse=True)
    P = sum(y for _, y in rows)
    N = len(rows) - P
    tps = [sum(1 for s2, y in rows if y == 1 and s2 >= s) for s in scores]
    fps = [sum(1 for s2, y in rows if y == 0 and s2 >= s) for s in scores]
    keep = []
    for i in range(len(scores)):
        if i in (0, len(scores) - 1):
            keep.append(i)
            continue
        d_in = (tps[i] - tps[i - 1], fps[i] - fps[i - 1])
        d_out = (tps[i + 1] - tps[i], fps[i + 1] - fps[i])
        if d_in != d_out:
            keep.append(i)
    return [(math.inf, 0.0, 0.0)] + [(scores[i], fps[i] / N, tps[i] / P) for i in keep]


def _scored(spark, rows):
    return spark.createDataFrame(rows, "turnover_probability double, actual int")


def test_auc_small_example(spark):
    df = _scored(spark, [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)])
    assert evaluation.roc_auc(df).first()["roc_auc"] == 0.875


def test_auc_and_curve_match_brute_force_with_ties(spark):
    rng = random.Random(11)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(600)] + [(None, 1), (0.5, 0)]
    df = _scored(spark, rows)
    clean = [(s, y) for s, y in rows if s is not None]
    assert evaluation.roc_auc(df).first()["roc_auc"] == pytest.approx(_auc_brute(clean), abs=1e-12)
    got = sorted((tuple(r) for r in evaluation.roc_curve(df).collect()), key=lambda r: -r[0])
    want = _roc_brute(clean)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1]) and a[2] == pytest.approx(b[2])
    binned = evaluation.binned_roc_auc(df).first()
    assert binned["n_rows"] == len(clean) and abs(binned["roc_auc"] - _auc_brute(clean)) <= 0.005


def test_auc_is_null_with_one_class(spark):
    one_class = _scored(spark, [(0.2, 1), (0.4, 1)])
    assert evaluation.roc_auc(one_class).first()["roc_auc"] is None
    curve = sorted(tuple(r) for r in evaluation.roc_curve(one_class).collect())
    assert [r[1] for r in curve] == [None, None, 0.0] and [r[2] for r in curve] == [1.0, 0.5, 0.0]


def test_prefix_sums_match_python(spark):
    rng = random.Random(5)
    rows = [(i % 2, rng.randrange(1000), rng.randrange(1, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k long, v long").dropDuplicates(["g", "k"])
    got = prefix_sums(df, "k", ["v"], partition_cols=["g"], n_ranges=7).collect()
    data = [(r["g"], r["k"], r["v"]) for r in df.collect()]
    for r in got:
        assert r["v_before"] == sum(v for g, k, v in data if g == r["g"] and k < r["k"])
    desc = prefix_sums(df, "k", ["v"], partition_cols=["g"], descending=True, n_ranges=5).collect()
    for r in desc:
        assert r["v_before"] == sum(v for g, k, v in data if g == r["g"] and k > r["k"])


@pytest.mark.parametrize("descending", [False, True])
def test_next_rows_are_found_across_ranges(spark, descending):
    keys = random.Random(6).sample(range(10_000), 300)
    df = spark.createDataFrame([(k, -k) for k in keys], "k long, v long")
    got = {r["k"]: r["v_next"] for r in prefix_sums(df, "k", ["v"], descending=descending, n_ranges=9, next_cols=["v"]).collect()}
    order = sorted(keys, reverse=descending)
    assert got == dict(zip(order, [-k for k in order[1:]] + [None]))


def test_expand_counts_in_chunks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    got = Counter(r["k"] for r in expand_counts(df, "n", chunk=3).collect())
    assert got == {"a": 10, "b": 1, "d": 7}


def _split_rows(spark, n_pos, n_neg, dup=0):
    rows = [(i, 1, i % 50) for i in range(n_pos)] + [(10000 + i, 0, i % 50) for i in range(n_neg)]
    rows += [(5, 1, 5)] * dup
    return spark.createDataFrame(rows, "employee_id long, is_turnover_int int, tenure_days int")


@pytest.mark.parametrize("n_pos, n_neg, dup", [(37, 64, 0), (5, 1, 0), (120, 33, 40), (1, 0, 0)])
def test_stratified_split_counts(spark, n_pos, n_neg, dup):
    df = _split_rows(spark, n_pos, n_neg, dup)
    out = evaluation.stratified_split(df, "is_turnover_int", ["employee_id", "tenure_days"])
    rows = out.collect()
    n = n_pos + n_neg + dup
    t = math.ceil(n / 5)
    test = Counter(r["is_turnover_int"] for r in rows if r["split"] == "test")
    assert len(rows) == n and sum(test.values()) == t
    for c, size in ((1, n_pos + dup), (0, n_neg)):
        assert test.get(c, 0) in (t * size // n, t * size // n + 1)
    assert Counter((r["employee_id"], r["is_turnover_int"]) for r in rows) == Counter(
        (r["employee_id"], r["is_turnover_int"]) for r in df.collect()
    )
    again = evaluation.stratified_split(df.repartition(5), "is_turnover_int", ["employee_id", "tenure_days"])
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in rows)


def test_split_ranks_only_the_range_where_a_quota_ends(spark, monkeypatch):
    df = _split_rows(spark, 300, 500, dup=60)
    cols = ["employee_id", "tenure_days"]
    whole = Counter(tuple(r) for r in evaluation.stratified_split(df, "is_turnover_int", cols).collect())
    monkeypatch.setattr(evaluation, "RANKED_AT_ONCE", 20)
    assert Counter(tuple(r) for r in evaluation.stratified_split(df, "is_turnover_int", cols).collect()) == whole


def test_counted_rows_give_the_same_metrics(spark):
    rows = [(p / 10, a, int(p > 5)) for p, a, n in ((1, 0, 3), (4, 1, 2), (6, 0, 1), (8, 1, 5), (9, 0, 2)) for _ in range(n)]
    df = spark.createDataFrame(rows, "turnover_probability double, actual int, predicted int")
    counted = df.groupBy(df.columns).count()
    for metric in (
        evaluation.confusion_matrix, evaluation.model_accuracy, evaluation.classification_report,
        evaluation.roc_auc, evaluation.roc_curve, evaluation.binned_roc_auc,
    ):
        assert sorted(map(str, metric(counted, weight="count").collect())) == sorted(map(str, metric(df).collect()))


def test_confusion_and_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 0)] * 4 + [(0, 1)]
    df = spark.createDataFrame(rows, "actual int, predicted int")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 3, (1, 0): 2, (0, 0): 4, (0, 1): 1}
    assert evaluation.model_accuracy(df).first()["accuracy"] == 0.7
    report = {r["label"]: r for r in evaluation.classification_report(df).collect()}
    assert report["1"]["precision"] == pytest.approx(0.75) and report["1"]["recall"] == pytest.approx(0.6)
    assert report["0"]["precision"] == pytest.approx(4 / 6) and report["0"]["support"] == 5
    f1 = (2 * 0.75 * 0.6 / 1.35, 2 * (4 / 6) * 0.8 / (4 / 6 + 0.8))
    assert report["macro avg"]["f1_score"] == pytest.approx(sum(f1) / 2)
    assert report["weighted avg"]["support"] == 10
    empty = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    assert {r["label"]: r["precision"] for r in evaluation.classification_report(empty).collect()}["1"] == 0.0


def test_confusion_shows_empty_cells(spark):
    df = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    assert sorted(tuple(r) for r in evaluation.confusion_matrix(df).collect()) == [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_risk_by_tenure_groups_null_tenure(spark):
    df = spark.createDataFrame(
        [(10, True, 0.8), (10, True, 0.8), (None, False, None), (20, False, 0.4)],
        "tenure_days int, is_turnover boolean, turnover_probability double",
    )
    got = {(r["tenure_days"], r["is_turnover"]): (r["turnover_probability"], r["n"]) for r in evaluation.risk_by_tenure(df).collect()}
    assert got == {(10, True): (0.8, 2), (None, False): (None, 1), (20, False): (0.4, 1)}
