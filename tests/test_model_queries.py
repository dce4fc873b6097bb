"""Model-based and approximate jobs checked against brute force on sample data."""

import math
from collections import Counter

import numpy as np
import pytest

from tenurelens.plans import jobs


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return [tuple(r) for r in jobs.score_turnover(spark, sf001).collect()]


def test_score_uses_the_fitted_model(spark, sf001, scored):
    terms = {r["term"]: r["coefficient"] for r in jobs.fit_tenure_model(spark, sf001).collect()}
    b0, b1 = terms["Intercept"], terms["tenure_days"]
    for _, tenure, _, p, cls in scored:
        if tenure is None:
            assert p is None and cls == 0
        else:
            assert p == pytest.approx(1 / (1 + math.exp(-(b0 + b1 * tenure))), rel=1e-12)
            assert cls == (1 if p > 0.5 else 0)


def test_exact_and_binned_auc(spark, sf001, scored):
    s = np.array([p for _, _, _, p, _ in scored if p is not None])
    y = np.array([t for _, _, t, p, _ in scored if p is not None])
    pos, neg = s[y], s[~y]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    exact = wins / (len(pos) * len(neg))
    assert jobs.roc_auc(spark, sf001).first()["roc_auc"] == pytest.approx(exact, abs=1e-12)
    binned = jobs.binned_roc_auc(spark, sf001).first()
    assert binned["n_rows"] == len(s) and abs(binned["roc_auc"] - exact) <= 0.005


def test_roc_curve_ends(spark, sf001):
    pts = sorted((tuple(r) for r in jobs.roc_curve(spark, sf001).collect()), key=lambda r: -r[0])
    assert pts[0] == (math.inf, 0.0, 0.0)
    assert pts[-1][1] == pytest.approx(1.0) and pts[-1][2] == pytest.approx(1.0)
    fprs = [p[1] for p in pts]
    assert fprs == sorted(fprs)


def test_classification_tables_agree(spark, sf001, scored):
    actual = [int(t) for _, _, t, _, _ in scored]
    predicted = [c for *_, c in scored]
    cells = Counter(zip(actual, predicted))
    cm = {(r["actual"], r["predicted"]): r["n"] for r in jobs.confusion_matrix(spark, sf001).collect()}
    assert cm == {(a, p): cells.get((a, p), 0) for a in (0, 1) for p in (0, 1)}
    acc = jobs.model_accuracy(spark, sf001).first()
    assert acc["n"] == len(scored) and acc["accuracy"] == pytest.approx((cells[(0, 0)] + cells[(1, 1)]) / len(scored))


def test_risk_bands_follow_probabilities(spark, sf001):
    rows = jobs.risk_category(spark, sf001).collect()
    for r in rows:
        p = r["turnover_probability"]
        want = "Low Risk" if p is None or p < 0.3 else "Medium Risk" if p < 0.7 else "High Risk"
        assert r["risk_cat"] == want
    mix = {r["risk_cat"]: r["percentage"] for r in jobs.current_risk_mix(spark, sf001).collect()}
    assert sum(mix.values()) == pytest.approx(100, abs=0.2)
    high = jobs.high_risk_current_employees(spark, sf001).collect()
    assert all(r["turnover_probability"] >= 0.7 for r in high)


def test_split_and_holdout(spark, sf001):
    split = jobs.stratified_split(spark, sf001).collect()
    n = len(split)
    t = math.ceil(n / 5)
    tests = Counter(r["is_turnover_int"] for r in split if r["split"] == "test")
    sizes = Counter(r["is_turnover_int"] for r in split)
    assert sum(tests.values()) == t
    for c, m in sizes.items():
        assert tests[c] in (t * m // n, t * m // n + 1)
    holdout = jobs.holdout_predictions(spark, sf001).collect()
    assert len(holdout) == t
    assert all(r["predicted_turnover"] == (1 if (r["turnover_probability"] or 0) > 0.5 else 0) for r in holdout)


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= (p + tol) * n and at_most >= (p - tol) * n


def test_approximate_quantiles_meet_their_rank_bounds(spark, sf001):
    from tenurelens.plans.datasets import Warehouse

    tenure = [r[0] for r in Warehouse(spark, sf001).mrt_employee_360.select("tenure_days").collect() if r[0] is not None]
    for r in jobs.approx_tenure_quantiles(spark, sf001).collect():
        assert _rank_ok(tenure, r["value"], r["p"])
    salaries = {}
    for r in Warehouse(spark, sf001).stg_recruitment.select("job_title", "desired_salary").collect():
        if r[1] is not None:
            salaries.setdefault(r[0], []).append(r[1])
    out = jobs.approx_salary_median_by_title(spark, sf001).collect()
    assert len(out) == len(salaries)
    for r in out:
        vals = salaries[r["job_title"]]
        assert r["applicants"] == len(vals)
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert _rank_ok(vals, r[col], p)
