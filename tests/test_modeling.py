import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurelens.operators import modeling
from tenurelens.plans.study import TurnoverStudy


def _newton(x: np.ndarray, y: np.ndarray, iters: int = 40):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        beta = beta + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(cov)), ll


@pytest.fixture(scope="module")
def study(spark, sf001):
    return TurnoverStudy(spark, sf001)


def test_fits_match_newton(study):
    for name, features in modeling.CANDIDATE_MODELS:
        fit = study.fit((name, features))
        rows = modeling.complete_rows(study.labelled, features).select(modeling.LABEL, *features).collect()
        y = np.array([r[0] for r in rows], dtype=float)
        x = np.column_stack([np.ones(len(rows))] + [np.array([r[i + 1] for r in rows], dtype=float) for i in range(len(features))])
        beta, se, ll = _newton(x, y)
        assert fit.n_obs == len(rows)
        np.testing.assert_allclose(fit.coefficients, beta, rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(fit.std_errors, se, rtol=1e-5)
        assert fit.log_likelihood == pytest.approx(ll, rel=1e-9)
        p0 = y.mean()
        assert fit.null_log_likelihood == pytest.approx(len(y) * (p0 * math.log(p0) + (1 - p0) * math.log(1 - p0)), rel=1e-9)


def test_tables_follow_the_fit(spark, study):
    fits = study.candidate_fits()
    table = {(r["model_name"], r["term"]): r for r in modeling.coefficient_table(spark, fits).collect()}
    assert len(table) == 2 + 3 + 9
    t = table[("Tenure Only", "tenure_days")]
    assert t["z_value"] == pytest.approx(t["coefficient"] / t["std_error"])
    assert t["ci_lower"] == pytest.approx(t["coefficient"] - 1.959964 * t["std_error"])
    comparison = {r["model_name"]: r for r in modeling.compare_models(spark, fits).collect()}
    full = comparison["Full Model"]
    assert full["n_params"] == 9 and full["aic"] == pytest.approx(18 - 2 * full["log_likelihood"])
    assert full["bic"] == pytest.approx(9 * math.log(full["n_obs"]) - 2 * full["log_likelihood"])
    lrt = modeling.likelihood_ratio_test(spark, fits[0], fits[1]).first()
    assert lrt["df_diff"] == 1 and lrt["lr_stat"] == pytest.approx(2 * (fits[1].log_likelihood - fits[0].log_likelihood))
    ranks = [r for r in modeling.odds_ratios(modeling.coefficient_table(spark, fits)).collect() if r["model_name"] == "Full Model"]
    assert sorted(r["p_rank"] for r in ranks) == list(range(1, 10))


@pytest.mark.parametrize(
    "x, dof, expected",
    [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (11.070497693516351, 5, 0.05),
     (14.067140449340169, 7, 0.05), (2.705543454095404, 1, 0.10), (9.487729036781154, 4, 0.05), (6.634896601021214, 1, 0.01), (0.0, 3, 1.0)],
)
def test_chi2_upper_tail(x, dof, expected):
    assert modeling.chi2_upper_tail(x, dof) == pytest.approx(expected, abs=2e-5)


def test_normal_tail():
    assert modeling.normal_two_sided_p(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert modeling.normal_two_sided_p(30.0) > 0


def test_single_class_fails(spark):
    df = spark.createDataFrame([(1, 10), (1, 20)], f"{modeling.LABEL} int, tenure_days int")
    with pytest.raises(modeling.ModelFitError):
        modeling.fit_logit(df, ["tenure_days"])


def test_separable_data_fails(spark):
    df = spark.createDataFrame([(0, d) for d in range(10)] + [(1, d) for d in range(20, 30)], f"{modeling.LABEL} int, tenure_days int")
    with pytest.raises(Exception):
        modeling.fit_logit(df, ["tenure_days"])


def test_often_repeated_rows_fit(spark):
    tenure = np.arange(0, 18001, 2000)
    rows = np.maximum(1, 1000 * np.exp(-tenure / 2000)).astype(int)
    left = np.round(rows / (1 + np.exp(0.86 + 0.002 * tenure))).astype(int)
    cells = [(y, int(t), int(n)) for t, a, b in zip(tenure, left, rows - left) for y, n in ((1, a), (0, b)) if n]
    fit = modeling.fit_logit(spark.createDataFrame(cells, f"{modeling.LABEL} int, tenure_days int, n long"), ["tenure_days"], weight="n")
    y, t = np.array([(y, t) for y, t, n in cells for _ in range(n)], dtype=float).T
    beta, se, ll = _newton(np.column_stack([np.ones(len(t)), t]), y)
    assert fit.n_obs == len(y)
    np.testing.assert_allclose(fit.coefficients, beta, rtol=1e-6)
    np.testing.assert_allclose(fit.std_errors, se, rtol=1e-5)
    assert fit.log_likelihood == pytest.approx(ll, rel=1e-9)


def test_often_repeated_separable_rows_fail(spark):
    df = spark.createDataFrame([(int(d > 9), d, 1000 + d) for d in range(20)], f"{modeling.LABEL} int, tenure_days int, n long")
    with pytest.raises(Exception):
        modeling.fit_logit(df, ["tenure_days"], weight="n")


def test_risk_bands_at_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.7,), (1.0,), (None,), (0.5,)], "turnover_probability double")
    got = df.select(modeling.risk_level().alias("a"), modeling.risk_category().alias("b")).collect()
    assert [r["a"] for r in got] == [None, "Low Risk", "Medium Risk", "High Risk", None, "Medium Risk"]
    assert [r["b"] for r in got] == ["Low Risk", "Medium Risk", "High Risk", "High Risk", "Low Risk", "Medium Risk"]


def test_scoring_keeps_null_features_and_threshold_is_strict(spark):
    fit = modeling.LogitFit("t", ("tenure_days",), (0.0, 0.0), (1.0, 1.0), 2, -1.0, -1.0, 3, True)
    df = spark.createDataFrame([(5,), (None,)], "tenure_days int")
    got = modeling.score_turnover(df, fit).collect()
    assert got[0]["turnover_probability"] == 0.5 and got[0]["predicted_turnover"] == 0
    assert got[1]["turnover_probability"] is None and got[1]["predicted_turnover"] == 0
    scored = modeling.score_turnover(df, fit).where(F.col("tenure_days").isNull())
    assert scored.count() == 1
