"""Logistic turnover models.

Fits are unpenalised maximum-likelihood logistic regressions with an
intercept, run by Spark ML's binomial GLM (iteratively reweighted least
squares: one distributed aggregation per iteration). Only the fitted
coefficients and a few fit statistics reach the driver; scoring is a plain
column expression, so it stays inside whole-stage code generation and keeps
rows whose features are NULL (their probability is NULL).

Tail probabilities of the normal and chi-square distributions are computed
from the few fitted numbers with the closed forms for integer degrees of
freedom.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "is_turnover_int"
INTERCEPT = "Intercept"
Z_95 = 1.959964

# The three nested candidate models of the turnover study.
TENURE_ONLY = ("Tenure Only", ("tenure_days",))
TENURE_PERFORMANCE = ("Tenure + Performance", ("tenure_days", "performance_score_numeric"))
FULL_MODEL = (
    "Full Model",
    (
        "tenure_days",
        "performance_score_numeric",
        "age",
        "current_rating",
        "is_high_performer",
        "engagement_score",
        "satisfaction_score",
        "work_life_balance_score",
    ),
)
CANDIDATE_MODELS = (TENURE_ONLY, TENURE_PERFORMANCE, FULL_MODEL)


class ModelFitError(RuntimeError):
    """The data admit no finite maximum-likelihood fit."""


@dataclass(frozen=True)
class LogitFit:
    name: str
    features: tuple
    coefficients: tuple  # intercept first, then one per feature
    std_errors: tuple
    n_obs: int
    log_likelihood: float
    null_log_likelihood: float
    iterations: int
    converged: bool
    model: object = field(default=None, compare=False, repr=False)

    @property
    def terms(self) -> tuple:
        return (INTERCEPT,) + tuple(self.features)

    @property
    def n_params(self) -> int:
        return len(self.coefficients)

    def coefficient(self, term: str) -> float:
        return self.coefficients[self.terms.index(term)]


def with_label(df: DataFrame) -> DataFrame:
    """Add the 0/1 turnover label."""
    return df.withColumn(LABEL, F.col("is_turnover").cast("int"))


def complete_rows(df: DataFrame, features) -> DataFrame:
    cond = F.col(LABEL).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def fit_logit(
    df: DataFrame, features, name: str = "", max_iter: int = 100, tol: float = 1e-8, weight: str | None = None
) -> LogitFit:
    """Fit ``LABEL ~ features`` on the rows where every feature is present.
    ``weight`` names a column that says how many rows each stands for.

    Raises :class:`ModelFitError` when the label has a single class, when the
    iterations do not converge or when the estimates are not finite, as
    happens for separable data.
    """
    features = tuple(features)
    times = F.lit(1) if weight is None else F.col(weight)
    rows = complete_rows(df, features).select(LABEL, *[F.col(f).cast("double").alias(f) for f in features], times.alias("_times"))
    # The likelihood depends on the rows only through the number of rows per
    # distinct (label, features) combination, so the fit runs on those counts
    # as frequency weights: same estimates, errors and deviance, but each
    # iteration passes over the distinct combinations (for tenure alone, two
    # per distinct tenure in days) rather than over every line. The counts
    # are combined map-side and kept in memory for the iterations; lost
    # blocks are recomputed from lineage.
    counts = rows.groupBy(LABEL, *features).agg(F.sum("_times").cast("double").alias(WEIGHT))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_counts(counts, features, name, max_iter, tol)
    finally:
        counts.unpersist()


WEIGHT = "_rows"
ROWS_PER_FIT_PARTITION = 1_000_000


def _fit_counts(counts: DataFrame, features: tuple, name: str, max_iter: int, tol: float) -> LogitFit:
    stats = counts.agg(
        F.sum(WEIGHT).alias("n"), F.sum(F.col(WEIGHT) * F.col(LABEL)).alias("pos"), F.count(F.lit(1)).alias("k"),
        F.max(WEIGHT).alias("largest"),
    ).first()
    n, pos = int(stats["n"] or 0), int(stats["pos"] or 0)
    if n == 0 or pos in (0, n):
        raise ModelFitError(f"{name or 'model'}: the label has a single class over {n} rows")
    # Every solver iteration is one pass over the counts: spread them over
    # about one partition per million distinct rows, no more.
    wanted = max(1, math.ceil(int(stats["k"]) / ROWS_PER_FIT_PARTITION))
    if wanted < counts.rdd.getNumPartitions():
        counts = counts.coalesce(wanted)
    # The solver starts from probabilities that near 0 and 1 as weights grow,
    # and from there its steps can diverge. Weights of at most 1 have the same
    # maximum and keep the start moderate, however often lines repeat.
    scale = float(stats["largest"])
    counts = counts.withColumn(WEIGHT, F.col(WEIGHT) / F.lit(scale))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(counts)
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        featuresCol="_features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        fitIntercept=True,
        regParam=0.0,
        maxIter=max_iter,
        tol=tol,
    )
    model = glm.fit(assembled)
    summary = model.summary
    coefficients = (float(model.intercept),) + tuple(float(b) for b in model.coefficients)
    errors = [e / math.sqrt(scale) for e in summary.coefficientStandardErrors]
    std_errors = (float(errors[-1]),) + tuple(float(e) for e in errors[:-1])
    iterations = int(summary.numIterations)
    converged = iterations < max_iter
    finite = all(math.isfinite(v) for v in coefficients + std_errors)
    if not converged or not finite:
        raise ModelFitError(f"{name or 'model'}: no finite maximum-likelihood estimate was found")
    # For 0/1 labels the saturated log-likelihood is 0, so ll = -deviance / 2;
    # the intercept-only model predicts the base rate, so its ll is closed-form.
    rate = pos / n
    null_ll = pos * math.log(rate) + (n - pos) * math.log(1 - rate)
    return LogitFit(
        name=name,
        features=features,
        coefficients=coefficients,
        std_errors=std_errors,
        n_obs=n,
        log_likelihood=-float(summary.deviance) * scale / 2.0,
        null_log_likelihood=null_ll,
        iterations=iterations,
        converged=converged,
        model=model,
    )


def linear_predictor(fit: LogitFit) -> Column:
    eta = F.lit(fit.coefficients[0])
    for b, f in zip(fit.coefficients[1:], fit.features):
        eta = eta + F.lit(b) * F.col(f).cast("double")
    return eta


def probability(fit: LogitFit) -> Column:
    """Predicted probability; NULL when a feature is NULL."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit)))


def score_turnover(df: DataFrame, fit: LogitFit, threshold: float = 0.5) -> DataFrame:
    """Add turnover_probability and predicted_turnover (1 strictly above the
    threshold, else 0, a NULL probability included)."""
    scored = df.withColumn("turnover_probability", probability(fit))
    return scored.withColumn(
        "predicted_turnover", F.when(F.col("turnover_probability") > threshold, 1).otherwise(0)
    )


def current_employees(df: DataFrame) -> DataFrame:
    """Lines of people who have not left."""
    return df.where(~F.col("is_turnover"))


def risk_level(p="turnover_probability") -> Column:
    """Production bands, right-closed: (0, 0.3] Low, (0.3, 0.7] Medium,
    (0.7, 1] High; exactly 0 or NULL gives NULL."""
    p = F.col(p) if isinstance(p, str) else p
    return (
        F.when((p > 0) & (p <= 0.3), "Low Risk")
        .when((p > 0.3) & (p <= 0.7), "Medium Risk")
        .when((p > 0.7) & (p <= 1), "High Risk")
    )


def risk_category(p="turnover_probability") -> Column:
    """Analysis bands, left-closed: >= 0.7 High, >= 0.3 Medium, else Low
    (NULL included)."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p >= 0.7, "High Risk").when(p >= 0.3, "Medium Risk").otherwise("Low Risk")


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, dof: int) -> float:
    """P(X > x) for a chi-square variable with integer degrees of freedom."""
    if dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        total = 0.0
        for i in range(dof // 2):
            total += math.exp(i * math.log(half) - half - math.lgamma(i + 1))
        return min(1.0, total)
    total = math.erfc(math.sqrt(half))
    for i in range(1, (dof - 1) // 2 + 1):
        total += math.exp((i - 0.5) * math.log(half) - half - math.lgamma(i + 0.5))
    return min(1.0, total)


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_lower", T.DoubleType()),
        T.StructField("ci_upper", T.DoubleType()),
    ]
)


def coefficient_table(spark: SparkSession, fits) -> DataFrame:
    """Coefficient, standard error, z, two-sided p and 95% Wald interval per term."""
    rows = []
    for fit in fits:
        for term, b, se in zip(fit.terms, fit.coefficients, fit.std_errors):
            z = b / se
            rows.append((fit.name, term, b, se, z, normal_two_sided_p(z), b - Z_95 * se, b + Z_95 * se))
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def rank_predictors(odds: DataFrame) -> DataFrame:
    """Terms ordered by p-value within each model, most significant first."""
    return odds.orderBy("model_name", "p_rank")


def odds_ratios(coefficients: DataFrame) -> DataFrame:
    """exp of each coefficient and interval end, with the term's rank by
    p-value inside its model (ties by term name)."""
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("model_name").orderBy("p_value", "term"))
    return coefficients.select(
        "model_name",
        "term",
        F.exp("coefficient").alias("odds_ratio"),
        F.exp("ci_lower").alias("or_lower"),
        F.exp("ci_upper").alias("or_upper"),
        rank.cast("int").alias("p_rank"),
    )


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_params", T.IntegerType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("null_log_likelihood", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()),
        T.StructField("pseudo_r2", T.DoubleType()),
        T.StructField("llr_p_value", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def compare_models(spark: SparkSession, fits) -> DataFrame:
    """AIC, BIC, McFadden pseudo R-squared and the likelihood-ratio test
    against the intercept-only model, per fit."""
    rows = []
    for f in fits:
        k, ll, ll0 = f.n_params, f.log_likelihood, f.null_log_likelihood
        rows.append(
            (
                f.name,
                f.n_obs,
                k,
                ll,
                ll0,
                2 * k - 2 * ll,
                k * math.log(f.n_obs) - 2 * ll,
                1 - ll / ll0,
                chi2_upper_tail(2 * (ll - ll0), k - 1),
                f.converged,
            )
        )
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


LRT_SCHEMA = T.StructType(
    [
        T.StructField("lr_stat", T.DoubleType()),
        T.StructField("df_diff", T.IntegerType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def likelihood_ratio_test(spark: SparkSession, small: LogitFit, large: LogitFit) -> DataFrame:
    stat = 2 * (large.log_likelihood - small.log_likelihood)
    dof = large.n_params - small.n_params
    return spark.createDataFrame([(stat, dof, chi2_upper_tail(stat, dof))], LRT_SCHEMA)


def tenure_effect(spark: SparkSession, fit: LogitFit, days=(1, 30)) -> DataFrame:
    """Odds multiplier exp(b * days) and percent decrease per tenure horizon."""
    b = fit.coefficient("tenure_days")
    rows = [(int(d), math.exp(b * d), 100 * (1 - math.exp(b * d))) for d in days]
    return spark.createDataFrame(rows, "days int, odds_multiplier double, percent_decrease double")


def fit_terms(spark: SparkSession, fits, with_model: bool = True) -> DataFrame:
    rows = []
    for f in fits:
        for term, b in zip(f.terms, f.coefficients):
            rows.append((f.name, term, b) if with_model else (term, b))
    schema = "model_name string, term string, coefficient double" if with_model else "term string, coefficient double"
    return spark.createDataFrame(rows, schema)
