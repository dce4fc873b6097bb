"""The production turnover-prediction job.

Fits the tenure-only model on every profile line that identifies an
employee, evaluates it on a stratified 20% holdout (the fit includes the
holdout rows, so these metrics are in-sample), saves the fitted model with
its coefficients and metrics, and replaces the predictions table with a
probability and a risk band for every line.

Tenure and the turnover label both come from the exit date, so the holdout
AUC measures how well tenure separates leavers, not forecasting skill.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF
from tenurelens.operators import evaluation, modeling
from tenurelens.plans.study import TurnoverStudy
from tenurelens.session import checkpointed
from tenurelens.sources import sinks
from tenurelens.sources.versions import new_version

PREDICTIONS = "ml_turnover_predictions"


def save_model_run(fit: modeling.LogitFit, tables: dict[str, DataFrame], target_dir: str, parallelism: int = 4) -> None:
    """Keep a reloadable fitted model and its metric tables. The tables are
    small and independent, so their writes are submitted concurrently."""
    fit.model.write().overwrite().save(f"{target_dir}/model")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(sinks.publish_mart, df, target_dir, name) for name, df in tables.items()]:
            future.result()


def _run_tables(spark: SparkSession, fit: modeling.LogitFit, holdout: DataFrame) -> dict[str, DataFrame]:
    """What is stored with a model: its coefficients, fit summary and holdout metrics."""
    return {
        "holdout_accuracy": evaluation.model_accuracy(holdout),
        "holdout_classification_report": evaluation.classification_report(holdout),
        "holdout_confusion_matrix": evaluation.confusion_matrix(holdout),
        "holdout_roc_auc": evaluation.roc_auc(holdout),
        "coefficients": modeling.coefficient_table(spark, [fit]),
        "fit_summary": modeling.compare_models(spark, [fit]),
    }


def predict_turnover_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Fit, evaluate, save and score. Returns the stored predictions:
    (employee_id, turnover_probability, risk_level)."""
    with new_version(spark, target_dir or sinks.job_folder(spark, "predict_turnover", source_dir)) as target:
        store_predictions(spark, source_dir, target, as_of, test_fraction, seed)
    return sinks.read_mart(spark, target, PREDICTIONS)


def store_predictions(
    spark: SparkSession,
    source_dir: str,
    target: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    test_fraction: float = 0.2,
    seed: int = 42,
    profile: DataFrame | None = None,
) -> int:
    """The prediction job's tables in ``target``; returns the number of predictions. A stored employee
    profile can be given, to save computing it from the exports."""
    study = TurnoverStudy(spark, source_dir, as_of)
    if profile is not None:
        study.use_profile(profile)
    # The labelled frame feeds the fit, the split and the scoring; storing it
    # once gives all of them the same input and a short lineage.
    frame_dir = f"{target}/frame"
    sinks.publish_mart(study.frame.select("employee_id", "is_turnover", modeling.LABEL, "tenure_days"), target, "frame")
    study.use_frame(spark.read.parquet(frame_dir))
    fit = study.production_fit

    holdout = checkpointed(
        study.holdout_predictions(test_fraction, seed).select(
            "employee_id",
            F.col("actual_turnover").alias("actual"),
            F.col("predicted_turnover").alias("predicted"),
            "turnover_probability",
        )
    )
    save_model_run(fit, _run_tables(spark, fit, holdout), f"{target}/run")

    predictions = study.production_scored().select("employee_id", "turnover_probability", "risk_level")
    return sinks.save_predictions(predictions, target, PREDICTIONS)


VALIDATED = "validated_predictions"


def validated_turnover_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Fit the tenure model on the training rows alone and judge it on the
    test rows. Saves the model with its summary and test metrics; returns
    every row with its part of the split, probability and predicted class."""
    study = TurnoverStudy(spark, source_dir, as_of)
    with new_version(spark, target_dir or sinks.job_folder(spark, "validated_turnover", source_dir)) as target:
        sinks.publish_mart(study.split(test_fraction, seed), target, "split")
        rows = sinks.read_mart(spark, target, "split")
        fit = modeling.fit_logit(rows.where(F.col("split") == "train"), ["tenure_days"], "Tenure Only")
        scored = modeling.score_turnover(rows, fit).select(
            "employee_id", "tenure_days", modeling.LABEL, "split", "turnover_probability", "predicted_turnover"
        )
        test = scored.where(F.col("split") == "test").withColumns(
            {"actual": F.col(modeling.LABEL), "predicted": F.col("predicted_turnover")}
        )
        save_model_run(fit, _run_tables(spark, fit, test), f"{target}/run")
        sinks.publish_mart(scored, target, VALIDATED)
    return sinks.read_mart(spark, target, VALIDATED)
