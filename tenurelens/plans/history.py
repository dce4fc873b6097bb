"""Jobs on employees over time: month-end snapshots, record history and what builds on them.

Each stores its tables as one complete set (:mod:`tenurelens.sources.versions`)
in ``target_dir``, or in the session's shared folder, and returns the main one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF, schemas
from tenurelens.operators import changes, evaluation, history, modeling
from tenurelens.plans.datasets import Warehouse
from tenurelens.plans.prediction import save_model_run
from tenurelens.session import checkpointed
from tenurelens.sources import raw, sinks
from tenurelens.sources.versions import latest_version, new_version

AsOf = dt.date | str


def employee_month_snapshots(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None
) -> DataFrame:
    """What was known about each employee line at every month's end, and whether it left within the next year."""
    w = Warehouse(spark, source_dir, as_of)
    with new_version(spark, target_dir or sinks.job_folder(spark, "month_snapshots", source_dir)) as target:
        sinks.publish_mart(history.month_snapshots(w.stg_employees, w.stg_engagement, w.stg_training, as_of), target, "month_snapshots")
    return sinks.read_mart(spark, target, "month_snapshots")


def training_retention_effect(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of employees who leave within a year of each category of training, beside comparable colleagues without it."""
    w = Warehouse(spark, source_dir, as_of)
    return history.training_retention_effect(w.stg_employees, w.stg_training, as_of)


def employee_record_history(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every version of each employee's record with the changes that began and ended it."""
    source = latest_version(spark, source_dir)
    with new_version(spark, target_dir or sinks.job_folder(spark, "record_history", source_dir)) as target:
        sinks.publish_mart(changes.judge_changes(raw.read_export(spark, source, schemas.CHANGES)), target, "judged_changes")
        judged = sinks.read_mart(spark, target, "judged_changes")
        sinks.publish_mart(history.record_history(raw.read_export(spark, source, schemas.EMPLOYEES), judged), target, "record_history")
    return sinks.read_mart(spark, target, "record_history")


def turnover_early_warning(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None
) -> DataFrame:
    """Each current employee's chance of leaving within a year.

    The model learns from month-end snapshots whose outcome was known by the
    latest snapshot that has one, and is tested on that later snapshot, whose
    employees' exits it never saw. Stores the model, its coefficients, and the
    test rows' ROC AUC with their predicted and actual numbers of leavers.
    """
    rows = history.employed_month_ends(Warehouse(spark, source_dir, as_of).stg_employees, as_of)
    # Outcomes depend on tenure alone here: count the rows per month and tenure once.
    known = rows.where(F.col(history.OUTCOME).isNotNull()).groupBy("snapshot_date", "tenure_days", history.OUTCOME)
    counts = checkpointed(known.agg(F.count(F.lit(1)).alias("n_rows")).withColumnRenamed(history.OUTCOME, modeling.LABEL))
    test_day = F.lit(counts.agg(F.max("snapshot_date")).first()[0]).cast("date")
    seen = counts.where(F.last_day(F.add_months("snapshot_date", 12)) <= test_day)
    fit = modeling.fit_logit(seen, ["tenure_days"], "Early Warning", weight="n_rows")
    scored = modeling.score_turnover(counts.where(F.col("snapshot_date") == test_day), fit).withColumn("actual", F.col(modeling.LABEL))
    leavers = scored.agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.sum(F.col("turnover_probability") * F.col("n_rows")).alias("predicted_leavers"),
        F.sum(F.col("actual") * F.col("n_rows")).alias("actual_leavers"),
    )
    day = F.date_sub(F.trunc(F.lit(str(as_of)).cast("date"), "MM"), 1)
    current = modeling.score_turnover(rows.where(F.col("snapshot_date") == day), fit).select(
        "employee_id", "department_type", "supervisor_name", "tenure_days", F.col("turnover_probability").alias("leave_probability")
    )
    with new_version(spark, target_dir or sinks.job_folder(spark, "early_warning", source_dir)) as target:
        tables = {
            "coefficients": modeling.coefficient_table(spark, [fit]),
            "test_roc_auc": evaluation.roc_auc(scored, weight="n_rows"),
            "test_leavers": leavers,
        }
        save_model_run(fit, tables, target)
        sinks.publish_mart(current, target, "early_warning")
    return sinks.read_mart(spark, target, "early_warning")
