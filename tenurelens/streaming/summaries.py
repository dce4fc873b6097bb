"""Streaming jobs: latest survey per employee, training totals per employee
and funnel stage counts per recruitment group.

Each job takes the folder (or file) of a raw export, a result folder and a
checkpoint folder. Lines may arrive in any order: the aggregates are
order-independent (counts, sums, maxima), so late lines are folded in
correctly and a late survey with an older date never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.operators import marts, metrics, staging
from tenurelens.sources import paths
from tenurelens.sources.raw import CSV_OPTIONS
from tenurelens.streaming.upsert import compact, run_to_completion


def read_export_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw export as a stream: a folder whose new files are new lines, or a
    single file streamed once."""
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not paths.is_dir(spark, path):
        path, folder = paths.single_file_glob(path)
        reader = reader.option("basePath", folder)
    if path.endswith(".csv") or path.endswith(".cs[v]"):
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.parquet(path)


LATEST_SURVEY_VALUES = (
    "survey_date",
    "engagement_score",
    "satisfaction_score",
    "work_life_balance_score",
    "engagement_risk_score",
    "engagement_risk_level",
)


def latest_survey_updates(surveys: DataFrame) -> DataFrame:
    """Streaming-capable: each employee's latest survey and its risk."""
    latest = metrics.latest_survey(staging.stg_engagement(surveys))
    return metrics.engagement_risk(latest).select("employee_id", *LATEST_SURVEY_VALUES)


def stream_latest_survey(
    spark: SparkSession, source: str, result_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = read_export_stream(spark, source, schemas.SURVEYS, max_files_per_trigger)
    run_to_completion(latest_survey_updates(stream), result_dir, checkpoint_dir)
    return compact(spark, result_dir, ["employee_id"], LATEST_SURVEY_VALUES)


TRAINING_TOTAL_VALUES = (
    "total_trainings",
    "total_training_days",
    "total_training_cost",
    "successful_trainings",
    "most_recent_training_date",
)


def training_total_updates(training: DataFrame) -> DataFrame:
    return staging.stg_training(training).groupBy("employee_id").agg(*metrics.training_totals_columns())


def stream_training_summary(
    spark: SparkSession, source: str, result_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = read_export_stream(spark, source, schemas.TRAINING, max_files_per_trigger)
    run_to_completion(training_total_updates(stream), result_dir, checkpoint_dir)
    return compact(spark, result_dir, ["employee_id"], TRAINING_TOTAL_VALUES)


FUNNEL_COUNT_VALUES = ("total_applicants", "in_review_count", "interviewing_count", "offered_count", "rejected_count")


def funnel_count_updates(applicants: DataFrame) -> DataFrame:
    return (
        staging.stg_recruitment(applicants)
        .groupBy(*marts.FUNNEL_KEYS)
        .agg(F.count(F.lit(1)).alias("total_applicants"), *marts.funnel_stage_counts())
    )


def stream_funnel_counts(
    spark: SparkSession, source: str, result_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = read_export_stream(spark, source, schemas.APPLICANTS, max_files_per_trigger)
    run_to_completion(funnel_count_updates(stream), result_dir, checkpoint_dir)
    return compact(spark, result_dir, list(marts.FUNNEL_KEYS), FUNNEL_COUNT_VALUES)
