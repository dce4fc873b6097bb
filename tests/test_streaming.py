"""Streaming summaries equal their batch counterparts, also across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.operators import marts, metrics, staging
from tenurelens.sources import raw
from tenurelens.streaming import summaries
from tests.compare import assert_same_rows


def _landing(spark, sf001, table, scratch, parts=4):
    """Split an export into files that arrive in two waves, newest lines first."""
    df = raw.read_export(spark, sf001, table)
    ordered = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    folder = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    for k in range(parts):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(staged, f"part{k}"))
    return folder, staged, parts


def _arrive(staged, folder, k):
    os.makedirs(folder, exist_ok=True)
    src = os.path.join(staged, f"part{k}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(folder, f"{k}-{name}"))


@pytest.mark.parametrize(
    "table, job, batch, keys",
    [
        (schemas.SURVEYS, summaries.stream_latest_survey,
         lambda d: metrics.engagement_risk(metrics.latest_survey(staging.stg_engagement(d))).select(
             "employee_id", *summaries.LATEST_SURVEY_VALUES), ["employee_id"]),
        (schemas.TRAINING, summaries.stream_training_summary,
         lambda d: metrics.int_training_summary(staging.stg_training(d)).select(
             "employee_id", *summaries.TRAINING_TOTAL_VALUES), ["employee_id"]),
        (schemas.APPLICANTS, summaries.stream_funnel_counts,
         lambda d: marts.mrt_recruitment_funnel(staging.stg_recruitment(d)).select(
             *marts.FUNNEL_KEYS, *summaries.FUNNEL_COUNT_VALUES), list(marts.FUNNEL_KEYS)),
    ],
)
def test_stream_survives_restart(spark, sf001, scratch, table, job, batch, keys):
    folder, staged, parts = _landing(spark, sf001, table, scratch)
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    for k in range(2):
        _arrive(staged, folder, k)
    job(spark, folder, result, checkpoint, max_files_per_trigger=1)
    for k in range(2, parts):
        _arrive(staged, folder, k)
    final = job(spark, folder, result, checkpoint, max_files_per_trigger=1)
    # a rerun with nothing new changes nothing
    again = job(spark, folder, result, checkpoint)
    expected = batch(raw.read_export(spark, sf001, table)).collect()
    assert_same_rows(final.collect(), expected, table)
    assert_same_rows(again.collect(), expected, table)
