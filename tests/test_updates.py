"""Change lines, masked tables, trends and the validated model on invented lines."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.operators import changes, masking, modeling, staging, trends
from tenurelens.plans import eda, jobs, prediction, refresh
from tenurelens.sources import raw, sinks, versions
from tests.rows import raw_frame


def _names(df):
    return sorted((r["emp_id"], r["first_name"]) for r in df.where("emp_id IS NOT NULL").collect())


def test_changes_apply_once_in_any_order(spark):
    staff = raw_frame(spark, schemas.EMPLOYEES, [{"emp_id": i, "first_name": "old"} for i in (1, 1, 2, 3, 4, None, None)])
    line = lambda no, kind, emp, name, **more: {"change_no": no, "change_type": kind, "emp_id": emp, "first_name": name, **more}
    judged = changes.judge_changes(raw_frame(spark, schemas.CHANGES, [
        line(7, "upsert", 1, "new"), line(2, "delete", 1, None), line(7, "upsert", 1, "new"),
        line(3, "delete", 2, None), line(4, "upsert", 5, "added"),
        line(8, "upsert", 3, "a"), line(8, "upsert", 3, "b"), line(5, "upsert", 3, "kept"),
        line(9, "Upsert", 4, "x"), line(None, "upsert", 4, "x"), line(1, "upsert", None, "x"), line(1, None, 4, "x"),
        line(10, "delete", 4, None, dob="31-02-1990"),
    ]))
    reasons = judged.where(F.col(changes.REASON).isNotNull()).groupBy(changes.REASON).count().collect()
    assert {tuple(r) for r in reasons} == {
        ("contradicts another line with its number", 2), ("unknown change type", 2), ("no change number", 1),
        ("no employee id", 1), ("unreadable dob", 1),
    }
    once = changes.apply_changes(staff, judged)
    assert _names(once) == [(1, "new"), (3, "kept"), (4, "old"), (5, "added")]
    assert once.where("emp_id IS NULL").count() == 2
    assert _names(changes.apply_changes(once, judged)) == _names(once)


def test_updated_employees_are_stored_with_quarantined_lines(spark, sf0001, scratch):
    updated = refresh.apply_employee_changes(spark, sf0001, scratch)
    assert updated.columns == raw.read_export(spark, sf0001, schemas.EMPLOYEES).columns
    assert sinks.read_mart(spark, scratch, "quarantined_changes").where(F.col(changes.REASON).isNull()).count() == 0


@pytest.mark.parametrize("key", [b"invented key for this test", b"invented long key " * 8])
def test_masked_tables_join_as_the_staged_ones(spark, sf0001, scratch, key):
    masked = refresh.publish_masked_tables(spark, sf0001, key, scratch)
    staged = jobs.stg_employees(spark, sf0001)
    token = lambda i: i if i is None else hmac.new(key, f"employee:{i}".encode(), hashlib.sha256).hexdigest()
    assert sorted(str(r[0]) for r in masked.select("employee_token").collect()) == sorted(
        str(token(r[0])) for r in staged.select("employee_id").collect()
    )
    answers = sinks.read_mart(spark, scratch, "stg_engagement")
    assert masked.join(answers, "employee_token").count() == staged.join(jobs.stg_engagement(spark, sf0001), "employee_id").count()
    for name in masking.TOKENS:
        assert not set(sinks.read_mart(spark, scratch, name).columns) & {*masking.PERSONAL, *masking.TOKENS[name]}


def test_months_without_movement_have_a_headcount(spark):
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [
        {"emp_id": 1, "department_type": "A", "start_date": "15-Oct-23"},
        {"emp_id": 2, "department_type": "A", "start_date": "31-Oct-23", "exit_date": "31-Dec-23"},
        {"emp_id": 3, "department_type": None, "start_date": "05-Mar-24"},
        {"emp_id": 4, "department_type": "B", "start_date": "05-Mar-23", "exit_date": "04-Mar-23"},
    ]), "2024-01-01")
    rows = trends.monthly_turnover_rate(staff, "2024-01-01").orderBy("department_type", "month_end").collect()
    assert [(r[0], str(r[1]), r[2], r[3]) for r in rows] == [
        (None, "2023-10-31", 0, 0), (None, "2023-11-30", 0, 0), (None, "2023-12-31", 0, 0),
        ("A", "2023-10-31", 2, 0), ("A", "2023-11-30", 2, 0), ("A", "2023-12-31", 1, 1),
    ]
    assert rows[0][4] is None and rows[5][4] == pytest.approx(100 / (5 / 12))
    assert trends.monthly_turnover_rate(staff.limit(0), "2024-01-01").count() == 0


def test_drivers_without_values_come_last(spark):
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [
        {"emp_id": i, "division": "X" if i % 2 else "Y", "state": "MA", "exit_date": "01-Jan-20" if i % 2 else None} for i in range(20)
    ]), "2024-01-01")
    answers = staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, []))
    ranked = trends.turnover_driver_ranking(staff, answers).collect()
    assert len(ranked) == len(trends.DRIVERS)
    assert tuple(ranked[0])[:4] == ("division", 20, 2, pytest.approx(20.0)) and ranked[0]["strength"] == pytest.approx(1.0)
    assert {r["strength"] for r in ranked[1:]} == {None}


def test_validated_model_follows_from_its_training_rows(spark, sf001, scratch):
    rows = prediction.validated_turnover_model(spark, sf001, scratch)
    assert rows.where("(turnover_probability IS NULL) != (tenure_days IS NULL)").count() == 0
    fit = modeling.fit_logit(rows.where("split = 'train'"), ["tenure_days"])
    gap = F.max(F.abs(F.col("turnover_probability") - modeling.probability(fit)))
    assert rows.agg(gap).first()[0] < 1e-9
    summary = sinks.read_mart(spark, f"{versions.latest_version(spark, scratch)}/run", "fit_summary").first()
    assert summary["n_obs"] == rows.where("split = 'train' AND tenure_days IS NOT NULL").count()
    accuracy = sinks.read_mart(spark, f"{versions.latest_version(spark, scratch)}/run", "holdout_accuracy").first()
    assert accuracy["n"] == rows.where("split = 'test'").count()


def test_jobs_without_a_target_write_a_new_version(spark, sf0001):
    first, second = (jobs.mrt_recruitment_funnel(spark, sf0001) for _ in range(2))
    latest = versions.latest_version(spark, sinks.job_folder(spark, "mrt_recruitment_funnel", sf0001))
    assert latest in second.inputFiles()[0] and latest not in first.inputFiles()[0]
    assert first.count() == second.count()


def test_exploratory_report_repeats_the_single_queries(spark, sf0001):
    report = {(r["section"], r["item"], r["metric"]): r["value"] for r in eda.eda_turnover_report(spark, sf0001).collect()}
    overall = jobs.overall_turnover_rate(spark, sf0001).first()
    assert report["overall_turnover_rate", None, "turnover_rate"] == pytest.approx(overall["turnover_rate"])
    for row in jobs.compare_models(spark, sf0001).collect():
        assert report["model_comparison", row["model_name"], "aic"] == pytest.approx(row["aic"])
    for row in jobs.turnover_by_tenure_bucket(spark, sf0001).collect():
        assert report["turnover_by_tenure_bucket", row["tenure_bucket"], "headcount"] == row["headcount"]


def test_odds_ratios_cover_the_smallest_and_the_full_model(spark, sf0001):
    ratios = jobs.odds_ratios(spark, sf0001).collect()
    assert {r["model_name"] for r in ratios} == {modeling.TENURE_ONLY[0], modeling.FULL_MODEL[0]}
