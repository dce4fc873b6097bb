"""Reports on invented lines with hand-computed results."""

import os

import pytest

from tenurelens import schemas
from tenurelens.operators import quality, reports, staging, metrics, marts
from tenurelens.plans import jobs
from tests.rows import raw_frame


def _staff(spark, rows):
    return staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, rows), "2024-01-01")


def test_early_leavers(spark):
    staff = _staff(spark, [
        {"emp_id": 1, "department_type": "A", "start_date": "01-Jan-20", "exit_date": "01-Jun-20"},
        {"emp_id": 2, "department_type": "A", "start_date": "01-Jan-20", "exit_date": "01-Jan-21"},
        {"emp_id": 3, "department_type": "A", "start_date": "01-Jan-20"},
        {"emp_id": 4, "department_type": None, "exit_date": "01-Jan-21"},
    ])
    assert {tuple(r) for r in reports.early_leaver_profile(staff).collect()} == {("A", 2020, 2, 1, 50.0), (None, None, 1, 0, None)}


def test_survey_coverage_bounds_the_last_year(spark):
    staff = _staff(spark, [{"emp_id": i, "department_type": "A"} for i in (1, 2, 3, None)])
    answers = staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": 1, "survey_date": "01-01-2023"}, {"employee_id": 2, "survey_date": "02-01-2023"},
        {"employee_id": 2, "survey_date": "02-01-2020"}, {"employee_id": None, "survey_date": "01-06-2023"},
    ]))
    row = reports.survey_response_coverage(staff, answers, "2024-01-01").first()
    assert tuple(row) == ("A", 4, 2, 1, 50.0, 25.0)


def test_retention_counts_current_staff_as_not_yet_gone(spark):
    staff = _staff(spark, [
        {"emp_id": 1, "start_date": "01-Jan-20", "exit_date": "11-Jan-20"}, {"emp_id": 2, "start_date": "12-Dec-23"},
        {"emp_id": 3, "start_date": "01-Jan-20", "exit_date": "31-Jan-20"}, {"emp_id": 4, "start_date": "01-Jan-20", "exit_date": "31-Jan-20"},
    ])
    rows = reports.retention_curve(staff).orderBy("tenure_days").collect()
    assert [tuple(r)[1:4] for r in rows] == [(10, 4, 1), (30, 2, 2)]
    assert [r["retention"] for r in rows] == [pytest.approx(0.75), 0.0]


def test_correlation_leaves_missing_scores_out(spark):
    people = [(1, "PIP", 1, 1), (2, "Exceeds", 3, 3), (3, "Fully Meets", 2, None)]
    staff = metrics.int_employee_metrics(_staff(spark, [
        {"emp_id": i, "performance_score": p, "current_employee_rating": r} for i, p, r, _ in people
    ]))
    answers = metrics.int_engagement_metrics(staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": i, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": s} for i, _, _, s in people
    ])))
    found = reports.engagement_performance_correlation(marts.mrt_turnover_analysis(staff, answers)).collect()
    row = next(r for r in found if (r["survey_score"], r["performance_measure"]) == ("satisfaction_score", "current_rating"))
    assert row["n"] == 2 and row["correlation"] == pytest.approx(1.0)


def test_unparsable_dates(spark):
    rows = [{"emp_id": 1, "start_date": t, "dob": "7-3-2023"} for t in ("5-SEP-19", "", None, "31-Feb-22", " 05-Sep-19", "05-Sep-19\n", "TBD", "TBD")]
    rows.append({"emp_id": None, "dob": "30-02-2000"})
    found = quality.check_unparsable_dates({schemas.EMPLOYEES: raw_frame(spark, schemas.EMPLOYEES, rows)}).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("start_date", 1, "31-Feb-22", 1), ("start_date", 1, " 05-Sep-19", 1), ("start_date", 1, "05-Sep-19\n", 1),
        ("start_date", 1, "TBD", 2), ("dob", None, "30-02-2000", 1),
    }


def test_reused_streaming_results_need_their_checkpoint(spark, sf0001, scratch):
    target = os.path.join(scratch, "result")
    first = jobs.stream_training_summary(spark, sf0001, target).count()
    assert first > 0 and jobs.stream_training_summary(spark, sf0001, target).count() == first
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.stream_training_summary(spark, sf0001, target, os.path.join(scratch, "fresh"))
    with pytest.raises(ValueError, match="needs the result folder"):
        jobs.stream_training_summary(spark, sf0001, None, os.path.join(scratch, "fresh"))
