import datetime as dt

from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.operators import marts, metrics, staging
from tests.rows import raw_frame


def _by_id(df, key="employee_id"):
    return {r[key]: r for r in df.collect()}


def test_tenure_and_turnover_edge_cases(spark):
    raw = raw_frame(
        spark,
        schemas.EMPLOYEES,
        [
            {"emp_id": 1, "start_date": "29-Feb-20", "exit_date": "28-Feb-21", "dob": "07-10-1969"},
            {"emp_id": 2, "start_date": "01-Jan-21", "exit_date": ""},
            {"emp_id": 3, "start_date": None, "exit_date": None},
            {"emp_id": 4, "start_date": "01-Jan-20", "exit_date": "01-Jun-24", "employee_status": "Active"},
            {"emp_id": 5, "start_date": "01-Jun-24", "exit_date": None},
        ],
    )
    got = _by_id(staging.stg_employees(raw, "2024-01-01"))
    assert (got[1]["tenure_years"], got[1]["tenure_days"], got[1]["tenure_bucket"]) == (0, 365, "0-1 years")
    assert got[1]["age"] == 54 and got[1]["is_turnover"]
    assert (got[2]["tenure_years"], got[2]["tenure_days"], got[2]["tenure_bucket"]) == (3, 1095, "3+ years")
    assert got[2]["exit_date"] is None and not got[2]["is_turnover"]
    assert (got[3]["tenure_years"], got[3]["tenure_days"], got[3]["tenure_bucket"]) == (None, None, "3+ years")
    assert got[4]["is_turnover"]
    assert got[5]["tenure_days"] < 0 and got[5]["tenure_years"] == 0


def test_survey_levels_and_risk(spark):
    raw = raw_frame(
        spark,
        schemas.SURVEYS,
        [
            {"employee_id": 1, "survey_date": "01-01-2023", "engagement_score": 2, "satisfaction_score": 2, "work_life_balance_score": 5},
            {"employee_id": 2, "survey_date": "01-01-2023", "engagement_score": None, "satisfaction_score": 3, "work_life_balance_score": 4},
        ],
    )
    got = _by_id(metrics.int_engagement_metrics(staging.stg_engagement(raw)))
    one, two = got[1], got[2]
    assert (one["engagement_level"], one["satisfaction_level"], one["work_life_balance_level"]) == ("Medium", "Medium", "High")
    assert one["overall_wellbeing_score"] == 3.0
    assert (one["engagement_risk_score"], one["engagement_risk_level"]) == (2, "High Risk")
    assert (two["engagement_level"], two["satisfaction_level"], two["work_life_balance_level"]) == ("Low", "Medium", "High")
    assert two["overall_wellbeing_score"] is None
    assert (two["engagement_risk_score"], two["engagement_risk_level"]) == (0, "Low Risk")


def test_latest_survey_prefers_undated_then_latest_then_scores(spark):
    raw = raw_frame(
        spark,
        schemas.SURVEYS,
        [
            {"employee_id": 1, "survey_date": "01-01-2023", "engagement_score": 5, "satisfaction_score": 5, "work_life_balance_score": 5},
            {"employee_id": 1, "survey_date": "", "engagement_score": 1, "satisfaction_score": 1, "work_life_balance_score": 1},
            {"employee_id": 2, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": 1, "work_life_balance_score": 1},
            {"employee_id": 2, "survey_date": "01-01-2023", "engagement_score": 3, "satisfaction_score": 4, "work_life_balance_score": 1},
            {"employee_id": 2, "survey_date": "01-01-2019", "engagement_score": 5, "satisfaction_score": 5, "work_life_balance_score": 5},
            {"employee_id": None, "survey_date": "01-01-2020", "engagement_score": 2, "satisfaction_score": 2, "work_life_balance_score": 2},
            {"employee_id": None, "survey_date": "01-01-2021", "engagement_score": 4, "satisfaction_score": 4, "work_life_balance_score": 4},
        ],
    )
    got = _by_id(metrics.int_engagement_metrics(staging.stg_engagement(raw)))
    assert len(got) == 3
    assert got[1]["survey_date"] is None and got[1]["engagement_score"] == 1
    assert got[2]["survey_date"] == dt.date(2023, 1, 1) and got[2]["satisfaction_score"] == 4
    assert got[None]["survey_date"] == dt.date(2021, 1, 1) and got[None]["engagement_score"] == 4


def test_training_summary(spark):
    raw = raw_frame(
        spark,
        schemas.TRAINING,
        [
            {"employee_id": 1, "training_date": "27-Nov-22", "training_program_name": "Leadership Lab", "training_type": "Internal",
             "training_outcome": "Passed", "training_duration_days": 0, "training_cost": "100.00"},
            {"employee_id": 1, "training_date": "01-Jan-21", "training_program_name": "Technical Basics", "training_type": "internal",
             "training_outcome": "Passed ", "training_duration_days": 2, "training_cost": "50.50"},
        ],
    )
    stg = staging.stg_training(raw)
    assert sorted(r["cost_per_day"] for r in stg.collect() if r["cost_per_day"] is not None) == [25.25]
    row = metrics.int_training_summary(stg, "2024-01-01").first()
    assert row["total_trainings"] == 2 and row["total_training_days"] == 2
    assert float(row["total_training_cost"]) == 150.5 and row["avg_training_cost"] == 75.25
    assert row["successful_trainings"] == 1 and row["training_success_rate"] == 0.5
    assert row["internal_trainings"] == 1 and row["technical_trainings"] == 1 and row["leadership_trainings"] == 1
    assert row["most_recent_training_date"] == dt.date(2022, 11, 27) and row["days_since_last_training"] == 400


def test_funnel_rates(spark):
    def apps(title, statuses):
        return [{"applicant_id": i, "application_date": "01-Feb-23", "job_title": title, "status": s} for i, s in enumerate(statuses)]

    raw = raw_frame(spark, schemas.APPLICANTS, apps("A", ["Offered", "Offered", "Interviewing", "Accepted"]) + apps("B", ["Offered", "Applied"]))
    got = {r["job_title"]: r for r in marts.mrt_recruitment_funnel(staging.stg_recruitment(raw)).collect()}
    assert got["A"]["interview_to_offer_rate"] == 2.0 and got["A"]["total_applicants"] == 4
    assert got["A"]["overall_success_rate"] == 0.5 and got["A"]["review_to_interview_rate"] == 0.25
    assert got["B"]["interview_to_offer_rate"] is None
    assert got["A"]["application_year"] == 2023 and got["A"]["application_quarter"] == 1


def _employees(spark, rows):
    return metrics.int_employee_metrics(staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, rows), "2024-01-01"))


def test_profile_defaults_and_turnover_nulls(spark):
    emp = _employees(spark, [{"emp_id": 1, "start_date": "01-Jan-20"}, {"emp_id": None, "start_date": "01-Jan-20"}])
    surveys = metrics.int_engagement_metrics(staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": None, "survey_date": "01-01-2023", "engagement_score": 5, "satisfaction_score": 5, "work_life_balance_score": 5}])))
    training = metrics.int_training_summary(staging.stg_training(raw_frame(spark, schemas.TRAINING, [])))
    profile = marts.mrt_employee_360(emp, surveys, training).collect()
    assert len(profile) == 2
    for r in profile:
        assert r["engagement_score"] == 0 and r["engagement_level"] == "Unknown" and r["engagement_risk_level"] == "Unknown"
        assert r["total_trainings"] == 0 and r["days_since_last_training"] == 999 and r["overall_wellbeing_score"] == 0.0
    turnover = marts.mrt_turnover_analysis(emp, surveys).collect()
    assert all(r["engagement_score"] is None and r["engagement_risk_level"] is None for r in turnover)
    assert all(r["exit_type"] == "Active" and r["exit_reason"] is None for r in turnover)


def test_cohort_means_and_yearly_weighting(spark):
    rows = []
    # Two cohorts of hire year 2020 (different quarters): tenures {0, 1, 1} and {0, 0, 0}.
    for i, (start, exit_) in enumerate([("01-Jan-20", "01-Jun-20"), ("01-Jan-20", "01-Mar-21"), ("01-Jan-20", "01-Mar-21"),
                                        ("01-Apr-20", "01-May-20"), ("01-Apr-20", "01-May-20"), ("01-Apr-20", "01-May-20")]):
        rows.append({"emp_id": i, "start_date": start, "exit_date": exit_, "employee_type": "Full-Time"})
    profile = marts.mrt_employee_360(
        _employees(spark, rows),
        metrics.int_engagement_metrics(staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
            {"employee_id": 0, "survey_date": "01-01-2020", "engagement_score": 4, "satisfaction_score": 4, "work_life_balance_score": 4}]))),
        metrics.int_training_summary(staging.stg_training(raw_frame(spark, schemas.TRAINING, []))),
    )
    out = marts.mrt_cohort_analysis(profile).collect()
    yearly = [r for r in out if r["analysis_level"] == "yearly_summary"]
    detail = {r["hire_quarter"]: r for r in out if r["analysis_level"] == "detailed"}
    assert detail[1]["avg_tenure_years"] == 0.67 and detail[2]["avg_tenure_years"] == 0.0
    assert detail[1]["avg_engagement_score"] == 1.33
    assert len(yearly) == 1 and yearly[0]["avg_tenure_years"] == 0.34
    assert yearly[0]["total_employees"] == 6 and yearly[0]["turnover_rate"] == 100.0
    assert yearly[0]["department_type"] == "All Departments" and yearly[0]["hire_quarter"] is None
    assert out[0]["analysis_level"] == "detailed"


def test_cohort_order_puts_unknown_year_first(spark):
    rows = [{"emp_id": 1, "start_date": "01-Jan-19", "employee_type": "B"},
            {"emp_id": 2, "start_date": None, "employee_type": "A"},
            {"emp_id": 3, "start_date": "01-Jan-21", "employee_type": None}]
    profile = marts.mrt_employee_360(
        _employees(spark, rows),
        metrics.int_engagement_metrics(staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, []))),
        metrics.int_training_summary(staging.stg_training(raw_frame(spark, schemas.TRAINING, []))),
    )
    out = [(r["hire_year"], r["analysis_level"]) for r in marts.mrt_cohort_analysis(profile).collect()]
    assert out == [(None, "detailed"), (None, "yearly_summary"), (2021, "detailed"), (2021, "yearly_summary"),
                   (2019, "detailed"), (2019, "yearly_summary")]


def test_profile_has_one_row_per_employee_line_and_is_stable(spark, sf001):
    from tenurelens.plans.datasets import Warehouse

    w = Warehouse(spark, sf001)
    employees = w.stg_employees.count()
    profile = w.mrt_employee_360
    assert profile.count() == employees == w.mrt_turnover_analysis.count()
    a = profile.groupBy("is_turnover").count().collect()
    b = profile.repartition(3).groupBy("is_turnover").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    cohorts = w.mrt_cohort_analysis
    totals = cohorts.groupBy("analysis_level").agg(F.sum("total_employees").alias("n")).collect()
    assert {r["n"] for r in totals} == {employees}


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from tenurelens.plans.datasets import Warehouse

    def snapshot():
        w = Warehouse(spark, sf0001)
        summary = w.int_training_summary.select("employee_id", "most_recent_training_date", "days_since_last_training")
        periods = w.stg_training.select("training_year", "training_quarter").groupBy("training_year", "training_quarter").count()
        return sorted(map(tuple, summary.collect()), key=repr), sorted(map(tuple, periods.collect()), key=repr)

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == before
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_yearly_rows_match_the_two_step_computation(spark, sf001):
    from tenurelens.plans.datasets import Warehouse
    from tests.compare import assert_same_rows

    profile = Warehouse(spark, sf001).mrt_employee_360
    stacked = marts.mrt_cohort_analysis(profile)
    yearly = stacked.where(F.col("analysis_level") == "yearly_summary").collect()
    two_step = marts.cohort_yearly(marts.cohort_detail(profile)).select(*marts.COHORT_COLUMNS).collect()
    assert_same_rows(yearly, two_step, "yearly")
    detail = stacked.where(F.col("analysis_level") == "detailed").collect()
    assert_same_rows(detail, marts.cohort_detail(profile).select(*marts.COHORT_COLUMNS).collect(), "detailed")


def test_column_list_date_cleaners(spark):
    from tenurelens.functions import dates

    df = spark.createDataFrame([("5-Sep-19", "07-10-1969", "31-Feb-20")], "a string, b string, c string")
    short = dates.clean_short_dates(df, ["a"]).first()
    assert short["a"] == dt.date(2019, 9, 5) and short["b"] == "07-10-1969"
    assert dates.clean_numeric_dates(df, ["b"]).first()["b"] == dt.date(1969, 10, 7)
    lenient = dates.coerce_dates(df, {"a": "short", "c": "short", "missing": "short"}).first()
    assert lenient["a"] == dt.date(2019, 9, 5) and lenient["c"] is None
