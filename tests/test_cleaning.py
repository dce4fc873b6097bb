"""Bad lines set aside, stored sets that switch in one step, and marts of past dates, on invented lines."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.functions import dates
from tenurelens.operators import quality, staging
from tenurelens.plans import refresh
from tenurelens.plans.datasets import Warehouse
from tenurelens.sources import raw, sinks, versions
from tests.rows import raw_frame

# Made-up date texts in the form of each column or close to it.
SHORT = ["05-Sep-19", "5-SEP-70", "005-Sep-19", "31-Feb-22", "5-Sep-2019", " 5-Sep-19", "5-Sept-19", "+5-Sep-19", "TBD", "", None]
DAY_FIRST = ["07-3-2023", "007-3-2023", "7-3--2023", "7-3-+023", "7-3-23", "31-02-2022", "2023-03-07", "7/3/2023", "7-3-2023\n", "", None]


@pytest.mark.parametrize(("kind", "texts", "readable"), [("short", SHORT, 2), ("day_first", DAY_FIRST, 1)])
def test_staging_reads_what_the_check_accepts(spark, kind, texts, readable):
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", dates.as_date("t", kind, strict=False).alias("day"), dates.is_unparsable("t", kind).alias("bad")).collect()
    assert sum(r["day"] is not None for r in found) == readable
    assert all(r["bad"] == (r["day"] is None and bool(r["t"])) for r in found)
    for text in (r["t"] for r in found if r["bad"]):
        with pytest.raises(Exception, match="unparsable"):
            rows.where(F.col("t") == text).select(dates.as_date("t", kind)).collect()


#: Leavers and stayers of mixed tenures, so that a model can be fitted.
STAFF = [{"emp_id": i, "start_date": f"01-Jan-{i % 9 + 10}", "exit_date": "01-Jan-22" if i % 2 else None} for i in range(10, 40)]


def _export(spark, folder, lines):
    """A folder of exports: the given lines, and one sound line in every other table."""
    sound = {
        schemas.EMPLOYEES: {"emp_id": 1, "first_name": "A", "last_name": "B", "start_date": "01-Jan-20", "current_employee_rating": 3},
        schemas.SURVEYS: {"employee_id": 1, "survey_date": "1-2-2023", "engagement_score": 3, "satisfaction_score": 3, "work_life_balance_score": 3},
        schemas.TRAINING: {
            "employee_id": 1, "training_date": "01-Feb-23", "training_program_name": "X", "training_type": "Internal",
            "training_outcome": "Passed", "training_duration_days": 1, "training_cost": 1,
        },
        schemas.APPLICANTS: {
            "applicant_id": 1, "application_date": "01-Mar-23", "first_name": "A", "last_name": "B", "education_level": "PhD",
            "years_of_experience": 1, "desired_salary": 1, "status": "Applied", "gender": "Other",
        },
    }
    for table, line in sound.items():
        rows = [{**line, **change} for change in lines.get(table, [{}])]
        raw_frame(spark, table, rows).write.parquet(f"{folder}/{table}.parquet")


def test_every_line_is_clean_or_set_aside(spark, scratch):
    _export(spark, f"{scratch}/in", {
        schemas.EMPLOYEES: [
            *STAFF, {}, {}, {"start_date": "02-Jan-20"}, {"start_date": ""}, {"emp_id": 2, "dob": "1990"}, {"emp_id": None, "exit_date": "?"},
            {"emp_id": None}, {"emp_id": 3, "current_employee_rating": 6}, {"emp_id": 3},
        ],
        schemas.TRAINING: [{"training_type": " internal "}, {"training_type": "Online"}, {"training_outcome": "PASSED"}, {}, {}],
        schemas.APPLICANTS: [{"status": None, "gender": "x"}, {"status": "offered", "gender": None}, {"applicant_id": 2, "gender": "M"}],
    })
    found = refresh.clean_raw_tables(spark, f"{scratch}/in", f"{scratch}/out")
    assert {tuple(r) for r in found.collect()} == {
        (schemas.EMPLOYEES, 1, "duplicate id", 3), (schemas.EMPLOYEES, 2, "unparsable date", 1), (schemas.EMPLOYEES, None, "unparsable date", 1),
        (schemas.EMPLOYEES, None, "missing value", 1), (schemas.EMPLOYEES, 3, "unaccepted value", 1),
        (schemas.TRAINING, 1, "unaccepted value", 1), (schemas.APPLICANTS, 1, "missing value", 1), (schemas.APPLICANTS, 2, "unaccepted value", 1),
    }
    target = versions.latest_version(spark, f"{scratch}/out")
    clean = raw.read_exports(spark, f"{target}/clean")
    assert quality.data_quality_report(spark, clean).where("not passed").count() == 0
    assert clean[schemas.EMPLOYEES].where("emp_id = 1").select("start_date").collect()[0][0] == "02-Jan-20"
    assert {r[0] for r in clean[schemas.TRAINING].select("training_type").collect()} == {"Internal"}
    assert sinks.read_mart(spark, f"{target}/warehouse", "mrt_employee_360").count() == clean[schemas.EMPLOYEES].count() == 32


def test_build_survives_and_reports_an_unparsable_date(spark, scratch, caplog):
    _export(spark, f"{scratch}/in", {schemas.EMPLOYEES: [*STAFF, {"emp_id": 9, "start_date": "31-Feb-22"}]})
    counts = dict(refresh.warehouse_refresh(spark, f"{scratch}/in", f"{scratch}/out").collect())
    assert (counts["stg_employees"], counts["mrt_employee_360"], counts["predict_turnover_run"]) == (30, 30, 30)
    aside = sinks.read_mart(spark, f"{versions.latest_version(spark, f'{scratch}/out')}/set_aside", schemas.EMPLOYEES).collect()
    assert [(r["emp_id"], r["start_date"], r["reason"]) for r in aside] == [(9, "31-Feb-22", "unparsable date")]
    assert "1 lines set aside" in caplog.text


def test_runs_at_the_same_time_both_finish(spark, scratch):
    def run(n):
        with versions.new_version(spark, scratch) as target:
            assert sinks.publish_mart(spark.range(n), target, "one") == n
            sinks.publish_mart(spark.range(n), target, "two")
        return target

    with ThreadPoolExecutor(4) as pool:
        targets = list(pool.map(run, range(1, 9)))
    latest = versions.latest_version(spark, scratch)
    assert latest in targets and len(set(targets)) == 8
    assert sinks.read_mart(spark, scratch, "one").count() == sinks.read_mart(spark, scratch, "two").count()
    before = versions.older_versions(spark, scratch)
    assert set(before) | {latest} == set(targets)


def test_a_stopped_run_leaves_the_latest_set(spark, scratch):
    with versions.new_version(spark, scratch) as target:
        sinks.publish_mart(spark.range(3), target, "t")
    with pytest.raises(ZeroDivisionError), versions.new_version(spark, scratch) as broken:
        sinks.publish_mart(spark.range(5), broken, "t")
        assert sinks.read_mart(spark, scratch, "t").count() == 3
        1 / 0
    assert versions.latest_version(spark, scratch) == target
    assert sinks.read_mart(spark, scratch, "t").count() == 3


def test_past_marts_know_nothing_of_later_events(spark, sf0001, scratch):
    both = refresh.backfill_marts(spark, sf0001, f"{scratch}/a", ("2022-01-01", "2023-01-01"))
    # Exports that end in 2022: lines of later events are gone, later exits are empty.
    for table, date in ((schemas.EMPLOYEES, "start_date"), (schemas.SURVEYS, "survey_date"), (schemas.TRAINING, "training_date"), (schemas.APPLICANTS, "application_date")):
        lines = raw.read_export(spark, sf0001, table)
        day = dates.as_date(date, schemas.RAW_DATE_COLUMNS[table][date])
        lines = lines.where(day <= "2022-01-01")
        if table == schemas.EMPLOYEES:
            lines = lines.withColumn("exit_date", F.when(dates.parse_short_date("exit_date") <= "2022-01-01", F.col("exit_date")))
        lines.write.parquet(f"{scratch}/cut/{table}.parquet")
    then = Warehouse(spark, f"{scratch}/cut", "2022-01-01")
    found = both.where("as_of = '2022-01-01'").drop("as_of")
    assert found.count() > 0 and sorted(map(str, found.collect())) == sorted(map(str, then.mrt_cohort_analysis.collect()))
    for name in Warehouse.MARTS:
        stored = sinks.read_mart(spark, f"{scratch}/a/as_of=2022-01-01", name)
        assert stored.exceptAll(then.dataset(name)).isEmpty() and stored.count() == then.dataset(name).count()
    kept = versions.latest_version(spark, f"{scratch}/a/as_of=2023-01-01")
    refresh.backfill_marts(spark, sf0001, f"{scratch}/a", ("2022-01-01",))
    assert versions.latest_version(spark, f"{scratch}/a/as_of=2023-01-01") == kept
    assert len(versions.older_versions(spark, f"{scratch}/a/as_of=2022-01-01")) == 1


def test_past_marts_read_event_dates_once(spark, sf0001, scratch, monkeypatch):
    read, read_text = [], dates.read_text
    monkeypatch.setattr(dates, "read_text", lambda c, kind: read.append(str(c)) or read_text(c, kind))
    refresh.backfill_marts(spark, sf0001, scratch, ("2022-01-01", "2023-01-01"))
    assert [read.count(c) for c in ("start_date", "survey_date", "training_date", "application_date")] == [1, 1, 1, 1]


def test_as_known_on_forgets_later_exits(spark):
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [
        {"emp_id": 1, "start_date": "01-Jan-20", "exit_date": "02-Jan-22"}, {"emp_id": 2, "start_date": "02-Jan-22"},
        {"emp_id": 3, "start_date": None}, {"emp_id": 4, "start_date": "01-Jan-22", "exit_date": "01-Jan-22"},
    ]), "2022-01-01", known_only=True)
    assert {(r["employee_id"], r["is_turnover"], r["tenure_days"]) for r in staff.collect()} == {(1, False, 731), (4, True, 0)}
