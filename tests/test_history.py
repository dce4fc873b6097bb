"""Record history and the early warning on invented lines, against plain Python."""

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.operators import changes, history, staging
from tenurelens.plans import history as jobs
from tenurelens.sources import sinks
from tenurelens.sources.versions import latest_version
from tests.rows import raw_frame


def _versions(exported, lines):
    """Versions of one employee as (name, from, to), by replaying the changes."""
    done, valid = [], [(name, None) for name in sorted(set(exported))]
    for number, kind, name in sorted(set(lines)):
        if kind == "upsert" and [v[0] for v in valid] == [name]:
            continue
        done += [(*v, number) for v in valid]
        valid = [(name, number)] if kind == "upsert" else []
    return sorted([*done, *[(*v, None) for v in valid]], key=str)


def test_record_history_equals_a_replay(spark):
    draw = random.Random(4)
    exported = {i: draw.choices("ab", k=draw.randrange(4)) for i in range(60)}
    lines = {i: [(n, draw.choice(["upsert", "upsert", "delete"]), draw.choice("ab")) for n in draw.sample(range(99), draw.randrange(6))] for i in exported}
    staff = raw_frame(spark, schemas.EMPLOYEES, [{"emp_id": i, "first_name": n} for i, names in exported.items() for n in names] + [{"first_name": "no id"}])
    rows = [{"change_no": n, "change_type": k, "emp_id": i, "first_name": name} for i, all_ in lines.items() for n, k, name in all_]
    judged = changes.judge_changes(raw_frame(spark, schemas.CHANGES, [*rows, *rows[:20], {"change_no": 1, "change_type": "Upsert", "emp_id": 3}]))
    found = history.record_history(staff, judged)
    held = {}
    for r in found.collect():
        held.setdefault(r["emp_id"], []).append((r["first_name"], r["valid_from"], r["valid_to"]))
    assert {i: sorted(v, key=str) for i, v in held.items()} == {i: v for i in exported if (v := _versions(exported[i], lines[i]))}
    now = found.where("valid_to IS NULL").drop("valid_from", "valid_to")
    applied = changes.apply_changes(staff, judged).where("emp_id IS NOT NULL").distinct()
    assert now.exceptAll(applied).isEmpty() and now.count() == applied.count()


def test_snapshots_forget_what_came_later(spark):
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [
        {"emp_id": 1, "start_date": "31-Jan-23", "exit_date": "30-Apr-23"}, {"emp_id": None, "start_date": "30-Nov-23"},
        {"emp_id": 2, "start_date": "01-Jan-24"}, {"emp_id": 3, "start_date": None},
    ]), "2024-01-01")
    answers = staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": 1, "survey_date": d, "engagement_score": s} for d, s in (("28-2-2023", 2), ("28-2-2023", 5), ("1-3-2023", None), (None, 1))
    ]))
    trainings = staging.stg_training(raw_frame(spark, schemas.TRAINING, [
        {"employee_id": i, "training_date": d} for i, d in ((1, "28-Feb-22"), (1, "01-Mar-22"), (1, "31-Mar-23"), (None, "01-Dec-23"))
    ]))
    found = history.month_snapshots(staff, answers, trainings, "2024-01-01").orderBy("employee_id", "snapshot_date").collect()
    assert [tuple(map(str, r)) for r in found] == [
        ("None", "2023-11-30", "0", "None", "None", "0", "None"), ("None", "2023-12-31", "31", "None", "None", "0", "None"),
        ("1", "2023-01-31", "0", "None", "None", "2", "None"), ("1", "2023-02-28", "28", "2023-02-28", "3.5", "1", "None"),
        ("1", "2023-03-31", "59", "2023-03-01", "None", "1", "None"),
    ]


def test_snapshots_parse_each_date_once(spark):
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [{"emp_id": i, "start_date": "30-Nov-23"} for i in (1, 2, 2)]), "2024-01-01")
    answers = staging.stg_engagement(raw_frame(spark, schemas.SURVEYS, [
        {"employee_id": i, "survey_date": d, "engagement_score": 4} for i, d in ((1, None), (1, ""), (2, None), (2, "1-12-2023"))
    ]))
    trainings = staging.stg_training(raw_frame(spark, schemas.TRAINING, [
        {"employee_id": i, "training_date": d} for i, d in ((1, None), (1, ""), (2, None), (2, "01-Dec-22"), (2, "01-Jan-23"), (2, "02-Jan-23"))
    ]))
    found = history.month_snapshots(staff, answers, trainings, "2024-01-01")
    rows = sorted((r["employee_id"], str(r["snapshot_date"]), r["engagement_score"], r["trainings_12m"]) for r in found.collect())
    assert rows == [
        (1, "2023-11-30", None, 0), (1, "2023-12-31", None, 0),
        *[(2, "2023-11-30", None, 3)] * 2, *[(2, "2023-12-31", 4.0, 2)] * 2,
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"gettimestamp({c}#") for c in ("survey_date", "training_date")] == [1, 1]


def test_training_effect_gathers_trainings_in_one_shuffle(spark):
    started = {"start_date": "15-Nov-22", "department_type": "Sales"}
    staff = staging.stg_employees(raw_frame(spark, schemas.EMPLOYEES, [
        {"emp_id": 1, "exit_date": "01-Jun-23", **started}, {"emp_id": 2, **started}, {"emp_id": None, **started},
    ]), "2024-01-01")
    trainings = staging.stg_training(raw_frame(spark, schemas.TRAINING, [
        {"employee_id": i, "training_date": d, "training_program_name": name}
        for i, d, name in (
            (1, "31-Dec-22", "Technical"), (1, "31-Dec-22", "Technical"), (2, None, "Technical"), (2, "", "Technical"), (None, "01-Dec-22", "Technical"),
            (2, "01-Jan-23", "Leadership"), (9, "01-Dec-22", None),
        )
    ]))
    found = history.training_retention_effect(staff, trainings, "2024-01-01")
    assert {tuple(r) for r in found.collect()} == {
        ("Technical", 1, 0, 1.0, 0.0, 1.0), ("Leadership", 0, 0, None, None, None), ("Other", 0, 0, None, None, None),
    }
    # One by employee to gather the trainings, and one for each side of the join.
    plan = history.training_retention_effect(staff, trainings, "2024-01-01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(employee_id") == 3


def test_early_warning_learns_from_the_past_only(spark, sf0001, scratch):
    found = jobs.turnover_early_warning(spark, sf0001, target_dir=scratch)
    rows = [tuple(r) for r in jobs.employee_month_snapshots(spark, sf0001).select("snapshot_date", "tenure_days", history.OUTCOME).collect()]
    seen = np.array([(1, t, y) for d, t, y in rows if str(d) <= "2021-12-31"], float)
    x, y, b = seen[:, :2], seen[:, 2], np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    current = found.collect()
    assert sorted(r["tenure_days"] for r in current) == sorted(t for d, t, _ in rows if str(d) == "2023-12-31")
    assert all(r["leave_probability"] == pytest.approx(1 / (1 + np.exp(-b[0] - b[1] * r["tenure_days"])), rel=1e-6) for r in current)
    test = [(1 / (1 + np.exp(-b[0] - b[1] * t)), y) for d, t, y in rows if str(d) == "2022-12-31"]
    target = latest_version(spark, scratch)
    leavers = sinks.read_mart(spark, target, "test_leavers").first()
    assert leavers["actual_leavers"] == sum(y for _, y in test)
    assert leavers["predicted_leavers"] == pytest.approx(sum(p for p, _ in test), rel=1e-6)
    pairs = [(a > b) + (a == b) / 2 for (a, y), (b, z) in itertools.product(test, test) if y > z]
    assert sinks.read_mart(spark, target, "test_roc_auc").first()[0] == pytest.approx(np.mean(pairs))
    assert len(GeneralizedLinearRegressionModel.load(f"{target}/model").coefficients) == 1
    assert found.where(F.col("leave_probability").isNull()).count() == 0
