"""Plans stay on the JVM: no Python UDF, pandas or Arrow evaluation nodes,
and scans read only the columns a job needs."""

import inspect

import pytest

from tenurelens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")

def _fits_a_model(fn) -> bool:
    source = inspect.getsource(fn)
    return "TurnoverStudy" in source or "_scored" in source


# Jobs that build a lazy plan (marts and streams store their output first);
# of those that fit a model on construction, two representatives are kept.
LAZY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("stream_")
    and not name.startswith("mrt_")
    and not _fits_a_model(fn)
] + ["score_turnover", "roc_curve"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_training_summary_reads_only_needed_columns(spark, sf0001):
    df = jobs.int_training_summary(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "location" not in plan and "trainer" not in plan


@pytest.mark.parametrize("name", ["current_risk_mix", "confusion_matrix", "roc_curve", "risk_by_tenure"])
def test_in_sample_metrics_use_the_stored_counts(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower() and "SortMergeJoin" not in plan
