"""Figures that must hold at any size, and plans that must read a table once."""

import pytest

from tenurelens.operators import evaluation
from tenurelens.plans.datasets import Warehouse


def test_auc_of_billions_of_rows(spark):
    hist = spark.createDataFrame(
        [(0.2, 1_000_000_000, 3_000_000_000, 0), (0.8, 4_000_000_000, 2_000_000_000, 3_000_000_000)],
        "score double, pos long, neg long, neg_before long",
    )
    wins = 1e9 * 1.5e9 + 4e9 * (3e9 + 1e9)
    assert evaluation.auc_of_histogram(hist).first()["roc_auc"] == pytest.approx(wins / (5e9 * 5e9), rel=1e-12)


@pytest.mark.parametrize("name", ["mrt_employee_360", "mrt_turnover_analysis", "mrt_cohort_analysis"])
def test_employee_table_is_scanned_once(spark, sf0001, name):
    plan = getattr(Warehouse(spark, sf0001), name)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("emp_id#" in line for line in plan.splitlines() if "Relation [" in line) == 1


def test_unused_joins_are_dropped(spark, sf0001):
    plan = Warehouse(spark, sf0001).mrt_employee_360.groupBy("is_turnover").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
