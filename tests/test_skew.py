"""Hot keys: a third of the employee lines have no id and one employee holds
a third of all training lines. Results must equal the SQL statements."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.plans import jobs, reference_sql
from tenurelens.sources import raw
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "skewed")
    employees = raw.read_export(spark, sf001, schemas.EMPLOYEES)
    n = employees.count()
    keyless = employees.limit(n // 2).withColumn("emp_id", F.lit(None).cast("bigint"))
    employees.unionByName(keyless).write.parquet(os.path.join(folder, f"{schemas.EMPLOYEES}.parquet"))
    training = raw.read_export(spark, sf001, schemas.TRAINING)
    hot = training.limit(training.count() // 2).withColumn("employee_id", F.lit(10001).cast("bigint"))
    training.unionByName(hot).write.parquet(os.path.join(folder, f"{schemas.TRAINING}.parquet"))
    for t in (schemas.SURVEYS, schemas.APPLICANTS):
        raw.read_export(spark, sf001, t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["mrt_employee_360", "int_training_summary", "data_quality_report", "check_orphan_employee_ids", "mrt_cohort_analysis"])
def test_hot_keys_give_exact_results(spark, skewed, name):
    con = duckdb.connect()
    for t in schemas.RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed}/{t}.parquet/*.parquet')")
    cur = con.execute(reference_sql.BY_QUERY[name])
    df = getattr(jobs, name)(spark, skewed)
    assert_same_rows(df.collect(), cur.fetchall(), name)
