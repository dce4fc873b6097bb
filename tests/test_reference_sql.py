"""Each SQL-expressible job equals its DuckDB statement on the sample data
and on the small table copy with nulls and repeated keys."""

import os

import duckdb
import pytest

from tenurelens import schemas
from tenurelens.plans import history, history_sql, jobs, prediction, reference_sql, refresh
from tests.compare import assert_same_rows

SQL = reference_sql.BY_QUERY | history_sql.BY_QUERY
JOBS = {name: next(getattr(m, name) for m in (jobs, refresh, prediction, history) if hasattr(m, name)) for name in SQL}


def _duck(folder):
    con = duckdb.connect()
    for t in schemas.RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, folder, name):
    df = JOBS[name](spark, folder)
    con = _duck(folder)
    cur = con.execute(SQL[name])
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert df.columns == duck_cols
    assert_same_rows(df.collect(), duck_rows, name)
