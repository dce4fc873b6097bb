import os

import pytest

from tenurelens import schemas
from tenurelens.plans import refresh
from tenurelens.sources import sinks


def test_seed_replaces_and_counts(spark, sf0001, scratch):
    first = {r["table_name"]: r["row_count"] for r in refresh.seed_raw_tables(spark, sf0001, scratch).collect()}
    again = {r["table_name"]: r["row_count"] for r in refresh.seed_raw_tables(spark, sf0001, scratch).collect()}
    assert first == again and set(first) == set(schemas.RAW_TABLES)
    for t in schemas.RAW_TABLES:
        assert spark.read.parquet(f"{sf0001}/{t}.parquet").count() == first[t]
        assert sinks.read_mart(spark, scratch, f"{t}.parquet").count() == first[t]


def test_ingest_never_overwrites(spark, sf0001, scratch):
    counts = {r["table_name"]: r["row_count"] for r in refresh.ingest_new_tables(spark, sf0001, scratch).collect()}
    assert set(counts) == set(schemas.RAW_TABLES)
    employees = spark.read.parquet(os.path.join(scratch, "raw_employee_data"))
    assert dict(employees.dtypes)["start_date"] == "date" and dict(employees.dtypes)["dob"] == "date"
    with pytest.raises(RuntimeError):
        refresh.ingest_new_tables(spark, sf0001, scratch)
    assert spark.read.parquet(os.path.join(scratch, "raw_employee_data")).count() == counts[schemas.EMPLOYEES]


def test_staging_accepts_loader_output(spark, sf0001, scratch):
    from tenurelens.operators import staging

    refresh.ingest_new_tables(spark, sf0001, scratch)
    typed = spark.read.parquet(os.path.join(scratch, "raw_employee_data"))
    from_text = staging.stg_employees(spark.read.parquet(f"{sf0001}/{schemas.EMPLOYEES}.parquet"))
    from_dates = staging.stg_employees(typed)
    assert from_text.where("start_date < date'1970-01-01'").count() == 0
    assert from_dates.count() == from_text.count()


def test_publish_mart_overwrites(spark, scratch):
    df = spark.range(3)
    assert sinks.publish_mart(df, scratch, "t") == 3
    assert sinks.publish_mart(spark.range(5), scratch, "t") == 5
    assert sinks.read_mart(spark, scratch, "t").count() == 5
    with pytest.raises(Exception):
        sinks.write_new_table(df, scratch, "t")
    assert sinks.read_mart(spark, scratch, "t").count() == 5


def test_csv_exports_read_like_parquet(spark, sf0001, scratch):
    from tenurelens.sources import raw

    for t in schemas.RAW_TABLES:
        src = raw.read_export(spark, sf0001, t)
        (
            src.coalesce(1)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(scratch, f"{t}.csv"))
        )
    for t in schemas.RAW_TABLES:
        typed = raw.read_export(spark, scratch, t)
        assert typed.schema == schemas.RAW_SCHEMAS[t]
        a = sorted(map(tuple, typed.fillna("").collect()), key=repr)
        b = sorted(map(tuple, raw.read_export(spark, sf0001, t).fillna("").collect()), key=repr)
        assert a == b
    inferred = raw.ingest_inferred(spark, scratch, schemas.EMPLOYEES)
    assert dict(inferred.dtypes)["start_date"] == "date"


def test_catalog_tables_round_trip(spark):
    assert sinks.publish_catalog_table(spark.range(4), "tenurelens_round_trip") == 4
    assert sinks.publish_catalog_table(spark.range(2), "tenurelens_round_trip") == 2
    back = sinks.read_catalog_table(spark, "tenurelens_round_trip", {"id": "int"})
    assert back.count() == 2 and dict(back.dtypes)["id"] == "int"
    with pytest.raises(Exception):
        sinks.publish_catalog_table(spark.range(1), "tenurelens_round_trip", mode="errorifexists")
    spark.sql("DROP TABLE tenurelens_round_trip")
