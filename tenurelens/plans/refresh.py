"""Loading raw exports and the nightly warehouse build.

* :func:`seed_raw_tables` loads the four exports with their declared types,
  replacing any earlier load in full.
* :func:`ingest_new_tables` is the stand-alone loader: inferred types,
  lenient dates, and it never overwrites an existing table.
* :func:`warehouse_refresh` runs the whole build: load, staged and
  intermediate datasets, marts, quality checks and turnover predictions.
* :func:`clean_raw_tables` sets bad lines aside and runs the build on the rest.
* :func:`backfill_marts` rebuilds the marts as past dates would have had them.
* :func:`apply_employee_changes` updates the employee table from change lines.
* :func:`publish_masked_tables` writes copies of the staged tables for analysts.

Each run writes a complete set of tables of its own, and readers switch to it
when it is finished (:mod:`tenurelens.sources.versions`). A rerun after a stop
gives the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF, schemas
from tenurelens.operators import changes, cleaning, masking, quality, staging
from tenurelens.plans.datasets import PastWarehouse, Warehouse
from tenurelens.plans.prediction import store_predictions
from tenurelens.session import fresh_run_dir
from tenurelens.sources import paths, raw, sinks
from tenurelens.sources.versions import latest_version, new_version

log = logging.getLogger(__name__)

# Table names the stand-alone loader creates, per raw export.
INGESTED_NAMES = {
    schemas.EMPLOYEES: "raw_employee_data",
    schemas.SURVEYS: "raw_engagement_data",
    schemas.TRAINING: "raw_training_data",
    schemas.APPLICANTS: "raw_recruitment_data",
}

COUNT_SCHEMA = "table_name string, row_count bigint"


def seed_raw_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load each export with its declared types into ``target_dir``, replacing
    earlier loads. Returns (table_name, row_count)."""
    with new_version(spark, target_dir or sinks.job_folder(spark, "raw", source_dir)) as target:
        counts = [(t, n["rows"]) for t, n in _load(spark, source_dir, target).items()]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def _load(spark: SparkSession, source_dir: str, target: str) -> dict[str, dict[str, int]]:
    """Store the exports; returns each one's number of lines, and of those with dates that staging can't read."""
    source, counts = latest_version(spark, source_dir), {}
    for table in schemas.RAW_TABLES:
        lines = raw.read_export(spark, source, table)
        path = sinks.table_path(target, f"{table}.parquet")
        counts[table] = sinks.counted_write(lines, path, unreadable=cleaning.unreadable_date(lines, table))
    return counts


def ingest_new_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Create one new table per export in ``target_dir`` with parsed dates.

    A table that already exists is left untouched and its write fails; the
    error is raised after the other tables have been attempted. Returns
    (table_name, row_count) for the tables written.
    """
    target = target_dir or fresh_run_dir(spark, "ingested")
    counts, errors = [], []
    for table in schemas.RAW_TABLES:
        try:
            n = sinks.write_new_table(raw.ingest_inferred(spark, source_dir, table), target, INGESTED_NAMES[table])
            counts.append((table, n))
        except Exception as exc:  # reported below, after every table was tried
            errors.append(f"{table}: {exc}")
    if errors:
        raise RuntimeError("tables already exist or failed to load: " + "; ".join(errors))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
    parallelism: int = 4,
) -> DataFrame:
    """The nightly build. Returns (dataset, row_count) for every step's
    dataset: the load (one row per raw table), each staged, intermediate
    and mart dataset, the quality report and the predictions.

    Order: raw load; staged and intermediate datasets published by name; the
    four marts written; the 34 quality rules evaluated and stored (failures
    never stop the build); then the turnover model fitted and the
    predictions table replaced. Later steps read the stored raw tables, so
    the build sees one consistent load.

    Lines with date text that staging can't read don't stop the build: they
    stay in the raw tables, the datasets are built without them, and they are
    stored whole as ``set_aside/<raw table>``, with a warning in the log.
    """
    with new_version(spark, warehouse_dir or sinks.job_folder(spark, "warehouse", source_dir)) as target:
        counts = _build(spark, source_dir, target, as_of, parallelism)
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def _build(spark: SparkSession, source_dir: str, target: str, as_of: dt.date | str, parallelism: int = 4) -> list[tuple[str, int]]:
    raw_dir = f"{target}/raw"
    loaded = _load(spark, source_dir, raw_dir)
    counts = [("seed_raw_tables", len(loaded))]
    faulty = tuple(table for table, n in loaded.items() if n["unreadable"])
    for table in faulty:
        lines = raw.read_export(spark, raw_dir, table)
        unreadable = lines.where(cleaning.unreadable_date(lines, table)).withColumn(cleaning.REASON, F.lit("unparsable date"))
        log.warning("%s: %d lines set aside for unparsable dates", table, sinks.publish_mart(unreadable, f"{target}/set_aside", table))

    w = Warehouse(spark, raw_dir, as_of, without_unreadable=faulty)
    # Staging keeps a row per readable line, and the load has counted those.
    rows = {name: n["rows"] - n["unreadable"] for name, n in zip(Warehouse.STAGED, loaded.values(), strict=True)}
    rows["int_employee_metrics"] = rows["stg_employees"]
    # The views and the marts read the stored summaries, instead of summing up all answers and trainings again.
    for name in Warehouse.SUMMARIES:
        rows[name] = sinks.publish_mart(w.dataset(name), target, name)
        w.use_summary(name, sinks.read_mart(spark, target, name))
    for name in Warehouse.STAGED + Warehouse.INTERMEDIATE:
        sinks.publish_view(w.dataset(name), name)
        counts.append((name, rows[name]))
    # The marts read the stored join, the cohorts and the model the stored profile, instead of computing them again.
    _store_joined(w, target)
    profile_rows = sinks.publish_mart(w.mrt_employee_360, target, "mrt_employee_360")
    w.use_profile(sinks.read_mart(spark, target, "mrt_employee_360"))
    marts = {name: w.dataset(name) for name in Warehouse.MARTS if name != "mrt_employee_360"}
    # The other marts are independent: write them as concurrent jobs, then report them in the build's order.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        mart_counts = {name: pool.submit(sinks.publish_mart, df, target, name) for name, df in marts.items()}
        counts.append(("mrt_employee_360", profile_rows))
        counts += [(name, f.result()) for name, f in mart_counts.items()]

    report = quality.data_quality_report(spark, raw.read_exports(spark, raw_dir))
    counts.append(("data_quality_report", sinks.publish_mart(report, target, "data_quality_report")))

    counts.append(("predict_turnover_run", store_predictions(spark, raw_dir, f"{target}/model", as_of, profile=w.mrt_employee_360)))
    return counts


def _store_joined(w: Warehouse, target: str) -> None:
    sinks.publish_mart(w.joined_employees, target, "joined_employees")
    w.use_joined(sinks.read_mart(w.spark, target, "joined_employees"))


def clean_raw_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Copies of the raw tables that pass every quality check, and the nightly build on them.

    Stores the copies as ``clean/<raw table>.parquet``, the other lines whole
    as ``set_aside/<raw table>`` with their ``reason`` and ``n_lines`` (equal
    lines of a repeated id are one row), and the build's datasets as
    ``warehouse``. Returns how many lines were set aside per table, id and
    reason.
    """
    source = latest_version(spark, source_dir)
    with new_version(spark, target_dir or sinks.job_folder(spark, "clean", source_dir)) as target:
        found = [_clean(spark, raw.read_export(spark, source, table), table, target) for table in schemas.RAW_TABLES]
        _build(spark, f"{target}/clean", f"{target}/warehouse", as_of)
    aside = found[0]
    for other in found[1:]:
        aside = aside.unionByName(other)
    return aside.groupBy("table_name", "record_id", cleaning.REASON).agg(F.sum(cleaning.N_LINES).alias(cleaning.N_LINES))


def _clean(spark: SparkSession, lines: DataFrame, table: str, target: str) -> DataFrame:
    """Store a table's good and bad lines; returns table_name, record_id, reason and n_lines of the bad ones."""
    judged = lines.withColumn(cleaning.REASON, cleaning.line_fault(lines, table))
    good = judged.where(F.col(cleaning.REASON).isNull()).select(lines.columns)
    aside = judged.where(F.col(cleaning.REASON).isNotNull()).withColumn(cleaning.N_LINES, F.lit(1).cast("long"))
    if table in quality.UNIQUE_RULES:
        key = quality.UNIQUE_RULES[table]
        ids = cleaning.repeated_ids(good, table)
        sinks.publish_mart(cleaning.judge_repeated(good.join(ids, key, "left_semi").select(lines.columns), table), target, f"repeated/{table}")
        repeated = sinks.read_mart(spark, target, f"repeated/{table}")
        extra = repeated.withColumns({cleaning.N_LINES: F.col(cleaning.N_LINES) - F.col("stay"), cleaning.REASON: F.lit("duplicate id")})
        aside = aside.unionByName(extra.where(f"{cleaning.N_LINES} > 0").drop("stay"))
        good = good.join(repeated.select(key).distinct(), key, "left_anti").select(lines.columns).unionByName(
            repeated.where("stay = 1").select(lines.columns)
        )
    sinks.publish_mart(cleaning.with_accepted_spelling(good, table), f"{target}/clean", f"{table}.parquet")
    sinks.publish_mart(aside, f"{target}/set_aside", table)
    return sinks.read_mart(spark, f"{target}/set_aside", table).select(
        F.lit(table).alias("table_name"), F.col(schemas.RECORD_ID_COLUMN[table]).alias("record_id"), cleaning.REASON, cleaning.N_LINES
    )


BACKFILL_DATES = ("2022-01-01", "2023-01-01", "2024-01-01")


def backfill_marts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, dates: tuple[str, ...] = BACKFILL_DATES
) -> DataFrame:
    """The four marts as they would have stood on each date; returns the hiring cohorts of all dates.

    Each date has a versioned folder ``as_of=<date>`` of its own: readers see
    its four marts together once they are complete, and a date can be rebuilt
    without touching the others.
    """
    folder = target_dir or sinks.job_folder(spark, "backfill", source_dir)
    source, found = latest_version(spark, source_dir), None
    # Every date selects lines by their own dates: read that text once for all of them.
    lines_dir = fresh_run_dir(spark, "backfill_lines")
    try:
        dated = {table: _store_dated(spark, source, table, lines_dir) for table in PastWarehouse.EVENT_DATES}
        for date in dates:
            w = PastWarehouse(spark, source, date, dated)
            with new_version(spark, f"{folder}/as_of={date}") as target:
                _store_joined(w, target)
                for name in Warehouse.MARTS:  # the profile first: the cohorts are built from its stored copy
                    sinks.publish_mart(w.dataset(name), target, name)
                    if name == "mrt_employee_360":
                        w.use_profile(sinks.read_mart(spark, target, name))
            cohorts = sinks.read_mart(spark, target, "mrt_cohort_analysis")
            cohorts = cohorts.select(F.lit(date).cast("date").alias("as_of"), *cohorts.columns)
            found = cohorts if found is None else found.unionByName(cohorts)
    finally:
        paths.remove_folder(spark, lines_dir)
    return found


def _store_dated(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Store a raw table with the date read by which its lines count; returns the stored lines."""
    lines = staging.with_date_read(raw.read_export(spark, source, table), table, PastWarehouse.EVENT_DATES[table])
    sinks.publish_mart(lines, target, table)
    return spark.read.schema(lines.schema).parquet(sinks.table_path(target, table))


def apply_employee_changes(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """The employee table brought up to date from the change lines.

    Writes ``raw_employee_data.parquet``, and the lines that can't be applied
    with their reasons as ``quarantined_changes``. The exports themselves stay
    as they are and each output is replaced in full, so a rerun after a stop
    applies no change twice.
    """
    employees = f"{schemas.EMPLOYEES}.parquet"
    source = latest_version(spark, source_dir)
    with new_version(spark, target_dir or sinks.job_folder(spark, "employee_changes", source_dir)) as target:
        sinks.publish_mart(changes.judge_changes(raw.read_export(spark, source, schemas.CHANGES)), target, "judged_changes")
        judged = sinks.read_mart(spark, target, "judged_changes")
        sinks.publish_mart(judged.where(F.col(changes.REASON).isNotNull()), target, "quarantined_changes")
        updated = changes.apply_changes(raw.read_export(spark, source, schemas.EMPLOYEES), judged)
        sinks.publish_mart(updated, target, employees)
    return sinks.read_mart(spark, target, employees)


def publish_masked_tables(
    spark: SparkSession,
    source_dir: str,
    key: bytes | None = None,
    target_dir: str | None = None,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the four staged tables without names, contact data or real ids;
    returns the masked employees.

    The same ``key`` gives the same tokens on every run. Without one, a random
    key is used for this run alone. The key isn't stored with the tables, but
    query plans contain it: keep the event log of this job as safe as the key.
    """
    key = key or secrets.token_bytes(32)
    w = Warehouse(spark, source_dir, as_of)
    with new_version(spark, target_dir or sinks.job_folder(spark, "masked", source_dir)) as target:
        for name in Warehouse.STAGED:
            sinks.publish_mart(masking.mask_table(w.dataset(name), name, key), target, name)
    return sinks.read_mart(spark, target, "stg_employees")
