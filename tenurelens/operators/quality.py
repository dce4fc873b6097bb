"""Data-quality checks on the raw exports.

The rule set has 34 declared rules: 24 not-null, 2 unique and 8
accepted-value rules. A check returns its failing rows and passes when there
are none; :func:`data_quality_report` summarises every rule. Checks never
raise, so a nightly build reports bad input and carries on.

All not-null tests of a table share one pass, all accepted-value tests one
grouped aggregation over the failing values only. Repeated ids are looked for
in the id column alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens import schemas
from tenurelens.functions import dates
from tenurelens.schemas import APPLICANTS, EMPLOYEES, SURVEYS, TRAINING

# Columns that must never be NULL, per raw table.
NOT_NULL_RULES = {
    EMPLOYEES: ("emp_id", "first_name", "last_name", "start_date"),
    SURVEYS: ("employee_id", "survey_date", "engagement_score", "satisfaction_score", "work_life_balance_score"),
    TRAINING: (
        "employee_id",
        "training_date",
        "training_program_name",
        "training_type",
        "training_outcome",
        "training_duration_days",
        "training_cost",
    ),
    APPLICANTS: (
        "applicant_id",
        "application_date",
        "first_name",
        "last_name",
        "education_level",
        "years_of_experience",
        "desired_salary",
        "status",
    ),
}

# Key columns whose non-NULL values must occur on one line only.
UNIQUE_RULES = {EMPLOYEES: "emp_id", APPLICANTS: "applicant_id"}

# Columns restricted to a list of values (compared exactly; NULL passes).
ACCEPTED_VALUES_RULES = (
    (EMPLOYEES, "current_employee_rating", (1, 2, 3, 4, 5)),
    (SURVEYS, "engagement_score", (1, 2, 3, 4, 5)),
    (SURVEYS, "satisfaction_score", (1, 2, 3, 4, 5)),
    (SURVEYS, "work_life_balance_score", (1, 2, 3, 4, 5)),
    (TRAINING, "training_type", ("Internal", "External")),
    (TRAINING, "training_outcome", ("Completed", "Failed", "Passed", "Incomplete")),
    (APPLICANTS, "gender", ("Male", "Female", "Other")),
    (APPLICANTS, "status", ("Interviewing", "Rejected", "In Review", "Offered", "Applied")),
)


def rule_catalog() -> list[tuple[str, str, str]]:
    """Every rule as (table_name, column_name, check_name), in declaration order."""
    rules = []
    for table in schemas.RAW_TABLES:
        rules += [(table, c, "not_null") for c in NOT_NULL_RULES.get(table, ())]
        if table in UNIQUE_RULES:
            rules.append((table, UNIQUE_RULES[table], "unique"))
        rules += [(t, c, "accepted_values") for t, c, _ in ACCEPTED_VALUES_RULES if t == table]
    return rules


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null rule and failing line: table_name, column_name and
    the line's id (its first column), NULL when the id itself is missing."""
    frames = []
    for table, columns in NOT_NULL_RULES.items():
        df = tables[table]
        any_null = None
        for c in columns:
            any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
        failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        frames.append(
            df.where(any_null).select(
                F.lit(table).alias("table_name"),
                F.explode(failing).alias("column_name"),
                F.col(schemas.RECORD_ID_COLUMN[table]).cast("bigint").alias("record_id"),
            )
        )
    return _union_all(frames)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL key value found on more than one line, with its line count."""
    frames = []
    for table, key in UNIQUE_RULES.items():
        counts = tables[table].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            counts.where(F.col("n") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("n").alias("n_records"),
            )
        )
    return _union_all(frames)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct non-NULL value outside its accepted list, with its line count.

    Values are reported as text (integers in plain digits). Comparison is
    exact, so case and blanks count.
    """
    by_table: dict[str, list] = {}
    for table, column, values in ACCEPTED_VALUES_RULES:
        by_table.setdefault(table, []).append((column, values))
    frames = []
    for table, rules in by_table.items():
        df = tables[table]
        outside = [
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*values),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, values in rules
        ]
        any_outside = None
        for c, values in rules:
            cond = F.col(c).isNotNull() & ~F.col(c).isin(*values)
            any_outside = cond if any_outside is None else (any_outside | cond)
        failures = df.where(any_outside).select(F.explode(F.array_compact(F.array(*outside))).alias("f"))
        frames.append(
            failures.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "n_records")
        )
    return _union_all(frames)


def _observation(check: str, column: str, value) -> F.Column:
    return F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), value.alias("value"))


def rule_observations(tables: dict[str, DataFrame]) -> DataFrame:
    """What the not-null and accepted-value rules find, from one scan per table, counted.

    Each line emits one observation per failing not-null column and one per
    value outside an accepted list. Sound lines emit nothing, and a grouped
    count over (table, check, column, value), combined map-side, leaves a few
    rows to shuffle.
    """
    frames = []
    for table in schemas.RAW_TABLES:
        obs = []
        for c in NOT_NULL_RULES.get(table, ()):
            obs.append(F.when(F.col(c).isNull(), _observation("not_null", c, F.lit(None).cast("string"))))
        for t, c, values in ACCEPTED_VALUES_RULES:
            if t == table:
                outside = F.col(c).isNotNull() & ~F.col(c).isin(*values)
                obs.append(F.when(outside, _observation("accepted_values", c, F.col(c).cast("string"))))
        frames.append(
            tables[table]
            .select(F.lit(table).alias("table_name"), F.explode(F.array_compact(F.array(*obs))).alias("o"))
            .select("table_name", "o.*")
        )
    return _union_all(frames).groupBy("table_name", "check_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


RULE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
    ]
)


def data_quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, failures, passed.

    Not-null failures count NULL lines (empty text is not NULL); unique
    failures count distinct values on more than one line; accepted-value
    failures count distinct values outside the list. Rules without any
    failure still get their row, from the rule catalog.
    """
    check = F.col("check_name")
    failures = rule_observations(tables).groupBy("table_name", "column_name", "check_name").agg(
        F.sum(F.when(check == "not_null", F.col("n")).otherwise(F.lit(1))).alias("failures")
    )
    # Only the bare ids are shuffled to find repeated ones.
    repeated = check_unique_keys(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("failures"))
    keys = F.create_map(*[F.lit(x) for rule in UNIQUE_RULES.items() for x in rule])
    failures = failures.unionByName(
        repeated.select("table_name", keys[F.col("table_name")].alias("column_name"), F.lit("unique").alias("check_name"), "failures")
    )
    catalog = spark.createDataFrame(rule_catalog(), RULE_SCHEMA)
    keys = ["table_name", "column_name", "check_name"]
    report = catalog.join(failures, keys, "left").select(
        *keys, F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )
    return report.withColumn("passed", F.col("failures") == 0)


def check_orphan_employee_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Employee ids of survey or training lines that match no employee line,
    with their line counts. Both sides are reduced to one row per id before
    the anti-join (counted, or de-duplicated map-side), so a heavily repeated
    id costs one row in the join."""
    employees = (
        tables[EMPLOYEES]
        .select(F.col("emp_id").alias("employee_id"))
        .where(F.col("employee_id").isNotNull())
        .distinct()
    )
    frames = []
    for table in (SURVEYS, TRAINING):
        counts = (
            tables[table]
            .where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
        frames.append(
            counts.join(employees, "employee_id", "left_anti").select(
                F.lit(table).alias("table_name"), "employee_id", "n_records"
            )
        )
    return _union_all(frames)


def check_unparsable_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Date text that staging can't read, with its line ids and number of
    lines. All date columns of a table share one pass."""
    found = None
    for name, df in tables.items():
        texts = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(schemas.RECORD_ID_COLUMN[name]).cast("bigint").alias("record_id"),
                F.col(column).alias("date_text"),
                dates.is_unparsable(column, kind).alias("bad"),
            )
            for column, kind in schemas.RAW_DATE_COLUMNS[name].items()
        ]
        bad = df.select(F.inline(F.array(*texts))).where("bad").drop("bad")
        found = bad if found is None else found.unionByName(bad)
    return found.groupBy("table_name", "column_name", "record_id", "date_text").agg(F.count(F.lit(1)).alias("n_records"))


def applicants_under_several_ids(applicants: DataFrame) -> DataFrame:
    """People (e-mail and birth date) who applied under two or more applicant
    ids: one row per id with its number of applications. Case and outer
    spaces of e-mails don't matter; lines without either value or an id are
    left out."""
    counts = (
        applicants.select(F.lower(F.trim("email")).alias("email"), "date_of_birth", "applicant_id")
        .where("email != '' AND date_of_birth IS NOT NULL AND applicant_id IS NOT NULL")
        .groupBy("email", "date_of_birth", "applicant_id")
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    several = counts.groupBy("email", "date_of_birth").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return counts.join(several, ["email", "date_of_birth"], "left_semi")
