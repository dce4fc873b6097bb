"""Staging: type the raw exports, rename their columns and add derived fields.

Each function keeps one row per raw line, repeated lines and NULL ids
included, and never trims or re-cases values. Date columns that are already
typed (as the stand-alone loader writes them) pass through unparsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens import DEFAULT_AS_OF, schemas
from tenurelens.functions import dates, rules

# Raw column -> staged column, in output order, for each export.
EMPLOYEE_COLUMNS = (
    ("emp_id", "employee_id"),
    ("first_name", "first_name"),
    ("last_name", "last_name"),
    ("start_date", "start_date"),
    ("exit_date", "exit_date"),
    ("title", "job_title"),
    ("supervisor", "supervisor_name"),
    ("ad_email", "email"),
    ("business_unit", "business_unit"),
    ("employee_status", "employee_status"),
    ("employee_type", "employee_type"),
    ("pay_zone", "pay_zone"),
    ("employee_classification_type", "classification_type"),
    ("termination_type", "termination_type"),
    ("termination_description", "termination_description"),
    ("department_type", "department_type"),
    ("division", "division"),
    ("dob", "date_of_birth"),
    ("state", "state"),
    ("job_function_description", "job_function"),
    ("gender_code", "gender"),
    ("location_code", "location_code"),
    ("race_desc", "race_ethnicity"),
    ("marital_desc", "marital_status"),
    ("performance_score", "performance_score"),
    ("current_employee_rating", "current_rating"),
)

SURVEY_COLUMNS = (
    ("employee_id", "employee_id"),
    ("survey_date", "survey_date"),
    ("engagement_score", "engagement_score"),
    ("satisfaction_score", "satisfaction_score"),
    ("work_life_balance_score", "work_life_balance_score"),
)

TRAINING_COLUMNS = (
    ("employee_id", "employee_id"),
    ("training_date", "training_date"),
    ("training_program_name", "program_name"),
    ("training_type", "training_type"),
    ("training_outcome", "outcome"),
    ("location", "location"),
    ("trainer", "trainer"),
    ("training_duration_days", "duration_days"),
    ("training_cost", "cost"),
)

# Address and zip code are personal data the analytics never use; they are dropped.
APPLICANT_COLUMNS = (
    ("applicant_id", "applicant_id"),
    ("application_date", "application_date"),
    ("first_name", "first_name"),
    ("last_name", "last_name"),
    ("gender", "gender"),
    ("date_of_birth", "date_of_birth"),
    ("email", "email"),
    ("city", "city"),
    ("state", "state"),
    ("country", "country"),
    ("education_level", "education_level"),
    ("years_of_experience", "years_experience"),
    ("desired_salary", "desired_salary"),
    ("job_title", "job_title"),
    ("status", "status"),
)


def _parsed_text(df: DataFrame, raw_name: str, kind: str) -> Column | None:
    """The plain parse of a date text column, or None when it is already typed."""
    dtype = df.schema[raw_name].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return None
    return dates.read_text(raw_name, kind)


def _finished_date(df: DataFrame, raw_name: str, kind: str, parsed: str) -> Column:
    """Century pivot and strictness applied to an already parsed column."""
    dtype = df.schema[raw_name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(raw_name)
    if isinstance(dtype, T.TimestampType):
        return dates.utc_date(raw_name)
    return dates.finish_parsed(F.col(raw_name), F.col(parsed), kind)


def conformed(df: DataFrame, table: str, mapping) -> tuple[DataFrame, list[Column]]:
    """Raw columns renamed, cast to their declared types, date text parsed.

    Each date text is parsed once into a helper column; the century pivot
    and the strictness check read that column instead of parsing again.
    """
    declared = schemas.RAW_SCHEMAS[table]
    date_kinds = schemas.RAW_DATE_COLUMNS[table]
    helpers = {}
    for raw, _ in mapping:
        if raw in date_kinds:
            parsed = _parsed_text(df, raw, date_kinds[raw])
            if parsed is not None:
                helpers[f"_parsed_{raw}"] = parsed
    base = df.withColumns(helpers) if helpers else df
    cols = []
    for raw, staged in mapping:
        if raw in date_kinds:
            cols.append(_finished_date(df, raw, date_kinds[raw], f"_parsed_{raw}").alias(staged))
        else:
            cols.append(F.col(raw).cast(declared[raw].dataType).alias(staged))
    return base, cols


def conform_columns(df: DataFrame, table: str, mapping) -> DataFrame:
    """Select and rename raw columns, casting each to its declared type and
    parsing date text. Values are otherwise unchanged."""
    base, cols = conformed(df, table, mapping)
    return base.select(cols)


def with_date_read(lines: DataFrame, table: str, column: str) -> DataFrame:
    """Raw lines with one column of date text replaced by its date, for jobs that select lines by it several times.

    Staging takes them like raw lines. Text is parsed once per line here; a
    condition on a staged date parses it anew for each mention of the date."""
    kind = schemas.RAW_DATE_COLUMNS[table][column]
    helper = f"_parsed_{column}"
    parsed = lines.withColumn(helper, dates.read_text(column, kind))
    return parsed.withColumn(column, dates.finish_parsed(F.col(column), F.col(helper), kind)).drop(helper)


def person_age(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, birth: str = "date_of_birth") -> DataFrame:
    """Add ``age``: completed years from the birth date to ``as_of``."""
    return df.withColumn("age", dates.completed_years(F.col(birth), dates.date_literal(as_of)))


def employee_tenure(df: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``tenure_years`` (completed years) and ``tenure_days`` from the start
    date to the exit date, or to ``as_of`` for people still employed. Both
    are negative for a start after the end."""
    end = F.coalesce(F.col("exit_date"), dates.date_literal(as_of))
    return df.withColumns(
        {
            "tenure_years": dates.completed_years(F.col("start_date"), end),
            "tenure_days": F.datediff(end, F.col("start_date")),
        }
    )


def add_tenure_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("tenure_bucket", rules.tenure_bucket("tenure_years"))


def turnover_flag(df: DataFrame) -> DataFrame:
    """Add ``is_turnover``: any exit date, even a future one, marks a leaver;
    the employment status text is not consulted. Never NULL."""
    return df.withColumn("is_turnover", F.col("exit_date").isNotNull())


def as_known_on(employees: DataFrame, date: dt.date | str) -> DataFrame:
    """Typed employee lines as a past date knew them: only started ones, and later exits unknown."""
    day = dates.date_literal(date)
    return employees.where(F.col("start_date") <= day).withColumn("exit_date", F.when(F.col("exit_date") <= day, F.col("exit_date")))


def stg_employees(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, known_only: bool = False) -> DataFrame:
    """Typed employee lines with age, tenure, tenure bucket and turnover flag.

    With ``known_only``, nothing that happened after ``as_of`` counts."""
    base = conform_columns(raw, schemas.EMPLOYEES, EMPLOYEE_COLUMNS)
    if known_only:
        base = as_known_on(base, as_of)
    return turnover_flag(add_tenure_bucket(employee_tenure(person_age(base, as_of), as_of)))


def survey_levels(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "engagement_level": rules.score_level("engagement_score"),
            "satisfaction_level": rules.score_level("satisfaction_score"),
            "work_life_balance_level": rules.score_level("work_life_balance_score"),
        }
    )


def wellbeing_score(df: DataFrame) -> DataFrame:
    """Mean of the three scores as a double; NULL when any score is NULL."""
    total = F.col("engagement_score") + F.col("satisfaction_score") + F.col("work_life_balance_score")
    return df.withColumn("overall_wellbeing_score", total.cast("double") / F.lit(3.0))


def stg_engagement(raw: DataFrame) -> DataFrame:
    """Typed survey answers with a level per score and a wellbeing mean."""
    base = conform_columns(raw, schemas.SURVEYS, SURVEY_COLUMNS)
    return wellbeing_score(survey_levels(base))


def training_success(df: DataFrame) -> DataFrame:
    """Add ``is_successful``: 1 for the outcomes 'Completed' and 'Passed'
    exactly, else 0."""
    return df.withColumn("is_successful", rules.flag(F.col("outcome").isin(*rules.SUCCESSFUL_OUTCOMES)))


def training_cost_per_day(df: DataFrame) -> DataFrame:
    """Add ``cost_per_day``; NULL when the duration is 0 or either value is NULL."""
    per_day = F.col("cost").cast("double") / F.col("duration_days").cast("double")
    return df.withColumn("cost_per_day", F.when(F.col("duration_days") != 0, per_day))


def calendar_periods(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_year`` and ``<prefix>_quarter`` of a date column."""
    return df.withColumns({f"{prefix}_year": F.year(column), f"{prefix}_quarter": F.quarter(column)})


def add_training_category(df: DataFrame) -> DataFrame:
    return df.withColumn("training_category", rules.training_category("program_name"))


def stg_training(raw: DataFrame) -> DataFrame:
    """Typed training attendances with success flag, unit cost, calendar
    period and a category read from the program name. The training date
    becomes the instant of midnight UTC."""
    base = conform_columns(raw, schemas.TRAINING, TRAINING_COLUMNS)
    enriched = add_training_category(
        calendar_periods(training_cost_per_day(training_success(base)), "training_date", "training")
    )
    return enriched.withColumn("training_date", dates.utc_midnight("training_date"))


def offer_flag(df: DataFrame) -> DataFrame:
    """Add ``is_offered``: 1 only for the status 'Offered' ('Accepted' is 0)."""
    return df.withColumn("is_offered", rules.flag(F.col("status") == "Offered"))


def stg_recruitment(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed applicant lines with a standard phone number, age, education
    ordinal, offer flag, outcome group and application period."""
    phone = rules.standardize_phone(F.col("phone_number")).alias("phone")
    parsed, cols = conformed(raw, schemas.APPLICANTS, APPLICANT_COLUMNS)
    base = person_age(parsed.select(*cols, phone), as_of)
    ranked = base.withColumn("education_level_ordinal", rules.education_ordinal("education_level"))
    grouped = offer_flag(ranked).withColumn("application_outcome", rules.application_outcome("status"))
    return calendar_periods(grouped, "application_date", "application")
