"""Declared schemas of the four raw HR exports and their table names.

Column names are the exports' headers in lower-case snake_case. Dates arrive
as text; ids are 64-bit integers; money is ``decimal(18,2)``. Every field is
nullable so that dirty lines reach the quality checks instead of failing a
load.
"""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEES = "raw_employee_data"
SURVEYS = "raw_employee_engagement_survey_data"
TRAINING = "raw_training_and_development_data"
APPLICANTS = "raw_recruitment_data"

#: Changes to employee records that arrive after the full export.
CHANGES = "raw_employee_changes"

RAW_TABLES = (EMPLOYEES, SURVEYS, TRAINING, APPLICANTS)

MONEY = T.DecimalType(18, 2)


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()

RAW_SCHEMAS = {
    EMPLOYEES: _struct(
        [
            ("emp_id", _L),
            ("first_name", _S),
            ("last_name", _S),
            ("start_date", _S),
            ("exit_date", _S),
            ("title", _S),
            ("supervisor", _S),
            ("ad_email", _S),
            ("business_unit", _S),
            ("employee_status", _S),
            ("employee_type", _S),
            ("pay_zone", _S),
            ("employee_classification_type", _S),
            ("termination_type", _S),
            ("termination_description", _S),
            ("department_type", _S),
            ("division", _S),
            ("dob", _S),
            ("state", _S),
            ("job_function_description", _S),
            ("gender_code", _S),
            ("location_code", _I),
            ("race_desc", _S),
            ("marital_desc", _S),
            ("performance_score", _S),
            ("current_employee_rating", _I),
        ]
    ),
    SURVEYS: _struct(
        [
            ("employee_id", _L),
            ("survey_date", _S),
            ("engagement_score", _I),
            ("satisfaction_score", _I),
            ("work_life_balance_score", _I),
        ]
    ),
    TRAINING: _struct(
        [
            ("employee_id", _L),
            ("training_date", _S),
            ("training_program_name", _S),
            ("training_type", _S),
            ("training_outcome", _S),
            ("location", _S),
            ("trainer", _S),
            ("training_duration_days", _I),
            ("training_cost", MONEY),
        ]
    ),
    APPLICANTS: _struct(
        [
            ("applicant_id", _L),
            ("application_date", _S),
            ("first_name", _S),
            ("last_name", _S),
            ("gender", _S),
            ("date_of_birth", _S),
            ("phone_number", _S),
            ("email", _S),
            ("address", _S),
            ("city", _S),
            ("state", _S),
            ("zip_code", _I),
            ("country", _S),
            ("education_level", _S),
            ("years_of_experience", _I),
            ("desired_salary", MONEY),
            ("job_title", _S),
            ("status", _S),
        ]
    ),
}

RAW_SCHEMAS[CHANGES] = T.StructType(
    [T.StructField("change_no", _L), T.StructField("change_type", _S), *RAW_SCHEMAS[EMPLOYEES].fields]
)

# Columns of each raw table that hold date text, with their format:
# "short" is day-Mon-yy (05-Sep-19), "day_first" is day-month-yyyy (07-10-1969).
RAW_DATE_COLUMNS = {
    EMPLOYEES: {"start_date": "short", "exit_date": "short", "dob": "day_first"},
    SURVEYS: {"survey_date": "day_first"},
    TRAINING: {"training_date": "short"},
    APPLICANTS: {"application_date": "short", "date_of_birth": "day_first"},
}

RAW_DATE_COLUMNS[CHANGES] = RAW_DATE_COLUMNS[EMPLOYEES]

# The column that identifies a line of each raw table in check reports.
RECORD_ID_COLUMN = {
    EMPLOYEES: "emp_id",
    SURVEYS: "employee_id",
    TRAINING: "employee_id",
    APPLICANTS: "applicant_id",
    CHANGES: "emp_id",
}
