"""DuckDB SQL stating what the cleaning and history jobs return, as in :mod:`tenurelens.plans.reference_sql`."""

from __future__ import annotations

from tenurelens.plans.reference_sql import (
    _ACCEPTED,
    _NOT_NULL,
    AS_OF,
    STG_EMPLOYEES_SQL,
    STG_ENGAGEMENT_SQL,
    STG_TRAINING_SQL,
    _unreadable,
    _years,
)

_SHORT = ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}", "%d-%b-%y")
_DAY_FIRST = ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y")
_DATES = {
    "raw_employee_data": {"start_date": _SHORT, "exit_date": _SHORT, "dob": _DAY_FIRST},
    "raw_employee_engagement_survey_data": {"survey_date": _DAY_FIRST},
    "raw_training_and_development_data": {"training_date": _SHORT},
    "raw_recruitment_data": {"application_date": _SHORT, "date_of_birth": _DAY_FIRST},
}


def _reason(table: str) -> str:
    """The first fault of a line on its own."""
    bad_date = " OR ".join(f"coalesce({_unreadable(c, *form)}, false)" for c, form in _DATES[table].items())
    missing = " OR ".join(f"{c} IS NULL" for c in _NOT_NULL[table][1])
    outside = " OR ".join(
        f"coalesce(NOT list_contains([lower(CAST(v AS VARCHAR)) FOR v IN [{values[1:-1]}]], lower(trim(CAST({c} AS VARCHAR)))), false)"
        for t, c, values in _ACCEPTED
        if t == table
    )
    return (
        f"CASE WHEN {bad_date} THEN 'unparsable date' WHEN {missing} THEN 'missing value' "
        f"WHEN {outside} THEN 'unaccepted value' END"
    )


def _set_aside(table: str) -> str:
    key = _NOT_NULL[table][0]
    found = f"SELECT CAST({key} AS BIGINT) AS record_id, {_reason(table)} AS reason FROM {table}"
    sql = (
        f"SELECT '{table}' AS table_name, record_id, reason, CAST(count(*) AS BIGINT) AS n_lines "
        f"FROM ({found}) WHERE reason IS NOT NULL GROUP BY ALL"
    )
    if table in ("raw_employee_data", "raw_recruitment_data"):
        sql += (
            f" UNION ALL SELECT '{table}', record_id, 'duplicate id', CAST(count(*) - 1 AS BIGINT) "
            f"FROM ({found}) WHERE reason IS NULL GROUP BY record_id HAVING count(*) > 1"
        )
    return sql


CLEAN_RAW_TABLES_SQL = " UNION ALL ".join(_set_aside(t) for t in _NOT_NULL)


def _month(date: str) -> str:
    return f"(year({date}) * 12 + month({date}))"


# Employee lines ``r`` at every month's end, and trainings ``t`` by month.
_MONTH_ENDS = f"""
WITH e AS (SELECT row_number() OVER () AS line, * EXCLUDE (tenure_days) FROM ({STG_EMPLOYEES_SQL})),
m AS (SELECT last_day(CAST(d AS DATE)) AS snapshot_date FROM range(DATE '1960-01-01', {AS_OF}, INTERVAL 1 MONTH) x(d)
      WHERE last_day(CAST(d AS DATE)) < {AS_OF}),
r AS (
  SELECT e.*, snapshot_date, {_month('snapshot_date')} AS now, CAST(datediff('day', start_date, snapshot_date) AS INTEGER) AS tenure_days,
         CASE WHEN last_day(CAST(snapshot_date + INTERVAL 12 MONTH AS DATE)) < {AS_OF} THEN
           CAST(coalesce({_month('exit_date')} - {_month('snapshot_date')} BETWEEN 1 AND 12, false) AS INTEGER) END AS left_within_12m
  FROM e JOIN m ON start_date <= snapshot_date AND (exit_date IS NULL OR exit_date > snapshot_date)
),
t AS (SELECT employee_id, {_month('training_date')} AS month, training_category, count(*) AS n
      FROM ({STG_TRAINING_SQL}) WHERE employee_id IS NOT NULL AND training_date IS NOT NULL GROUP BY ALL)"""

EMPLOYEE_MONTH_SNAPSHOTS_SQL = f"""{_MONTH_ENDS},
a AS (SELECT employee_id, survey_date, avg(engagement_score) AS score FROM ({STG_ENGAGEMENT_SQL})
      WHERE employee_id IS NOT NULL AND survey_date IS NOT NULL GROUP BY ALL)
SELECT r.employee_id, r.snapshot_date, r.tenure_days, a.survey_date AS last_survey_date, a.score AS engagement_score,
       CAST(coalesce((SELECT sum(n) FROM t WHERE t.employee_id = r.employee_id AND t.month BETWEEN r.now - 11 AND r.now), 0) AS BIGINT)
         AS trainings_12m, left_within_12m
FROM r ASOF LEFT JOIN a ON r.employee_id = a.employee_id AND r.snapshot_date >= a.survey_date
"""

TRAINING_RETENTION_EFFECT_SQL = f"""{_MONTH_ENDS},
k AS (SELECT line, employee_id, snapshot_date, now, coalesce('=' || department_type, '') AS dept,
             {_years('start_date', 'snapshot_date')} AS years, left_within_12m AS gone FROM r WHERE left_within_12m IS NOT NULL),
c AS (SELECT DISTINCT training_category FROM ({STG_TRAINING_SQL})),
w AS (SELECT DISTINCT line, snapshot_date, training_category FROM k JOIN t ON t.employee_id = k.employee_id AND t.month BETWEEN now - 11 AND now),
u AS (SELECT training_category, snapshot_date, dept, years, avg(gone) AS others
      FROM (SELECT * FROM k CROSS JOIN c) ANTI JOIN w USING (line, snapshot_date, training_category) GROUP BY ALL),
x AS (SELECT training_category, gone, others FROM k JOIN w USING (line, snapshot_date)
      LEFT JOIN u USING (training_category, snapshot_date, dept, years))
SELECT c.training_category, count(others) AS compared, count(gone) - count(others) AS unmatched,
       avg(gone) FILTER (WHERE others IS NOT NULL) AS left_trained, avg(others) AS left_untrained,
       avg(gone) FILTER (WHERE others IS NOT NULL) - avg(others) AS difference
FROM c LEFT JOIN x USING (training_category) GROUP BY c.training_category
"""

BY_QUERY = {
    "clean_raw_tables": CLEAN_RAW_TABLES_SQL,
    "employee_month_snapshots": EMPLOYEE_MONTH_SNAPSHOTS_SQL,
    "training_retention_effect": TRAINING_RETENTION_EFFECT_SQL,
}
