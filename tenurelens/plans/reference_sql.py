"""DuckDB SQL stating what the SQL-expressible jobs return.

Each constant is a complete query over the four raw exports registered as
views under their table names, with ``as_of`` fixed at 2024-01-01. Tests run
them in DuckDB and compare with the Spark jobs. They are written in plain
SQL, independently of the DataFrame code: dates are parsed with DuckDB's
``strptime`` (whose two-digit-year pivot is moved from 69 to 70), ratios are
rounded with integer arithmetic, and the latest survey is picked with a
ranking window.
"""

from __future__ import annotations

AS_OF = "DATE '2024-01-01'"


def _short(c: str) -> str:
    d = f"try_strptime(nullif({c}, ''), '%d-%b-%y')::DATE"
    return f"(CASE WHEN year({d}) = 1969 THEN ({d} + INTERVAL 100 YEAR)::DATE ELSE {d} END)"


def _day_first(c: str) -> str:
    return f"try_strptime(nullif({c}, ''), '%d-%m-%Y')::DATE"


def _years(s: str, e: str) -> str:
    def fwd(a, b):
        return (
            f"(year({b}) - year({a}) - CASE WHEN month({b}) < month({a}) OR "
            f"(month({b}) = month({a}) AND day({b}) < day({a})) THEN 1 ELSE 0 END)"
        )

    return f"CAST(CASE WHEN {e} >= {s} THEN {fwd(s, e)} ELSE -{fwd(e, s)} END AS INTEGER)"


def _level(c: str) -> str:
    return f"CASE WHEN {c} >= 4 THEN 'High' WHEN {c} >= 2 THEN 'Medium' ELSE 'Low' END"


def _half_up(n: str, d: str, unit: int) -> str:
    """round(unit * n / d) half away from zero, over integers, as a double / unit."""
    q = f"((2 * {unit} * abs(CAST({n} AS HUGEINT)) + {d}) // (2 * {d}))"
    return f"CAST(CASE WHEN {d} = 0 OR {n} IS NULL THEN NULL WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {unit}"


def _half_even(n: str, d: str, unit: int) -> str:
    """round(unit * n / d) with halves to even, for n >= 0 and d > 0."""
    m = f"(CAST({n} AS HUGEINT) * {unit})"
    q = f"({m} // {d})"
    r = f"({m} - {q} * {d})"
    return (
        f"CAST(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} = {d} AND {q} % 2 = 1 THEN {q} + 1 "
        f"ELSE {q} END AS DOUBLE) / {unit}"
    )


STG_EMPLOYEES_SQL = f"""
WITH p AS (
  SELECT *, {_short('start_date')} AS sd, {_short('exit_date')} AS ed, {_day_first('dob')} AS bd
  FROM raw_employee_data
), t AS (
  SELECT *, {_years('sd', f'coalesce(ed, {AS_OF})')} AS ty,
         CAST(datediff('day', sd, coalesce(ed, {AS_OF})) AS INTEGER) AS td
  FROM p
)
SELECT CAST(emp_id AS BIGINT) AS employee_id, first_name, last_name, sd AS start_date, ed AS exit_date,
       title AS job_title, supervisor AS supervisor_name, ad_email AS email, business_unit, employee_status,
       employee_type, pay_zone, employee_classification_type AS classification_type, termination_type,
       termination_description, department_type, division, bd AS date_of_birth, state,
       job_function_description AS job_function, gender_code AS gender, CAST(location_code AS INTEGER) AS location_code,
       race_desc AS race_ethnicity, marital_desc AS marital_status, performance_score,
       CAST(current_employee_rating AS INTEGER) AS current_rating,
       {_years('bd', AS_OF)} AS age, ty AS tenure_years, td AS tenure_days,
       CASE WHEN ty < 1 THEN '0-1 years' WHEN ty < 3 THEN '1-3 years' ELSE '3+ years' END AS tenure_bucket,
       ed IS NOT NULL AS is_turnover
FROM t
"""

STG_ENGAGEMENT_SQL = f"""
SELECT CAST(employee_id AS BIGINT) AS employee_id, {_day_first('survey_date')} AS survey_date,
       CAST(engagement_score AS INTEGER) AS engagement_score, CAST(satisfaction_score AS INTEGER) AS satisfaction_score,
       CAST(work_life_balance_score AS INTEGER) AS work_life_balance_score,
       {_level('engagement_score')} AS engagement_level, {_level('satisfaction_score')} AS satisfaction_level,
       {_level('work_life_balance_score')} AS work_life_balance_level,
       CAST(engagement_score + satisfaction_score + work_life_balance_score AS DOUBLE) / 3 AS overall_wellbeing_score
FROM raw_employee_engagement_survey_data
"""

STG_TRAINING_SQL = f"""
WITH p AS (SELECT *, {_short('training_date')} AS d, lower(training_program_name) AS lname
           FROM raw_training_and_development_data)
SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(d AS TIMESTAMP) AS training_date,
       training_program_name AS program_name, training_type, training_outcome AS outcome, location, trainer,
       CAST(training_duration_days AS INTEGER) AS duration_days, CAST(training_cost AS DECIMAL(18,2)) AS cost,
       CASE WHEN training_outcome IN ('Completed', 'Passed') THEN 1 ELSE 0 END AS is_successful,
       CASE WHEN training_duration_days <> 0 THEN CAST(training_cost AS DOUBLE) / training_duration_days END AS cost_per_day,
       CAST(year(d) AS INTEGER) AS training_year, CAST(quarter(d) AS INTEGER) AS training_quarter,
       CASE WHEN lname LIKE '%technical%' OR lname LIKE '%skill%' THEN 'Technical'
            WHEN lname LIKE '%leadership%' OR lname LIKE '%management%' THEN 'Leadership'
            WHEN lname LIKE '%customer%' OR lname LIKE '%service%' THEN 'Customer Service'
            WHEN lname LIKE '%communication%' THEN 'Communication'
            WHEN lname LIKE '%project%' THEN 'Project Management'
            ELSE 'Other' END AS training_category
FROM p
"""

STG_RECRUITMENT_SQL = f"""
WITH p AS (SELECT *, {_short('application_date')} AS ad, {_day_first('date_of_birth')} AS bd FROM raw_recruitment_data)
SELECT CAST(applicant_id AS BIGINT) AS applicant_id, ad AS application_date, first_name, last_name, gender,
       bd AS date_of_birth, email, city, state, country, education_level,
       CAST(years_of_experience AS INTEGER) AS years_experience, CAST(desired_salary AS DECIMAL(18,2)) AS desired_salary,
       job_title, status,
       nullif(regexp_replace(regexp_replace(phone_number, '^\\+1', ''), '[^0-9]', '', 'g'), '') AS phone,
       {_years('bd', AS_OF)} AS age,
       CASE education_level WHEN 'High School' THEN 1 WHEN 'Associate''s Degree' THEN 2
            WHEN 'Bachelor''s Degree' THEN 3 WHEN 'Master''s Degree' THEN 4 WHEN 'PhD' THEN 5 ELSE 0 END
         AS education_level_ordinal,
       CASE WHEN status = 'Offered' THEN 1 ELSE 0 END AS is_offered,
       CASE WHEN status IN ('Offered', 'Accepted') THEN 'Successful'
            WHEN status IN ('Rejected', 'Declined') THEN 'Unsuccessful' ELSE 'In Progress' END AS application_outcome,
       CAST(year(ad) AS INTEGER) AS application_year, CAST(quarter(ad) AS INTEGER) AS application_quarter
FROM p
"""

INT_EMPLOYEE_METRICS_SQL = f"""
WITH s AS ({STG_EMPLOYEES_SQL})
SELECT employee_id, first_name, last_name, email, job_title, business_unit, department_type, division, state,
       supervisor_name, employee_status, employee_type, pay_zone, classification_type, termination_type,
       termination_description, performance_score, current_rating, gender, race_ethnicity, marital_status, age,
       start_date, tenure_days, tenure_years, tenure_bucket, is_turnover,
       CAST(year(start_date) AS INTEGER) AS hire_year, CAST(quarter(start_date) AS INTEGER) AS hire_quarter,
       CASE performance_score WHEN 'Exceeds' THEN 3 WHEN 'Fully Meets' THEN 2 WHEN 'Partially Meets' THEN 1 ELSE 0 END
         AS performance_score_numeric,
       CASE WHEN current_rating >= 4 THEN 1 ELSE 0 END AS is_high_performer,
       CASE WHEN current_rating <= 2 THEN 1 ELSE 0 END AS is_low_performer
FROM s
"""

INT_ENGAGEMENT_METRICS_SQL = f"""
WITH s AS ({STG_ENGAGEMENT_SQL}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY employee_id
    ORDER BY survey_date IS NULL DESC, survey_date DESC, engagement_score DESC NULLS LAST,
             satisfaction_score DESC NULLS LAST, work_life_balance_score DESC NULLS LAST) AS rn
  FROM s
), f AS (
  SELECT *, CASE WHEN engagement_score <= 2 THEN 1 ELSE 0 END AS low_engagement_flag,
         CASE WHEN satisfaction_score <= 2 THEN 1 ELSE 0 END AS low_satisfaction_flag,
         CASE WHEN work_life_balance_score <= 2 THEN 1 ELSE 0 END AS low_work_life_balance_flag
  FROM r WHERE rn = 1
)
SELECT employee_id, survey_date, engagement_score, satisfaction_score, work_life_balance_score,
       overall_wellbeing_score, engagement_level, satisfaction_level, work_life_balance_level,
       low_engagement_flag, low_satisfaction_flag, low_work_life_balance_flag,
       low_engagement_flag + low_satisfaction_flag + low_work_life_balance_flag AS engagement_risk_score,
       CASE WHEN low_engagement_flag + low_satisfaction_flag + low_work_life_balance_flag >= 2 THEN 'High Risk'
            WHEN low_engagement_flag + low_satisfaction_flag + low_work_life_balance_flag = 1 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS engagement_risk_level
FROM f
"""

INT_TRAINING_SUMMARY_SQL = f"""
WITH s AS ({STG_TRAINING_SQL})
SELECT employee_id, CAST(count(*) AS BIGINT) AS total_trainings,
       CAST(sum(duration_days) AS BIGINT) AS total_training_days,
       CAST(sum(cost) AS DECIMAL(28,2)) AS total_training_cost,
       CAST(sum(cost) AS DOUBLE) / nullif(count(cost), 0) AS avg_training_cost,
       CAST(sum(is_successful) AS BIGINT) AS successful_trainings,
       CAST(sum(is_successful) AS DOUBLE) / count(*) AS training_success_rate,
       CAST(count(*) FILTER (WHERE training_type = 'Internal') AS BIGINT) AS internal_trainings,
       CAST(count(*) FILTER (WHERE training_type = 'External') AS BIGINT) AS external_trainings,
       CAST(count(*) FILTER (WHERE training_category = 'Technical') AS BIGINT) AS technical_trainings,
       CAST(count(*) FILTER (WHERE training_category = 'Leadership') AS BIGINT) AS leadership_trainings,
       CAST(count(*) FILTER (WHERE training_category = 'Customer Service') AS BIGINT) AS customer_service_trainings,
       CAST(count(*) FILTER (WHERE training_category = 'Communication') AS BIGINT) AS communication_trainings,
       CAST(count(*) FILTER (WHERE training_category = 'Project Management') AS BIGINT) AS project_management_trainings,
       CAST(max(training_date) AS DATE) AS most_recent_training_date,
       CAST(datediff('day', CAST(max(training_date) AS DATE), {AS_OF}) AS INTEGER) AS days_since_last_training
FROM s GROUP BY employee_id
"""

MRT_EMPLOYEE_360_SQL = f"""
WITH m AS ({INT_EMPLOYEE_METRICS_SQL}),
e AS ({INT_ENGAGEMENT_METRICS_SQL}),
t AS ({INT_TRAINING_SUMMARY_SQL})
SELECT m.*,
       coalesce(e.engagement_score, 0) AS engagement_score, coalesce(e.satisfaction_score, 0) AS satisfaction_score,
       coalesce(e.work_life_balance_score, 0) AS work_life_balance_score,
       coalesce(e.overall_wellbeing_score, 0.0) AS overall_wellbeing_score,
       coalesce(e.engagement_level, 'Unknown') AS engagement_level,
       coalesce(e.satisfaction_level, 'Unknown') AS satisfaction_level,
       coalesce(e.work_life_balance_level, 'Unknown') AS work_life_balance_level,
       CAST(coalesce(e.engagement_risk_score, 0) AS INTEGER) AS engagement_risk_score,
       coalesce(e.engagement_risk_level, 'Unknown') AS engagement_risk_level,
       coalesce(t.total_trainings, 0) AS total_trainings, coalesce(t.total_training_days, 0) AS total_training_days,
       CAST(coalesce(t.total_training_cost, 0) AS DECIMAL(28,2)) AS total_training_cost,
       coalesce(t.training_success_rate, 0.0) AS training_success_rate,
       coalesce(t.technical_trainings, 0) AS technical_trainings,
       coalesce(t.leadership_trainings, 0) AS leadership_trainings,
       coalesce(t.days_since_last_training, 999) AS days_since_last_training
FROM m LEFT JOIN e ON m.employee_id = e.employee_id LEFT JOIN t ON m.employee_id = t.employee_id
"""

MRT_TURNOVER_ANALYSIS_SQL = f"""
WITH m AS ({INT_EMPLOYEE_METRICS_SQL}),
e AS ({INT_ENGAGEMENT_METRICS_SQL})
SELECT m.employee_id, first_name, last_name, job_title, business_unit, department_type, division, state,
       supervisor_name, employee_type, pay_zone, gender, race_ethnicity, marital_status, age, tenure_days,
       tenure_years, tenure_bucket, performance_score, current_rating, is_turnover,
       CASE WHEN is_turnover THEN termination_type ELSE 'Active' END AS exit_type,
       CASE WHEN is_turnover THEN termination_description END AS exit_reason,
       e.engagement_score, e.satisfaction_score, e.work_life_balance_score, e.overall_wellbeing_score,
       e.engagement_risk_level
FROM m LEFT JOIN e ON m.employee_id = e.employee_id
"""

MRT_RECRUITMENT_FUNNEL_SQL = f"""
WITH s AS ({STG_RECRUITMENT_SQL}),
g AS (
  SELECT job_title, education_level, application_year, application_quarter,
         CAST(count(*) AS BIGINT) AS total_applicants,
         avg(years_experience) AS avg_years_experience,
         CAST(sum(desired_salary) AS DOUBLE) / nullif(count(desired_salary), 0) AS avg_desired_salary,
         CAST(count(*) FILTER (WHERE status = 'In Review') AS BIGINT) AS in_review_count,
         CAST(count(*) FILTER (WHERE status = 'Interviewing') AS BIGINT) AS interviewing_count,
         CAST(count(*) FILTER (WHERE status = 'Offered') AS BIGINT) AS offered_count,
         CAST(count(*) FILTER (WHERE status = 'Rejected') AS BIGINT) AS rejected_count
  FROM s GROUP BY ALL
)
SELECT job_title, education_level, total_applicants, avg_years_experience, avg_desired_salary,
       in_review_count, interviewing_count, offered_count, rejected_count,
       CAST(interviewing_count AS DOUBLE) / total_applicants AS review_to_interview_rate,
       CAST(offered_count AS DOUBLE) / nullif(interviewing_count, 0) AS interview_to_offer_rate,
       CAST(offered_count AS DOUBLE) / total_applicants AS overall_success_rate,
       application_year, application_quarter
FROM g
"""

MRT_COHORT_ANALYSIS_SQL = f"""
WITH p AS ({MRT_EMPLOYEE_360_SQL}),
d AS (
  SELECT hire_year, hire_quarter, employee_type, department_type, business_unit, pay_zone,
         CAST(count(*) AS BIGINT) AS total_employees,
         CAST(count(*) FILTER (WHERE is_turnover) AS BIGINT) AS turnover_count,
         CAST(count(*) FILTER (WHERE NOT is_turnover) AS BIGINT) AS active_count,
         sum(tenure_years) AS ts, count(tenure_years) AS tn,
         sum(performance_score_numeric) AS ps, count(performance_score_numeric) AS pn,
         sum(engagement_score) AS es, count(engagement_score) AS en
  FROM p GROUP BY ALL
), dr AS (
  SELECT *, {_half_up('100 * turnover_count', 'total_employees', 100)} AS turnover_rate,
         {_half_up('ts', 'tn', 100)} AS avg_tenure_years,
         {_half_up('ps', 'pn', 100)} AS avg_performance_score,
         {_half_up('es', 'en', 100)} AS avg_engagement_score
  FROM d
), y AS (
  SELECT hire_year, employee_type, sum(total_employees) AS total_employees, sum(turnover_count) AS turnover_count,
         sum(active_count) AS active_count,
         sum(CAST(round(avg_tenure_years * 100) AS BIGINT) * total_employees) AS tw,
         sum(CAST(round(avg_performance_score * 100) AS BIGINT) * total_employees) AS pw
  FROM dr GROUP BY ALL
)
SELECT 'detailed' AS analysis_level, hire_year, hire_quarter, employee_type, department_type, business_unit, pay_zone,
       total_employees, turnover_count, active_count, turnover_rate, avg_tenure_years, avg_performance_score,
       avg_engagement_score
FROM dr
UNION ALL
SELECT 'yearly_summary', hire_year, CAST(NULL AS INTEGER), employee_type, 'All Departments', 'All Business Units',
       'All Pay Zones', CAST(total_employees AS BIGINT), CAST(turnover_count AS BIGINT), CAST(active_count AS BIGINT),
       {_half_up('100 * turnover_count', 'total_employees', 100)},
       {_half_up('tw', 'total_employees', 1)} / 100, {_half_up('pw', 'total_employees', 1)} / 100,
       CAST(NULL AS DOUBLE)
FROM y
"""


def _profile_rate(key: str, where: str, unit: int | None, count_name: str = "headcount", leavers: bool = False) -> str:
    rate = (
        f"CAST(count(*) FILTER (WHERE is_turnover) AS DOUBLE) * 100 / count(*)"
        if unit is None
        else f"{_half_even('100 * count(*) FILTER (WHERE is_turnover)', 'count(*)', unit)}"
    )
    extra = ", CAST(count(*) FILTER (WHERE is_turnover) AS BIGINT) AS leavers" if leavers else ""
    return (
        f"SELECT {key}, CAST(count(*) AS BIGINT) AS {count_name}{extra}, {rate} AS turnover_rate "
        f"FROM p {where} GROUP BY {key}"
    )


TURNOVER_BY_PERFORMANCE_SQL = (
    f"WITH p AS ({MRT_EMPLOYEE_360_SQL}) "
    + _profile_rate("performance_score", "WHERE performance_score IS NOT NULL", 100)
)
TURNOVER_BY_TENURE_BUCKET_SQL = f"WITH p AS ({MRT_EMPLOYEE_360_SQL}) " + _profile_rate("tenure_bucket", "", 100)
TURNOVER_BY_EMPLOYEE_TYPE_SQL = (
    f"WITH p AS ({MRT_EMPLOYEE_360_SQL}) " + _profile_rate("employee_type", "WHERE employee_type IS NOT NULL", 100)
)
TURNOVER_BY_SUPERVISOR_SQL = (
    f"WITH p AS ({MRT_EMPLOYEE_360_SQL}) "
    + _profile_rate("supervisor_name", "WHERE supervisor_name IS NOT NULL", None, "team_size", leavers=True)
)
TURNOVER_BY_DEPARTMENT_SQL = (
    f"WITH p AS ({MRT_TURNOVER_ANALYSIS_SQL}) "
    + _profile_rate("department_type", "WHERE department_type IS NOT NULL", 100, leavers=True)
)
TURNOVER_BY_ENGAGEMENT_RISK_SQL = (
    f"WITH p AS ({MRT_TURNOVER_ANALYSIS_SQL}) " + _profile_rate("engagement_risk_level", "", 100)
)
EXIT_TYPE_BREAKDOWN_SQL = (
    f"WITH p AS ({MRT_TURNOVER_ANALYSIS_SQL}) "
    "SELECT department_type, exit_type, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY ALL"
)

OVERALL_TURNOVER_RATE_SQL = f"""
WITH p AS ({STG_EMPLOYEES_SQL})
SELECT CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(*) FILTER (WHERE is_turnover) AS DOUBLE) * 100 / count(*) AS turnover_rate FROM p
"""


def _share(key: str) -> str:
    return (
        f"WITH p AS ({STG_EMPLOYEES_SQL}), g AS (SELECT {key}, count(*) AS n FROM p WHERE {key} IS NOT NULL GROUP BY {key}) "
        f"SELECT {key}, {_half_even('100 * n', '(SELECT sum(n) FROM g)', 10)} AS percentage FROM g"
    )


TURNOVER_SHARE_SQL = _share("is_turnover")
TENURE_BUCKET_SHARE_SQL = _share("tenure_bucket")


def _describe(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS n, avg({col}) AS mean, "
        f"stddev_samp({col}) AS std, CAST(min({col}) AS DOUBLE) AS min, "
        f"quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, quantile_cont({col}, 0.75) AS q75, "
        f"CAST(max({col}) AS DOUBLE) AS max FROM p"
    )


DESCRIBE_TENURE_AGE_SQL = (
    f"WITH p AS ({STG_EMPLOYEES_SQL}) " + _describe("tenure_days") + " UNION ALL " + _describe("age")
)

TRAINING_BY_CATEGORY_QUARTER_SQL = f"""
WITH s AS ({STG_TRAINING_SQL})
SELECT training_year, training_quarter, training_category, CAST(count(*) AS BIGINT) AS trainings,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS attendees, CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost,
       CAST(sum(duration_days) AS BIGINT) AS total_days,
       CAST(count(*) FILTER (WHERE is_successful = 1) AS DOUBLE) / count(*) AS success_rate
FROM s GROUP BY ALL
"""

FUNNEL_BY_PERIOD_SQL = f"""
WITH s AS ({STG_RECRUITMENT_SQL})
SELECT application_year, application_quarter, CAST(count(*) AS BIGINT) AS total_applicants,
       CAST(count(*) FILTER (WHERE application_outcome = 'Successful') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE application_outcome = 'Unsuccessful') AS BIGINT) AS unsuccessful,
       CAST(count(*) FILTER (WHERE application_outcome = 'In Progress') AS BIGINT) AS in_progress,
       CAST(sum(is_offered) AS DOUBLE) / count(*) AS offer_rate
FROM s GROUP BY ALL
"""

HEADCOUNT_FLOW_BY_QUARTER_SQL = f"""
WITH s AS ({STG_EMPLOYEES_SQL}),
ev AS (
  SELECT year(start_date) AS y, quarter(start_date) AS q, 1 AS h, 0 AS x FROM s WHERE start_date IS NOT NULL
  UNION ALL
  SELECT year(exit_date), quarter(exit_date), 0, 1 FROM s WHERE exit_date IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(sum(h) AS BIGINT) AS hires,
       CAST(sum(x) AS BIGINT) AS exits, CAST(sum(h) - sum(x) AS BIGINT) AS net_change
FROM ev GROUP BY y, q
"""

TURNOVER_BY_TRAINING_BAND_SQL = f"""
WITH m AS ({INT_EMPLOYEE_METRICS_SQL}),
s AS ({STG_TRAINING_SQL}),
c AS (SELECT employee_id, sum(is_successful) AS k FROM s WHERE employee_id IS NOT NULL GROUP BY employee_id),
p AS (
  SELECT m.is_turnover,
         CASE WHEN c.k IS NULL OR c.k = 0 THEN 'none' WHEN c.k <= 5 THEN '1-5' WHEN c.k <= 10 THEN '6-10'
              WHEN c.k <= 20 THEN '11-20' ELSE '21+' END AS training_band
  FROM m LEFT JOIN c ON m.employee_id = c.employee_id
)
SELECT training_band, CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(*) FILTER (WHERE is_turnover) AS BIGINT) AS leavers,
       {_half_even('100 * count(*) FILTER (WHERE is_turnover)', 'count(*)', 100)} AS turnover_rate
FROM p GROUP BY training_band
"""

TURNOVER_BY_TENURE_AND_TYPE_SQL = f"""
WITH p AS ({STG_EMPLOYEES_SQL})
SELECT tenure_bucket, employee_type, CAST(count(*) AS BIGINT) AS headcount,
       CAST(count(*) FILTER (WHERE is_turnover) AS BIGINT) AS leavers,
       {_half_even('100 * count(*) FILTER (WHERE is_turnover)', 'count(*)', 100)} AS turnover_rate
FROM p WHERE employee_type IS NOT NULL GROUP BY tenure_bucket, employee_type
"""

ENGAGEMENT_PERFORMANCE_CORRELATION_SQL = f"""
WITH p AS ({INT_EMPLOYEE_METRICS_SQL}), e AS ({INT_ENGAGEMENT_METRICS_SQL}),
s AS (SELECT p.*, e.* EXCLUDE (employee_id) FROM p JOIN e USING (employee_id))
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS survey_score, '{b}' AS performance_measure, "
    f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, corr({a}, {b}) AS correlation FROM s"
    for a in ("engagement_score", "satisfaction_score", "work_life_balance_score")
    for b in ("performance_score_numeric", "current_rating")
)

EARLY_LEAVER_PROFILE_SQL = f"""
WITH s AS ({STG_EMPLOYEES_SQL})
SELECT department_type, CAST(year(start_date) AS INTEGER) AS hire_year, count(*) AS leavers,
       count(*) FILTER (WHERE tenure_years < 1) AS early_leavers,
       CASE WHEN year(start_date) IS NOT NULL THEN 100.0::DOUBLE * count(*) FILTER (WHERE tenure_years < 1) / count(*) END AS early_leaver_rate
FROM s WHERE is_turnover GROUP BY department_type, year(start_date)
"""

SURVEY_RESPONSE_COVERAGE_SQL = f"""
WITH s AS ({STG_EMPLOYEES_SQL}), a AS ({STG_ENGAGEMENT_SQL}),
m AS (SELECT department_type, employee_id IN (SELECT employee_id FROM a WHERE employee_id IS NOT NULL) AS ever,
             employee_id IN (SELECT employee_id FROM a WHERE employee_id IS NOT NULL
                             AND survey_date > {AS_OF} - INTERVAL 1 YEAR AND survey_date <= {AS_OF}) AS recent FROM s)
SELECT department_type, count(*) AS headcount, count(*) FILTER (WHERE ever) AS surveyed,
       count(*) FILTER (WHERE recent) AS surveyed_last_year,
       100.0::DOUBLE * count(*) FILTER (WHERE ever) / count(*) AS coverage,
       100.0::DOUBLE * count(*) FILTER (WHERE recent) / count(*) AS coverage_last_year
FROM m GROUP BY department_type
"""

RETENTION_CURVE_SQL = f"""
WITH s AS (SELECT * FROM ({STG_EMPLOYEES_SQL}) WHERE tenure_days >= 0),
d AS (SELECT department_type, tenure_days, count(*) FILTER (WHERE is_turnover) AS leavers FROM s GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM s WHERE s.department_type IS NOT DISTINCT FROM d.department_type
                   AND s.tenure_days >= d.tenure_days) AS at_risk FROM d WHERE leavers > 0)
SELECT department_type, tenure_days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY department_type ORDER BY tenure_days) AS retention
FROM r
"""

ENGAGEMENT_TREND_BY_QUARTER_SQL = f"""
WITH s AS ({STG_ENGAGEMENT_SQL})
SELECT CAST(year(survey_date) AS INTEGER) AS survey_year, CAST(quarter(survey_date) AS INTEGER) AS survey_quarter,
       CAST(count(*) AS BIGINT) AS answers, avg(engagement_score) AS avg_engagement_score,
       avg(satisfaction_score) AS avg_satisfaction_score, avg(work_life_balance_score) AS avg_work_life_balance_score,
       avg(overall_wellbeing_score) AS avg_wellbeing_score
FROM s GROUP BY ALL
"""

def _unreadable(c: str, form: str, pattern: str) -> str:
    return f"({c} <> '' AND NOT (regexp_full_match({c}, '{form}') AND try_strptime({c}, '{pattern}') IS NOT NULL))"


APPLY_EMPLOYEE_CHANGES_SQL = f"""
WITH k AS (SELECT emp_id, change_no FROM (SELECT DISTINCT * FROM raw_employee_changes) GROUP BY ALL HAVING count(*) > 1),
v AS (SELECT DISTINCT c.* FROM raw_employee_changes c ANTI JOIN k USING (emp_id, change_no)
      WHERE emp_id IS NOT NULL AND change_no IS NOT NULL AND change_type IN ('upsert', 'delete')
      AND NOT coalesce({_unreadable('start_date', '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}', '%d-%b-%y')}, false)
      AND NOT coalesce({_unreadable('exit_date', '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}', '%d-%b-%y')}, false)
      AND NOT coalesce({_unreadable('dob', '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}', '%d-%m-%Y')}, false)),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_no DESC) = 1)
SELECT * FROM raw_employee_data e WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.emp_id = e.emp_id)
UNION ALL SELECT * EXCLUDE (change_no, change_type) FROM l WHERE change_type = 'upsert'
"""

APPLICANTS_UNDER_SEVERAL_IDS_SQL = f"""
WITH a AS (SELECT lower(trim(email)) AS email, date_of_birth, applicant_id FROM ({STG_RECRUITMENT_SQL}))
SELECT email, date_of_birth, applicant_id, count(*) AS applications
FROM a WHERE email <> '' AND date_of_birth IS NOT NULL AND applicant_id IS NOT NULL
GROUP BY email, date_of_birth, applicant_id QUALIFY count(*) OVER (PARTITION BY email, date_of_birth) > 1
"""

MONTHLY_TURNOVER_RATE_SQL = f"""
WITH s AS (SELECT department_type AS d, start_date AS sd, exit_date AS ed FROM ({STG_EMPLOYEES_SQL})
           WHERE start_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= start_date)),
m AS (SELECT last_day(unnest(generate_series((SELECT date_trunc('month', min(sd)) FROM s),
                                             date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE) AS e),
h AS (SELECT g.d, e,
             (SELECT count(*) FROM s WHERE s.d IS NOT DISTINCT FROM g.d AND sd <= e AND (ed IS NULL OR ed > e)) AS n,
             (SELECT count(*) FROM s WHERE s.d IS NOT DISTINCT FROM g.d AND ed <= e
                     AND ed > last_day((date_trunc('month', e) - INTERVAL 12 MONTH)::DATE)) AS gone
      FROM (SELECT DISTINCT d FROM s) g, m)
SELECT d AS department_type, e AS month_end, n AS headcount, gone AS leavers_12m,
       100.0::DOUBLE * gone / nullif(sum(n) OVER (PARTITION BY d ORDER BY e ROWS 11 PRECEDING) / 12.0::DOUBLE, 0) AS turnover_rate_12m
FROM h
"""

TRAINING_ENGAGEMENT_CHANGE_SQL = f"""
WITH a AS (SELECT employee_id, survey_date AS day, avg(engagement_score) AS score FROM ({STG_ENGAGEMENT_SQL})
           WHERE employee_id IS NOT NULL AND survey_date IS NOT NULL AND engagement_score IS NOT NULL GROUP BY ALL),
t AS (SELECT employee_id, {_short('training_date')} AS day, training_program_name AS program_name, training_cost AS cost
      FROM raw_training_and_development_data),
b AS (SELECT t.*, a.score AS before FROM t ASOF LEFT JOIN a ON t.employee_id = a.employee_id AND t.day > a.day),
c AS (SELECT b.*, a.score AS after FROM b ASOF LEFT JOIN a ON b.employee_id = a.employee_id AND b.day < a.day)
SELECT program_name, count(*) AS trainings, sum(cost) AS total_cost, count(before + after) AS measured,
       avg(before) FILTER (WHERE after IS NOT NULL) AS avg_before, avg(after) FILTER (WHERE before IS NOT NULL) AS avg_after,
       avg(after - before) AS avg_change
FROM c GROUP BY program_name
"""

_DRIVERS = (
    "job_title", "supervisor_name", "business_unit", "department_type", "division", "state", "employee_type", "pay_zone",
    "classification_type", "performance_score", "current_rating", "gender", "race_ethnicity", "marital_status",
    "work_life_balance_level",
)

TURNOVER_DRIVER_RANKING_SQL = f"""
WITH w AS (SELECT employee_id, avg(work_life_balance_score) AS b FROM ({STG_ENGAGEMENT_SQL}) GROUP BY employee_id),
s AS (SELECT s.*, CASE WHEN b IS NOT NULL THEN {_level('b')} END AS work_life_balance_level
      FROM ({STG_EMPLOYEES_SQL}) s LEFT JOIN w USING (employee_id)),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS value, is_turnover AS o FROM s" for c in _DRIVERS)}),
r AS (SELECT attribute, value, count(*) AS k FROM v WHERE value IS NOT NULL GROUP BY ALL),
q AS (SELECT attribute, o, count(*) AS k FROM v WHERE value IS NOT NULL GROUP BY ALL),
n AS (SELECT attribute, count(value) AS n, count(DISTINCT value) AS r,
             count(DISTINCT o) FILTER (WHERE value IS NOT NULL) AS c FROM v GROUP BY attribute),
x AS (SELECT r.attribute, sum(power((SELECT count(*) FROM v WHERE v.attribute = r.attribute AND v.value = r.value AND v.o = q.o)
                                    - r.k * q.k / n.n, 2) / (r.k * q.k / n.n)) AS chi
      FROM r JOIN q USING (attribute) JOIN n USING (attribute) GROUP BY r.attribute)
SELECT attribute, n AS n_rows, r AS n_values, CASE WHEN r > 1 AND c > 1 THEN chi END AS chi_square,
       CASE WHEN r > 1 AND c > 1 AND r < n THEN
         sqrt(greatest(0, chi / n - (r - 1) / (n - 1)) / least(r - 1 - power(r - 1, 2) / (n - 1), 1 - 1 / (n - 1))) END AS strength
FROM n LEFT JOIN x USING (attribute) ORDER BY strength DESC NULLS LAST, attribute
"""

# A streaming summary, once every line has arrived, equals its batch summary.
STREAM_LATEST_SURVEY_SQL = f"""
WITH e AS ({INT_ENGAGEMENT_METRICS_SQL})
SELECT employee_id, survey_date, engagement_score, satisfaction_score, work_life_balance_score,
       engagement_risk_score, engagement_risk_level
FROM e
"""

STREAM_TRAINING_SUMMARY_SQL = f"""
WITH t AS ({INT_TRAINING_SUMMARY_SQL})
SELECT employee_id, total_trainings, total_training_days, total_training_cost, successful_trainings,
       most_recent_training_date
FROM t
"""

STREAM_FUNNEL_COUNTS_SQL = f"""
WITH f AS ({MRT_RECRUITMENT_FUNNEL_SQL})
SELECT job_title, education_level, application_year, application_quarter, total_applicants, in_review_count,
       interviewing_count, offered_count, rejected_count
FROM f
"""

# Columns of the employee profile with their types, in order.
PROFILE_COLUMN_TYPES = (
    ("employee_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("job_title", "string"), ("business_unit", "string"), ("department_type", "string"), ("division", "string"),
    ("state", "string"), ("supervisor_name", "string"), ("employee_status", "string"), ("employee_type", "string"),
    ("pay_zone", "string"), ("classification_type", "string"), ("termination_type", "string"),
    ("termination_description", "string"), ("performance_score", "string"), ("current_rating", "int"),
    ("gender", "string"), ("race_ethnicity", "string"), ("marital_status", "string"), ("age", "int"),
    ("start_date", "date"), ("tenure_days", "int"), ("tenure_years", "int"), ("tenure_bucket", "string"),
    ("is_turnover", "boolean"), ("hire_year", "int"), ("hire_quarter", "int"), ("performance_score_numeric", "int"),
    ("is_high_performer", "int"), ("is_low_performer", "int"), ("engagement_score", "int"),
    ("satisfaction_score", "int"), ("work_life_balance_score", "int"), ("overall_wellbeing_score", "double"),
    ("engagement_level", "string"), ("satisfaction_level", "string"), ("work_life_balance_level", "string"),
    ("engagement_risk_score", "int"), ("engagement_risk_level", "string"), ("total_trainings", "bigint"),
    ("total_training_days", "bigint"), ("total_training_cost", "decimal(28,2)"), ("training_success_rate", "double"),
    ("technical_trainings", "bigint"), ("leadership_trainings", "bigint"), ("days_since_last_training", "int"),
)

COLUMN_COMPLETENESS_SQL = (
    f"WITH p AS ({MRT_EMPLOYEE_360_SQL}), c AS (SELECT "
    + ", ".join(f"count({c}) AS {c}" for c, _ in PROFILE_COLUMN_TYPES)
    + " FROM p), u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE non_null), "
    + "t(column_name, data_type) AS (VALUES "
    + ", ".join(f"('{c}', '{t}')" for c, t in PROFILE_COLUMN_TYPES)
    + ") SELECT t.column_name, t.data_type, CAST(u.non_null AS BIGINT) AS non_null "
    + "FROM t JOIN u ON t.column_name = u.column_name"
)

_RAW = ("raw_employee_data", "raw_employee_engagement_survey_data", "raw_training_and_development_data", "raw_recruitment_data")

# Both loaders write every line of every export (into a fresh folder).
SEED_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _RAW
)
INGEST_NEW_TABLES_SQL = SEED_RAW_TABLES_SQL


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


WAREHOUSE_REFRESH_SQL = " UNION ALL ".join(
    ["SELECT 'seed_raw_tables' AS dataset, CAST(4 AS BIGINT) AS row_count"]
    + [
        _count(n, q)
        for n, q in (
            ("stg_employees", STG_EMPLOYEES_SQL),
            ("stg_engagement", STG_ENGAGEMENT_SQL),
            ("stg_training", STG_TRAINING_SQL),
            ("stg_recruitment", STG_RECRUITMENT_SQL),
            ("int_employee_metrics", INT_EMPLOYEE_METRICS_SQL),
            ("int_engagement_metrics", INT_ENGAGEMENT_METRICS_SQL),
            ("int_training_summary", INT_TRAINING_SUMMARY_SQL),
            ("mrt_employee_360", STG_EMPLOYEES_SQL),
            ("mrt_turnover_analysis", STG_EMPLOYEES_SQL),
            ("mrt_recruitment_funnel", MRT_RECRUITMENT_FUNNEL_SQL),
            ("mrt_cohort_analysis", MRT_COHORT_ANALYSIS_SQL),
        )
    ]
    + [
        "SELECT 'data_quality_report', CAST(34 AS BIGINT)",
        "SELECT 'predict_turnover_run', CAST(count(*) AS BIGINT) FROM raw_employee_data WHERE emp_id IS NOT NULL",
    ]
)

# The preview shows the first 50 profile lines by employee id (missing ids
# last), then by the shown columns.
PREVIEW_PROFILE_ROWS_SQL = f"""
WITH p AS ({STG_EMPLOYEES_SQL})
SELECT employee_id, first_name, last_name, department_type, tenure_days, tenure_years, is_turnover
FROM p
ORDER BY employee_id ASC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
         department_type ASC NULLS FIRST, tenure_days ASC NULLS FIRST, tenure_years ASC NULLS FIRST,
         is_turnover ASC NULLS FIRST
LIMIT 50
"""

def _tenure_fit(where: str = "") -> str:
    """CTEs ``s`` (staged employees), ``d`` (rows per tenure and outcome) and
    ``fit`` (intercept b0, slope b1): the unpenalised logistic regression of
    turnover on tenure_days, by 40 Newton steps from zero."""
    cond = "tenure_days IS NOT NULL" + (f" AND {where}" if where else "")
    return f"""
WITH RECURSIVE s AS ({STG_EMPLOYEES_SQL}),
d AS (SELECT CAST(tenure_days AS DOUBLE) AS x, CASE WHEN is_turnover THEN 1.0 ELSE 0.0 END AS y, count(*) AS w
      FROM s WHERE {cond} GROUP BY ALL),
newton(it, b0, b1) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT it + 1, b0 + (h11 * g0 - h01 * g1) / (h00 * h11 - h01 * h01), b1 + (h00 * g1 - h01 * g0) / (h00 * h11 - h01 * h01)
  FROM (
    SELECT it, b0, b1, sum(w * (y - p)) AS g0, sum(w * x * (y - p)) AS g1, sum(w * p * (1 - p)) AS h00,
           sum(w * x * p * (1 - p)) AS h01, sum(w * x * x * p * (1 - p)) AS h11
    FROM (SELECT it, b0, b1, x, y, w, 1 / (1 + exp(-(b0 + b1 * x))) AS p FROM newton, d)
    GROUP BY it, b0, b1
  ) WHERE it < 40
),
fit AS (SELECT b0, b1 FROM newton WHERE it = 40)"""


_SCORED = f"""{_tenure_fit()},
sc AS (
  SELECT s.*, 1 / (1 + exp(-(fit.b0 + fit.b1 * s.tenure_days))) AS p,
         CASE WHEN s.is_turnover THEN 1 ELSE 0 END AS actual
  FROM s, fit
),
scored AS (SELECT *, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS predicted FROM sc)"""

FIT_TENURE_MODEL_SQL = f"""{_tenure_fit()}
SELECT 'Intercept' AS term, b0 AS coefficient FROM fit UNION ALL SELECT 'tenure_days', b1 FROM fit
"""

TENURE_EFFECT_SQL = f"""{_tenure_fit()}
SELECT CAST(d AS INTEGER) AS days, exp(b1 * d) AS odds_multiplier, 100 * (1 - exp(b1 * d)) AS percent_decrease
FROM fit, (VALUES (1), (30)) v(d)
"""

SCORE_TURNOVER_SQL = f"""{_SCORED}
SELECT employee_id, tenure_days, is_turnover, p AS turnover_probability, predicted AS predicted_turnover FROM scored
"""

_RISK_CAT = "CASE WHEN p >= 0.7 THEN 'High Risk' WHEN p >= 0.3 THEN 'Medium Risk' ELSE 'Low Risk' END"

RISK_CATEGORY_SQL = f"""{_SCORED}
SELECT employee_id, p AS turnover_probability, {_RISK_CAT} AS risk_cat FROM scored
"""

CURRENT_RISK_MIX_SQL = f"""{_SCORED},
g AS (SELECT {_RISK_CAT} AS risk_cat, count(*) AS n FROM scored WHERE NOT is_turnover GROUP BY 1)
SELECT risk_cat, {_half_even('100 * n', '(SELECT sum(n) FROM g)', 10)} AS percentage FROM g
"""

HIGH_RISK_CURRENT_EMPLOYEES_SQL = f"""{_SCORED}
SELECT employee_id, department_type, supervisor_name, tenure_days, p AS turnover_probability
FROM scored WHERE NOT is_turnover AND p >= 0.7
"""

CONFUSION_MATRIX_SQL = f"""{_SCORED}
SELECT a AS actual, b AS predicted, CAST((SELECT count(*) FROM scored WHERE actual = a AND predicted = b) AS BIGINT) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, b)
"""

MODEL_ACCURACY_SQL = f"""{_SCORED}
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE actual = predicted) AS DOUBLE) / count(*) AS accuracy
FROM scored
"""

CLASSIFICATION_REPORT_SQL = f"""{_SCORED},
c AS (
  SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS n00, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS n01,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS n10, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS n11
  FROM scored
),
k AS (
  SELECT '0' AS label, CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0 END AS pr,
         CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0 END AS re, n00 + n01 AS support FROM c
  UNION ALL
  SELECT '1', CASE WHEN n11 + n01 > 0 THEN n11 / (n11 + n01) ELSE 0 END,
         CASE WHEN n11 + n10 > 0 THEN n11 / (n11 + n10) ELSE 0 END, n11 + n10 FROM c
),
f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM k)
SELECT label, CAST(pr AS DOUBLE) AS precision, CAST(re AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1_score,
       CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(pr), avg(re), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(pr * support) / sum(support), sum(re * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

_HIST = f"""{_SCORED},
h AS (SELECT p, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
      FROM scored WHERE p IS NOT NULL GROUP BY p)"""

ROC_AUC_SQL = f"""{_HIST},
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (below + 0.5 * neg)) AS DOUBLE) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r
"""

ROC_CURVE_SQL = f"""{_HIST},
r AS (
  SELECT p, pos, neg, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER (ORDER BY p DESC) AS i, count(*) OVER () AS k,
         lead(pos) OVER (ORDER BY p DESC) AS next_pos, lead(neg) OVER (ORDER BY p DESC) AS next_neg
  FROM h WINDOW w AS (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST('inf' AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT p, CAST(fp AS DOUBLE) / (SELECT sum(neg) FROM h), CAST(tp AS DOUBLE) / (SELECT sum(pos) FROM h)
FROM r WHERE i = 1 OR i = k OR pos <> next_pos OR neg <> next_neg
"""

RISK_BY_TENURE_SQL = f"""{_SCORED}
SELECT tenure_days, is_turnover, avg(p) AS turnover_probability, CAST(count(*) AS BIGINT) AS n FROM scored GROUP BY ALL
"""

DESCRIBE_PREDICTED_PROBABILITY_SQL = f"""{_SCORED}
SELECT 'turnover_probability' AS column_name, CAST(count(p) AS BIGINT) AS n, avg(p) AS mean, stddev_samp(p) AS std,
       min(p) AS min, quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS q50, quantile_cont(p, 0.75) AS q75,
       max(p) AS max
FROM scored
"""

_RISK_LEVEL = (
    "CASE WHEN p > 0 AND p <= 0.3 THEN 'Low Risk' WHEN p > 0.3 AND p <= 0.7 THEN 'Medium Risk' "
    "WHEN p > 0.7 AND p <= 1 THEN 'High Risk' END"
)

_PRODUCTION = f"""{_tenure_fit("employee_id IS NOT NULL")},
prod AS (
  SELECT s.*, 1 / (1 + exp(-(fit.b0 + fit.b1 * s.tenure_days))) AS p FROM s, fit WHERE s.employee_id IS NOT NULL
)"""

PREDICT_TURNOVER_RUN_SQL = f"""{_PRODUCTION}
SELECT employee_id, p AS turnover_probability, {_RISK_LEVEL} AS risk_level FROM prod
"""

RISK_BY_DEPARTMENT_SQL = f"""{_PRODUCTION}
SELECT department_type, CAST(count(*) AS BIGINT) AS current_headcount,
       CAST(count(*) FILTER (WHERE p > 0.7 AND p <= 1) AS BIGINT) AS high_risk,
       CAST(count(*) FILTER (WHERE p > 0.7 AND p <= 1) AS DOUBLE) / count(*) AS high_risk_share,
       avg(p) AS mean_probability
FROM prod WHERE NOT is_turnover GROUP BY department_type
"""

_NOT_NULL = {
    "raw_employee_data": ("emp_id", ["emp_id", "first_name", "last_name", "start_date"]),
    "raw_employee_engagement_survey_data": (
        "employee_id",
        ["employee_id", "survey_date", "engagement_score", "satisfaction_score", "work_life_balance_score"],
    ),
    "raw_training_and_development_data": (
        "employee_id",
        ["employee_id", "training_date", "training_program_name", "training_type", "training_outcome",
         "training_duration_days", "training_cost"],
    ),
    "raw_recruitment_data": (
        "applicant_id",
        ["applicant_id", "application_date", "first_name", "last_name", "education_level", "years_of_experience",
         "desired_salary", "status"],
    ),
}

_ACCEPTED = [
    ("raw_employee_data", "current_employee_rating", "(1, 2, 3, 4, 5)"),
    ("raw_employee_engagement_survey_data", "engagement_score", "(1, 2, 3, 4, 5)"),
    ("raw_employee_engagement_survey_data", "satisfaction_score", "(1, 2, 3, 4, 5)"),
    ("raw_employee_engagement_survey_data", "work_life_balance_score", "(1, 2, 3, 4, 5)"),
    ("raw_training_and_development_data", "training_type", "('Internal', 'External')"),
    ("raw_training_and_development_data", "training_outcome", "('Completed', 'Failed', 'Passed', 'Incomplete')"),
    ("raw_recruitment_data", "gender", "('Male', 'Female', 'Other')"),
    ("raw_recruitment_data", "status", "('Interviewing', 'Rejected', 'In Review', 'Offered', 'Applied')"),
]

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({idc} AS BIGINT) AS record_id FROM {t} WHERE {c} IS NULL"
    for t, (idc, cols) in _NOT_NULL.items()
    for c in cols
)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS n_records "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in (("raw_employee_data", "emp_id"), ("raw_recruitment_data", "applicant_id"))
)

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS n_records FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN {vals} GROUP BY {c}"
    for t, c, vals in _ACCEPTED
)

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
        for t, (_, cols) in _NOT_NULL.items()
        for c in cols
    ]
    + [
        f"SELECT '{t}', '{k}', 'unique', CAST(count(*) AS BIGINT), count(*) = 0 FROM "
        f"(SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        for t, k in (("raw_employee_data", "emp_id"), ("raw_recruitment_data", "applicant_id"))
    ]
    + [
        f"SELECT '{t}', '{c}', 'accepted_values', CAST(count(DISTINCT {c}) AS BIGINT), count(DISTINCT {c}) = 0 "
        f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN {vals}"
        for t, c, vals in _ACCEPTED
    ]
)

CHECK_ORPHAN_EMPLOYEE_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(employee_id AS BIGINT) AS employee_id, CAST(count(*) AS BIGINT) AS n_records "
    f"FROM {t} WHERE employee_id IS NOT NULL AND employee_id NOT IN "
    f"(SELECT emp_id FROM raw_employee_data WHERE emp_id IS NOT NULL) GROUP BY employee_id"
    for t in ("raw_employee_engagement_survey_data", "raw_training_and_development_data")
)

# Query name -> SQL, for every job whose result these statements state.
BY_QUERY = {
    "stg_employees": STG_EMPLOYEES_SQL,
    "stg_engagement": STG_ENGAGEMENT_SQL,
    "stg_training": STG_TRAINING_SQL,
    "stg_recruitment": STG_RECRUITMENT_SQL,
    "int_employee_metrics": INT_EMPLOYEE_METRICS_SQL,
    "int_engagement_metrics": INT_ENGAGEMENT_METRICS_SQL,
    "int_training_summary": INT_TRAINING_SUMMARY_SQL,
    "mrt_employee_360": MRT_EMPLOYEE_360_SQL,
    "mrt_turnover_analysis": MRT_TURNOVER_ANALYSIS_SQL,
    "mrt_recruitment_funnel": MRT_RECRUITMENT_FUNNEL_SQL,
    "mrt_cohort_analysis": MRT_COHORT_ANALYSIS_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_orphan_employee_ids": CHECK_ORPHAN_EMPLOYEE_IDS_SQL,
    "turnover_share": TURNOVER_SHARE_SQL,
    "tenure_bucket_share": TENURE_BUCKET_SHARE_SQL,
    "describe_tenure_age": DESCRIBE_TENURE_AGE_SQL,
    "overall_turnover_rate": OVERALL_TURNOVER_RATE_SQL,
    "turnover_by_performance": TURNOVER_BY_PERFORMANCE_SQL,
    "turnover_by_tenure_bucket": TURNOVER_BY_TENURE_BUCKET_SQL,
    "turnover_by_employee_type": TURNOVER_BY_EMPLOYEE_TYPE_SQL,
    "turnover_by_supervisor": TURNOVER_BY_SUPERVISOR_SQL,
    "turnover_by_department": TURNOVER_BY_DEPARTMENT_SQL,
    "turnover_by_engagement_risk": TURNOVER_BY_ENGAGEMENT_RISK_SQL,
    "exit_type_breakdown": EXIT_TYPE_BREAKDOWN_SQL,
    "training_by_category_quarter": TRAINING_BY_CATEGORY_QUARTER_SQL,
    "funnel_by_period": FUNNEL_BY_PERIOD_SQL,
    "headcount_flow_by_quarter": HEADCOUNT_FLOW_BY_QUARTER_SQL,
    "turnover_by_training_band": TURNOVER_BY_TRAINING_BAND_SQL,
    "turnover_by_tenure_and_type": TURNOVER_BY_TENURE_AND_TYPE_SQL,
    "engagement_performance_correlation": ENGAGEMENT_PERFORMANCE_CORRELATION_SQL,
    "early_leaver_profile": EARLY_LEAVER_PROFILE_SQL,
    "survey_response_coverage": SURVEY_RESPONSE_COVERAGE_SQL,
    "retention_curve": RETENTION_CURVE_SQL,
    "engagement_trend_by_quarter": ENGAGEMENT_TREND_BY_QUARTER_SQL,
    "apply_employee_changes": APPLY_EMPLOYEE_CHANGES_SQL,
    "applicants_under_several_ids": APPLICANTS_UNDER_SEVERAL_IDS_SQL,
    "monthly_turnover_rate": MONTHLY_TURNOVER_RATE_SQL,
    "training_engagement_change": TRAINING_ENGAGEMENT_CHANGE_SQL,
    "turnover_driver_ranking": TURNOVER_DRIVER_RANKING_SQL,
    "stream_latest_survey": STREAM_LATEST_SURVEY_SQL,
    "stream_training_summary": STREAM_TRAINING_SUMMARY_SQL,
    "stream_funnel_counts": STREAM_FUNNEL_COUNTS_SQL,
    "column_completeness": COLUMN_COMPLETENESS_SQL,
    "seed_raw_tables": SEED_RAW_TABLES_SQL,
    "ingest_new_tables": INGEST_NEW_TABLES_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "preview_profile_rows": PREVIEW_PROFILE_ROWS_SQL,
    "fit_tenure_model": FIT_TENURE_MODEL_SQL,
    "tenure_effect": TENURE_EFFECT_SQL,
    "score_turnover": SCORE_TURNOVER_SQL,
    "risk_category": RISK_CATEGORY_SQL,
    "current_risk_mix": CURRENT_RISK_MIX_SQL,
    "high_risk_current_employees": HIGH_RISK_CURRENT_EMPLOYEES_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "model_accuracy": MODEL_ACCURACY_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "roc_auc": ROC_AUC_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "risk_by_tenure": RISK_BY_TENURE_SQL,
    "describe_predicted_probability": DESCRIBE_PREDICTED_PROBABILITY_SQL,
    "predict_turnover_run": PREDICT_TURNOVER_RUN_SQL,
    "risk_by_department": RISK_BY_DEPARTMENT_SQL,
}
