"""Marts: the wide employee profile, the turnover table, the recruitment
funnel and hiring-cohort summaries.

The employee-level marts are left outer equi-joins on ``employee_id`` whose
right sides hold one row per key, so they never add or lose employee lines.
No side is hinted for broadcast: all of them grow with headcount, and
adaptive query execution converts a join to a broadcast only after it has
measured the side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.functions import rounding
from tenurelens.operators.metrics import EMPLOYEE_METRIC_COLUMNS

EMPLOYEE_METRICS_OUTPUT = EMPLOYEE_METRIC_COLUMNS + (
    "hire_year",
    "hire_quarter",
    "performance_score_numeric",
    "is_high_performer",
    "is_low_performer",
)

ENGAGEMENT_FIELDS = (
    "engagement_score",
    "satisfaction_score",
    "work_life_balance_score",
    "overall_wellbeing_score",
    "engagement_level",
    "satisfaction_level",
    "work_life_balance_level",
    "engagement_risk_score",
    "engagement_risk_level",
)

TRAINING_FIELDS = (
    "total_trainings",
    "total_training_days",
    "total_training_cost",
    "training_success_rate",
    "technical_trainings",
    "leadership_trainings",
    "days_since_last_training",
)

# Defaults for employees without a survey or a training record (or with a
# NULL value in the matched row): numbers 0, levels 'Unknown', and 999 days
# since a training that never happened.
PROFILE_DEFAULTS = {
    "engagement_score": 0,
    "satisfaction_score": 0,
    "work_life_balance_score": 0,
    "overall_wellbeing_score": 0.0,
    "engagement_level": "Unknown",
    "satisfaction_level": "Unknown",
    "work_life_balance_level": "Unknown",
    "engagement_risk_score": 0,
    "engagement_risk_level": "Unknown",
    "total_trainings": 0,
    "total_training_days": 0,
    "total_training_cost": 0,
    "training_success_rate": 0.0,
    "technical_trainings": 0,
    "leadership_trainings": 0,
    "days_since_last_training": 999,
}

EMPLOYEE_360_COLUMNS = EMPLOYEE_METRICS_OUTPUT + ENGAGEMENT_FIELDS + TRAINING_FIELDS


def _side(df: DataFrame, fields) -> DataFrame:
    """The right side of a profile join: the key plus the wanted fields,
    without NULL keys, which can match nothing."""
    keyed = df.where(F.col("employee_id").isNotNull())
    # Always 0, but not a literal, which the optimizer would take out of the join key.
    return keyed.select("employee_id", (F.col("employee_id") * 0).alias("_spread"), *fields)


def left_join_on_employee(left: DataFrame, sides) -> DataFrame:
    """Left outer equi-joins of ``left`` with each (side, fields) on ``employee_id``.

    Lines without an employee id match nothing. A second join key spreads
    them by a hash of their names, so however many there are, they never
    pile into the one task that would own the NULL key.
    """
    spread = F.when(F.col("employee_id").isNull(), F.xxhash64("first_name", "last_name")).otherwise(F.lit(0).cast("long"))
    joined = left.withColumn("_spread", spread)
    for side, fields in sides:
        joined = joined.join(_side(side, fields), ["employee_id", "_spread"], "left")
    return joined.drop("_spread")


def fill_profile_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
            for c, v in PROFILE_DEFAULTS.items()
        }
    )


def mrt_employee_360(
    employee_metrics: DataFrame, engagement_metrics: DataFrame, training_summary: DataFrame
) -> DataFrame:
    """One wide row per employee line: profile, latest survey and training summary."""
    return employee_profile(joined_employees(employee_metrics, engagement_metrics, training_summary))


def joined_employees(employee_metrics: DataFrame, engagement_metrics: DataFrame, training_summary: DataFrame) -> DataFrame:
    """Every employee line beside its latest survey and training summary, NULL where there is none.

    Stored once, it saves the employee marts from joining these lines again."""
    sides = [(engagement_metrics, ENGAGEMENT_FIELDS), (training_summary, TRAINING_FIELDS)]
    return left_join_on_employee(employee_metrics, sides)


def employee_profile(joined: DataFrame) -> DataFrame:
    """The employee 360 mart, from :func:`joined_employees`."""
    return fill_profile_defaults(joined).select(*EMPLOYEE_360_COLUMNS)


TURNOVER_PROFILE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "job_title",
    "business_unit",
    "department_type",
    "division",
    "state",
    "supervisor_name",
    "employee_type",
    "pay_zone",
    "gender",
    "race_ethnicity",
    "marital_status",
    "age",
    "tenure_days",
    "tenure_years",
    "tenure_bucket",
    "performance_score",
    "current_rating",
    "is_turnover",
)

EXIT_ENGAGEMENT_FIELDS = (
    "engagement_score",
    "satisfaction_score",
    "work_life_balance_score",
    "overall_wellbeing_score",
    "engagement_risk_level",
)


def exit_details(df: DataFrame) -> DataFrame:
    """Leavers get their termination type and description; everyone else
    'Active' and no reason."""
    left = F.col("is_turnover")
    return df.withColumns(
        {
            "exit_type": F.when(left, F.col("termination_type")).otherwise(F.lit("Active")),
            "exit_reason": F.when(left, F.col("termination_description")),
        }
    )


def mrt_turnover_analysis(employee_metrics: DataFrame, engagement_metrics: DataFrame) -> DataFrame:
    """Every employee line with exit details and its latest survey; survey
    columns stay NULL for employees who never answered."""
    base = exit_details(employee_metrics.select(*TURNOVER_PROFILE_COLUMNS, "termination_description", "termination_type"))
    return _turnover_columns(left_join_on_employee(base, [(engagement_metrics, EXIT_ENGAGEMENT_FIELDS)]))


def _turnover_columns(joined: DataFrame) -> DataFrame:
    return joined.select(*TURNOVER_PROFILE_COLUMNS, "exit_type", "exit_reason", *EXIT_ENGAGEMENT_FIELDS)


def turnover_details(joined: DataFrame) -> DataFrame:
    """The turnover analysis mart, from :func:`joined_employees`."""
    return _turnover_columns(exit_details(joined))


FUNNEL_KEYS = ("job_title", "education_level", "application_year", "application_quarter")

# Application statuses counted as funnel stages. 'Applied' and any other
# value count only in the total.
FUNNEL_STAGES = (
    ("In Review", "in_review_count"),
    ("Interviewing", "interviewing_count"),
    ("Offered", "offered_count"),
    ("Rejected", "rejected_count"),
)


def funnel_stage_counts():
    return [F.count(F.when(F.col("status") == s, F.lit(1))).alias(name) for s, name in FUNNEL_STAGES]


def mrt_recruitment_funnel(stg_recruitment: DataFrame) -> DataFrame:
    """Applicant counts, mean experience and salary, stage counts and
    conversion rates per job title, education level and application quarter.

    Rates compare current statuses, not cumulative stages, so the
    interview-to-offer rate can exceed 1; it is NULL without interviews.
    """
    grouped = stg_recruitment.groupBy(*FUNNEL_KEYS).agg(
        F.count(F.lit(1)).alias("total_applicants"),
        F.avg("years_experience").alias("avg_years_experience"),
        F.sum("desired_salary").alias("_salary_sum"),
        F.count("desired_salary").alias("_salary_n"),
        *funnel_stage_counts(),
    )
    total = F.col("total_applicants").cast("double")
    return grouped.select(
        "job_title",
        "education_level",
        "total_applicants",
        "avg_years_experience",
        F.when(F.col("_salary_n") > 0, F.col("_salary_sum").cast("double") / F.col("_salary_n")).alias(
            "avg_desired_salary"
        ),
        "in_review_count",
        "interviewing_count",
        "offered_count",
        "rejected_count",
        (F.col("interviewing_count") / total).alias("review_to_interview_rate"),
        F.when(
            F.col("interviewing_count") > 0,
            F.col("offered_count").cast("double") / F.col("interviewing_count"),
        ).alias("interview_to_offer_rate"),
        (F.col("offered_count") / total).alias("overall_success_rate"),
        "application_year",
        "application_quarter",
    )


COHORT_KEYS = ("hire_year", "hire_quarter", "employee_type", "department_type", "business_unit", "pay_zone")

COHORT_COLUMNS = (
    "analysis_level",
    *COHORT_KEYS,
    "total_employees",
    "turnover_count",
    "active_count",
    "turnover_rate",
    "avg_tenure_years",
    "avg_performance_score",
    "avg_engagement_score",
)


def _hundredths(rounded: str) -> str:
    """A mean already rounded to 2 places, as an exact integer number of hundredths."""
    return f"cast(round({rounded} * 100) as bigint)"


def cohort_detail(profile: DataFrame) -> DataFrame:
    """Headcount, leavers, turnover % and rounded means per detailed hiring
    cohort. Rates and means are exact ratios rounded half away from zero."""
    grouped = profile.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count(F.when(F.col("is_turnover"), F.lit(1))).alias("turnover_count"),
        F.count(F.when(~F.col("is_turnover"), F.lit(1))).alias("active_count"),
        F.sum("tenure_years").alias("_tenure_sum"),
        F.count("tenure_years").alias("_tenure_n"),
        F.sum("performance_score_numeric").alias("_perf_sum"),
        F.count("performance_score_numeric").alias("_perf_n"),
        F.sum("engagement_score").alias("_eng_sum"),
        F.count("engagement_score").alias("_eng_n"),
    )
    return grouped.select(
        F.lit("detailed").alias("analysis_level"),
        *COHORT_KEYS,
        "total_employees",
        "turnover_count",
        "active_count",
        rounding.ratio_half_up("turnover_count", "total_employees", 2, 100).alias("turnover_rate"),
        rounding.ratio_half_up("_tenure_sum", "_tenure_n", 2).alias("avg_tenure_years"),
        rounding.ratio_half_up("_perf_sum", "_perf_n", 2).alias("avg_performance_score"),
        rounding.ratio_half_up("_eng_sum", "_eng_n", 2).alias("avg_engagement_score"),
    )


def cohort_yearly(detail: DataFrame) -> DataFrame:
    """The yearly summary computed from a stored detailed cohort table.

    Per hire year and employee type, over the detailed cohorts: summed
    counts, a recomputed turnover %, and headcount-weighted means of the
    detailed cohorts' rounded means, rounded again. A cohort whose mean is
    NULL adds nothing to the numerator but still counts in the denominator.
    """
    grouped = detail.groupBy("hire_year", "employee_type").agg(
        F.sum("total_employees").alias("total_employees"),
        F.sum("turnover_count").alias("turnover_count"),
        F.sum("active_count").alias("active_count"),
        F.sum(F.expr(_hundredths("avg_tenure_years")) * F.col("total_employees")).alias("_tenure_w"),
        F.sum(F.expr(_hundredths("avg_performance_score")) * F.col("total_employees")).alias("_perf_w"),
    )
    return grouped.select(
        F.lit("yearly_summary").alias("analysis_level"),
        "hire_year",
        F.lit(None).cast("int").alias("hire_quarter"),
        "employee_type",
        F.lit("All Departments").alias("department_type"),
        F.lit("All Business Units").alias("business_unit"),
        F.lit("All Pay Zones").alias("pay_zone"),
        "total_employees",
        "turnover_count",
        "active_count",
        rounding.ratio_half_up("turnover_count", "total_employees", 2, 100).alias("turnover_rate"),
        (rounding.ratio_half_up("_tenure_w", "total_employees", 0) / F.lit(100.0)).alias(
            "avg_tenure_years"
        ),
        (rounding.ratio_half_up("_perf_w", "total_employees", 0) / F.lit(100.0)).alias(
            "avg_performance_score"
        ),
        F.lit(None).cast("double").alias("avg_engagement_score"),
    )


def order_cohorts(df: DataFrame) -> DataFrame:
    """Hire year descending with unknown years first, then level, then employee type."""
    return df.orderBy(
        F.col("hire_year").desc_nulls_first(),
        F.col("analysis_level").asc(),
        F.col("employee_type").asc_nulls_last(),
    )


def mrt_cohort_analysis(profile: DataFrame) -> DataFrame:
    """Hiring cohorts at two levels, stacked and ordered.

    The profile is aggregated once. Each detailed cohort then emits two
    rows: itself, and its contribution (counts and headcount-weighted
    rounded means) to the yearly summary of its hire year and employee type.
    A second, small aggregation adds the contributions up; a detailed row is
    alone in its group and keeps its own values. Deriving the yearly level
    from a second read of the detailed one would compute the profile twice,
    since the two reads need different columns.
    """
    detail = cohort_detail(profile)
    hundredths = {c: F.expr(_hundredths(c)) for c in ("avg_tenure_years", "avg_performance_score")}
    none_double = F.lit(None).cast("double")
    none_long = F.lit(None).cast("bigint")
    own = F.struct(
        F.lit("detailed").alias("analysis_level"),
        *[F.col(k).alias(k) for k in COHORT_KEYS],
        *[F.col(c).alias(c) for c in ("total_employees", "turnover_count", "active_count")],
        *[F.col(c).alias(c) for c in ("turnover_rate", "avg_tenure_years", "avg_performance_score", "avg_engagement_score")],
        none_long.alias("_tenure_w"),
        none_long.alias("_perf_w"),
    )
    to_year = F.struct(
        F.lit("yearly_summary").alias("analysis_level"),
        F.col("hire_year").alias("hire_year"),
        F.lit(None).cast("int").alias("hire_quarter"),
        F.col("employee_type").alias("employee_type"),
        F.lit("All Departments").alias("department_type"),
        F.lit("All Business Units").alias("business_unit"),
        F.lit("All Pay Zones").alias("pay_zone"),
        *[F.col(c).alias(c) for c in ("total_employees", "turnover_count", "active_count")],
        *[none_double.alias(c) for c in ("turnover_rate", "avg_tenure_years", "avg_performance_score", "avg_engagement_score")],
        (hundredths["avg_tenure_years"] * F.col("total_employees")).alias("_tenure_w"),
        (hundredths["avg_performance_score"] * F.col("total_employees")).alias("_perf_w"),
    )
    rows = detail.select(F.explode(F.array(own, to_year)).alias("r")).select("r.*")
    grouped = rows.groupBy("analysis_level", *COHORT_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("total_employees", "turnover_count", "active_count")],
        *[F.max(c).alias(f"_own_{c}") for c in ("turnover_rate", "avg_tenure_years", "avg_performance_score", "avg_engagement_score")],
        F.sum("_tenure_w").alias("_tenure_w"),
        F.sum("_perf_w").alias("_perf_w"),
    )
    detailed = F.col("analysis_level") == "detailed"
    stacked = grouped.select(
        "analysis_level",
        *COHORT_KEYS,
        "total_employees",
        "turnover_count",
        "active_count",
        F.when(detailed, F.col("_own_turnover_rate"))
        .otherwise(rounding.ratio_half_up("turnover_count", "total_employees", 2, 100))
        .alias("turnover_rate"),
        F.when(detailed, F.col("_own_avg_tenure_years"))
        .otherwise(rounding.ratio_half_up("_tenure_w", "total_employees", 0) / F.lit(100.0))
        .alias("avg_tenure_years"),
        F.when(detailed, F.col("_own_avg_performance_score"))
        .otherwise(rounding.ratio_half_up("_perf_w", "total_employees", 0) / F.lit(100.0))
        .alias("avg_performance_score"),
        F.col("_own_avg_engagement_score").alias("avg_engagement_score"),
    )
    return order_cohorts(stacked)
