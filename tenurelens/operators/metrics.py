"""Intermediate, per-employee metrics.

* :func:`int_employee_metrics` adds hire period and performance fields to each
  staged employee line.
* :func:`latest_survey` / :func:`int_engagement_metrics` keep each employee's
  most recent survey answer and score its risk.
* :func:`int_training_summary` rolls each employee's training history up.

The per-employee reductions are grouped aggregations rather than windows:
Spark combines them map-side before the shuffle, so an employee id that
holds a large share of all lines (the training data has one) never lands
whole in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF
from tenurelens.functions import dates, rules
from tenurelens.operators import staging

EMPLOYEE_METRIC_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "job_title",
    "business_unit",
    "department_type",
    "division",
    "state",
    "supervisor_name",
    "employee_status",
    "employee_type",
    "pay_zone",
    "classification_type",
    "termination_type",
    "termination_description",
    "performance_score",
    "current_rating",
    "gender",
    "race_ethnicity",
    "marital_status",
    "age",
    "start_date",
    "tenure_days",
    "tenure_years",
    "tenure_bucket",
    "is_turnover",
)


def performer_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 ``is_high_performer`` (rating >= 4) and ``is_low_performer``
    (rating <= 2); a NULL rating gives 0 for both."""
    rating = F.col("current_rating")
    return df.withColumns(
        {"is_high_performer": rules.flag(rating >= 4), "is_low_performer": rules.flag(rating <= 2)}
    )


def int_employee_metrics(stg_employees: DataFrame) -> DataFrame:
    """Profile columns plus hire year and quarter, a numeric performance
    score and high/low performer flags."""
    profile = staging.calendar_periods(stg_employees.select(*EMPLOYEE_METRIC_COLUMNS), "start_date", "hire")
    scored = profile.withColumn("performance_score_numeric", rules.performance_ordinal("performance_score"))
    return performer_flags(scored)


SCORES = ("engagement_score", "satisfaction_score", "work_life_balance_score")


def latest_survey(stg_engagement: DataFrame) -> DataFrame:
    """One row per employee id (NULL ids form one group): the answer with the
    greatest survey date, where a missing date counts as the latest.

    Answers tied on the latest date are resolved by the higher engagement,
    then satisfaction, then work-life score, missing scores losing; every
    returned column comes from the single chosen answer. Implemented as a
    ``max`` over a struct whose field order is the ranking, which Spark
    evaluates as a partial aggregate on each partition before the shuffle.
    """
    ranked = F.struct(
        F.col("survey_date").isNull().alias("undated"),
        F.col("survey_date").alias("survey_date"),
        *[F.col(s).alias(s) for s in SCORES],
    )
    best = stg_engagement.groupBy("employee_id").agg(F.max(ranked).alias("best"))
    return best.select(
        "employee_id",
        F.col("best.survey_date").alias("survey_date"),
        *[F.col(f"best.{s}").alias(s) for s in SCORES],
    )


def engagement_risk(df: DataFrame) -> DataFrame:
    """Low-score flags, their sum and the resulting risk level."""
    flagged = df.withColumns(
        {
            "low_engagement_flag": rules.low_score_flag("engagement_score"),
            "low_satisfaction_flag": rules.low_score_flag("satisfaction_score"),
            "low_work_life_balance_flag": rules.low_score_flag("work_life_balance_score"),
        }
    )
    risk = F.col("low_engagement_flag") + F.col("low_satisfaction_flag") + F.col("low_work_life_balance_flag")
    return flagged.withColumn("engagement_risk_score", risk).withColumn(
        "engagement_risk_level", rules.engagement_risk_level("engagement_risk_score")
    )


def int_engagement_metrics(stg_engagement: DataFrame) -> DataFrame:
    """Each employee's latest survey answer with levels, wellbeing and risk."""
    latest = latest_survey(stg_engagement)
    total = F.col("engagement_score") + F.col("satisfaction_score") + F.col("work_life_balance_score")
    enriched = latest.select(
        "employee_id",
        "survey_date",
        *SCORES,
        (total.cast("double") / F.lit(3.0)).alias("overall_wellbeing_score"),
        rules.score_level("engagement_score").alias("engagement_level"),
        rules.score_level("satisfaction_score").alias("satisfaction_level"),
        rules.score_level("work_life_balance_score").alias("work_life_balance_level"),
    )
    return engagement_risk(enriched)


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def training_totals_columns():
    """Aggregates shared by the batch summary and the streaming summary."""
    return [
        F.count(F.lit(1)).alias("total_trainings"),
        F.sum(F.col("duration_days").cast("bigint")).alias("total_training_days"),
        F.sum("cost").alias("total_training_cost"),
        F.sum(F.col("is_successful").cast("bigint")).alias("successful_trainings"),
        dates.utc_date(F.max("training_date")).alias("most_recent_training_date"),
    ]


def int_training_summary(stg_training: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per employee id (NULL ids form one group) summarising its lines:
    counts, days, cost, success, type and category mix, and recency.

    Money is summed exactly as decimal; the mean cost divides that exact sum.
    """
    category = F.col("training_category")
    ttype = F.col("training_type")
    summary = stg_training.groupBy("employee_id").agg(
        *training_totals_columns(),
        F.count("cost").alias("_priced"),
        _count_where(ttype == "Internal").alias("internal_trainings"),
        _count_where(ttype == "External").alias("external_trainings"),
        _count_where(category == "Technical").alias("technical_trainings"),
        _count_where(category == "Leadership").alias("leadership_trainings"),
        _count_where(category == "Customer Service").alias("customer_service_trainings"),
        _count_where(category == "Communication").alias("communication_trainings"),
        _count_where(category == "Project Management").alias("project_management_trainings"),
    )
    return summary.select(
        "employee_id",
        "total_trainings",
        "total_training_days",
        "total_training_cost",
        F.when(
            F.col("_priced") > 0, F.col("total_training_cost").cast("double") / F.col("_priced")
        ).alias("avg_training_cost"),
        "successful_trainings",
        (F.col("successful_trainings").cast("double") / F.col("total_trainings")).alias(
            "training_success_rate"
        ),
        "internal_trainings",
        "external_trainings",
        "technical_trainings",
        "leadership_trainings",
        "customer_service_trainings",
        "communication_trainings",
        "project_management_trainings",
        "most_recent_training_date",
        F.datediff(dates.date_literal(as_of), F.col("most_recent_training_date")).alias(
            "days_since_last_training"
        ),
    )
