"""Turnover, training and recruitment reports built on the marts.

Every report is one grouped aggregation (or a union feeding one) over a
mart or a staged dataset; few need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions import dates, rounding, rules
from tenurelens.operators import modeling
from tenurelens.operators.marts import left_join_on_employee
from tenurelens.operators.profiling import turnover_rate_by


def _count_where(cond):
    return F.count(F.when(cond, F.lit(1)))


def turnover_by_department(turnover: DataFrame) -> DataFrame:
    """Headcount, leavers and turnover % (2 places, halves to even) per department."""
    return turnover_rate_by(turnover, "department_type", places=2, leavers_name="leavers")


def exit_type_breakdown(turnover: DataFrame) -> DataFrame:
    """Lines per department and exit type, stayers counted as 'Active'."""
    return turnover.groupBy("department_type", "exit_type").agg(F.count(F.lit(1)).alias("n"))


def turnover_by_engagement_risk(turnover: DataFrame) -> DataFrame:
    """Headcount and turnover % per latest-survey risk level; employees
    without a survey form the NULL group."""
    return turnover_rate_by(turnover, "engagement_risk_level", places=2, drop_null_key=False)


def turnover_by_supervisor(profile: DataFrame) -> DataFrame:
    """Team size, leavers and unrounded turnover % per supervisor."""
    return turnover_rate_by(
        profile, "supervisor_name", places=None, count_name="team_size", leavers_name="leavers"
    )


def training_by_category_quarter(training: DataFrame) -> DataFrame:
    """Volume, distinct attendees, cost, days and success rate per category
    and calendar quarter."""
    grouped = training.groupBy("training_year", "training_quarter", "training_category").agg(
        F.count(F.lit(1)).alias("trainings"),
        F.count_distinct("employee_id").alias("attendees"),
        F.sum("cost").alias("total_cost"),
        F.sum(F.col("duration_days").cast("bigint")).alias("total_days"),
        _count_where(F.col("is_successful") == 1).alias("_successes"),
    )
    return grouped.select(
        "training_year",
        "training_quarter",
        "training_category",
        "trainings",
        "attendees",
        "total_cost",
        "total_days",
        (F.col("_successes") / F.col("trainings")).alias("success_rate"),
    )


def funnel_by_period(applicants: DataFrame) -> DataFrame:
    """Applications per quarter by outcome group, with the share offered."""
    outcome = F.col("application_outcome")
    grouped = applicants.groupBy("application_year", "application_quarter").agg(
        F.count(F.lit(1)).alias("total_applicants"),
        _count_where(outcome == "Successful").alias("successful"),
        _count_where(outcome == "Unsuccessful").alias("unsuccessful"),
        _count_where(outcome == "In Progress").alias("in_progress"),
        F.sum(F.col("is_offered").cast("bigint")).alias("_offers"),
    )
    return grouped.select(
        "application_year",
        "application_quarter",
        "total_applicants",
        "successful",
        "unsuccessful",
        "in_progress",
        (F.col("_offers") / F.col("total_applicants")).alias("offer_rate"),
    )


def headcount_flow_by_quarter(employees: DataFrame) -> DataFrame:
    """Hires, exits and net change per calendar quarter, from one scan: each
    line contributes a hire event and an exit event, NULL dates none."""
    events = employees.select(
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("d"), F.lit(1).alias("hire"), F.lit(0).alias("exit")),
                F.struct(F.col("exit_date").alias("d"), F.lit(0).alias("hire"), F.lit(1).alias("exit")),
            )
        ).alias("e")
    ).where(F.col("e.d").isNotNull())
    grouped = events.groupBy(F.year("e.d").alias("year"), F.quarter("e.d").alias("quarter")).agg(
        F.sum(F.col("e.hire").cast("bigint")).alias("hires"), F.sum(F.col("e.exit").cast("bigint")).alias("exits")
    )
    return grouped.withColumn("net_change", F.col("hires") - F.col("exits"))


def risk_by_department(scored_current: DataFrame) -> DataFrame:
    """For current employees with production risk bands: headcount, high-risk
    count and share, and mean probability per department."""
    grouped = scored_current.groupBy("department_type").agg(
        F.count(F.lit(1)).alias("current_headcount"),
        _count_where(F.col("risk_level") == "High Risk").alias("high_risk"),
        F.avg("turnover_probability").alias("mean_probability"),
    )
    return grouped.select(
        "department_type",
        "current_headcount",
        "high_risk",
        (F.col("high_risk") / F.col("current_headcount")).alias("high_risk_share"),
        "mean_probability",
    )


def high_risk_current_employees(scored: DataFrame) -> DataFrame:
    """Current employees in the analysis 'High Risk' band (probability >= 0.7)."""
    return scored.where(
        ~F.col("is_turnover") & (modeling.risk_category("turnover_probability") == "High Risk")
        & F.col("turnover_probability").isNotNull()
    ).select("employee_id", "department_type", "supervisor_name", "tenure_days", "turnover_probability")


def salary_quartiles_by_title(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact applicant count and approximate salary quartiles per job title.

    The quantile sketch is merged map-side, so a very common title costs no
    more memory than a rare one; the absurd salaries a few applicants enter
    move quartiles by at most one rank.
    """
    priced = applicants.where(F.col("desired_salary").isNotNull())
    grouped = priced.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.percentile_approx("desired_salary", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.select(
        "job_title",
        "applicants",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
    )


# Bands of completed trainings for the training-and-turnover report, as
# (label, lowest count, highest count); the last band is open-ended.
TRAINING_BANDS = (("none", 0, 0), ("1-5", 1, 5), ("6-10", 6, 10), ("11-20", 11, 20), ("21+", 21, None))


def training_band(count_col: str = "successful_trainings"):
    c = F.col(count_col)
    expr = None
    for label, low, high in TRAINING_BANDS:
        cond = c >= low if high is None else c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def turnover_by_training_band(profile: DataFrame, training: DataFrame) -> DataFrame:
    """Headcount, leavers and turnover % (2 places, halves to even) per band
    of completed trainings, employees without training in 'none'.

    Successful trainings are counted per employee id first (combined
    map-side), then joined to the profile lines like the profile's own
    training columns; lines without an employee id fall in 'none'.
    """
    completed = (
        training.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum(F.col("is_successful").cast("bigint")).alias("successful_trainings"))
    )
    joined = left_join_on_employee(profile.select("employee_id", "first_name", "last_name", "is_turnover"), [(completed, ("successful_trainings",))])
    banded = joined.withColumn("training_band", training_band()).fillna({"training_band": "none"})
    return turnover_rate_by(banded, "training_band", places=2, leavers_name="leavers")


ENGAGEMENT_SCORES = ("engagement_score", "satisfaction_score", "work_life_balance_score")
PERFORMANCE_MEASURES = ("performance_score_numeric", "current_rating")


def engagement_performance_correlation(turnover_analysis: DataFrame) -> DataFrame:
    """Pearson correlation of each latest-survey score with each performance
    measure, over employee lines that have both, with the number of pairs.

    Reads the turnover mart, where a missing score is NULL; the profile's
    default of 0 would count as a score."""
    surveyed = turnover_analysis.withColumn("performance_score_numeric", rules.performance_ordinal("performance_score"))
    aggs = []
    for s in ENGAGEMENT_SCORES:
        for m in PERFORMANCE_MEASURES:
            both = F.col(s).isNotNull() & F.col(m).isNotNull()
            # corr() itself fails on a constant column.
            spread = F.stddev_pop(F.when(both, F.col(s))) * F.stddev_pop(F.when(both, F.col(m)))
            aggs += [F.try_divide(F.covar_pop(s, m), spread).alias(f"{s}__{m}__r"), F.count(F.when(both, F.lit(1))).alias(f"{s}__{m}__n")]
    stats = surveyed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(s).alias("survey_score"),
            F.lit(m).alias("performance_measure"),
            F.col(f"{s}__{m}__n").alias("n"),
            F.col(f"{s}__{m}__r").alias("correlation"),
        )
        for s in ENGAGEMENT_SCORES
        for m in PERFORMANCE_MEASURES
    ]
    return stats.select(F.inline(F.array(*rows)))


def engagement_trend_by_quarter(surveys: DataFrame) -> DataFrame:
    """Answers and mean scores per calendar quarter of the survey date, over
    every answer (not only each employee's latest); undated answers form
    the NULL quarter."""
    return surveys.groupBy(F.year("survey_date").alias("survey_year"), F.quarter("survey_date").alias("survey_quarter")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.avg("satisfaction_score").alias("avg_satisfaction_score"),
        F.avg("work_life_balance_score").alias("avg_work_life_balance_score"),
        F.avg("overall_wellbeing_score").alias("avg_wellbeing_score"),
    )


def turnover_by_tenure_and_type(profile: DataFrame) -> DataFrame:
    """Headcount, leavers and turnover % (2 places, halves to even) per tenure
    bucket and employee type (exact text; lines without a type left out)."""
    grouped = (
        profile.where(F.col("employee_type").isNotNull())
        .groupBy("tenure_bucket", "employee_type")
        .agg(F.count(F.lit(1)).alias("headcount"), _count_where(F.col("is_turnover")).alias("leavers"))
    )
    return grouped.withColumn("turnover_rate", rounding.ratio_half_even("leavers", "headcount", 2, 100))


def early_leaver_profile(employees: DataFrame) -> DataFrame:
    """Per department and hire year, the share of leavers who left within
    their first year. Leavers without a start date have unknown tenure: they
    form the NULL year, without a rate."""
    hire_year = F.year("start_date").alias("hire_year")
    grouped = employees.where("is_turnover").groupBy("department_type", hire_year).agg(
        F.count(F.lit(1)).alias("leavers"), _count_where(F.col("tenure_years") < 1).alias("early_leavers")
    )
    rate = F.when(F.col("hire_year").isNotNull(), F.col("early_leavers") * 100.0 / F.col("leavers"))
    return grouped.withColumn("early_leaver_rate", rate.cast("double"))


def survey_response_coverage(employees: DataFrame, surveys: DataFrame, as_of) -> DataFrame:
    """Per department, the share of employee lines with a survey answer, and
    with one in the year up to ``as_of``. Answers are reduced to one row per
    employee before they meet the lines."""
    end = dates.date_literal(as_of)
    recent = (F.col("survey_date") > F.add_months(end, -12)) & (F.col("survey_date") <= end)
    answered = surveys.groupBy("employee_id").agg(F.coalesce(F.max(recent), F.lit(False)).alias("recent"))
    lines = left_join_on_employee(
        employees.select("employee_id", "first_name", "last_name", "department_type"), [(answered, ["recent"])]
    )
    grouped = lines.groupBy("department_type").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("recent").alias("surveyed"),
        _count_where(F.col("recent")).alias("surveyed_last_year"),
    )
    return grouped.withColumns(
        {
            "coverage": (F.col("surveyed") * 100.0 / F.col("headcount")).cast("double"),
            "coverage_last_year": (F.col("surveyed_last_year") * 100.0 / F.col("headcount")).cast("double"),
        }
    )


def retention_curve(employees: DataFrame) -> DataFrame:
    """Kaplan-Meier share of each department's staff that stays beyond each
    tenure at which someone left. Current employees leave the risk set at
    their tenure without counting as leavers. The running figures go over
    one row per department and tenure in days."""
    days = (
        employees.where("tenure_days >= 0")
        .groupBy("department_type", "tenure_days")
        .agg(F.count(F.lit(1)).alias("seen"), _count_where(F.col("is_turnover")).alias("leavers"))
    )
    onward = Window.partitionBy("department_type").orderBy("tenure_days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("department_type").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    risk = days.withColumn("at_risk", F.sum("seen").over(onward)).where("leavers > 0")
    all_left = F.max(F.col("leavers") == F.col("at_risk")).over(so_far)
    stayed = F.exp(F.sum(F.log1p(F.greatest(-F.col("leavers") / F.col("at_risk"), F.lit(-1 + 1e-15)))).over(so_far))
    return risk.select(
        "department_type", "tenure_days", "at_risk", "leavers", F.when(all_left, 0.0).otherwise(stayed).alias("retention")
    )
