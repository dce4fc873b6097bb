"""Employees over time: what was known at each month's end, and every version of their records.

Snapshots are training data for forecasts: a row holds only what had happened
by its date, except for the outcome of the year after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions import dates
from tenurelens.operators.changes import REASON, UPSERT
from tenurelens.operators.marts import left_join_on_employee

OUTCOME = "left_within_12m"


def month_number(date: Column) -> Column:
    """Calendar months counted from year 0, so that neighbours differ by 1."""
    return F.year(date) * 12 + F.month(date)


def employed_month_ends(stg_employees: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every employee line once per month's end before ``as_of`` at which it is employed.

    Adds snapshot_date, tenure_days on that day, and ``left_within_12m``: 1 or
    0 once all twelve calendar months after the snapshot's have ended before
    ``as_of``, until then NULL."""
    end = dates.date_literal(as_of)
    first = F.trunc("start_date", "MM")
    last = F.add_months(F.trunc(F.least(F.coalesce("exit_date", end), end), "MM"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    rows = stg_employees.drop("tenure_days").withColumn("snapshot_date", F.explode(months))
    rows = rows.withColumn("snapshot_date", F.last_day("snapshot_date"))
    ahead = month_number(F.col("exit_date")) - month_number(F.col("snapshot_date"))
    known = F.last_day(F.add_months("snapshot_date", 12)) < end
    left = F.when(ahead.between(1, 12), 1).otherwise(0)
    return rows.withColumns({"tenure_days": F.datediff("snapshot_date", "start_date"), OUTCOME: F.when(known, left)})


def _within_year(month: Column) -> Column:
    """Whether a month number lies in the twelve months that end with the snapshot's, ``_month``."""
    return (month > F.col("_month") - 12) & (month <= F.col("_month"))


def _if_dated(date: str, value: str) -> Column:
    return F.when(F.col(date).isNotNull(), F.struct(date, value))


def month_snapshots(stg_employees: DataFrame, stg_engagement: DataFrame, stg_training: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What was known about each employee line at every month's end.

    Answers are summed up per day and trainings per month before they meet
    the employees, so an employee with very many of them has a short list."""
    # Undated lines give NULL, which the lists leave out: a filter on a staged date would parse its text many times per line.
    answers = (
        stg_engagement.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "survey_date").agg(F.avg("engagement_score").alias("score"))
        .groupBy("employee_id").agg(F.sort_array(F.collect_list(_if_dated("survey_date", "score"))).alias("answers"))
    )
    trainings = (
        stg_training.where(F.col("employee_id").isNotNull())
        .select("employee_id", month_number(dates.utc_date("training_date")).alias("month"))
        .groupBy("employee_id", "month").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("employee_id").agg(F.collect_list(_if_dated("month", "n")).alias("trainings"))
    )
    staff = stg_employees.select("employee_id", "first_name", "last_name", "start_date", "exit_date")
    known = left_join_on_employee(staff, [(answers, ["answers"]), (trainings, ["trainings"])])
    rows = employed_month_ends(known, as_of).withColumn("_month", month_number(F.col("snapshot_date")))
    latest = F.try_element_at(F.filter("answers", lambda a: a["survey_date"] <= F.col("snapshot_date")), F.lit(-1))
    count = F.aggregate("trainings", F.lit(0).cast("long"), lambda total, e: F.when(_within_year(e["month"]), total + e["n"]).otherwise(total))
    return rows.withColumn("_latest", latest).select(
        "employee_id", "snapshot_date", "tenure_days",
        F.col("_latest.survey_date").alias("last_survey_date"), F.col("_latest.score").alias("engagement_score"),
        F.coalesce(count, F.lit(0)).cast("long").alias("trainings_12m"), OUTCOME,
    )


def training_retention_effect(stg_employees: DataFrame, stg_training: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of employees who left within a year, with and without each category of training.

    Each trained snapshot is compared with the untrained ones of the same
    month, department and completed years of service. Only the numbers per
    such group are needed, so no snapshot is joined with another."""
    month = month_number(dates.utc_date("training_date"))
    # Outcomes are known up to the 13th month before the present one: later trainings precede none of them.
    early = F.col("month") <= month_number(dates.date_literal(as_of)) - 13
    # An undated training gives NULL, which the set leaves out.
    categories = (
        stg_training.where(F.col("employee_id").isNotNull()).select("employee_id", month.alias("month"), "training_category")
        .groupBy("employee_id").agg(F.collect_set(F.when(early, F.struct("month", "training_category"))).alias("trainings"))
    )
    staff = stg_employees.select("employee_id", "first_name", "last_name", "start_date", "exit_date", "department_type")
    rows = employed_month_ends(left_join_on_employee(staff, [(categories, ["trainings"])]), as_of).where(F.col(OUTCOME).isNotNull())
    rows = rows.withColumn("_month", month_number(F.col("snapshot_date")))
    taken = F.array_distinct(F.transform(F.filter("trainings", lambda e: _within_year(e["month"])), lambda e: e["training_category"]))
    alike = ["snapshot_date", "department_type", "years"]
    # Each row counts once for its group (under no category) and once per category taken.
    rows = rows.select(
        "snapshot_date", F.coalesce(F.concat(F.lit("="), "department_type"), F.lit("")).alias("department_type"),
        dates.completed_years("start_date", "snapshot_date").alias("years"), OUTCOME,
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(taken, F.array().cast("array<string>")))).alias("training_category"),
    )
    groups = rows.groupBy(*alike, "training_category").agg(F.count(F.lit(1)).alias("n"), F.sum(OUTCOME).alias("left"))
    whole = F.max(F.when(F.col("training_category").isNull(), F.struct("n", "left"))).over(Window.partitionBy(*alike))
    groups = groups.withColumn("_all", whole).where("training_category IS NOT NULL").select(
        "training_category", "n", "left", (F.col("_all.n") - F.col("n")).alias("others"), (F.col("_all.left") - F.col("left")).alias("others_left")
    )
    compared = F.col("others") > 0
    sums = groups.groupBy("training_category").agg(
        F.sum(F.when(compared, F.col("n"))).alias("compared"),
        F.sum(F.when(~compared, F.col("n"))).alias("unmatched"),
        F.sum(F.when(compared, F.col("left"))).alias("trained"),
        F.sum(F.when(compared, F.col("n") * F.col("others_left") / F.col("others"))).alias("untrained"),
    )
    return (
        stg_training.select("training_category").distinct().join(sums, "training_category", "left")
        .fillna(0, ["compared", "unmatched"])
        .withColumns({
            "left_trained": F.try_divide("trained", "compared"),
            "left_untrained": F.try_divide("untrained", "compared"),
        })
        .select(
            "training_category", "compared", "unmatched", "left_trained", "left_untrained",
            (F.col("left_trained") - F.col("left_untrained")).alias("difference"),
        )
    )


def record_history(employees: DataFrame, judged: DataFrame) -> DataFrame:
    """Every version of each employee's record, with the numbers of the changes that began and ended it.

    ``judged`` has the change lines with the reason why one can't be applied.
    After an upsert, exactly its line is valid; after a deletion, none. So
    whether a change alters anything follows from the one before it, or from
    the exported lines if it is the first."""
    line = F.struct(*[F.col(c) for c in employees.columns])
    exported = employees.where(F.col("emp_id").isNotNull()).distinct()
    first = exported.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_n"), F.max(line).alias("_exported"))
    order = Window.partitionBy("emp_id").orderBy("change_no")
    steps = (
        judged.where(F.col(REASON).isNull()).select("emp_id", "change_no", "change_type", line.alias("_line")).distinct()
        .join(first, "emp_id", "left")
        .withColumns({
            "_nth": F.row_number().over(order),
            "_before": F.lag(F.when(F.col("change_type") == UPSERT, F.col("_line"))).over(order),
        })
    )
    valid = F.when(F.col("_nth") > 1, F.col("_before")).when(F.col("_n") == 1, F.col("_exported"))
    alters = (F.col("change_type") != UPSERT) | valid.isNull() | ~F.col("_line").eqNullSafe(valid)
    steps = steps.where(alters).withColumn("valid_to", F.lead("change_no").over(order))
    began = steps.where(F.col("change_type") == UPSERT).select("_line.*", F.col("change_no").alias("valid_from"), "valid_to")
    ended = steps.groupBy("emp_id").agg(F.min("change_no").alias("valid_to"))
    none = F.lit(None).cast("long").alias("valid_from")
    return exported.join(ended, "emp_id", "left").select(*employees.columns, none, "valid_to").unionByName(began)
