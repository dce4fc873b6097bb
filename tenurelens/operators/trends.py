"""Turnover over time, engagement around trainings, and what goes with leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions import dates, rules
from tenurelens.operators.marts import left_join_on_employee
from tenurelens.session import checkpointed


def monthly_turnover_rate(employees: DataFrame, as_of) -> DataFrame:
    """Per department and month that ended before ``as_of``: headcount at its
    end, leavers of the twelve months up to it, and those leavers as a
    percentage of the mean headcount at the twelve month ends.

    Lines without a start date, or with an exit before it, are left out.
    Lines are first counted per department and month; the running figures
    go over those counts, with a row of zeros for months without movement.
    """
    lines = employees.where("start_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= start_date)")
    moves = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("hires"), F.lit(0).alias("exits")),
        F.struct(F.col("exit_date").alias("day"), F.lit(0).alias("hires"), F.lit(1).alias("exits")),
    )
    monthly = checkpointed(
        lines.select("department_type", F.inline(moves))
        .where("day IS NOT NULL")
        .groupBy("department_type", F.last_day("day").alias("month_end"))
        .agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
    )
    first = F.lit(monthly.agg(F.min("month_end")).first()[0]).cast("date")
    last = F.last_day(F.add_months(dates.date_literal(as_of), -1))
    months = F.when(first <= last, F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
    calendar = monthly.select("department_type").distinct().select(
        "department_type", F.explode(F.transform(months, F.last_day)).alias("month_end"), F.lit(0).alias("hires"), F.lit(0).alias("exits")
    )
    filled = monthly.where(F.col("month_end") <= last).unionByName(calendar)
    filled = filled.groupBy("department_type", "month_end").agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
    order = Window.partitionBy("department_type").orderBy("month_end")
    year = order.rowsBetween(-11, 0)
    counted = filled.withColumn("headcount", F.sum(F.col("hires") - F.col("exits")).over(order))
    return counted.select(
        "department_type",
        "month_end",
        "headcount",
        F.sum("exits").over(year).alias("leavers_12m"),
        F.try_divide(F.sum("exits").over(year) * F.lit(1200.0), F.sum("headcount").over(year)).alias("turnover_rate_12m"),
    )


def training_engagement_change(training: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per training program: attendances, cost, and the mean engagement score
    on each attendee's last survey day before and first one after the training.

    Trainings and answers are first reduced to one row per employee, day and
    program, so that even an employee with a large share of all lines has
    no more rows than days and programs. One timeline then gives each
    training its neighbouring answers.
    """
    courses = training.groupBy(
        "employee_id", F.unix_date(dates.utc_date("training_date")).alias("day"), "program_name"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost"))
    answers = (
        surveys.where("employee_id IS NOT NULL AND survey_date IS NOT NULL AND engagement_score IS NOT NULL")
        .groupBy("employee_id", F.unix_date("survey_date").alias("day"))
        .agg(F.avg("engagement_score").alias("score"))
    )
    person = Window.partitionBy("employee_id")
    earlier = person.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    later = person.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = F.col("employee_id").isNotNull() & F.col("day").isNotNull()
    timeline = courses.unionByName(answers, allowMissingColumns=True).withColumns(
        {
            "before": F.when(known, F.last("score", ignorenulls=True).over(earlier)),
            "after": F.when(known, F.last("score", ignorenulls=True).over(later)),
        }
    )
    measured = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("n"))

    def mean(value):
        return F.try_divide(F.sum(measured * value), F.sum(measured))

    return timeline.where("n IS NOT NULL").groupBy("program_name").agg(
        F.sum("n").alias("trainings"),
        F.sum("cost").cast("decimal(28,2)").alias("total_cost"),
        F.coalesce(F.sum(measured), F.lit(0)).alias("measured"),
        mean(F.col("before")).alias("avg_before"),
        mean(F.col("after")).alias("avg_after"),
        mean(F.col("after") - F.col("before")).alias("avg_change"),
    )


DRIVERS = (
    "job_title",
    "supervisor_name",
    "business_unit",
    "department_type",
    "division",
    "state",
    "employee_type",
    "pay_zone",
    "classification_type",
    "performance_score",
    "current_rating",
    "gender",
    "race_ethnicity",
    "marital_status",
    "work_life_balance_level",
)


def turnover_driver_ranking(employees: DataFrame, surveys: DataFrame) -> DataFrame:
    """How strongly each attribute goes with leaving, strongest first.

    ``strength`` is the bias-corrected Cramér's V of the attribute's values
    against leaving, which allows for the number of values. The lines are
    read once and counted per attribute and value. The work-life balance
    level comes from the mean of all of an employee's answers.
    """
    balance = surveys.groupBy("employee_id").agg(F.avg("work_life_balance_score").alias("_balance"))
    own = [c for c in DRIVERS if c != "work_life_balance_level"]
    lines = left_join_on_employee(
        employees.select("employee_id", "first_name", "last_name", "is_turnover", *own), [(balance, ["_balance"])]
    ).withColumn("work_life_balance_level", F.when(F.col("_balance").isNotNull(), rules.score_level("_balance")))
    values = [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in DRIVERS]
    cells = checkpointed(
        lines.select("is_turnover", F.inline(F.array(*values)))
        .where("value IS NOT NULL")
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_turnover").alias("left"))
    )
    totals = cells.groupBy("attribute").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"), F.sum("left").alias("all_left")
    )
    expected = F.col("n") * (F.col("all_left") / F.col("n_rows"))
    gap = F.pow(F.col("left") - expected, 2)
    # ``totals`` has one row per attribute.
    squares = cells.join(F.broadcast(totals), "attribute").groupBy("attribute").agg(
        F.sum(F.try_divide(gap, expected) + F.try_divide(gap, F.col("n") - expected)).alias("squares")
    )
    n, r = F.col("n_rows"), F.col("n_values")
    comparable = (r >= 2) & (F.col("all_left") > 0) & (F.col("all_left") < n)
    excess = F.greatest(F.lit(0.0), F.col("chi_square") / n - F.try_divide(r - 1, n - 1))
    most = F.least(r - 1 - F.try_divide(F.pow(r - 1, 2), n - 1), 1 - F.try_divide(F.lit(1), n - 1))
    names = employees.sparkSession.createDataFrame([(c,) for c in DRIVERS], "attribute string")
    ranked = (
        names.join(totals, "attribute", "left")
        .join(squares, "attribute", "left")
        .fillna(0, ["n_rows", "n_values"])
        .withColumn("chi_square", F.when(comparable, F.col("squares")))
        .withColumn("strength", F.when(comparable & (r < n), F.sqrt(F.try_divide(excess, most))))
    )
    return ranked.select("attribute", "n_rows", "n_values", "chi_square", "strength").orderBy(
        F.desc_nulls_last("strength"), "attribute"
    )
