"""Bringing the employee table up to date from change lines.

A change line carries a number, a type (``upsert`` or ``delete``) and the
whole employee line as it is after the change. Lines arrive in any order and
may repeat; the applicable line with the greatest number decides what
becomes of an employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens import schemas
from tenurelens.functions import dates

UPSERT, DELETE = "upsert", "delete"
REASON = "quarantine_reason"


def judge_changes(changes: DataFrame) -> DataFrame:
    """Every change line with the reason why it can't be applied, NULL if it can.

    Two different lines for the same employee and number contradict each
    other, so neither is applied.
    """
    line = F.struct(*changes.columns)
    disputed = (
        changes.where(F.col("emp_id").isNotNull() & F.col("change_no").isNotNull())
        .groupBy("emp_id", "change_no")
        .agg(F.min(line).alias("_first"), F.max(line).alias("_last"))
        .where(~F.col("_first").eqNullSafe(F.col("_last")))
        .select("emp_id", "change_no", F.lit(True).alias("_disputed"))
    )
    reason = (
        F.when(F.col("change_no").isNull(), "no change number")
        .when(F.col("emp_id").isNull(), "no employee id")
        .when(F.col("change_type").isNull() | ~F.col("change_type").isin(UPSERT, DELETE), "unknown change type")
    )
    for column, kind in schemas.RAW_DATE_COLUMNS[schemas.CHANGES].items():
        reason = reason.when(dates.is_unparsable(column, kind), f"unreadable {column}")
    reason = reason.when(F.col("_disputed"), "contradicts another line with its number")
    judged = changes.join(disputed, ["emp_id", "change_no"], "left")
    return judged.select(*changes.columns, reason.alias(REASON))


def apply_changes(employees: DataFrame, judged: DataFrame) -> DataFrame:
    """The employee lines after all applicable changes.

    The deciding line replaces all lines of its employee, adds a new
    employee, or removes one. Other lines, those without an id included, stay
    as they are. Applying the same changes again changes nothing.
    """
    deciding = (
        judged.where(F.col(REASON).isNull())
        .groupBy("emp_id")
        .agg(F.max(F.struct("change_no", "change_type", F.struct(*employees.columns).alias("line"))).alias("_last"))
    )
    untouched = employees.join(deciding.select("emp_id"), "emp_id", "left_anti").select(employees.columns)
    return untouched.unionByName(deciding.where(F.col("_last.change_type") == UPSERT).select("_last.line.*"))
