"""Setting bad raw lines aside, with the reason, so that the rest can be used.

A line is set aside for the first fault found: a date that staging can't
read, a missing value, a value outside its accepted list, or, for employees
and applicants, an id that a later line has too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens import schemas
from tenurelens.functions import dates
from tenurelens.operators.quality import ACCEPTED_VALUES_RULES, NOT_NULL_RULES, UNIQUE_RULES

REASON = "reason"
N_LINES = "n_lines"

#: The date that tells which of several lines with one id is the latest.
LATEST_BY = {schemas.EMPLOYEES: "start_date", schemas.APPLICANTS: "application_date"}


def any_of(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def unreadable_date(df: DataFrame, table: str) -> Column:
    """Whether a line has date text that staging can't read."""
    kinds = schemas.RAW_DATE_COLUMNS[table]
    return any_of([dates.is_unparsable(c, kind) for c, kind in kinds.items() if df.schema[c].dataType == T.StringType()])


def accepted_spelling(column: str, values: tuple) -> Column:
    """A value as its accepted list spells it: outer spaces and the case of A-Z don't matter."""
    if not isinstance(values[0], str):
        return F.col(column)

    def plain(text: Column) -> Column:
        return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)

    spelled = F.col(column)
    for value in values:
        spelled = F.when(plain(F.col(column)) == plain(F.lit(value)), F.lit(value)).otherwise(spelled)
    return spelled


def _accepted(table: str) -> dict[str, tuple]:
    return {c: values for t, c, values in ACCEPTED_VALUES_RULES if t == table}


def line_fault(df: DataFrame, table: str) -> Column:
    """Why a line can't be used whatever the other lines hold; NULL if nothing is wrong with it."""
    outside = [F.col(c).isNotNull() & ~accepted_spelling(c, values).isin(*values) for c, values in _accepted(table).items()]
    return (
        F.when(unreadable_date(df, table), F.lit("unparsable date"))
        .when(any_of([F.col(c).isNull() for c in NOT_NULL_RULES[table]]), F.lit("missing value"))
        .when(any_of(outside), F.lit("unaccepted value"))
    )


def with_accepted_spelling(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns({c: accepted_spelling(c, values) for c, values in _accepted(table).items()})


def repeated_ids(df: DataFrame, table: str) -> DataFrame:
    """Ids on more than one line, for tables whose ids should be unique."""
    key = UNIQUE_RULES[table]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)


def judge_repeated(lines: DataFrame, table: str) -> DataFrame:
    """Distinct lines of repeated ids: how many there are, and how many stay (one per id, of the latest date).

    Equal lines are counted first and an id's latest line is a maximum, so
    neither gathers the lines of one id in one place.
    """
    key, date = UNIQUE_RULES[table], LATEST_BY[table]
    whole = F.struct(*[F.col(c) for c in lines.columns])
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias(N_LINES))
    latest = F.max(F.struct(dates.parse_short_date(date, strict=False), whole.alias("line")))["line"]
    stays = F.col("_latest").eqNullSafe(whole).cast("long")
    return counted.join(lines.groupBy(key).agg(latest.alias("_latest")), key).select(*lines.columns, N_LINES, stays.alias("stay"))
