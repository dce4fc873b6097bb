"""Exact rounding of ratios of integers.

Rates and means in the marts are ratios of counts and integer sums. Rounding
their double approximation can land on the wrong side of a half (100 * 23 /
160 is 14.375 exactly but slightly below it as a double). These helpers round
the exact rational value with integer arithmetic and only then turn it into a
double, so results do not depend on floating-point noise.

They take SQL expressions (column names or expressions as text) because Spark
exposes integral division only through SQL ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: str, denominator: str, places: int = 2, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded to ``places`` decimals,
    halves away from zero. NULL when the numerator is NULL or the denominator
    is NULL or zero."""
    unit = 10**places
    n = f"(cast({numerator} as bigint) * {scale * unit})"
    d = f"cast({denominator} as bigint)"
    q = f"((2 * abs({n}) + {d}) div (2 * {d}))"
    expr = (
        f"case when {d} is null or {d} = 0 or {n} is null then null "
        f"when {n} < 0 then -{q} else {q} end"
    )
    return (F.expr(expr).cast("double") / F.lit(float(unit))).cast("double")


def ratio_half_even(numerator: str, denominator: str, places: int = 2, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` for a non-negative numerator and a
    positive denominator, rounded to ``places`` decimals with halves to even."""
    unit = 10**places
    n = f"(cast({numerator} as bigint) * {scale * unit})"
    d = f"cast({denominator} as bigint)"
    q = f"({n} div {d})"
    r = f"({n} - {q} * {d})"
    expr = (
        f"case when {d} is null or {d} = 0 or {n} is null then null "
        f"when 2 * {r} > {d} then {q} + 1 "
        f"when 2 * {r} = {d} and {q} % 2 = 1 then {q} + 1 "
        f"else {q} end"
    )
    return (F.expr(expr).cast("double") / F.lit(float(unit))).cast("double")
