"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} rows differ\nspark only: {only_a}\nsql only: {only_b}")
