"""Parsing of the exports' date text and calendar arithmetic.

Two text formats occur:

* *short*: ``day-Mon-yy`` such as ``05-Sep-19``, ``5-Sep-19`` or ``05-SEP-19``;
* *day-first*: ``day-month-yyyy`` such as ``07-10-1969`` or ``7-3-2023``.

Spark reads a two-digit year as 20xx, so years at or above a pivot are moved
back a century. Warehouse staging uses the pivot 70 (``70``-``99`` are 19xx);
the stand-alone loader uses 69. Text in any other form, such as ``005-Sep-19``
or `` 5-Sep-19``, is no date. Empty and NULL text give NULL. Staging is
strict: text that is present but does not parse raises an error, because a
silently dropped hire date would corrupt tenure. The loader is lenient and
turns such text into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Per format: the exact form of its text, and the pattern that reads it.
FORMATS = {
    "short": (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z", "d-MMM-yy"),
    "day_first": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
}

WAREHOUSE_PIVOT = 70
LOADER_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_text(c, kind: str) -> Column:
    """The date that text in exactly the given format names, two-digit years as 20xx; NULL for any other text.

    The form is tested on its own, because Spark's patterns also take signs and extra digits.
    """
    form, pattern = FORMATS[kind]
    return F.when(_col(c).rlike(form), F.try_to_date(_col(c), pattern))


def _strict(text: Column, parsed: Column, what: str) -> Column:
    bad = text.isNotNull() & (text != F.lit("")) & parsed.isNull()
    message = F.concat(F.lit(f"unparsable {what} date text: '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)


def century_pivot(parsed: Column, pivot: int = WAREHOUSE_PIVOT) -> Column:
    """Move a date read from a two-digit year (as 20xx) back a century when
    the year is at or above the pivot."""
    return F.when(F.year(parsed) >= 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)


def finish_parsed(text: Column, parsed: Column, kind: str, pivot: int = WAREHOUSE_PIVOT, strict: bool = True) -> Column:
    """Complete a plain parse of ``text``: pivot two-digit years of short
    text, and under ``strict`` raise on text that was present but unparsable."""
    value = century_pivot(parsed, pivot) if kind == "short" else parsed
    return _strict(text, value, kind.replace("_", "-")) if strict else value


def parse_short_date(c, pivot: int = WAREHOUSE_PIVOT, strict: bool = True) -> Column:
    """``day-Mon-yy`` text to a date; two-digit years >= ``pivot`` are 19xx."""
    text = _col(c)
    return finish_parsed(text, read_text(text, "short"), "short", pivot, strict)


def parse_day_first_date(c, strict: bool = True) -> Column:
    """``day-month-yyyy`` text to a date."""
    text = _col(c)
    return finish_parsed(text, read_text(text, "day_first"), "day_first", strict=strict)


def is_unparsable(c, kind: str) -> Column:
    """Whether text is present but no calendar date in exactly its column's form."""
    text = _col(c)
    return text.isNotNull() & (text != "") & read_text(text, kind).isNull()


def as_date(c, kind: str, pivot: int = WAREHOUSE_PIVOT, strict: bool = True) -> Column:
    """Parse date text of the given kind; a column that is already a date
    (as written by the stand-alone loader) passes through unchanged."""
    if kind == "short":
        return parse_short_date(c, pivot, strict)
    if kind == "day_first":
        return parse_day_first_date(c, strict)
    raise ValueError(f"unknown date format kind: {kind}")


def utc_midnight(d) -> Column:
    """The instant of midnight UTC at the start of date ``d``."""
    d = _col(d)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def date_literal(d) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def completed_years(start, end) -> Column:
    """Whole years from ``start`` to ``end``.

    The year difference, minus one when ``end``'s month and day come before
    ``start``'s. When ``end`` precedes ``start`` the result is minus the
    completed years from ``end`` to ``start``. NULL if either date is NULL.
    """
    s, e = _col(start), _col(end)

    def forward(a: Column, b: Column) -> Column:
        before = (F.month(b) < F.month(a)) | (
            (F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a))
        )
        return F.year(b) - F.year(a) - F.when(before, 1).otherwise(0)

    return F.when(e >= s, forward(s, e)).otherwise(-forward(e, s)).cast("int")


def clean_short_dates(df, columns, pivot: int = WAREHOUSE_PIVOT, strict: bool = True):
    """Replace each listed column of short date text by its date."""
    return df.withColumns({c: parse_short_date(F.col(c), pivot, strict) for c in columns})


def clean_numeric_dates(df, columns, strict: bool = True):
    """Replace each listed column of day-first date text by its date."""
    return df.withColumns({c: parse_day_first_date(F.col(c), strict) for c in columns})


def coerce_dates(df, formats: dict, pivot: int = LOADER_PIVOT):
    """Lenient parsing of the listed columns (name -> 'short' or 'day_first')
    that are present; bad text becomes NULL. Two-digit years use ``pivot``."""
    return df.withColumns(
        {c: as_date(F.col(c).cast("string"), kind, pivot, strict=False) for c, kind in formats.items() if c in df.columns}
    )
