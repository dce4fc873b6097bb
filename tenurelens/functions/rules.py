"""Rule tables that classify single values.

In every rule list the first match wins, and NULL falls through to the
default. Text comparisons are exact unless a rule says otherwise: the raw
exports carry variants such as ``'fully meets'`` or ``'Passed '`` that the
business rules deliberately do not recognise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenure_bucket(years) -> Column:
    """Tenure in completed years to a band; a NULL tenure lands in '3+ years'."""
    y = _col(years)
    return F.when(y < 1, "0-1 years").when(y < 3, "1-3 years").otherwise("3+ years")


def score_level(score) -> Column:
    """A 1-5 survey score to 'High' (>= 4), 'Medium' (>= 2) or 'Low' (else, NULL too)."""
    s = _col(score)
    return F.when(s >= 4, "High").when(s >= 2, "Medium").otherwise("Low")


def low_score_flag(score) -> Column:
    """1 when a survey score is 2 or less, else 0 (NULL gives 0)."""
    return F.when(_col(score) <= 2, 1).otherwise(0)


def engagement_risk_level(risk_score) -> Column:
    """Number of low scores to a risk level."""
    r = _col(risk_score)
    return F.when(r >= 2, "High Risk").when(r == 1, "Medium Risk").otherwise("Low Risk")


# Performance review text to an ordinal; anything else scores 0.
PERFORMANCE_SCORES = {"Exceeds": 3, "Fully Meets": 2, "Partially Meets": 1}


def performance_ordinal(text) -> Column:
    t = _col(text)
    expr = None
    for label, rank in PERFORMANCE_SCORES.items():
        expr = F.when(t == label, rank) if expr is None else expr.when(t == label, rank)
    return expr.otherwise(0)


def flag(condition: Column) -> Column:
    """A 0/1 integer flag that is 0, never NULL, when the condition is NULL."""
    return F.when(condition, 1).otherwise(0)


# Outcomes that count as a successful training.
SUCCESSFUL_OUTCOMES = ("Completed", "Passed")

# Program-name keywords to training categories, in priority order; matched
# case-insensitively as substrings. Names matching none are 'Other'.
TRAINING_CATEGORY_RULES = (
    (("technical", "skill"), "Technical"),
    (("leadership", "management"), "Leadership"),
    (("customer", "service"), "Customer Service"),
    (("communication",), "Communication"),
    (("project",), "Project Management"),
)
OTHER_CATEGORY = "Other"


def training_category(program_name) -> Column:
    name = F.lower(_col(program_name))
    expr = None
    for keywords, category in TRAINING_CATEGORY_RULES:
        cond = None
        for k in keywords:
            c = name.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(OTHER_CATEGORY)


# Education text to an ordinal; anything else is 0.
EDUCATION_LEVELS = (
    ("High School", 1),
    ("Associate's Degree", 2),
    ("Bachelor's Degree", 3),
    ("Master's Degree", 4),
    ("PhD", 5),
)


def education_ordinal(text) -> Column:
    t = _col(text)
    expr = None
    for level, rank in EDUCATION_LEVELS:
        expr = F.when(t == level, rank) if expr is None else expr.when(t == level, rank)
    return expr.otherwise(0)


def application_outcome(status) -> Column:
    s = _col(status)
    return (
        F.when(s.isin("Offered", "Accepted"), "Successful")
        .when(s.isin("Rejected", "Declined"), "Unsuccessful")
        .otherwise("In Progress")
    )


def standardize_phone(phone) -> Column:
    """Drop one leading '+1', then every non-digit; an empty result is NULL.
    A '001' international prefix and extension digits are kept."""
    p = F.regexp_replace(_col(phone), r"^\+1", "")
    digits = F.regexp_replace(p, r"[^0-9]", "")
    return F.nullif(digits, F.lit(""))
