import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tenurelens.functions import dates, rounding, rules


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01-Jan-69", dt.date(2069, 1, 1)),
        ("01-Jan-70", dt.date(1970, 1, 1)),
        ("1-JAN-20", dt.date(2020, 1, 1)),
        ("5-sep-19", dt.date(2019, 9, 5)),
        ("29-Feb-20", dt.date(2020, 2, 29)),
        ("", None),
        (None, None),
    ],
)
def test_short_dates(spark, text, expected):
    assert _one(spark, dates.parse_short_date, text) == expected


def test_short_date_rejects_malformed_text(spark):
    with pytest.raises(Exception):
        _one(spark, dates.parse_short_date, "31-Feb-20")


def test_loader_dates_are_lenient_with_their_own_pivot(spark):
    def lenient(c):
        return dates.parse_short_date(c, pivot=dates.LOADER_PIVOT, strict=False)

    assert _one(spark, lenient, "01-Jan-69") == dt.date(1969, 1, 1)
    assert _one(spark, lenient, "01-Jan-68") == dt.date(2068, 1, 1)
    assert _one(spark, lenient, "31-Feb-20") is None
    assert _one(spark, lenient, "01-Jan-2020x") is None


@pytest.mark.parametrize("text, expected", [("07-10-1969", dt.date(1969, 10, 7)), ("7-3-2023", dt.date(2023, 3, 7)), ("", None)])
def test_day_first_dates(spark, text, expected):
    assert _one(spark, dates.parse_day_first_date, text) == expected


def _years_brute(a: dt.date, b: dt.date) -> int:
    if b >= a:
        n = 0
        while True:
            try:
                nxt = a.replace(year=a.year + n + 1)
            except ValueError:  # 29 February in a non-leap year
                nxt = dt.date(a.year + n + 1, 3, 1)
            if nxt > b:
                return n
            n += 1
    return -_years_brute(b, a)


def test_completed_years_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(1960, 1, 1)
    pairs = [(base + dt.timedelta(rng.randrange(25000)), base + dt.timedelta(rng.randrange(25000))) for _ in range(1500)]
    pairs += [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
              (dt.date(2021, 3, 1), dt.date(2020, 2, 29)), (dt.date(2021, 1, 1), dt.date(2024, 1, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", dates.completed_years("a", "b").alias("y")).collect()
    for r in got:
        assert r["y"] == _years_brute(r["a"], r["b"]), (r["a"], r["b"])


def _half_up(n, d, places, scale):
    x = Fraction(scale * n, d) * 10**places
    q = (abs(x.numerator) * 2 + x.denominator) // (2 * x.denominator)
    return (q if x >= 0 else -q) / 10**places


def _half_even(n, d, places, scale):
    x = Fraction(scale * n, d) * 10**places
    return round(x) / 10**places


def test_rounding_is_exact(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(-5000, 5000), rng.randrange(1, 400)) for _ in range(800)]
    rows += [(23, 160), (201, 200), (1, 8), (1, 32), (3, 8), (-1, 8), (203, 20000)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        "n", "d",
        rounding.ratio_half_up("n", "d", 2, 100).alias("up"),
        rounding.ratio_half_up("n", "d", 2).alias("mean"),
    ).collect()
    for r in out:
        assert r["up"] == _half_up(r["n"], r["d"], 2, 100)
        assert r["mean"] == _half_up(r["n"], r["d"], 2, 1)
    pos = spark.createDataFrame([(abs(n), d) for n, d in rows], "n long, d long")
    for r in pos.select("n", "d", rounding.ratio_half_even("n", "d", 1, 100).alias("e")).collect():
        assert r["e"] == _half_even(r["n"], r["d"], 1, 100)


def test_cohort_rounding_examples(spark):
    df = spark.createDataFrame([(23, 160), (201, 200)], "n long, d long")
    got = df.select(rounding.ratio_half_up("n", "d", 2, 100).alias("p"), rounding.ratio_half_up("n", "d", 2).alias("m")).collect()
    assert got[0]["p"] == 14.38
    assert got[1]["m"] == 1.01


@pytest.mark.parametrize(
    "name, category",
    [
        ("Communication Skills", "Technical"),
        ("Project Management", "Leadership"),
        ("Project Planning", "Project Management"),
        ("  Customer Care", "Customer Service"),
        ("Field SERVICE Procedures", "Customer Service"),
        ("Written Communication", "Communication"),
        ("First Aid", "Other"),
        (None, "Other"),
    ],
)
def test_training_category(spark, name, category):
    assert _one(spark, rules.training_category, name) == category


@pytest.mark.parametrize(
    "phone, expected",
    [
        ("+1-202-555-0101", "2025550101"),
        ("(202)555-0102x34", "202555010234"),
        ("001-202-555-0103", "0012025550103"),
        ("+1 947 555 0136 ext. 13", "947555013613"),
        ("####", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_phone_standardization(spark, phone, expected):
    assert _one(spark, rules.standardize_phone, phone) == expected


def test_rule_tables(spark):
    df = spark.createDataFrame(
        [("Exceeds", "PhD", "Accepted", 2), ("Exceeds ", "Bootcamp", "Declined", 4), (None, None, None, None)],
        "p string, e string, s string, score int",
    )
    got = df.select(
        rules.performance_ordinal("p").alias("p"),
        rules.education_ordinal("e").alias("e"),
        rules.application_outcome("s").alias("o"),
        rules.score_level("score").alias("l"),
        rules.low_score_flag("score").alias("f"),
        rules.tenure_bucket(F.col("score") - 2).alias("b"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (3, 5, "Successful", "Medium", 1, "0-1 years"),
        (0, 0, "Unsuccessful", "High", 0, "1-3 years"),
        (0, 0, "In Progress", "Low", 0, "3+ years"),
    ]


def test_cluster_conf_sizes_partitions():
    from tenurelens.session import cluster_conf

    conf = cluster_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 32768
    assert cluster_conf(1 << 40, 100)["spark.sql.shuffle.partitions"] == "1024"
    assert cluster_conf(1 << 20, 8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.enabled"] == "true"
