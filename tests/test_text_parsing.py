"""Edge cases of the free-text parsers, on small rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlens.functions import text


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(fn(F.col("v")).alias("out")).collect()[0]["out"]


@pytest.mark.parametrize("value, expected", [
    ("Accepted on 6 Mar", 1), ("ACCEPTANCE", 1), ("   rejected 20 Mar", 0),
    (" Rejected", 0), ("Interview on 2 Feb", None), ("Not accepted", None), (None, None),
])
def test_outcome(spark, value, expected):
    assert _one(spark, value, text.outcome) == expected


@pytest.mark.parametrize("value, expected", [
    ("GPA 3.80", 3.8), ("4.00", 4.0), ("1.9/4.0", 4.0), ("92.5", 2.5), ("4.33", None),
    ("1.90", None), ("85", None), ("4", None), ("NaN", None), ("n/a", None), (None, None),
])
def test_bounded_gpa(spark, value, expected):
    assert _one(spark, value, text.bounded_gpa) == expected


@pytest.mark.parametrize("value, expected", [
    ("GRE 325", 325.0), ("gre v 160", 160.0), ("GRE 1450", 145.0), ("GRE AW 4.50", None),
    ("325", None), ("", None), (None, None), ("GRE 321 | GRE V 158", 321.0),
])
def test_gre_total(spark, value, expected):
    assert _one(spark, value, text.gre_total) == expected


@pytest.mark.parametrize("value, expected", [
    ("Fall 2026", 2026), ("F16", 2016), ("s09", 2009), ("F99", 2099), ("2020-21", 2020),
    ("Fall 16", None), ("F165", None), ("Fall", None), (None, None),
])
def test_season_year(spark, value, expected):
    assert _one(spark, value, text.season_year) == expected


@pytest.mark.parametrize("value, expected", [
    ("24,478", 24478.0), (" 628 ", 628.0), ("n/a", None), ("—", None), ("", None),
    ("approx. 900", None), (None, None),
])
def test_grouped_number(spark, value, expected):
    assert _one(spark, value, text.grouped_number) == expected


def test_strip_handles_no_break_space(spark):
    assert _one(spark, "  University of X  ", text.strip_unicode) == "University of X"


def test_round_half_even(spark):
    assert _one(spark, 6.25, lambda c: text.round_half_even(c, 1), "double") == 6.2
    assert _one(spark, 100.0 / 32, lambda c: text.round_half_even(c, 2), "double") == 3.12


def test_fixed_decimals_round_the_exact_double(spark):
    from pyspark.sql import functions as F

    from admitlens.functions.text import fixed_decimals
    # Made-up values near two-, one- and four-decimal ties, plus ordinary ones.
    vals = [3.395, 3.405, 2.675, 1.005, 0.125, 0.375, 57.05, 0.71235, 0.5, 10.0 / 3, 12345.678,
            None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for digits in (1, 2, 4):
        got = [r[0] for r in df.select(fixed_decimals("v", digits)).collect()]
        want = [None if v is None else f"{v:.{digits}f}" for v in vals]
        assert got == want, digits
    assert df.select(fixed_decimals(F.lit(7.0), 0)).first()[0] == "7"
