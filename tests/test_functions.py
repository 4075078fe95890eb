import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import plan_text

from courtside.functions import (
    age_at_year,
    age_band,
    career_duration,
    clock_to_minutes,
    is_blank,
    parse_birth_date,
    strip_marker,
    to_int,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def results(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strip_marker_removes_every_star_and_nothing_else(spark):
    # Made-up names for this test.
    df = one_column(spark, ["Ada Stone*", "*Ben* ", "Cy", None, "Deé*"])
    assert results(df, strip_marker("v")) == ["Ada Stone", "Ben ", "Cy", None, "Deé"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("March 4, 1971", dt.date(1971, 3, 4)),
        ("December 31, 1983", dt.date(1983, 12, 31)),
        ("March 04, 1971", dt.date(1971, 3, 4)),
        ("February 29, 1988", dt.date(1988, 2, 29)),
        ("February 30, 1988", None),
        ("Mar 4, 1971", None),
        ("march 4, 1971", None),
        ("1971-03-04", None),
        (" March 4, 1971", None),
        ("March 4, 1971 ", None),
        ("March 4,1971", None),
        ("March 4, 19710", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_birth_date(spark, text, expected):
    assert results(one_column(spark, [text]), parse_birth_date("v")) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12),
        ("12.7", 12),
        ("-3.9", -3),
        ("+6", 6),
        (" 5 ", 5),
        (".5", 0),
        ("5.", 5),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("-2147483649", None),
        ("99999999999999999999999999", None),
        ("1e2", None),
        ("NaN", None),
        ("Did Not Play", None),
        ("", None),
        (None, None),
    ],
)
def test_to_int_truncates_and_never_throws(spark, text, expected):
    assert results(one_column(spark, [text]), to_int("v")) == [expected]


def test_to_int_accepts_numbers(spark):
    df = one_column(spark, [1990, 3_000_000_000, None], "bigint")
    assert results(df, to_int("v")) == [1990, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("35:30", 35.5),
        ("0:45", 0.75),
        ("6:00", 6.0),
        ("1:02:30", 1.5),
        ("12:75", 13.25),
        ("240", None),
        ("35", None),
        ("", None),
        ("Did Not Play", None),
        (":30", None),
        ("35:", None),
        ("35:30\n", None),
        (None, None),
    ],
)
def test_clock_to_minutes(spark, text, expected):
    assert results(one_column(spark, [text]), clock_to_minutes("v")) == [expected]


def test_is_blank(spark):
    df = one_column(spark, [None, "", "   ", " x", "unknown"])
    assert results(df, is_blank("v")) == [True, True, True, False, False]


def test_career_arithmetic(spark):
    df = spark.createDataFrame(
        [(1990, 2003, dt.date(1968, 3, 14)), (2001, 2001, dt.date(1982, 7, 4)), (2010, 2005, None)],
        "s int, e int, b date",
    )
    out = df.select(
        career_duration("s", "e").alias("d"),
        age_at_year("s", "b").alias("a0"),
        age_at_year("e", "b").alias("a1"),
    ).collect()
    assert [tuple(r) for r in out] == [(13, 22, 35), (0, 19, 19), (-5, None, None)]


def test_age_band_rounds_down_including_negatives(spark):
    df = one_column(spark, [0, 4, 5, 22, 35, -1, -5, -6, None], "int")
    assert results(df, age_band("v", 5)) == [0, 0, 5, 20, 35, -5, -5, -10, None]
    assert dict(df.select(age_band("v")).dtypes)[df.select(age_band("v")).columns[0]] == "int"


def test_functions_stay_jvm_side(spark):
    df = one_column(spark, ["35:30"]).select(clock_to_minutes("v"), to_int(F.lit("3")))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
