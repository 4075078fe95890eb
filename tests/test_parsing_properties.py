"""Parsing functions against plain-Python versions of the same rules, on generated text."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.functions import clock_to_minutes, to_int

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DECIMAL_TEXT = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")
CLOCK = re.compile(r"([0-9]+):(?:.*:)?([0-9]+)", re.DOTALL)


def int_by_hand(text):
    if text is None or not DECIMAL_TEXT.fullmatch(text):
        return None
    try:
        value = int(Decimal(text.strip()))
    except InvalidOperation:
        return None
    return value if INT_MIN <= value <= INT_MAX else None


def minutes_by_hand(text):
    if text is None:
        return None
    m = CLOCK.fullmatch(text)
    if not m:
        return None
    return int(m.group(1)) + int(m.group(2)) / 60.0


numberish = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. e", max_size=12),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-1e12, max_value=1e12).map(str),
    st.sampled_from(["Did Not Play", "", "  ", "12 ", " -0.5", "007", "+", "-", "."]),
)

clockish = st.one_of(
    st.none(),
    st.text(alphabet="0123456789: ab", max_size=10),
    st.tuples(st.integers(0, 60), st.integers(0, 99)).map(lambda t: f"{t[0]}:{t[1]:02d}"),
    st.sampled_from(["240", "1:02:30", ":30", "35:", "Did Not Play", ""]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=60))
def test_to_int_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_int("v")).collect()]
    assert got == [int_by_hand(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(clockish, min_size=1, max_size=60))
def test_clock_to_minutes_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clock_to_minutes("v")).collect()]
    expected = [minutes_by_hand(v) for v in values]
    assert [None if g is None else round(g, 9) for g in got] == [
        None if e is None else round(e, 9) for e in expected
    ]
