"""Property tests of the typing rules against Python's decimal and calendar arithmetic."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.functions import try_date, try_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?")

NUMBER_TEXT = st.one_of(
    st.builds(
        lambda pad1, sign, whole, frac, exp, pad2: f"{pad1}{sign}{whole}{frac}{exp}{pad2}",
        st.sampled_from(["", " ", "  ", "\t"]),
        st.sampled_from(["", "+", "-"]),
        st.from_regex(r"[0-9]{0,6}", fullmatch=True),
        st.sampled_from(["", ".", ".5", ".25", ".49", ".51"]),
        st.sampled_from(["", "e2", "E-1", "e+3", "e"]),
        st.sampled_from(["", " ", "x"]),
    ),
    st.text(alphabet="0123456789.,e-+ £", max_size=6),
)
DATE_TEXT = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}",
    st.integers(1900, 2040),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from(["", " 00:00", " 12:30:45", "T00:00", " 00", " junk"]),
)


def _expected_number(text: str):
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= 38 else None


def _expected_date(text: str):
    m = DATE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=60, max_size=60))
def test_numbers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(try_number("v")).collect()]
    assert got == [_expected_number(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=60, max_size=60))
def test_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(try_date("v")).collect()]
    assert got == [_expected_date(t) for t in texts]
