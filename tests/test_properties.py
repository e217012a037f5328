"""Property checks of the text rules against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwindow.functions import lenient_count, parse_event_time

# Generated count texts and times, made up for the test.
_numbers = st.one_of(
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, places=3).map(str),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(-999, 999), st.integers(0, 6)),
    st.sampled_from(["x", "NaN", "", "Infinity", "-", "1,000", "0x10", "7.0", " 12", "12 "]),
)


def _expected_count(text: str) -> int:
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return 0
    if not value.is_finite():
        return 0
    return int(value)  # int() truncates toward zero


@settings(max_examples=1, deadline=None)
@given(st.lists(_numbers, min_size=50, max_size=200))
def test_lenient_count_truncates_toward_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = {r.c: r.v for r in df.select("c", lenient_count("c").alias("v")).collect()}
    assert got == {t: _expected_count(t) for t in texts}


_stamps = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(_stamps, min_size=50, max_size=200))
def test_event_time_parse_round_trips(spark, stamps):
    texts = [s.strftime("%Y-%m-%d %H:%M:%S UTC") for s in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    secs = F.unix_seconds(parse_event_time("t")).alias("s")
    got = {r.t: r.s for r in df.select("t", secs).collect()}
    for s, t in zip(stamps, texts):
        want = int(s.replace(microsecond=0, tzinfo=dt.timezone.utc).timestamp())
        assert got[t] == want
