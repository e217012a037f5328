"""Column functions: time parsing and formatting, lenient counts, the wire codec."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwindow.functions import (
    decode_event,
    decode_fields,
    encode_event,
    lenient_count,
    parse_any_event_time,
    parse_event_time,
    parse_window_text,
    thousands,
    utc_iso_stamp,
    utc_text,
    window_label,
)
from shopwindow.schemas import DECODED_FIELDS

UTC = dt.timezone.utc


def _epoch(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_event_time_accepts_only_the_utc_form(spark):
    texts = ["2021-03-05 10:00:00 UTC", "2021-03-05 10:59:59 UTC", "2026-02-30 10:00:00 UTC",
             "2026-02-30 25:61:00 UTC", "0000-00-00 00:00:00 UTC", "2021-03-05 10:00:00 utc",
             "2021-03-05 10:00:00 GMT", "2021-03-05 10:00:00 PST", " 2021-03-05 10:00:00 UTC",
             "2021-03-05 10:00:00 UTC ", "2021-3-5 10:00:00 UTC", "2021-03-05T10:00:00Z",
             "5/3/21\t10:10:00\tUTC", "", "N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", F.unix_seconds(parse_event_time("t")).alias("ts")).collect()}
    assert got["2021-03-05 10:00:00 UTC"] == 1614938400
    assert got["2021-03-05 10:59:59 UTC"] == 1614938400 + 3599
    others = [t for t in texts if t not in ("2021-03-05 10:00:00 UTC", "2021-03-05 10:59:59 UTC")]
    assert all(got[t] is None for t in others)


def test_parsing_and_formatting_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2021-03-05 23:30:00 UTC", "2021-03-05 23:00:00")], "e string, w string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                F.unix_seconds(parse_event_time("e")).alias("e"),
                utc_text(parse_window_text("w")).alias("w_again"),
                window_label(parse_window_text("w"),
                             parse_window_text("w") + F.expr("INTERVAL 1 HOUR")).alias("label"),
                utc_iso_stamp(parse_event_time("e")).alias("stamp")).first()
            assert row.e == 1614987000
            assert row.w_again == "2021-03-05 23:00:00"
            assert row.label == "23:00 - 00:00"
            assert row.stamp == "2021-03-05T23:30:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wrapped_form_reads_day_first_two_digit_years(spark):
    df = spark.createDataFrame([("5/3/21\t10:00:00\tUTC",), ("24/3/26\t23:40:37\tUTC",),
                                ("2021-03-05 10:00:00 UTC",), ("5/3/21 10:00:00 UTC",)], "t string")
    got = [r.s for r in df.select(F.unix_seconds(parse_any_event_time("t")).alias("s")).collect()]
    assert got[0] == 1614938400
    assert got[1] == int(dt.datetime(2026, 3, 24, 23, 40, 37, tzinfo=UTC).timestamp())
    assert got[2] == 1614938400
    assert got[3] is None


def test_lenient_count(spark):
    cases = {"3.7": 3, "-3.7": -3, "1e2": 100, "7.0": 7, " 12": 12, "12 ": 12, "x": 0, "NaN": 0,
             "": 0, "Infinity": 0, "42": 42, "9007199254740993": 9007199254740993}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", lenient_count("c").alias("v")).collect()}
    assert got == cases


def test_thousands(spark):
    df = spark.createDataFrame([(0,), (999,), (1234567,)], "n long")
    assert [r.t for r in df.select(thousands("n").alias("t")).collect()] == ["0", "999", "1,234,567"]


def test_encode_then_decode_keeps_what_the_counter_reads(spark):
    rows = [("2021-03-05 10:00:00 UTC", "view", 7, 1999999999999999999, 1),
            ("5/3/21\t10:10:00\tUTC", "view", None, None, 2),
            (None, "cart", 8, 3, None)]
    df = spark.createDataFrame(rows, "event_time string, event_type string, product_id long, "
                                     "category_id long, user_id long")
    encoded = df.select(encode_event().alias("value"))
    texts = [bytes(r.value).decode("utf-8") for r in encoded.collect()]
    assert '"category_id":1999999999999999999' in texts[0]
    assert "product_id" not in texts[1] and "event_time" not in texts[2]
    decoded = encoded.select(decode_fields(F.col("value").cast("string")).alias(*DECODED_FIELDS))
    got = [tuple(r) for r in decoded.collect()]
    assert got == [("2021-03-05 10:00:00 UTC", "view", "7", "1"),
                   ("5/3/21\t10:10:00\tUTC", "view", None, "2"),
                   (None, "cart", "8", None)]


# Payloads below are made up for the test: valid, escaped, truncated and non-object JSON.
PAYLOADS = [
    ('{"event_time": "2021-03-05 10:00:00 UTC", "event_type": "view", "product_id": 7}',
     ("2021-03-05 10:00:00 UTC", "view", "7", None)),
    ('{"event_type": "\\u0076iew", "product_id": "77", "extra": [1, 2]}', (None, "view", "77", None)),
    ('{"Event_type": "view", "product_id": null}', (None, None, None, None)),
    ('{"event_time": "2021-03-05 10:00:00 UTC", "event_type": "view", "product_id": 7, "cat',
     (None, None, None, None)),
    ('[{"event_type": "view"}]', (None, None, None, None)),
    ('"view"', (None, None, None, None)),
    ("123", (None, None, None, None)),
    ("not json", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
]


@pytest.mark.parametrize("payload,expected", PAYLOADS)
def test_decoders_agree_on_awkward_payloads(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "p string")
    by_generator = tuple(df.select(decode_fields("p").alias(*DECODED_FIELDS)).first())
    struct = df.select(decode_event("p").alias("m")).first().m
    by_struct = tuple(struct) if struct is not None else (None, None, None, None)
    assert by_generator == expected
    assert by_struct == expected


def test_numbers_keep_their_digits_and_payloads_end_where_they_should(spark):
    # Payloads made up for the test, some damaged on purpose.
    good = {'{"product_id": 1.10, "user_id":-2.50e+03 ,"event_type":"at 1.10, 2.0}"}': ("1.10", "-2.50e+03", "at 1.10, 2.0}"),
            '{"n":[1.0,{"a":2.00}],"product_id":7}': ("7", None, None), '{"user_id":12345678901234567890123}': (None, "12345678901234567890123", None)}
    bad = ['{"product_id":01.5}', '{"product_id":1.}', '{"product_id":1.5}]', '{"product_id":1},{"product_id":1}]', "[{}]", "3", "null"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select(decode_event("t").alias("m")).collect()
    assert [tuple(r["m"][c] for c in ("product_id", "user_id", "event_type")) for r in rows[:3]] == list(good.values())
    assert all(r["m"] is None for r in rows[3:])


def test_no_count_form_rounds_up(spark):
    texts = {"1.9999999999999999999e0": 1, ".9999999999999999999": 0, "-.9999999999999999999": 0, "19.99999999999999999999e-1": 1,
             "1.5e3": 1500, "+7.9": 7}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_count("t")).collect()
    assert {r[0]: r[1] for r in found} == texts
