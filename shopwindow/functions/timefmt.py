"""Event-time parsing and UTC formatting that never depends on the session zone.

Parsing reads the zone from the text itself, and formatting works from epoch
seconds, so a session set to any zone gives the same instants and the same text.
Every expression here is a built-in, code-generated Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwindow.functions.util import as_col

# Text shapes accepted for event times and stored window bounds.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"
WRAPPED_TIME_SHAPE = r"^\d{1,2}/\d{1,2}/\d{2}\t\d{2}:\d{2}:\d{2}\tUTC$"
WRAPPED_TIME_PATTERN = "d/M/yy\tHH:mm:ss\tz"

_SECONDS_PER_DAY = 86400


def parse_event_time(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' to a timestamp; null for any other text.

    The zone must be the literal ``UTC``; impossible dates and other shapes give
    null rather than an error, in ANSI mode too.
    """
    text = as_col(text)
    # A length and suffix test is far cheaper per row than a regex; the strict
    # pattern then rejects every other shape inside those 23 characters.
    shaped = (F.length(text) == 23) & text.endswith(" UTC")
    return F.when(shaped, F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def parse_wrapped_time(text) -> Column:
    """'d/M/yy<TAB>HH:mm:ss<TAB>UTC' (the wrapped export form) to a timestamp."""
    text = as_col(text)
    return F.when(text.rlike(WRAPPED_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(WRAPPED_TIME_PATTERN)))


def parse_any_event_time(text) -> Column:
    """Either the normal or the wrapped event-time form; null for anything else."""
    return F.coalesce(parse_event_time(text), parse_wrapped_time(text))


def parse_window_text(text) -> Column:
    """Stored window-bound text 'yyyy-MM-dd HH:mm:ss', read as a UTC instant."""
    text = as_col(text)
    return F.when(F.length(text) == 19,
                  F.try_to_timestamp(F.concat(text, F.lit(" UTC")),
                                     F.lit(EVENT_TIME_PATTERN)))


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def _time_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))


def utc_clock(ts) -> Column:
    """'HH:mm' of an instant in UTC."""
    tod = _time_of_day(as_col(ts))
    return F.concat(_two_digits(F.floor(tod / 3600)), F.lit(":"),
                    _two_digits(F.floor(F.pmod(tod, F.lit(3600)) / 60)))


def _utc_date_and_time(ts: Column) -> tuple[Column, Column]:
    secs = F.unix_seconds(ts)
    tod = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    day = F.date_from_unix_date(((secs - tod) / _SECONDS_PER_DAY).cast("int"))
    clock = F.concat(_two_digits(F.floor(tod / 3600)), F.lit(":"),
                     _two_digits(F.floor(F.pmod(tod, F.lit(3600)) / 60)), F.lit(":"),
                     _two_digits(F.pmod(tod, F.lit(60))))
    return day.cast("string"), clock


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    secs = F.unix_seconds(as_col(ts))
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int"))


def utc_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an instant in UTC (whole seconds)."""
    ts = as_col(ts)
    day, clock = _utc_date_and_time(ts)
    return F.when(ts.isNotNull(), F.concat(day, F.lit(" "), clock))


def utc_iso_stamp(ts) -> Column:
    """ISO-8601 UTC stamp with whole seconds: 'yyyy-MM-ddTHH:mm:ss+00:00'."""
    ts = as_col(ts)
    day, clock = _utc_date_and_time(ts)
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock, F.lit("+00:00")))


def window_label(start, end) -> Column:
    """Dateless clock label of a window, e.g. '23:00 - 00:00'."""
    return F.concat(utc_clock(start), F.lit(" - "), utc_clock(end))
