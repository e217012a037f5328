"""Lenient reading of stored counts and display formatting of figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwindow.functions.util import as_col


def lenient_count(text) -> Column:
    """Stored count text to a whole number; never null.

    Surrounding spaces are ignored; integer, decimal and exponent forms are
    accepted and truncated toward zero ('3.7' -> 3, '-3.7' -> -3, '1e2' -> 100).
    Anything that is not a finite number ('x', 'NaN', '') reads as 0. A plain
    fraction is cut off as text, however long; exponent forms go through
    DECIMAL(38,18), not DOUBLE, so long integers stay exact. Digits that this
    type can't hold are cut off first, as it would round them up.
    """
    text = as_col(text)
    whole = F.regexp_replace(text, r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")
    exact = whole.try_cast("long")
    short = F.regexp_replace(text, r"^(\s*[+-]?\d*\.\d{17})\d+(?=\s*$|[eE][+-]?0*\s*$|[eE]-)", "$1")
    via_decimal = short.try_cast("decimal(38,18)").try_cast("long")
    return F.coalesce(exact, via_decimal, F.lit(0).cast("long"))


def thousands(value) -> Column:
    """A whole number with commas between groups of three digits: '1,234,567'."""
    return F.format_number(as_col(value), 0)
