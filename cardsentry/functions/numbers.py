"""Strict typing of numbers written as text, and epoch-second conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_double(text: Column) -> Column:
    """Trimmed text that is a finite decimal number becomes a double, anything else NULL.

    NULL, empty text, 'nan', 'inf' and a decimal comma all give NULL.
    """
    t = _stripped(text)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & _is_finite(d), d)


def strict_long(text: Column) -> Column:
    """Like strict_double, but only whole numbers within bigint range become a bigint."""
    d = strict_double(text)
    t = _stripped(text)
    plain = t.rlike(r"^[+-]?\d+(\.0*)?$")  # without an exponent, only the digits tell whether a number is whole
    exact = F.when(plain, F.regexp_extract(t, r"^[+-]?\d+", 0)).try_cast("bigint")
    whole = plain | (t.rlike("[eE]") & (d == F.floor(d)))
    in_range = F.abs(d) < F.lit(9.2e18)
    return F.when(d.isNotNull() & whole & in_range, F.coalesce(exact, d.try_cast("bigint")))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond; NULL stays NULL."""
    micros = F.round(seconds * F.lit(1_000_000.0)).try_cast("bigint")
    return F.timestamp_micros(micros)
