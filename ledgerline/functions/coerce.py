"""Lenient parsing of exported text into typed transaction columns.

The export delivers every field as text. The ingest job reads a field as a
number when, after removing surrounding U+0020 spaces, it is a plain decimal
number (optional sign, fraction and exponent). Integers truncate toward zero;
money rounds half away from zero to cents. Any other text, and a missing
field, becomes 0. A number too large for the target type fails the job rather
than being silently replaced. Text columns keep their text exactly, except
that a missing field or a missing-value token becomes ``'nan'``.

All of this is plain Spark SQL expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import MISSING_TEXT, NA_TOKENS

# A decimal number: sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Thousands separators, words and NaN/inf are
# not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number whose digits before any exponent are all zero.
ZERO_PATTERN = r"^[+-]?[0.]+([eE][+-]?[0-9]+)?\z"

INT_MAX = 2147483647
INT_MIN = -2147483648
MONEY_LIMIT = 10**16  # decimal(18,2) holds magnitudes below 10^16


def _stripped(c: Column) -> Column:
    return F.trim(c)


def is_number(c: Column) -> Column:
    """True when the text reads as a decimal number; false for null."""
    return F.coalesce(_stripped(c).rlike(NUMBER_PATTERN), F.lit(False))


def _exact(c: Column) -> Column:
    # Wide enough for every value that fits an int or decimal(18,2) exactly
    # to 18 fractional digits; larger numbers come back null.
    return _stripped(c).try_cast("decimal(38,18)")


def _is_zero(c: Column) -> Column:
    # Zero at any exponent, also one that a decimal cannot hold.
    return is_number(c) & _stripped(c).rlike(ZERO_PATTERN)


def _whole_part(c: Column) -> Column:
    # Cut from the text, since a cast rounds digits beyond its scale up.
    # Numbers with an exponent go through the exact decimal.
    plain = F.regexp_extract(_stripped(c), r"^([+-]?[0-9]*)(\.[0-9]*)?\z", 1)
    exact = _exact(c)
    return F.coalesce(plain.try_cast("decimal(38,0)"), F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)))


def _fail(column_name: str, kind: str) -> Column:
    return F.raise_error(F.lit(f"value of column {column_name} does not fit {kind}"))


def parse_int(c: Column, column_name: str = "value") -> Column:
    """Text to int: numbers truncate toward zero, anything else is 0."""
    exact = _whole_part(c)
    number = is_number(c) & ~_is_zero(c)
    overflow = number & (exact.isNull() | (exact >= F.lit(INT_MAX + 1)) | (exact <= F.lit(INT_MIN - 1)))
    return (
        F.when(overflow, _fail(column_name, "int"))
        .when(number, exact.cast("int"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def parse_money(c: Column, column_name: str = "value") -> Column:
    """Text to decimal(18,2): numbers round half away from zero to cents."""
    rounded = _stripped(c).try_cast("decimal(38,2)")
    number = is_number(c) & ~_is_zero(c)
    overflow = number & (rounded.isNull() | (F.abs(rounded) >= F.lit(MONEY_LIMIT)))
    return (
        F.when(overflow, _fail(column_name, "decimal(18,2)"))
        .when(number, rounded.cast("decimal(18,2)"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )


def parse_text(c: Column, na_tokens: list[str] | None = None, fill: str = MISSING_TEXT) -> Column:
    """Text kept exactly; missing or a missing-value token becomes ``fill``."""
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    return F.when(c.isNull() | c.isin(tokens), F.lit(fill)).otherwise(c)


def defaulted_number(c: Column) -> Column:
    """True when parsing replaces the text by 0 (missing or not a number)."""
    return ~is_number(c)


def defaulted_text(c: Column, na_tokens: list[str] | None = None) -> Column:
    """True when parsing replaces the text by ``'nan'`` (missing or a missing-value token)."""
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    return c.isNull() | c.isin(tokens)


def altered_int(c: Column) -> Column:
    """True when a number loses a fraction by truncation."""
    exact = _exact(c)
    return is_number(c) & (exact != exact.cast("int").cast("decimal(38,18)"))


def altered_money(c: Column) -> Column:
    """True when a number changes by rounding to cents."""
    exact = _exact(c)
    # Compare at 18 decimals: mixing scales would round the exact side too.
    rounded = _stripped(c).try_cast("decimal(38,2)").cast("decimal(38,18)")
    return is_number(c) & (exact != rounded)


def plain_timestamp(value: dt.datetime) -> Column:
    """A timestamp without a zone: the same wall-clock time in every session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
