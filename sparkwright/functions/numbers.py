"""Strict number recognition and conversion for text cells.

Everything here is built from Spark SQL functions, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer literal: optional sign and digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
# A number literal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_to_int(c: Column | str) -> Column:
    """Convert a plain decimal text to INT, rounding halves away from zero.

    Returns null when the text is not a plain decimal or the rounded value does not
    fit a 32-bit signed integer. Rounding half away from zero only depends on the
    first fraction digit, so no decimal arithmetic is needed and arbitrarily long
    fractions are handled exactly.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^[+-]?([0-9]+)", 1).try_cast("bigint")
    first_fraction = F.regexp_extract(c, r"\.([0-9])", 1)
    magnitude = F.try_add(whole, F.when(first_fraction >= F.lit("5"), F.lit(1)).otherwise(F.lit(0)))
    value = F.when(c.startswith("-"), -magnitude).otherwise(magnitude)
    ok = c.rlike(PLAIN_DECIMAL) & value.between(INT_MIN, INT_MAX)
    return F.when(ok, value.cast("int"))


def plain_amount(c: Column | str) -> Column:
    """A plain decimal of up to 15 whole digits, rounded to 4 places, halves away from zero.

    Null for every other text. Places after the fifth can't change the result.
    """
    c = _col(c)
    value = F.regexp_extract(c, r"^[+-]?[0-9]+(\.[0-9]{1,5})?", 0).try_cast("decimal(20,5)")
    return F.when(c.rlike(r"^[+-]?[0-9]{1,15}(\.[0-9]+)?\z"), F.round(value, 4).cast("decimal(38,4)"))


def plain_decimal(c: Column | str) -> Column:
    """A plain decimal number of any length, rounded to 4 places, halves away from zero.

    Null for every other text, and beyond 33 whole digits.
    """
    c = _col(c)
    value = F.regexp_extract(c, r"^[+-]?[0-9]+(\.[0-9]{1,5})?", 0).try_cast("decimal(38,5)")
    return F.when(c.rlike(PLAIN_DECIMAL), F.round(value, 4))


def fits_varchar(c: Column | str, limit: int) -> Column:
    """True when the text has at most ``limit`` characters (Unicode code points)."""
    return F.char_length(_col(c)) <= F.lit(limit)


def is_integer_literal(c: Column | str) -> Column:
    """True for an integer literal that fits 64 bits."""
    c = _col(c)
    return c.rlike(INTEGER_LITERAL) & c.try_cast("bigint").isNotNull()


def is_number_literal(c: Column | str) -> Column:
    """True for a number literal (sign, digits, fraction, exponent)."""
    return _col(c).rlike(NUMBER_LITERAL)
