"""Column expressions used by the cleaning and loading operators."""

from sparkwright.functions.missing import empty_to_null, fill_missing_text, is_missing
from sparkwright.functions.numbers import (
    fits_varchar,
    is_integer_literal,
    is_number_literal,
    plain_decimal_to_int,
)

__all__ = [
    "empty_to_null",
    "fill_missing_text",
    "is_missing",
    "fits_varchar",
    "is_integer_literal",
    "is_number_literal",
    "plain_decimal_to_int",
]
