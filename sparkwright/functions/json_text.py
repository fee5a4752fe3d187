"""Strict checks of JSON held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Options under which ``from_json`` takes standard JSON only.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """True if the whole text is one JSON value with nothing but white space around it.

    ``from_json`` ignores what follows the first value. Here the text becomes the first
    element of an array that ends with the text's own hash: anything else in the text
    breaks the array, adds elements to it or closes it before the hash.
    """
    end = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == end), F.lit(False))


# Stand around numbers while these pass through the parser as strings: Unicode
# noncharacters, which interchanged text never carries.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"


def mark_numbers(json: Column) -> Column:
    """JSON text with every number as a marked string, so that parsing keeps its digits.

    ``from_json`` writes numbers anew when it reads them as text (``12.50`` gives ``12.5``).
    Parse the result instead and pass the texts taken from it to :func:`unmark_numbers`.
    """
    before = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
    return F.regexp_replace(json, rf"(?s)\G({before})(-?[0-9][0-9.eE+-]*+)", f'$1"{_OPEN}$2{_CLOSE}"')


def unmark_numbers(text: Column) -> Column:
    """A value or JSON text taken from :func:`mark_numbers`, with its numbers as first written."""
    return F.regexp_replace(text, f'"?{_OPEN}|{_CLOSE}"?', "")
