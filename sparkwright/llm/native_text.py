"""Words of texts and small sets of constants as plain DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that aren't letters or digits; everything beyond ASCII belongs to words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside use it again and again."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of letters, digits and non-ASCII characters.

    A null text has no words.
    """
    found = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN)
    return F.filter(found, lambda word: word != "")


def gram_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive words; empty where there are fewer.

    ``words`` should be a stored column or bound by :func:`bind`.
    """
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]))
