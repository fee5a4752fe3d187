"""Missing-value tests and replacements, as whole-cell, case-sensitive matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.schemas import MISSING_TOKENS


def is_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the cell is null or exactly one of ``tokens`` (no trimming)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(list(tokens))


def empty_to_null(c: Column | str) -> Column:
    """Null for a cell that is exactly ``''``; every other value unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def fill_missing_text(c: Column | str, fill: str = "") -> Column:
    """Replace a null cell with ``fill`` (what a plain-text CSV reader yields)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(fill))
