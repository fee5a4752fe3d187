"""Cleaning and typing of text tables: missing values, type inference, coercion.

Each operator is one projection or one aggregate over all columns, so a whole table
is checked in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.missing import empty_to_null, fill_missing_text, is_missing
from sparkwright.functions.numbers import (
    fits_varchar,
    is_integer_literal,
    is_number_literal,
    plain_decimal_to_int,
)
from sparkwright.schemas import MISSING_TOKENS


def empty_cells_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cells exactly ``''`` become null in ``cols``; all other values are kept."""
    targets = set(cols)
    return df.select(*[empty_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def fill_null_text(df: DataFrame, cols: Sequence[str], fill: str = "") -> DataFrame:
    targets = set(cols)
    return df.select(*[fill_missing_text(c, fill).alias(c) if c in targets else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] | None = MISSING_TOKENS) -> DataFrame:
    """Keep rows with no missing cell in ``cols``.

    ``tokens=None`` treats only null as missing (after :func:`empty_cells_to_null`);
    otherwise a cell equal to one of ``tokens`` is missing too.
    """
    cond = F.lit(True)
    for c in cols:
        miss = F.col(c).isNull() if tokens is None else is_missing(c, tokens)
        cond = cond & ~miss
    return df.where(cond)


def coerce_columns(df: DataFrame, target: Sequence[tuple[str, str]], text_limit: int,
                   accepted_name: str = "accepted", bad_name: str = "bad_column") -> DataFrame:
    """Convert text cells to the ``target`` types, keeping the outcome per row.

    INT cells go through :func:`plain_decimal_to_int`; text cells must have at most
    ``text_limit`` characters. Adds ``accepted`` and ``bad_column`` (the first
    failing column in target order) and the converted values under ``_typed_<col>``.
    """
    typed, fails = [], []
    for name, kind in target:
        if kind == "int":
            value = plain_decimal_to_int(name)
            failed = value.isNull()
        else:
            value = F.col(name)
            failed = ~F.coalesce(fits_varchar(name, text_limit), F.lit(False))
        typed.append(value.alias(f"_typed_{name}"))
        fails.append((name, failed))
    bad = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in fails])
    return df.select("*", *typed).withColumn(bad_name, bad).withColumn(accepted_name, F.col(bad_name).isNull())


def typed_rows(checked: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Accepted rows of :func:`coerce_columns` with only the typed target columns."""
    return checked.where("accepted").select(*[F.col(f"_typed_{n}").alias(n) for n, _ in target])


def infer_column_types(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """One row per column: the type a typed CSV read would infer and the missing count.

    ``bigint`` when every present cell is a 64-bit integer literal and none is
    missing; ``double`` when every present cell is a number literal (or all are
    missing); ``string`` otherwise, and if there are no rows. One aggregate computes
    all columns at once.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        miss = is_missing(c, tokens)
        aggs += [
            F.sum(F.when(miss, 1).otherwise(0)).alias(f"{c}__miss"),
            F.sum(F.when(~miss & ~is_integer_literal(c), 1).otherwise(0)).alias(f"{c}__nonint"),
            F.sum(F.when(~miss & ~is_number_literal(c), 1).otherwise(0)).alias(f"{c}__nonnum"),
        ]
    row = df.agg(*aggs)
    entries = []
    for c in cols:
        miss = F.coalesce(F.col(f"{c}__miss"), F.lit(0)).cast("bigint")
        nonint = F.coalesce(F.col(f"{c}__nonint"), F.lit(0))
        nonnum = F.coalesce(F.col(f"{c}__nonnum"), F.lit(0))
        kind = (
            F.when(F.col("_rows") == 0, F.lit("string"))
            .when((nonint == 0) & (miss == 0), F.lit("bigint"))
            .when(nonnum == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        entries.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), miss.alias("missing")))
    return row.select(F.inline(F.array(*entries)))
