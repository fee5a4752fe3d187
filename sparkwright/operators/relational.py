"""Projections by mapping or position, header removal, counts by key and top-k.

All of these are thin, declarative DataFrame expressions so Catalyst can push
filters and column pruning into the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_renamed(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``source`` columns renamed to ``target``, in mapping order: [(target, source)]."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position (one projection instead of chained renames)."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, refusing names the frame does not have."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not found: {unknown}")
    return df.drop(*cols)


def drop_header_rows(df: DataFrame, col: str, label: str) -> DataFrame:
    """Drop repeated header lines; a null in ``col`` drops too, as ``col != label`` is null."""
    return df.where(F.col(col) != F.lit(label))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """``GROUP BY keys`` with ``COUNT(*)``; null is its own group. Partial aggregation
    runs map-side, so a hot key costs one row per task before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only its
    own best ``k`` rows, so the final single-task step sees at most ``k`` rows per
    task. ``order`` must be total for a deterministic answer.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
