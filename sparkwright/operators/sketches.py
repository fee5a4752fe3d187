"""Approximate and frequency summaries that aggregate partially before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, col: str, quantiles: Sequence[float], rank_error: float = 0.001,
                     q_name: str = "quantile", value_name: str = "value") -> DataFrame:
    """One row per quantile with a value from the data whose rank is within
    ``rank_error * n`` of ``ceil(q * n)`` (Greenwald-Khanna style summary,
    merged across tasks). No rows when the column has no non-null value."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    qs = [float(q) for q in quantiles]
    summary = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    return summary.where(F.col("_n") > 0).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias(q_name), F.col("_v").alias(value_name)))
    )


def heavy_hitters(df: DataFrame, col: str, fraction: float, count_name: str = "count") -> DataFrame:
    """Values of ``col`` (nulls ignored) holding at least ``fraction`` of the non-null rows.

    Counts are exact: the per-key count aggregates map-side first, so the shuffle
    carries at most one row per key per task, and the threshold is a scalar
    subquery over those counts, which reuses their shuffle instead of scanning the
    input again. The result has at most ``1 / fraction`` rows.
    """
    present = df.where(F.col(col).isNotNull())
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()  # from the per-key counts: no second scan
    return counts.where(F.col(count_name) >= total * F.lit(fraction))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01,
                       name: str = "distinct") -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (relative standard error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(name))
