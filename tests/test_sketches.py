"""Approximate queries checked against exact answers within their stated error."""

import math
import os

import duckdb
import pytest

from sparkwright.plans import products as P
from sparkwright.plans import warehouse as W


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    prices = [r[0] for r in con.execute(
        f"SELECT unit_price FROM read_parquet('{root}/order_detail_lines.parquet') "
        "WHERE unit_price IS NOT NULL ORDER BY 1").fetchall()]
    n = len(prices)
    got = {r["quantile"]: r["unit_price"] for r in P.approx_unit_price_quantiles(spark, root).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, value in got.items():
        lo = prices.index(value) + 1
        hi = n - prices[::-1].index(value)
        target = math.ceil(q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_products_band(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    counts = dict(con.execute(
        f"SELECT product_id, count(*) FROM read_parquet('{root}/order_detail_lines.parquet') "
        "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["product_id"]: r["lines"] for r in P.heavy_products(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(est - counts[k]) <= 0.005 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT \"Region\", count(DISTINCT \"CustomerID\") FROM ({W.STAGE_EXTRACT_ROWS_SQL.replace('store_extract_rows', chr(39) + root + '/store_extract_rows.parquet' + chr(39))}) GROUP BY 1"
    ).fetchall())
    got = {r["region"]: r["customers"] for r in W.approx_distinct_customers_by_region(spark, root).collect()}
    assert set(got) == set(exact)
    for region, true in exact.items():
        assert abs(got[region] - true) <= 0.05 * true


def test_staging_preview_is_a_sub_multiset(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    staging = W.staging_from_rows(spark, root).collect()
    preview = W.staging_preview(spark, root).collect()
    assert len(preview) == min(5, len(staging))
    pool = list(staging)
    for row in preview:
        pool.remove(row)
