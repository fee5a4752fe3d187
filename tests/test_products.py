"""Catalogue reports against their reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from sparkwright.plans import products as P
from tests.conftest import assert_same_rows, rows_of

CASES = [
    ("product_units", P.PRODUCT_UNITS_SQL),
    ("product_list", P.PRODUCT_LIST_SQL),
    ("discontinued_products", P.DISCONTINUED_PRODUCTS_SQL),
    ("product_status_counts", P.PRODUCT_STATUS_COUNTS_SQL),
    ("extreme_priced_products", P.EXTREME_PRICED_PRODUCTS_SQL),
    ("products_below_price", P.PRODUCTS_BELOW_PRICE_SQL),
    ("current_products_below_price", P.CURRENT_PRODUCTS_BELOW_PRICE_SQL),
    ("products_in_price_range", P.PRODUCTS_IN_PRICE_RANGE_SQL),
    ("current_products_in_price_range", P.CURRENT_PRODUCTS_IN_PRICE_RANGE_SQL),
    ("products_above_average", P.PRODUCTS_ABOVE_AVERAGE_SQL),
    ("most_expensive_products", P.MOST_EXPENSIVE_PRODUCTS_SQL),
    ("stock_shortfalls", P.STOCK_SHORTFALLS_SQL),
    ("stock_shortfall_summary", P.STOCK_SHORTFALL_SUMMARY_SQL),
    ("unit_price_min_max", P.UNIT_PRICE_MIN_MAX_SQL),
    ("unit_price_average", P.UNIT_PRICE_AVERAGE_SQL),
    ("order_line_count", P.ORDER_LINE_COUNT_SQL),
    ("lines_per_product", P.LINES_PER_PRODUCT_SQL),
    ("products_by_unit_price", P.PRODUCTS_BY_UNIT_PRICE_SQL),
    ("distinct_product_prices", P.DISTINCT_PRODUCT_PRICES_SQL),
    ("product_reports", P.PRODUCT_REPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, name, sql, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(P, name)(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shortfall_summary_adds_up_to_the_pair_rows(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    pairs = P.stock_shortfalls(spark, root).count()
    total = P.stock_shortfall_summary(spark, root).agg({"shortfall_pairs": "sum"}).first()[0]
    assert total == pairs
