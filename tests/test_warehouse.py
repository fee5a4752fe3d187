"""Warehouse jobs against their reference SQL (DuckDB), plus join and forecast laws."""

import os

import pytest
from pyspark.sql import functions as F
from sparkwright.plans import warehouse as W
from tests.conftest import assert_same_rows

CASES = [
    ("stage_extract_rows", W.STAGE_EXTRACT_ROWS_SQL),
    ("dim_customers", W.DIM_CUSTOMERS_SQL),
    ("dim_products", W.DIM_PRODUCTS_SQL),
    ("dim_orders", W.DIM_ORDERS_SQL),
    ("fact_sales_inner", W.FACT_SALES_INNER_SQL),
    ("fact_sales_right_outer", W.FACT_SALES_RIGHT_OUTER_SQL),
    ("fact_sales_line_grain", W.FACT_SALES_LINE_GRAIN_SQL),
    ("fact_size_forecast", W.FACT_SIZE_FORECAST_SQL),
    ("dimension_reload_append", W.DIMENSION_RELOAD_APPEND_SQL),
    ("staging_database_round_trip", W.STAGING_DATABASE_ROUND_TRIP_SQL),
    ("fact_sales_in_database", W.FACT_SALES_IN_DATABASE_SQL),
    ("archive_search", W.ARCHIVE_SEARCH_SQL),
    ("warehouse_inventory", W.WAREHOUSE_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_warehouse_job_matches_sql(spark, data_dir, name, sql, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(W, name)(spark, root), root, sql)
