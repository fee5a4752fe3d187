"""Plan shape: no cartesian products, no Python outside the archive readers, pushdown."""

import contextlib
import io

import pytest

from sparkwright.plans import collections, products, titles, warehouse

JOBS = [
    products.product_units, products.product_list, products.discontinued_products,
    products.extreme_priced_products, products.products_below_price, products.products_in_price_range,
    products.current_products_below_price, products.current_products_in_price_range,
    products.products_above_average, products.most_expensive_products, products.product_status_counts,
    products.stock_shortfalls, products.stock_shortfall_summary, products.unit_price_min_max, products.unit_price_average,
    products.order_line_count, products.lines_per_product, products.products_by_unit_price,
    products.distinct_product_prices, products.approx_unit_price_quantiles, products.heavy_products,
    titles.title_string_scan, titles.title_type_inference, titles.title_empty_to_null,
    titles.title_drop_incomplete, titles.title_coerce_to_schema, titles.title_row_index,
    titles.title_first_rows, titles.title_dedupe_last_wins, titles.keyed_title_json_scan,
    titles.title_load_rejects,
    warehouse.dim_customers_of, warehouse.fact_sales_inner, warehouse.fact_sales_line_grain,
    warehouse.fact_size_forecast, warehouse.staging_preview, warehouse.approx_distinct_customers_by_region,
    warehouse.warehouse_inventory, warehouse.archive_search, warehouse.archive_csv_scan,
    warehouse.archive_manifest, warehouse.archive_problems, collections.collection_documents_scan,
]
PYTHON_ALLOWED = {"archive_csv_scan", "archive_manifest", "archive_problems"}


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf, job):
    if job.__name__.endswith("_of"):
        df = job(warehouse.staging_from_rows(spark, sf))
    else:
        df = job(spark, sf)
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(products.products_below_price(spark, sf))
    assert "LessThan(unit_price,20.0000)" in plan
    assert "ReadSchema: struct<product_id:bigint,unit_price:decimal(19,4)>" in plan
    assert "LessThan(unit_price,20.0000)" in plan.split("PushedFilters")[1].split("\n")[0]


def test_shortfall_summary_windows_per_product_after_partial_counts(spark, sf):
    plan = _plan(products.stock_shortfall_summary(spark, sf))
    window = plan.split(") Window\n")[1].split("\n\n")[0]
    assert "], [product_id#" in window  # partitioned by product, never one global window
    details = plan.split("\n\n(1) ")[1]
    assert details.index("HashAggregate") < details.index("Exchange")  # partial counts before the shuffle


def test_salted_fact_plan_has_no_pairwise_join(spark, sf):
    staging = warehouse.staging_from_rows(spark, sf)
    c, o, p = warehouse.dim_customers_of(staging), warehouse.dim_orders_of(staging), warehouse.dim_products_of(staging)
    plan = _plan(warehouse.fact_right_outer_of(c, o, p, hot_fraction=0.001, rows_per_task=10))
    assert "_salt" in plan  # the hot keys really are salted here
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
