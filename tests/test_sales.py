"""Sales, basket and genre reports against their reference SQL (DuckDB), and the star schema's laws."""

import os

import pytest
from pyspark.sql import functions as F
from sparkwright.plans import baskets, sales, titles
from sparkwright.plans.warehouse import FACT_NAMES, FACT_SALES_LINE_GRAIN_SQL
from sparkwright.sources.tables import Warehouse
from tests.conftest import assert_same_rows

CASES = [
    (sales.sales_rollup_by_category_region, sales.SALES_ROLLUP_BY_CATEGORY_REGION_SQL),
    (sales.monthly_sales_trend, sales.MONTHLY_SALES_TREND_SQL),
    (sales.customer_segments, sales.CUSTOMER_SEGMENTS_SQL),
    (baskets.stockout_periods, baskets.STOCKOUT_PERIODS_SQL),
    (baskets.products_to_reorder, baskets.PRODUCTS_TO_REORDER_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (titles.genre_ratings, titles.GENRE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_schema_keeps_every_line_and_numbers_each_combination_once(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    out = sales.sales_star_schema(spark, root)
    assert_same_rows(out.select(*FACT_NAMES), root, FACT_SALES_LINE_GRAIN_SQL)
    for name, columns in sales.STAR_DIMENSIONS.items():
        pairs = out.select(f"{name}_sk", *columns).distinct()
        assert pairs.count() == pairs.select(f"{name}_sk").distinct().count() == pairs.select(*columns).distinct().count()
        assert pairs.where(F.col(f"{name}_sk").isNull()).isEmpty()


def test_amounts_and_dates_take_only_the_stated_forms(spark):
    cells = ["1.00005", "-0.00005", "+7", "1,000", "1e3", " 2", "3\n", "1" * 16, "", None]
    got = spark.createDataFrame([(c,) for c in cells], "c string").select(sales.plain_amount("c")).collect()
    assert [None if r[0] is None else str(r[0]) for r in got] == ["1.0001", "-0.0001", "7.0000"] + [None] * 7
    dates = ["2/29/2016", "2/29/2015", "2016-02-29", "2016-2-29", "13/1/2016", "1/2/16", None]
    got = spark.createDataFrame([(c,) for c in dates], "c string").select(sales.order_date(F.col("c"))).collect()
    assert [r[0] and str(r[0]) for r in got] == ["2016-02-29", None, "2016-02-29", None, None, None, None]


def test_large_orders_are_split_without_changing_the_pairs(spark):
    lines = spark.createDataFrame([(o, p) for o in range(3) for p in range(20 if o else 60)], "order_id long, product_id long")
    plain, split = baskets.pairs_in_orders(lines), baskets.pairs_in_orders(lines, rows_per_task=50)
    assert sorted(plain.collect()) == sorted(split.collect())
    assert plain.count() == 60 * 59 // 2


@pytest.mark.parametrize("limit", [3, 50, 1_000_000])
def test_repeated_and_incomplete_lines_change_no_pairs(spark, limit):
    orders = {1: {1, 2, 3}, 2: {2, 3}, 3: {3}, 4: {2, 9}}
    rows = [(o, p) for o, held in orders.items() for p in held]
    lines = spark.createDataFrame(rows * 2 + [(2, 3)] * 6 + [(1, None), (5, None), (None, 1), (None, 2)], "order_id long, product_id long")
    holding = lambda *ps: sum(held.issuperset(ps) for held in orders.values())
    want = [(a, b, n, n * 4 / (holding(a) * holding(b))) for a in range(10) for b in range(a + 1, 10) if (n := holding(a, b))]
    assert sorted(map(tuple, baskets.pairs_in_orders(lines, rows_per_task=limit).collect())) == want
    assert baskets.pairs_in_orders(lines.limit(0), rows_per_task=limit).isEmpty()


def test_both_sides_of_small_orders_are_dealt_by_one_shuffle(spark):
    lines = spark.range(600).selectExpr("id % 30 AS order_id", "id % 100 AS product_id")
    plan = baskets.pairs_in_orders(lines, rows_per_task=1000)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id#" in plan and "hashpartitioning(same_order#" not in plan


def test_a_replaced_table_takes_added_removed_and_retyped_columns(spark, scratch):
    store = Warehouse(spark, "sw_changed_columns", scratch)
    for columns in ("1 a, 'x' b", "1 a, 'x' b, 2 c", "1 a", "'text' a", "'other' a"):
        wanted = spark.sql(f"SELECT {columns}")
        assert store.replace(wanted, "t").collect() == wanted.collect()
        assert store.table("t").columns == wanted.columns
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(spark.sql("SELECT 1 / id AS a FROM range(1)"), "t")
    assert store.table("t").collect() == [("other",)]


def test_star_schema_numbers_anew_if_two_rows_share_a_number(spark, data_dir, monkeypatch):
    made = sales._number
    monkeypatch.setattr(sales, "_number", lambda columns, seed: made(columns, seed) if seed else F.pmod(made(columns, 0), F.lit(2)))
    out = sales.sales_star_schema(spark, os.path.join(data_dir, "sf0.001"))
    customers = out.select("customer_sk", *sales.STAR_DIMENSIONS["customer"]).distinct()
    assert customers.count() == customers.select("customer_sk").distinct().count() > 2
