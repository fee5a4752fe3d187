"""Hand-built edge cases for the operators and reports."""

import random
import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sparkwright.operators.relational import drop_columns, drop_header_rows
from sparkwright.plans import products as P
from sparkwright.plans import warehouse as W
from sparkwright.plans.titles import checked_rows
from sparkwright.schemas import POSITIONAL_COLUMNS, TITLE_KEPT
from tests.conftest import rows_of

PRODUCTS = "id bigint, product_name string, quantity_per_unit string, discontinued int"
LINES = "id bigint, order_id bigint, product_id bigint, unit_price decimal(19,4), quantity int, discount double"
MOVES = "id bigint, product_id bigint, quantity int"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, i, pid, None if price is None else Decimal(str(price)), q, 0.0) for i, (pid, price, q) in enumerate(rows)],
        LINES,
    )


def test_current_list_ignores_flag(spark):
    p = spark.createDataFrame([(1, "a", "x", 0), (2, "b", "y", 1)], PRODUCTS)
    assert rows_of(P.product_list_of(p).collect()) == rows_of([(1, "a"), (2, "b")])


def test_price_bounds_are_strict(spark):
    p = spark.createDataFrame([(1, "a", "x", 0)], PRODUCTS)
    d = _lines(spark, [(1, v, 1) for v in (15, 15.5, 20, 24.5, 25, None)])
    below = [float(r["unit_price"]) for r in P.products_below_price_of(p, d).collect()]
    inside = [float(r["unit_price"]) for r in P.products_in_price_range_of(p, d).collect()]
    assert sorted(below) == [15.0, 15.5]
    assert sorted(inside) == [15.5, 20.0, 24.5]


def test_extremes_range_over_all_lines_and_orphans_drop(spark):
    p = spark.createDataFrame([(1, "a", "x", 0)], PRODUCTS)
    d = _lines(spark, [(1, 5, 1), (1, 5, 1), (1, 9, 1), (99, 99, 1)])
    got = P.extreme_priced_products_of(p, d).collect()
    assert rows_of(got) == rows_of([("a", Decimal("5"))])


def test_mean_is_over_lines_not_products(spark):
    p = spark.createDataFrame([(1, "A", "", 0), (2, "B", "", 0), (3, "C", "", 0)], PRODUCTS)
    d = _lines(spark, [(1, 10, 1)] * 4 + [(2, 20, 1), (3, 36, 1)])
    got = sorted(r["product_name"] for r in P.products_above_average_of(p, d).collect())
    assert got == ["B", "C"]


def test_empty_lines(spark):
    p = spark.createDataFrame([(1, "a", "x", 0)], PRODUCTS)
    d = spark.createDataFrame([], LINES)
    assert P.unit_price_min_max_of(d).collect()[0] == (None, None)
    avg = P.unit_price_average_of(d).collect()[0]
    assert avg["avg_price"] is None and avg["lines_priced"] == 0
    assert P.extreme_priced_products_of(p, d).count() == 0
    assert P.products_above_average_of(p, d).count() == 0
    assert P.approx_unit_price_quantiles_of(d).count() == 0


def test_top_ten_breaks_price_ties_by_name(spark):
    p = spark.createDataFrame([(i, f"n{i:02d}", "", 0) for i in range(12)], PRODUCTS)
    d = _lines(spark, [(i, 7, 1) for i in range(12)])
    got = [r["product_name"] for r in P.most_expensive_products_of(p, d).orderBy("rank").collect()]
    assert got == [f"n{i:02d}" for i in range(10)]


def test_stock_shortfalls_pairs_every_line_with_every_move(spark):
    p = spark.createDataFrame([(1, "a", "", 0)], PRODUCTS)
    d = _lines(spark, [(1, 1, 5), (1, 1, 10)])
    t = spark.createDataFrame([(1, 1, 3), (2, 1, 7)], MOVES)
    got = [(r["order_quantity"], r["stock_quantity"]) for r in P.stock_shortfalls_of(p, d, t).collect()]
    assert sorted(got) == [(5, 3), (10, 3), (10, 7)]


def test_shortfall_summary_counts_the_pairs_it_never_forms(spark):
    # product 1 is hot with tied and repeated quantities; 2 is listed twice; 3 has lines
    # but no moves; 4 has only moves; 9 is an orphan; nulls never qualify
    p = spark.createDataFrame(
        [(1, "a", "", 0), (2, "b", "", 0), (2, "b", "", 1), (3, "c", "", 0), (4, "d", "", 0), (5, "e", "", 0)],
        PRODUCTS,
    )
    d = _lines(spark, [(1, 1, 5), (1, 1, 5), (1, 1, 10), (1, 1, 3), (1, 1, None), (2, 1, 4), (3, 1, 1),
                       (9, 1, 8), (None, 1, 8)])
    t = spark.createDataFrame(
        [(1, 1, 3), (2, 1, 5), (3, 1, 3), (4, 1, 9), (5, 1, None), (6, 2, 1), (7, 4, 2), (8, 9, 1), (9, None, 1)],
        MOVES,
    )
    got = {(r["product_id"], r["product_name"], r["order_lines"], r["stock_moves"], r["shortfall_pairs"])
           for r in P.stock_shortfall_summary_of(p, d, t).collect()}
    assert got == {(1, "a", 4, 4, 8), (2, "b", 1, 1, 1), (3, "c", 1, 0, 0), (4, "d", 0, 1, 0)}
    assert P.stock_shortfall_summary_of(p, d, t).count() == 5
    pairs = P.stock_shortfalls_of(p, d, t).count()
    total = P.stock_shortfall_summary_of(p, d, t).agg(F.sum("shortfall_pairs")).first()[0]
    assert total == pairs


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 7)])
def test_shortfall_summary_matches_brute_force_pairs(spark, seed, parts):
    import random

    rng = random.Random(seed)
    ids = [1, 2, 3, 4, None]
    qty = [None, 0, 1, 1, 2, 3, 5, 5, 8]
    lines = [(rng.choice(ids), rng.choice(qty)) for _ in range(120)]
    moves = [(rng.choice(ids), rng.choice(qty)) for _ in range(60)]
    catalogue = [(1, "a"), (2, "b"), (2, "b"), (3, "c")]
    want = []
    for pid, name in catalogue:
        ls = [q for i, q in lines if i == pid and q is not None]
        ms = [q for i, q in moves if i == pid and q is not None]
        if ls or ms:
            want.append((pid, name, len(ls), len(ms), sum(1 for lq in ls for mq in ms if mq < lq)))
    p = spark.createDataFrame([(i, n, "", 0) for i, n in catalogue], PRODUCTS)
    d = _lines(spark, [(i, 1, q) for i, q in lines]).repartition(parts)
    t = spark.createDataFrame([(k, i, q) for k, (i, q) in enumerate(moves)], MOVES).repartition(parts)
    got = [tuple(r) for r in P.stock_shortfall_summary_of(p, d, t).collect()]
    assert sorted(got) == sorted(want)


def test_status_counts_keep_null_group(spark):
    p = spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0), (3, "c", "", 1), (4, "d", "", None)], PRODUCTS)
    assert rows_of(P.product_status_counts_of(p).collect()) == rows_of([(0, 2), (1, 1), (None, 1)])


def _staging(spark, rows):
    cells = []
    for i, (order, product) in enumerate(rows):
        row = [str(i + 1)] + [None] * 20
        row[1], row[13] = order, product
        cells.append(tuple(row))
    return W.staging_of(spark.createDataFrame(cells, ", ".join(f"{c} string" for c in POSITIONAL_COLUMNS)))


def test_fact_fan_out_and_outer_rows(spark):
    st = _staging(spark, [("O1", "P1"), ("O1", "P2"), ("O2", "P1")])
    c, o, p = W.dim_customers_of(st), W.dim_orders_of(st), W.dim_products_of(st)
    assert W.fact_inner_of(c, o, p).count() == 8
    assert W.fact_line_grain_of(st).count() == 3
    st2 = _staging(spark, [("O1", "P1"), ("O1", "P2"), ("O2", "P1"), (None, "P3")])
    c, o, p = W.dim_customers_of(st2), W.dim_orders_of(st2), W.dim_products_of(st2)
    assert W.fact_inner_of(c, o, p).count() == 8
    outer = W.fact_right_outer_of(c, o, p)
    assert outer.count() == 9
    extra = outer.where(F.col("productID") == "P3").collect()
    assert len(extra) == 1 and extra[0]["customerID"] is None and extra[0]["orderID"] is None
    forecast = W.fact_size_forecast_of(st2).collect()[0]
    assert (forecast["staging_rows"], forecast["inner_rows"], forecast["right_outer_rows"]) == (4, 8, 9)


def test_header_filter_drops_null_row_ids(spark):
    df = spark.createDataFrame([("Row ID",), ("1",), (None,), ("Row ID",)], "RowID string")
    assert [r[0] for r in drop_header_rows(df, "RowID", "Row ID").collect()] == ["1"]


def test_drop_columns_refuses_unknown_names(spark):
    with pytest.raises(KeyError):
        drop_columns(spark.range(1), ["nope"])


def test_int_coercion_rules(spark):
    base = {c: "x" for c in TITLE_KEPT}
    cases = [("8.7", 9, None), ("8.5", 9, None), ("-8.5", -9, None), ("2019.0", 2019, None),
             ("1,234", None, "rating"), ("8,5", None, "rating"), (" 7", None, "rating"),
             ("2147483648", None, "rating"), ("+3", 3, None)]
    rows = []
    for i, (text, _, _) in enumerate(cases):
        row = dict(base, popular_rank="1", startYear="2000", episodes="1", numVotes="1", isAdult="0", rating=text)
        rows.append(tuple([i] + [row[c] for c in TITLE_KEPT]))
    df = spark.createDataFrame(rows, "src_pos long, " + ", ".join(f"{c} string" for c in TITLE_KEPT))
    got = {r["src_pos"]: (r["_typed_rating"], r["bad_column"]) for r in checked_rows(df).collect()}
    for i, (_, value, bad) in enumerate(cases):
        assert got[i] == ((value, None) if bad is None else (None, bad))


def test_text_longer_than_255_characters_is_rejected(spark):
    row = {c: "1" for c in TITLE_KEPT}
    row["title"] = "é" * 256
    ok = dict(row, title="é" * 255)
    df = spark.createDataFrame([tuple([0] + [row[c] for c in TITLE_KEPT]), tuple([1] + [ok[c] for c in TITLE_KEPT])],
                               "src_pos long, " + ", ".join(f"{c} string" for c in TITLE_KEPT))
    got = {r["src_pos"]: r["bad_column"] for r in checked_rows(df).collect()}
    assert got == {0: "title", 1: None}


def test_fact_with_salted_hot_products_equals_plain_joins(spark):
    pairs = [(f"O{i // 3}", "HOT" if i % 2 else f"P{i % 5}") for i in range(60)] + [(None, "HOT"), ("O1", None)]
    st = _staging(spark, pairs)
    c, o, p = W.dim_customers_of(st), W.dim_orders_of(st), W.dim_products_of(st)
    salted = W.fact_right_outer_of(c, o, p, hot_fraction=0.05, rows_per_task=4)
    co = c.join(o, c["orderID"] == o["orderKey"])
    plain = W._fact_select(co.join(p, co["productID"] == p["productKey"], "right"))
    assert rows_of(salted.collect()) == rows_of(plain.collect())
    inner = W.fact_inner_of(c, o, p, hot_fraction=0.05, rows_per_task=4)
    assert inner.count() == W.fact_size_forecast_of(st).collect()[0]["inner_rows"]


def test_fact_with_a_hot_order_equals_plain_joins(spark):
    # one order holds most lines, so its customer rows are identical copies
    pairs = [("O0", f"P{i % 4}") for i in range(48)] + [(f"O{i}", "P1") for i in range(1, 6)] + [(None, "P2")]
    st = _staging(spark, pairs).repartition(3)
    c, o, p = W.dim_customers_of(st), W.dim_orders_of(st), W.dim_products_of(st)
    co = c.join(o, c["orderID"] == o["orderKey"])
    plain = W._fact_select(co.join(p, co["productID"] == p["productKey"], "right"))
    salted = W.fact_right_outer_of(c, o, p, hot_fraction=0.05, rows_per_task=5)
    assert rows_of(salted.collect()) == rows_of(plain.collect())


def test_a_large_fact_is_joined_by_more_tasks(spark):
    pairs = [(f"O{i // 3}", f"P{i % 50}") for i in range(300)] + [(None, "P1"), ("O1", None), (None, "P-alone")]
    st = _staging(spark, pairs)
    c, o, p = W.dim_customers_of(st), W.dim_orders_of(st), W.dim_products_of(st)
    split = W.fact_inner_of(c, o, p, sorted_rows=50)
    tasks = split.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows_of(split.collect()) == rows_of(W.fact_inner_of(c, o, p).collect())
    co = c.join(o, c["orderID"] == o["orderKey"])
    plain = W._fact_select(co.join(p, co["productID"] == p["productKey"], "right"))
    assert rows_of(W.fact_right_outer_of(c, o, p, sorted_rows=50).collect()) == rows_of(plain.collect())


def test_many_lines_and_moves_with_few_shortfalls_form_few_pairs(spark):
    # thousands of lines and moves of one product, made up so that few moves are below a line
    lines = spark.range(10_000).select(F.lit(7).cast("long").alias("product_id"), (F.col("id") % 100 + 1).cast("int").alias("quantity"))
    moves = spark.range(2_000).select(F.lit(7).cast("long").alias("product_id"), (F.col("id") + 1000).cast("int").alias("quantity"))
    low = spark.createDataFrame([(7, 99), (7, 5000), (None, 1), (7, None)], "product_id long, quantity int")
    products = spark.createDataFrame([(7, "made-up")], "id long, product_name string")
    found = P.stock_shortfalls_of(products, lines.union(low.where("quantity = 5000")), moves.where("quantity < 1003").union(low))
    assert rows_of(found.groupBy("order_quantity", "stock_quantity").count().collect()) == rows_of(
        [(100, 99, 100), (5000, 99, 1), (5000, 1000, 1), (5000, 1001, 1), (5000, 1002, 1)])
