"""Catalogue reports over products, order lines and stock moves.

Inputs (Parquet tables under ``root``):

* ``product_master`` -- ``id, product_name, quantity_per_unit, discontinued``
* ``order_detail_lines`` -- ``id, order_id, product_id, unit_price, quantity, discount``
* ``inventory_moves`` -- ``id, product_id, quantity, transaction_type, created_at, comments``

Plan shape: order lines are the big, skewed side (a few products carry a large
share of lines). Every report that returns distinct (product, price) facts first
reduces the lines to distinct ``(product_id, unit_price)`` pairs, which aggregates
map-side and collapses a hot product to a handful of rows *before* the join with
the catalogue. Global statistics (min, max, mean) are scalar subqueries computed
in one pass. The catalogue side is left to adaptive execution, which broadcasts it
only when its measured size is under the broadcast threshold and otherwise keeps a
shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.joins import hot_pair_keys, join_below, repeated
from sparkwright.operators.ordering import with_row_index
from sparkwright.operators.relational import count_by, top_k
from sparkwright.operators.sketches import approx_quantiles, heavy_hitters
from sparkwright.sources.tables import Warehouse, read_table
from sparkwright.session import work_path

PRICE = "unit_price"


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_master")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_detail_lines")


def _moves(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory_moves")


def _priced_pairs(lines: DataFrame, cond=None) -> DataFrame:
    """Distinct ``(product_id, unit_price)`` of priced lines with a product id."""
    d = lines.where(F.col("product_id").isNotNull() & F.col(PRICE).isNotNull())
    if cond is not None:
        d = d.where(cond)
    return d.select("product_id", PRICE).distinct()


def _with_names(pairs: DataFrame, products: DataFrame, current_only: bool = False) -> DataFrame:
    p = products.select("id", "product_name", "discontinued")
    if current_only:
        p = p.where(F.col("discontinued") == 0)
    return pairs.join(p, pairs["product_id"] == p["id"], "inner")


# ---- single-table listings -------------------------------------------------------

def product_units_of(products: DataFrame) -> DataFrame:
    """Name and pack description of every product, as stored."""
    return products.select("product_name", "quantity_per_unit")


def product_list_of(products: DataFrame) -> DataFrame:
    """Id and name of every product; the flag is not tested (the 'current' list)."""
    return products.select("id", "product_name")


def discontinued_products_of(products: DataFrame) -> DataFrame:
    return products.where(F.col("discontinued") == 1).select("id", "product_name")


def product_status_counts_of(products: DataFrame) -> DataFrame:
    """Products per flag value; the count column is called ``current`` for every value."""
    return count_by(products, ["discontinued"], "current")


# ---- price reports -------------------------------------------------------------

def extreme_priced_products_of(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (name, price) sold at the highest or lowest price of all lines."""
    stats = lines.agg(F.min(PRICE).alias("lo"), F.max(PRICE).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    pairs = _priced_pairs(lines, (F.col(PRICE) == lo) | (F.col(PRICE) == hi))
    return _with_names(pairs, products).select("product_name", PRICE).distinct()


def products_below_price_of(products: DataFrame, lines: DataFrame, bound=20, current_only: bool = False) -> DataFrame:
    """Distinct (id, name, price) of lines priced strictly below ``bound``."""
    pairs = _priced_pairs(lines, F.col(PRICE) < F.lit(bound))
    return _with_names(pairs, products, current_only).select("product_id", "product_name", PRICE).distinct()


def products_in_price_range_of(products: DataFrame, lines: DataFrame, lo=15, hi=25,
                               current_only: bool = False) -> DataFrame:
    """Distinct (id, name, price) of lines priced strictly between ``lo`` and ``hi``."""
    pairs = _priced_pairs(lines, (F.col(PRICE) > F.lit(lo)) & (F.col(PRICE) < F.lit(hi)))
    return _with_names(pairs, products, current_only).select("product_id", "product_name", PRICE).distinct()


def products_above_average_of(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (name, price) of lines priced above the exact mean of all line prices.

    ``price > sum / n`` is tested as ``price * n > sum`` in exact decimal arithmetic,
    so no rounding of the mean can flip a comparison.
    """
    priced = lines.where(F.col(PRICE).isNotNull())
    stats = priced.agg(F.sum(PRICE).alias("s"), F.count(F.lit(1)).alias("n"))
    total, n = stats.select("s").scalar(), stats.select("n").scalar()
    above = F.col(PRICE).cast("decimal(38,4)") * n.cast("decimal(20,0)") > total
    pairs = _priced_pairs(lines, above)
    return _with_names(pairs, products).select("product_name", PRICE).distinct()


def most_expensive_products_of(products: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` distinct (name, price) by price desc, then name (binary order), nulls last."""
    d = lines.where(F.col("product_id").isNotNull()).select("product_id", PRICE).distinct()
    pairs = _with_names(d, products).select("product_name", PRICE).distinct()
    order = [F.col(PRICE).desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    return top_k(pairs, order, k).select(F.col("rank").cast("int").alias("rank"), "product_name", PRICE)


def stock_shortfalls_of(products: DataFrame, lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Every (product, order line, stock move) of one product where moved < ordered.

    Equal quantities of a product give equal rows, so lines and moves are counted per quantity
    first. The counts are joined by :func:`~sparkwright.operators.joins.join_below`, which doesn't
    compare all pairs of a product with many, and each pair is then repeated as often as it occurs.
    """
    ok = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    lines, moves, count = lines.where(ok), moves.where(ok), F.count(F.lit(1))
    d = lines.groupBy("product_id", F.col("quantity").alias("order_quantity")).agg(count.alias("lines"))
    t = moves.groupBy(F.col("product_id").alias("t_product_id"), F.col("quantity").alias("stock_quantity")).agg(count.alias("moves"))
    named = t.join(products.select("id", "product_name"), F.col("t_product_id") == F.col("id")).drop("id")
    hot = hot_pair_keys(lines, "product_id", moves, "product_id", value="quantity")
    pairs = join_below(d, named, "product_id", "t_product_id", "order_quantity", "stock_quantity", hot=hot)
    rows = pairs.select("product_name", "order_quantity", "stock_quantity", (F.col("lines") * F.col("moves")).alias("pairs"))
    return repeated(rows, "pairs")


def stock_shortfall_summary_of(products: DataFrame, lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Per catalogue product with order lines or stock moves: how many of each there
    are and how many (line, move) pairs have moved < ordered, the number of rows
    :func:`stock_shortfalls_of` gives that product.

    No pair is ever formed, so a hot product costs no more than a cold one. Lines and
    moves are counted per ``(product_id, quantity)`` with map-side combining, which
    collapses a product to its distinct quantities; a running sum of move counts over
    ascending quantity then gives, for each ordered quantity, the moves strictly
    below it. Only the small per-product result meets the catalogue.
    """
    ok = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    counted = (
        lines.where(ok).select("product_id", "quantity", F.lit(1).alias("l"), F.lit(0).alias("m"))
        .unionByName(moves.where(ok).select("product_id", "quantity", F.lit(0).alias("l"), F.lit(1).alias("m")))
        .groupBy("product_id", "quantity")
        .agg(F.sum("l").alias("l"), F.sum("m").alias("m"))
    )
    below = Window.partitionBy("product_id").orderBy("quantity").rowsBetween(Window.unboundedPreceding, -1)
    moves_below = F.coalesce(F.sum("m").over(below), F.lit(0))
    per_product = counted.withColumn("pairs", F.col("l") * moves_below).groupBy("product_id").agg(
        F.sum("l").alias("order_lines"), F.sum("m").alias("stock_moves"), F.sum("pairs").alias("shortfall_pairs")
    )
    p = products.select("id", "product_name")
    return per_product.join(p, per_product["product_id"] == p["id"]).select(
        "product_id", "product_name", "order_lines", "stock_moves", "shortfall_pairs"
    )


# ---- order line summaries ---------------------------------------------------------

def unit_price_min_max_of(lines: DataFrame) -> DataFrame:
    return lines.agg(F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"))


def unit_price_average_of(lines: DataFrame) -> DataFrame:
    """Mean price as the double nearest to ``sum / n``.

    The sum is exact in decimal; scaled to an integer it converts to double without
    loss (below 2**53), so one IEEE division gives the correctly rounded mean.
    """
    scale = 10 ** lines.schema[PRICE].dataType.scale
    total, n = F.sum(PRICE), F.count(PRICE)
    mean = F.try_divide((total * F.lit(scale)).cast("double"), n.cast("double") * F.lit(float(scale)))
    return lines.agg(mean.alias("avg_price"), n.alias("lines_priced"))


def order_line_count_of(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("records")).select(
        "records", F.lit(len(lines.columns)).cast("int").alias("columns")
    )


def lines_per_product_of(lines: DataFrame) -> DataFrame:
    return count_by(lines, ["product_id"], "lines")


def products_by_unit_price_of(lines: DataFrame) -> DataFrame:
    """Every line in price order (desc, nulls last, then id) with its 1-based position.

    The lines are range-partitioned on the sort key and numbered per range plus
    range offsets (see :func:`~sparkwright.operators.ordering.with_row_index`), so
    no single task ever holds all lines.
    """
    order = [F.col(PRICE).desc_nulls_last(), F.col("id").asc()]
    return with_row_index(lines.select("id", "product_id", PRICE), order, "position", start=1)


def distinct_product_prices_of(lines: DataFrame) -> DataFrame:
    return lines.select("product_id", PRICE).distinct()


def approx_unit_price_quantiles_of(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    return approx_quantiles(lines, PRICE, [0.25, 0.5, 0.75, 0.9, 0.99], rank_error,
                            q_name="quantile", value_name=PRICE)


def heavy_products_of(lines: DataFrame, fraction: float = 0.01) -> DataFrame:
    return heavy_hitters(lines, "product_id", fraction, "lines")


# ---- jobs of (spark, root) ---------------------------------------------------------

def product_units(spark: SparkSession, root: str) -> DataFrame:
    return product_units_of(_products(spark, root))


def product_list(spark: SparkSession, root: str) -> DataFrame:
    return product_list_of(_products(spark, root))


def discontinued_products(spark: SparkSession, root: str) -> DataFrame:
    return discontinued_products_of(_products(spark, root))


def product_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return product_status_counts_of(_products(spark, root))


def extreme_priced_products(spark: SparkSession, root: str) -> DataFrame:
    return extreme_priced_products_of(_products(spark, root), _lines(spark, root))


def products_below_price(spark: SparkSession, root: str, bound=20) -> DataFrame:
    return products_below_price_of(_products(spark, root), _lines(spark, root), bound)


def current_products_below_price(spark: SparkSession, root: str, bound=20) -> DataFrame:
    return products_below_price_of(_products(spark, root), _lines(spark, root), bound, current_only=True)


def products_in_price_range(spark: SparkSession, root: str, lo=15, hi=25) -> DataFrame:
    return products_in_price_range_of(_products(spark, root), _lines(spark, root), lo, hi)


def current_products_in_price_range(spark: SparkSession, root: str, lo=15, hi=25) -> DataFrame:
    return products_in_price_range_of(_products(spark, root), _lines(spark, root), lo, hi, current_only=True)


def products_above_average(spark: SparkSession, root: str) -> DataFrame:
    return products_above_average_of(_products(spark, root), _lines(spark, root))


def most_expensive_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return most_expensive_products_of(_products(spark, root), _lines(spark, root), k)


def stock_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    return stock_shortfalls_of(_products(spark, root), _lines(spark, root), _moves(spark, root))


def stock_shortfall_summary(spark: SparkSession, root: str) -> DataFrame:
    return stock_shortfall_summary_of(_products(spark, root), _lines(spark, root), _moves(spark, root))


def unit_price_min_max(spark: SparkSession, root: str) -> DataFrame:
    return unit_price_min_max_of(_lines(spark, root))


def unit_price_average(spark: SparkSession, root: str) -> DataFrame:
    return unit_price_average_of(_lines(spark, root))


def order_line_count(spark: SparkSession, root: str) -> DataFrame:
    return order_line_count_of(_lines(spark, root))


def lines_per_product(spark: SparkSession, root: str) -> DataFrame:
    return lines_per_product_of(_lines(spark, root))


def products_by_unit_price(spark: SparkSession, root: str) -> DataFrame:
    return products_by_unit_price_of(_lines(spark, root))


def distinct_product_prices(spark: SparkSession, root: str) -> DataFrame:
    return distinct_product_prices_of(_lines(spark, root))


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_unit_price_quantiles_of(_lines(spark, root))


def heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return heavy_products_of(_lines(spark, root))


REPORTS = {
    "product_units": product_units,
    "product_list": product_list,
    "discontinued_products": discontinued_products,
    "extreme_priced_products": extreme_priced_products,
    "products_below_price": products_below_price,
    "products_in_price_range": products_in_price_range,
    "products_above_average": products_above_average,
    "most_expensive_products": most_expensive_products,
    "product_status_counts": product_status_counts,
    "stock_shortfalls": stock_shortfalls,
}


def product_reports(spark: SparkSession, root: str, database: str = "sw_product_reports") -> DataFrame:
    """Run the ten catalogue reports, save each as a table (replacing earlier runs)
    and return ``report, rows`` with the row count of each saved table."""
    store = Warehouse(spark, database, work_path(spark, database))
    sizes = [
        store.replace(job(spark, root), name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name, job in REPORTS.items()
    ]
    # The tables are written; their sizes are counted together in one job.
    return reduce(DataFrame.unionAll, sizes)


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

PRODUCT_UNITS_SQL = "SELECT product_name, quantity_per_unit FROM product_master"
PRODUCT_LIST_SQL = "SELECT id, product_name FROM product_master"
DISCONTINUED_PRODUCTS_SQL = "SELECT id, product_name FROM product_master WHERE discontinued = 1"
PRODUCT_STATUS_COUNTS_SQL = (
    "SELECT discontinued, count(*) AS current FROM product_master GROUP BY discontinued"
)
EXTREME_PRICED_PRODUCTS_SQL = """
SELECT DISTINCT p.product_name, d.unit_price
FROM product_master p JOIN order_detail_lines d ON d.product_id = p.id
WHERE d.unit_price = (SELECT max(unit_price) FROM order_detail_lines)
   OR d.unit_price = (SELECT min(unit_price) FROM order_detail_lines)
"""
PRODUCTS_BELOW_PRICE_SQL = """
SELECT DISTINCT d.product_id, p.product_name, d.unit_price
FROM product_master p JOIN order_detail_lines d ON d.product_id = p.id
WHERE d.unit_price < 20
"""
CURRENT_PRODUCTS_BELOW_PRICE_SQL = PRODUCTS_BELOW_PRICE_SQL + " AND p.discontinued = 0"
PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT DISTINCT d.product_id, p.product_name, d.unit_price
FROM product_master p JOIN order_detail_lines d ON d.product_id = p.id
WHERE d.unit_price > 15 AND d.unit_price < 25
"""
CURRENT_PRODUCTS_IN_PRICE_RANGE_SQL = PRODUCTS_IN_PRICE_RANGE_SQL + " AND p.discontinued = 0"
PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT DISTINCT p.product_name, d.unit_price
FROM product_master p JOIN order_detail_lines d ON d.product_id = p.id
WHERE d.unit_price * (SELECT count(unit_price) FROM order_detail_lines)
      > (SELECT sum(unit_price) FROM order_detail_lines)
"""
MOST_EXPENSIVE_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY unit_price DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER)
       AS rank, product_name, unit_price
FROM (SELECT DISTINCT p.product_name, d.unit_price
      FROM product_master p JOIN order_detail_lines d ON d.product_id = p.id)
ORDER BY rank LIMIT 10
"""
STOCK_SHORTFALLS_SQL = """
SELECT p.product_name, d.quantity AS order_quantity, t.quantity AS stock_quantity
FROM product_master p
JOIN order_detail_lines d ON d.product_id = p.id
JOIN inventory_moves t ON t.product_id = p.id
WHERE t.quantity < d.quantity
"""
STOCK_SHORTFALL_SUMMARY_SQL = """
WITH l AS (SELECT product_id, quantity FROM order_detail_lines
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
     m AS (SELECT product_id, quantity FROM inventory_moves
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
     lc AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
     mc AS (SELECT product_id, count(*) AS n FROM m GROUP BY product_id),
     pc AS (SELECT l.product_id, count(*) AS n FROM l JOIN m ON m.product_id = l.product_id
            WHERE m.quantity < l.quantity GROUP BY l.product_id)
SELECT p.id AS product_id, p.product_name, coalesce(lc.n, 0) AS order_lines,
       coalesce(mc.n, 0) AS stock_moves, coalesce(pc.n, 0) AS shortfall_pairs
FROM product_master p
LEFT JOIN lc ON lc.product_id = p.id
LEFT JOIN mc ON mc.product_id = p.id
LEFT JOIN pc ON pc.product_id = p.id
WHERE lc.n IS NOT NULL OR mc.n IS NOT NULL
"""
UNIT_PRICE_MIN_MAX_SQL = (
    "SELECT min(unit_price) AS min_price, max(unit_price) AS max_price FROM order_detail_lines"
)
UNIT_PRICE_AVERAGE_SQL = """
SELECT CAST(sum(unit_price) * 10000 AS DOUBLE) / (CAST(count(unit_price) AS DOUBLE) * 10000.0) AS avg_price,
       count(unit_price) AS lines_priced
FROM order_detail_lines
"""
ORDER_LINE_COUNT_SQL = "SELECT count(*) AS records, CAST(6 AS INTEGER) AS columns FROM order_detail_lines"
LINES_PER_PRODUCT_SQL = "SELECT product_id, count(*) AS lines FROM order_detail_lines GROUP BY product_id"
PRODUCTS_BY_UNIT_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY unit_price DESC NULLS LAST, id ASC) AS position, id, product_id, unit_price
FROM order_detail_lines
"""
DISTINCT_PRODUCT_PRICES_SQL = "SELECT DISTINCT product_id, unit_price FROM order_detail_lines"

PRODUCT_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})"
    for name, sql in [
        ("product_units", PRODUCT_UNITS_SQL),
        ("product_list", PRODUCT_LIST_SQL),
        ("discontinued_products", DISCONTINUED_PRODUCTS_SQL),
        ("extreme_priced_products", EXTREME_PRICED_PRODUCTS_SQL),
        ("products_below_price", PRODUCTS_BELOW_PRICE_SQL),
        ("products_in_price_range", PRODUCTS_IN_PRICE_RANGE_SQL),
        ("products_above_average", PRODUCTS_ABOVE_AVERAGE_SQL),
        ("most_expensive_products", MOST_EXPENSIVE_PRODUCTS_SQL),
        ("product_status_counts", PRODUCT_STATUS_COUNTS_SQL),
        ("stock_shortfalls", STOCK_SHORTFALLS_SQL),
    ]
)
