"""Product reports over whole orders and stock: what to reorder and what sells together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.joins import ROWS_PER_TASK, hot_by_work, salted_join, spread
from sparkwright.sources.tables import read_table


def _stock_change() -> Column:
    """What a move adds to its product's stock; null if it changes nothing."""
    kind, units = F.lower(F.trim("transaction_type")), F.col("quantity").cast("long")
    return F.when(kind == "purchased", units).when(kind.isin("sold", "waste"), -units)


def reorder_list(products: DataFrame, lines: DataFrame, moves: DataFrame) -> DataFrame:
    """Products with fewer units in stock than on order, one row each.

    Order lines repeated with the same id count once. Purchases add to the stock, sales
    and waste take from it, other moves change nothing. Both sides are summed per
    product before the join, so a hot product costs no more than another.
    """
    ordered = (
        lines.groupBy("id").agg(F.first(F.struct("product_id", "quantity")).alias("line"))
        .groupBy(F.col("line.product_id").alias("id")).agg(F.sum("line.quantity").alias("units_on_order"))
    )
    stocked = moves.groupBy(F.col("product_id").alias("id")).agg(F.sum(_stock_change()).alias("units_in_stock"))
    none = F.lit(0).cast("long")
    return (
        products.select("id", "product_name").join(ordered, "id", "left").join(stocked, "id", "left")
        .select(F.col("id").alias("product_id"), "product_name",
                F.coalesce("units_on_order", none).alias("units_on_order"),
                F.coalesce("units_in_stock", none).alias("units_in_stock"))
        .where("units_in_stock < units_on_order")
    )


def out_of_stock(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Unbroken periods in which a product's stock was 0 or less, with its lowest stock in them.

    Moves at one time take effect together, and undated ones before all others. A product's history starts
    with its first dated move; ``to_time`` is null if the stock never rose above 0 again. Each day's moves
    are followed on their own, from the stock at the day's start, so that a product with very many moves is
    spread over tasks; only stretches of days are then put together per product.
    """
    known = moves.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    steps = known.groupBy("product_id", "created_at").agg(F.coalesce(F.sum(_stock_change()), F.lit(0)).alias("change"))
    steps = steps.withColumn("day", F.to_date("created_at"))
    days = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("day"))
    opening = steps.groupBy("product_id", "day").agg(F.sum("change").alias("of_day")).select(
        "product_id", "day", F.coalesce(F.sum("of_day").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("opening"))
    in_day = Window.partitionBy("product_id", "day").orderBy("created_at")
    stock = steps.join(opening, ["product_id", "day"]).withColumn("stock", F.col("opening") + F.sum("change").over(in_day))
    low = stock.withColumn("low", F.col("stock") <= 0).withColumn(
        "turn", F.coalesce(F.col("low") != F.lag("low").over(in_day), F.lit(True)).cast("int"))
    stretches = low.withColumn("stretch", F.sum("turn").over(in_day)).groupBy("product_id", "day", "stretch").agg(
        F.min("created_at").alias("start"), F.first("low").alias("low"), F.min("stock").alias("lowest"))
    whole = Window.partitionBy("product_id").orderBy("start")
    joined = stretches.withColumn("turn", F.coalesce(F.col("low") != F.lag("low").over(whole), F.lit(True)).cast("int"))
    periods = joined.withColumn("period", F.sum("turn").over(whole)).groupBy("product_id", "period").agg(
        F.min("start").alias("from_time"), F.first("low").alias("low"), F.min("lowest").alias("lowest_stock"))
    until = F.lead("from_time").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.withColumn("to_time", until).where("low").select("product_id", "from_time", "to_time", "lowest_stock")


def pairs_in_orders(lines: DataFrame, **salt) -> DataFrame:
    """Pairs of products found in the same orders, with their number of orders and lift.

    ``lift`` is how many times more orders hold both products than if products were
    spread over orders by chance. Orders are reduced to their distinct products first.
    An order of very many products is split over several tasks. ``salt`` are options of
    :func:`sparkwright.operators.joins.salted_join`.
    """
    per_task = {k: v for k, v in salt.items() if k == "rows_per_task"}
    named = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id")
    n = F.col("products").cast("double")
    sized = lambda rows: rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).withColumn("work", n * n)
    # An order has at most as many products as lines, and lines are cheaper to count.
    total, rows, work, most = sized(named).agg(
        F.count(F.lit(1)).cast("double"), F.sum("products"), F.sum("work"), F.max("work")).na.fill(0).first()
    limit = salt.get("rows_per_task", ROWS_PER_TASK)
    small = most <= limit
    held = spread(named, rows, "order_id", "product_id", **per_task).distinct()
    orders = sized(held).where(F.lit(not small))
    hot = hot_by_work(orders, "order_id", "work", small_rows="products", **salt)
    if not small:  # One query gives the exact work and the hot orders.
        found = orders.agg(F.sum("work")).join(hot, F.lit(True), "left").collect()
        work, hot = found[0][0], lines.sparkSession.createDataFrame([row[1:] for row in found if row[1] is not None], hot.schema)
    # Without hot orders both sides are dealt alike, so one shuffle serves both.
    dealt = held.repartition(max(1, math.ceil(work / limit)), "order_id") if small else held
    one = dealt.select("order_id", F.col("product_id").alias("product_a"))
    other = dealt.select(F.col("order_id").alias("same_order"), F.col("product_id").alias("product_b"))
    joined = salted_join(one, other, "order_id", "same_order", residual=F.col("product_a") < F.col("product_b"), hot=hot,
                         work=0 if small else work, **per_task)
    pairs = (spread(joined.select("product_a", "product_b"), work / 2, "product_a", "product_b", **per_task)
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    # Hashing the few sizes spares a sort of all pairs.
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("holding")).hint("shuffle_hash")
    return (
        pairs.join(sizes.toDF("product_a", "with_a"), "product_a").join(sizes.toDF("product_b", "with_b"), "product_b")
        .select("product_a", "product_b", "orders",
                (F.col("orders") * F.lit(total) / (F.col("with_a") * F.col("with_b"))).alias("lift"))
    )


def products_to_reorder(spark: SparkSession, root: str) -> DataFrame:
    return reorder_list(*[read_table(spark, root, t) for t in ("product_master", "order_detail_lines", "inventory_moves")])


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return out_of_stock(read_table(spark, root, "product_master"), read_table(spark, root, "inventory_moves"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return pairs_in_orders(read_table(spark, root, "order_detail_lines"))


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

PRODUCTS_TO_REORDER_SQL = """
WITH o AS (SELECT product_id, sum(quantity) AS n FROM (SELECT DISTINCT id, product_id, quantity FROM order_detail_lines)
           GROUP BY 1),
     s AS (SELECT product_id, sum(CASE lower(trim(transaction_type, ' ')) WHEN 'purchased' THEN quantity
                                  WHEN 'sold' THEN -quantity WHEN 'waste' THEN -quantity END) AS n
           FROM inventory_moves GROUP BY 1)
SELECT id AS product_id, product_name, CAST(coalesce(o.n, 0) AS BIGINT) AS units_on_order,
       CAST(coalesce(s.n, 0) AS BIGINT) AS units_in_stock
FROM product_master LEFT JOIN o ON o.product_id = id LEFT JOIN s ON s.product_id = id
WHERE coalesce(s.n, 0) < coalesce(o.n, 0)
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_detail_lines WHERE product_id IS NOT NULL),
     sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders,
       orders * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
"""
STOCKOUT_PERIODS_SQL = """
WITH steps AS (SELECT product_id, created_at, sum(CASE lower(trim(transaction_type, ' ')) WHEN 'purchased' THEN quantity
                      WHEN 'sold' THEN -quantity WHEN 'waste' THEN -quantity ELSE 0 END) AS change
               FROM inventory_moves WHERE product_id IN (SELECT id FROM product_master) GROUP BY ALL),
     stocks AS (SELECT *, sum(coalesce(change, 0)) OVER (PARTITION BY product_id ORDER BY created_at NULLS FIRST) AS stock FROM steps),
     dated AS (SELECT *, lag(stock <= 0) OVER w AS was_low, min(CASE WHEN stock > 0 THEN created_at END) OVER (
                      PARTITION BY product_id ORDER BY created_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up
               FROM stocks WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY product_id ORDER BY created_at))
SELECT product_id, min(created_at) AS from_time, up AS to_time, CAST(min(stock) AS BIGINT) AS lowest_stock
FROM dated WHERE stock <= 0 GROUP BY product_id, up
"""
