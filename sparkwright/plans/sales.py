"""Sales reports and a star schema over the staged order extracts.

All jobs read the line-grain fact (one row per staging line), so no sum is inflated
by the fan-out of the joined fact. Amounts are text in staging; a cell counts if it is
a plain decimal number (see :func:`sparkwright.functions.numbers.plain_amount`).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.numbers import plain_amount
from sparkwright.operators.ordering import with_row_index
from sparkwright.plans.warehouse import FACT_SALES_LINE_GRAIN_SQL, fact_sales_line_grain
from sparkwright.session import work_path, work_root
from sparkwright.sources.table_sets import TableSet

# Star schema: the fact's columns by dimension; the rest are its measures.
STAR_DIMENSIONS = {
    "customer": ["customerID", "customerName", "customerType", "country", "city", "state", "zipCode", "region"],
    "order": ["orderID", "orderDate", "shipDate", "shipMode"],
    "product": ["productID", "category", "subCategory", "productName"],
}
MEASURES = ["price", "quantity", "discount", "profit"]


def _total(cell: str) -> Column:
    return F.sum(plain_amount(cell)).cast("decimal(38,4)")


def rollup_by_category_region(lines: DataFrame) -> DataFrame:
    """Lines, sales, quantity and profit per category, sub-category and region.

    Null is a value of its own in the keys; a sum without any number is null.
    """
    return lines.groupBy("category", "subCategory", "region").agg(
        F.count(F.lit(1)).alias("lines"), _total("price").alias("sales"),
        _total("quantity").alias("quantity"), _total("profit").alias("profit"),
    )


def order_date(cell: Column) -> Column:
    """A date written as month/day/year or YYYY-MM-DD; null for any other text."""
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    part = lambda i: F.lpad(F.regexp_extract(cell, us, i), 2, "0")
    iso = F.when(cell.rlike(us), F.concat_ws("-", F.regexp_extract(cell, us, 3), part(1), part(2)))
    return F.coalesce(iso, F.when(cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), cell)).try_cast("date")


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Orders, sales and profit per order month, with the sales of the month a year before.

    Lines without a real date form one group with a null month.
    """
    months = lines.groupBy(F.trunc(order_date(F.col("orderDate")), "month").alias("month")).agg(
        F.count_distinct("orderID").alias("orders"), _total("price").alias("sales"), _total("profit").alias("profit"),
    )
    # One row per month: each of the twelve windows holds one month of every year.
    year_before = Window.partitionBy(F.month("month")).orderBy(F.year("month")).rangeBetween(-1, -1)
    return months.select("*", F.when(F.col("month").isNotNull(), F.max("sales").over(year_before)).alias("last_year_sales"))


def _fifth(customers: DataFrame, value: str, score: str) -> DataFrame:
    """Add ``score``: 1 for customers in the lowest fifth by ``value`` to 5 for those in the highest, null being lowest.

    A value's place is that of its last customer in order, so equal values get equal scores.
    """
    places = with_row_index(customers.select(F.col(value).alias("_value")), [F.asc_nulls_first("_value")], "_place", start=1)
    last = places.groupBy("_value").agg(F.max("_place").alias("_place"))
    total = customers.agg(F.count(F.lit(1))).scalar()
    return customers.join(last, F.col(value).eqNullSafe(F.col("_value"))).withColumn(
        score, F.ceil(F.col("_place") * 5 / total).cast("int")).drop("_value", "_place")


def segments(lines: DataFrame) -> DataFrame:
    """Every customer's last order date, number of orders and sales, each with a score from 1 to 5 among all customers."""
    customers = lines.where("customerID is not null").groupBy(F.col("customerID").alias("customer_id")).agg(
        F.max(order_date(F.col("orderDate"))).alias("last_order"), F.count_distinct("orderID").alias("orders"), _total("price").alias("sales"))
    customers = customers.checkpoint()  # read six times
    for value, score in (("last_order", "recency"), ("orders", "frequency"), ("sales", "monetary")):
        customers = _fifth(customers, value, score)
    return customers


def _number(columns: list[str], seed: int) -> Column:
    """A number made from the values of ``columns``, null being a value of its own."""
    return F.xxhash64(F.lit(seed), *[c for name in columns for c in (F.col(name).isNull(), F.col(name))])


def write_star_schema(lines: DataFrame, tables: TableSet) -> DataFrame:
    """Replace the star schema's tables all at once and return the fact joined to its dimensions.

    A dimension holds every distinct combination of its columns once, null being equal
    to null, under a number of its own. The fact keeps one row per line: the three numbers
    and its measures. Numbers are made from a row's values, so the fact gets them without a join;
    if two rows of a dimension ever get the same one, it is numbered anew in another way.
    """
    change = tables.change()
    numbers = {}
    for name, columns in STAR_DIMENSIONS.items():
        rows = lines.select(*columns).distinct()
        for seed in count():
            number = _number(columns, seed).alias(f"{name}_sk")
            written = change.replace(f"star_{name}s", rows.select(number, *columns))
            if written.groupBy(f"{name}_sk").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
                break
        numbers[f"{name}_sk"] = number
    change.replace("star_sales", lines.select(*numbers.values(), *MEASURES))
    change.commit()
    out = tables.table("star_sales")
    for name in ("order", "product", "customer"):  # the widest last, so that its texts aren't moved again
        out = out.join(tables.table(f"star_{name}s"), f"{name}_sk")
    return out.select(*numbers, *[c for columns in STAR_DIMENSIONS.values() for c in columns], *MEASURES)


def sales_rollup_by_category_region(spark: SparkSession, root: str) -> DataFrame:
    return rollup_by_category_region(fact_sales_line_grain(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(fact_sales_line_grain(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)  # makes sure a checkpoint folder is registered
    return segments(fact_sales_line_grain(spark, root))


def sales_star_schema(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(spark, work_path(spark, "sw_star"), "sw_star")
    return write_star_schema(fact_sales_line_grain(spark, root), tables)


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

def _sum_sql(cell: str) -> str:
    return (f"sum(CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]{{1,15}}([.][0-9]+)?') THEN "
            f"round(CAST(regexp_extract({cell}, '[0-9]+([.][0-9]{{1,5}})?') AS DECIMAL(20,5)), 4) "
            f"* CASE WHEN {cell}[1] = '-' THEN -1 ELSE 1 END END)")


SALES_ROLLUP_BY_CATEGORY_REGION_SQL = f"""
SELECT category, "subCategory", region, count(*) AS lines, {_sum_sql("price")} AS sales,
       {_sum_sql("quantity")} AS quantity, {_sum_sql("profit")} AS profit
FROM ({FACT_SALES_LINE_GRAIN_SQL}) GROUP BY ALL
"""
_ORDER_DATE_SQL = """CASE
        WHEN regexp_full_match("orderDate", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN TRY_CAST(split_part("orderDate", '/', 3) || '-' || split_part("orderDate", '/', 1) || '-'
                      || split_part("orderDate", '/', 2) AS DATE)
        WHEN regexp_full_match("orderDate", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("orderDate" AS DATE)
    END"""
_PLACE_SQL = "CAST(ceil(5 * count(*) OVER (ORDER BY {0} NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / count(*) OVER ()) AS INTEGER)"
CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (SELECT "customerID" AS customer_id, max({_ORDER_DATE_SQL}) AS last_order, count(DISTINCT "orderID") AS orders,
                          {_sum_sql("price")} AS sales
                   FROM ({FACT_SALES_LINE_GRAIN_SQL}) WHERE "customerID" IS NOT NULL GROUP BY 1)
SELECT *, {_PLACE_SQL.format("last_order")} AS recency, {_PLACE_SQL.format("orders")} AS frequency, {_PLACE_SQL.format("sales")} AS monetary
FROM customers
"""
MONTHLY_SALES_TREND_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', {_ORDER_DATE_SQL})::DATE AS month FROM ({FACT_SALES_LINE_GRAIN_SQL})),
months AS (SELECT month, count(DISTINCT "orderID") AS orders, {_sum_sql("price")} AS sales,
                  {_sum_sql("profit")} AS profit FROM dated GROUP BY month)
SELECT m.*, y.sales AS last_year_sales FROM months m LEFT JOIN months y ON y.month = m.month - INTERVAL 1 YEAR
"""
