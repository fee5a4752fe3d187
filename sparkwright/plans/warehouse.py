"""Retail warehouse: order extracts -> staging -> three dimensions -> wide sales fact.

Inputs under ``root``:

* ``store_extract_rows`` -- extract CSV lines read positionally (``_c0.._c20``,
  header lines included);
* ``store_extract_archives`` -- the landing folder as binary files
  (``path, modificationTime, length, content``), mostly ZIP archives of extracts.

Staging is the 21-column text table; every dimension is a renamed projection of it
with one row per staging line (nothing de-duplicated), and the fact joins
customers to orders on the order id and then products on the product id. Because
dimensions repeat per line, the joins fan out: the inner fact has
``sum over lines of (lines in its order) x (lines of its product)`` rows.
:func:`fact_size_forecast_of` computes those counts from aggregates alone.

Skew: the product join multiplies rows, so hot product ids are salted (see
:mod:`sparkwright.operators.joins`); null keys bypass the join entirely.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import hot_by_work, hot_pair_keys, right_outer_by_parts, salted_join
from sparkwright.operators.relational import drop_header_rows, project_renamed, rename_positional
from sparkwright.operators.sketches import approx_distinct_by
from sparkwright.schemas import (
    DIM_CUSTOMERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_COLUMNS,
    HEADER_ROW_ID,
    POSITIONAL_COLUMNS,
    STAGING_COLUMNS,
)
from sparkwright.session import fresh_path, work_path
from sparkwright.sources.archives import find_files, problems_of, read_landing_folder, records_of, zip_csv_scan
from sparkwright.sources.jdbc import JdbcDatabase
from sparkwright.sources.table_sets import TableSet
from sparkwright.sources.tables import Warehouse, read_table

INPUT_TABLES = [
    "product_master", "order_detail_lines", "inventory_moves", "title_rows", "title_json_files",
    "store_extract_rows", "store_extract_archives", "collection_files",
]
FACT_NAMES = [name for name, _, _ in FACT_COLUMNS]
#: Rows that one task of a fact join sorts; they are wide, about half a KB each.
SORTED_ROWS = 250_000


def _store(spark: SparkSession, database: str = "sw_warehouse") -> Warehouse:
    return Warehouse(spark, database, work_path(spark, database))


def derby_url(spark: SparkSession, name: str = "warehouse_db") -> str:
    """An embedded Derby database in the work folder (visible to this JVM only)."""
    return f"jdbc:derby:{work_path(spark, 'derby', name)};create=true"


# ---- staging -------------------------------------------------------------------

def staging_of(positional: DataFrame) -> DataFrame:
    """Rename the 21 positional cells and drop header lines (and null RowIDs)."""
    named = rename_positional(positional.select(*POSITIONAL_COLUMNS), STAGING_COLUMNS)
    return drop_header_rows(named, "RowID", HEADER_ROW_ID)


def extract_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_extract_rows")


def staging_from_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging_of(extract_rows(spark, root))


def zip_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose name ends with ``.zip``."""
    files = read_table(spark, root, "store_extract_archives")
    return files.where(F.col("path").endswith(".zip"))


# ---- dimensions and facts ---------------------------------------------------------

def dim_customers_of(staging: DataFrame) -> DataFrame:
    return project_renamed(staging, DIM_CUSTOMERS)


def dim_products_of(staging: DataFrame) -> DataFrame:
    return project_renamed(staging, DIM_PRODUCTS)


def dim_orders_of(staging: DataFrame) -> DataFrame:
    return project_renamed(staging, DIM_ORDERS)


def _fact_select(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for dst, _, src in FACT_COLUMNS])


def _order_pairs(customers: DataFrame, orders: DataFrame) -> float:
    """Number of rows of customers JOIN orders, from the counts per order."""
    lines = lambda side, key, n: side.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_o")).agg(F.count(F.lit(1)).cast("double").alias(n))
    pairs = lines(customers, "orderID", "_c").join(lines(orders, "orderKey", "_l"), "_o")
    return pairs.agg(F.coalesce(F.sum(F.col("_c") * F.col("_l")), F.lit(0.0))).first()[0]


def _customer_orders(customers: DataFrame, orders: DataFrame, pairs: float, sorted_rows: int, salt: dict) -> DataFrame:
    """customers JOIN orders ON orderID = orderKey, salting orders with many lines.

    Both dimensions hold one row per line, so an order of n lines yields n * n rows;
    an order is hot by those pairs, and a hot order is split over salt buckets
    instead of landing in one task.
    """
    hot = hot_pair_keys(customers, "orderID", orders, "orderKey", **salt)
    return salted_join(customers, orders, "orderID", "orderKey", hot=hot, work=pairs, work_per_task=sorted_rows, **salt)


def _product_join(co: DataFrame, customers: DataFrame, orders: DataFrame, products: DataFrame,
                  rows: float, sorted_rows: int, salt: dict) -> DataFrame:
    """The product join of the fact, salting products by the fact rows they produce.

    A product P yields (customer-order rows of P) x (product rows of P) fact rows.
    The first factor is the sum, over the order rows of P, of the customer rows of
    that order: per-key aggregates of the dimensions, so the fanned-out
    customer-order rows are never counted directly. ``rows`` is the number of rows of
    ``co`` and ``products`` together.
    """
    order_size = customers.where(F.col("orderID").isNotNull()).groupBy(F.col("orderID").alias("_o")).agg(
        F.count(F.lit(1)).alias("_n_o")
    )
    lines = (
        orders.where(F.col("orderKey").isNotNull() & F.col("productID").isNotNull())
        .groupBy(F.col("orderKey").alias("_o"), F.col("productID").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    co_rows = lines.join(order_size, "_o").groupBy("_k").agg(
        F.sum(F.col("_m").cast("double") * F.col("_n_o")).alias("_co")
    )
    per_product = products.where(F.col("productKey").isNotNull()).groupBy(F.col("productKey").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n_p")
    )
    work = co_rows.join(per_product, "_k").select("_k", "_n_p", (F.col("_co") * F.col("_n_p")).alias("_w"))
    hot = hot_by_work(work, "_k", "_w", small_rows="_n_p", **salt)
    return salted_join(co, products, "productID", "productKey", hot=hot, work=rows, work_per_task=sorted_rows, **salt)


def _fact_joins(customers: DataFrame, orders: DataFrame, products: DataFrame, sorted_rows: int, salt: dict) -> tuple[DataFrame, DataFrame, int]:
    """customers JOIN orders, the same JOIN products, and the number of products.

    Both joins get as many tasks as their rows need, so that what a task sorts doesn't grow with the tables.
    """
    pairs, n_products = _order_pairs(customers, orders), products.count()
    co = _customer_orders(customers, orders, pairs, sorted_rows, salt)
    return co, _product_join(co, customers, orders, products, pairs + n_products, sorted_rows, salt), n_products


def fact_inner_of(customers: DataFrame, orders: DataFrame, products: DataFrame, sorted_rows: int = SORTED_ROWS, **salt) -> DataFrame:
    """(customers JOIN orders ON orderID = orderKey) JOIN products ON productID = productKey."""
    return _fact_select(_fact_joins(customers, orders, products, sorted_rows, salt)[1])


def fact_right_outer_of(customers: DataFrame, orders: DataFrame, products: DataFrame, sorted_rows: int = SORTED_ROWS, **salt) -> DataFrame:
    """As :func:`fact_inner_of` but every product row survives (right outer join).

    Product rows without a customer-order match are found with an anti join against
    the product ids of orders that have a customer (a semi join), not against the
    fanned-out customer-order rows.
    """
    co, inner, n_products = _fact_joins(customers, orders, products, sorted_rows, salt)
    with_customer = orders.join(customers.select("orderID"), orders["orderKey"] == customers["orderID"], "left_semi")
    keys = with_customer.select("productID")
    return _fact_select(right_outer_by_parts(co, products, "productID", "productKey", inner, left_keys=keys,
                                             rows=n_products, rows_per_task=sorted_rows))


def fact_line_grain_of(staging: DataFrame) -> DataFrame:
    """One fact row per staging line, every value from that line."""
    source = dict(DIM_CUSTOMERS + DIM_ORDERS + DIM_PRODUCTS)
    return staging.select(*[F.col(source[src]).alias(dst) for dst, _, src in FACT_COLUMNS])


def fact_size_forecast_of(staging: DataFrame) -> DataFrame:
    """Row counts of staging and of the inner and right outer facts, from aggregates.

    inner = sum over products P of n_p(P) * L(P), where L(P) sums, over the lines of
    P with an order id, the size of that line's order. All steps are aggregations
    (partial before the shuffle) or joins of one-row-per-key aggregates, so hot
    keys cost nothing extra and the fact itself is never built.
    """
    s = staging.select("OrderID", "ProductID")
    order_size = s.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(F.count(F.lit(1)).alias("n_o"))
    pairs = (
        s.where(F.col("OrderID").isNotNull() & F.col("ProductID").isNotNull())
        .groupBy("OrderID", "ProductID").agg(F.count(F.lit(1)).alias("m"))
    )
    weighted = (
        pairs.join(order_size, "OrderID")
        .groupBy("ProductID").agg(F.sum(F.col("m") * F.col("n_o")).alias("L"))
    )
    per_product = s.where(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("n_p"),
        F.max(F.col("OrderID").isNotNull().cast("int")).alias("has_order"),
    )
    by_product = per_product.join(weighted, "ProductID", "left").agg(
        F.coalesce(F.sum(F.col("n_p") * F.col("L")), F.lit(0)).alias("inner_rows"),
        F.coalesce(F.sum(F.when(F.col("has_order") == 0, F.col("n_p"))), F.lit(0)).alias("unmatched"),
    )
    totals = staging.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count(F.when(F.col("ProductID").isNull(), F.lit(1))).alias("null_products"),
    )
    inner_rows = by_product.select("inner_rows").scalar()
    unmatched = by_product.select("unmatched").scalar()
    return totals.select(
        F.col("staging_rows").cast("bigint"),
        inner_rows.cast("bigint").alias("inner_rows"),
        (inner_rows + unmatched + F.col("null_products")).cast("bigint").alias("right_outer_rows"),
    )


# ---- jobs of (spark, root) ---------------------------------------------------------

def stage_extract_rows(spark: SparkSession, root: str, url: str | None = None,
                       table: str = "STAGING") -> DataFrame:
    """Build staging from the positional rows and save it, replacing earlier staging.

    With a JDBC ``url`` the staging rows are also written to ``table`` in that
    database, replacing it, in batches of 9995 rows.
    """
    staged = _store(spark).replace(staging_from_rows(spark, root), "staging")
    if url is not None:
        JdbcDatabase(spark, url).write_table(staged, table, batch_size=9995)
    return staged


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).replace(dim_customers_of(staging_from_rows(spark, root)), "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).replace(dim_products_of(staging_from_rows(spark, root)), "dim_products")


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).replace(dim_orders_of(staging_from_rows(spark, root)), "dim_orders")


def _dims(spark: SparkSession, root: str):
    st = staging_from_rows(spark, root)
    return dim_customers_of(st), dim_orders_of(st), dim_products_of(st)


def fact_sales_right_outer(spark: SparkSession, root: str) -> DataFrame:
    """The right outer fact, saved as the ``fact_sales`` table and read back."""
    return _store(spark).replace(fact_right_outer_of(*_dims(spark, root)), "fact_sales")


def fact_sales_inner(spark: SparkSession, root: str) -> DataFrame:
    return fact_inner_of(*_dims(spark, root))


def fact_sales_line_grain(spark: SparkSession, root: str) -> DataFrame:
    return fact_line_grain_of(staging_from_rows(spark, root))


def fact_size_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fact_size_forecast_of(staging_from_rows(spark, root))


def dimension_reload_append(spark: SparkSession, root: str) -> DataFrame:
    """Start from an empty product dimension and append the staging projection twice."""
    store = _store(spark)
    ddl = ", ".join(f"`{name}` STRING" for name, _ in DIM_PRODUCTS)
    store.recreate_empty("dim_products_reloaded", ddl)
    projection = dim_products_of(staging_from_rows(spark, root))
    store.append(projection, "dim_products_reloaded")
    store.append(projection, "dim_products_reloaded")
    return store.table("dim_products_reloaded")


def staging_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return staging_from_rows(spark, root).limit(n)


def approx_distinct_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    st = staging_from_rows(spark, root)
    return approx_distinct_by(st, ["Region"], "CustomerID", rsd=0.01, name="customers").select(
        F.col("Region").alias("region"), F.col("customers").cast("bigint")
    )


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every input table with its row count and the column count of its own schema."""
    sizes = None
    for name in INPUT_TABLES:
        t = read_table(spark, root, name)
        row = t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(t.columns)).cast("int").alias("columns")
        )
        sizes = row if sizes is None else sizes.unionByName(row)
    return sizes


# ---- archives --------------------------------------------------------------------

def archive_search(spark: SparkSession, root: str, suffix: str = ".zip") -> DataFrame:
    return find_files(read_table(spark, root, "store_extract_archives"), suffix)


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Members of every valid archive; unreadable archives are saved as a report."""
    from sparkwright.sources.archives import unreadable_archives, zip_manifest

    archives = zip_archives(spark, root)
    _store(spark).replace(unreadable_archives(archives), "archive_problems")
    return zip_manifest(archives)


def archive_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return records_of(zip_csv_scan(zip_archives(spark, root)))


def archive_problems(spark: SparkSession, root: str) -> DataFrame:
    """What the archive load cannot use, as ``path, member, error``: archives that do
    not open or fail a CRC check (``member`` null) and CSV members that do not parse
    as staging rows (wrong field count, broken quoting), so they can be fixed and
    re-landed instead of silently missing from staging."""
    return problems_of(zip_csv_scan(zip_archives(spark, root)))


def stage_archives(spark: SparkSession, archives: DataFrame, store: Warehouse) -> DataFrame:
    """Staging from archives, saved with its quarantine of unreadable archives.

    The lines of all archives are saved once, as ``archive_lines``, so each archive is
    decoded once and a lost executor costs no second pass over the archives.
    """
    scan = store.replace(zip_csv_scan(archives), "archive_lines")
    store.replace(problems_of(scan), "archive_quarantine")
    return store.replace(staging_of(records_of(scan)), "staging")


def stage_extract_archives(spark: SparkSession, root: str) -> DataFrame:
    return stage_archives(spark, zip_archives(spark, root), _store(spark))


def build_star(store: Warehouse, staging: DataFrame) -> None:
    """Replace the three dimension tables and the right outer fact from staging."""
    c = store.replace(dim_customers_of(staging), "dim_customers")
    p = store.replace(dim_products_of(staging), "dim_products")
    o = store.replace(dim_orders_of(staging), "dim_orders")
    store.replace(fact_right_outer_of(c, o, p), "fact_sales")


def refresh_from_folder(spark: SparkSession, folder: str, database: str = "sw_landing") -> DataFrame:
    """Load the whole warehouse from a landing folder and log what each file gave.

    Every ``.zip`` archive and loose ``.csv`` extract at any depth is staged, and the
    dimensions and the fact are built from staging; all tables are replaced. The log, saved
    as ``landing_log``, has one row per file: ``path`` under the folder, ``status``
    (``loaded``, ``rejected`` for an unreadable archive, ``ignored`` for any other suffix;
    case matters) and ``rows`` of staging it gave. Its ``error`` is null unless rejected.
    Files without any bytes aren't listed, as Spark's readers pass them over.
    """
    store = _store(spark, database)
    inside = re.sub("^file:/+", "/", folder.rstrip("/")) + "/"
    files = read_landing_folder(spark, folder).select("path", "length")
    build_star(store, stage_archives(spark, files.where(F.col("path").endswith(".zip") | F.col("path").endswith(".csv")), store))

    lines = store.table("archive_lines")
    staged = drop_header_rows(records_of(lines), POSITIONAL_COLUMNS[0], HEADER_ROW_ID)
    rejected = problems_of(lines).where("member is null").select("path", "error")
    relative = F.substring("path", F.locate(inside, F.col("path")) + len(inside), F.length("path")).alias("path")
    store.recreate_empty("landing_log", "path STRING, status STRING, rows BIGINT, error STRING")
    store.append(rejected.select(relative, F.lit("rejected"), F.lit(0), "error"), "landing_log", ["path", "status", "rows", "error"])
    status = F.when(F.col("path").endswith(".zip") | F.col("path").endswith(".csv"), "loaded").otherwise("ignored")
    counts = staged.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    store.append(files.join(rejected, "path", "left_anti").join(counts, "path", "left").select(
        relative, status, F.coalesce("rows", F.lit(0))), "landing_log", ["path", "status", "rows"])
    return store.table("landing_log").select("path", "status", "rows")


def _line_key() -> list[Column]:
    """``month`` of a staging line's order (0 without one) and a 128-bit fingerprint of its 21 cells.

    Equal lines have equal keys, null being equal to null, so a line needs comparing with those of its month only.
    """
    iso, us = r"^([0-9]{4})-([0-9]{2})-[0-9]{2}\z", r"^([0-9]{1,2})/[0-9]{1,2}/([0-9]{4})\z"
    part = lambda pattern, i: F.regexp_extract("OrderDate", pattern, i).cast("int")
    month = (F.when(F.col("OrderDate").rlike(iso), part(iso, 1) * 100 + part(iso, 2))
             .when(F.col("OrderDate").rlike(us), part(us, 2) * 100 + part(us, 1)).otherwise(0))
    cells = [c for name in STAGING_COLUMNS for c in (F.col(name).isNull(), F.col(name))]  # a null cell alone wouldn't change the hash
    return [month.alias("month"), *[F.xxhash64(F.lit(seed), *cells).alias(f"print_{seed}") for seed in (1, 2)]]


def add_new_lines(tables: TableSet, lines: DataFrame) -> int:
    """Add to ``staging`` and to the line-grain fact each distinct line that staging lacks; returns how many.

    Null equals null, all else is compared exactly. Staging is stored by order month with a fingerprint of
    each line, so only the fingerprints of months that occur in ``lines`` are read, and no stored line is
    moved. Both tables change in one step: a failed run leaves them as they were, and a second run adds nothing.
    """
    key = ["month", "print_1", "print_2"]
    new = lines.select(*STAGING_COLUMNS, *_line_key()).distinct()
    change = tables.change()
    if "staging" in change.entries:
        months = [row["month"] for row in new.select("month").distinct().collect()]  # at most one for each month of 10,000 years
        known = tables.table("staging").where(F.col("month").isin(months)).select(*key)
        new = new.join(known, key, "left_anti")
    added = change.add("staging", new, by=["month"])
    rows = added.count()
    if rows or "staging" not in tables.current()[1]:
        change.add("fact_sales_lines", fact_line_grain_of(added))
        change.commit()
    return rows


def warehouse_incremental_load(spark: SparkSession, root: str, database: str = "sw_incremental") -> DataFrame:
    """Fill a new warehouse from the archives, then add the extract rows that it lacks."""
    tables = TableSet(spark, fresh_path(spark, database), database)
    add_new_lines(tables, staging_of(records_of(zip_csv_scan(zip_archives(spark, root)))))
    add_new_lines(tables, staging_from_rows(spark, root))
    return tables.table("staging").select(*STAGING_COLUMNS)


def warehouse_refresh(spark: SparkSession, root: str, database: str = "sw_warehouse_refresh") -> DataFrame:
    """Archives -> staging -> dimensions -> right outer fact, all saved as tables.

    Every table is written to a new version folder and then switched in, so a rerun
    or a restart replaces tables whole and a failed run exposes no partial table.
    Returns ``table_name, rows, columns`` of the five saved tables.
    """
    store = _store(spark, database)
    build_star(store, stage_archives(spark, zip_archives(spark, root), store))
    return store.sizes(["staging", "dim_customers", "dim_products", "dim_orders", "fact_sales"])


# ---- relational database -------------------------------------------------------------

def staging_database_round_trip(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Write staging to a database table in batches of 9995 rows, read it back split."""
    db = JdbcDatabase(spark, url or derby_url(spark))
    db.write_table(staging_from_rows(spark, root), "STAGING", batch_size=9995)
    return db.read_table("STAGING", STAGING_COLUMNS, partitions=4)


def _q(name: str) -> str:
    return f'"{name}"'


def fact_in_database_sql() -> str:
    """The inner fact as one SELECT run by the database over its dimension tables.

    The joins use the indexed ``VARCHAR`` key columns written next to the text
    columns (see :meth:`JdbcDatabase.write_table`).
    """
    cols = ", ".join(f"{alias}.{_q(src)} AS {_q(dst)}" for dst, alias, src in FACT_COLUMNS)
    return (
        f"SELECT {cols}, o.{_q('load_bucket')} AS {_q('load_bucket')} "
        "FROM DIM_CUSTOMERS c JOIN DIM_ORDERS o ON c.JK_ORDER = o.JK_ORDER "
        "JOIN DIM_PRODUCTS p ON o.JK_PRODUCT = p.JK_PRODUCT"
    )


_DB_DIMENSIONS = [
    ("DIM_CUSTOMERS", dim_customers_of, {"orderID": "JK_ORDER"}),
    ("DIM_ORDERS", dim_orders_of, {"orderKey": "JK_ORDER", "productID": "JK_PRODUCT"}),
    ("DIM_PRODUCTS", dim_products_of, {"productKey": "JK_PRODUCT"}),
]


def fact_sales_in_database(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Stage, fill the dimensions and run the inner fact join inside the database.

    Staging and the three dimensions are written in batches of 9995 rows; the join
    keys get indexes so the database can use index lookups instead of comparing
    every pair of rows; the join result is read back split into parallel ranges.
    """
    db = JdbcDatabase(spark, url or derby_url(spark))
    staging = staging_from_rows(spark, root)
    db.write_table(staging, "STAGING", batch_size=9995)
    for table, builder, keys in _DB_DIMENSIONS:
        db.write_table(builder(staging), table, batch_size=9995, join_keys=keys)
        for key in sorted(set(keys.values())):
            db.execute(f"CREATE INDEX IX_{table}_{key} ON {table}({key})")
    return db.query(fact_in_database_sql(), partitions=4).select(*FACT_NAMES)


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

def _staging_sql() -> str:
    cols = ", ".join(f'{pos} AS "{name}"' for pos, name in zip(POSITIONAL_COLUMNS, STAGING_COLUMNS))
    return f"SELECT {cols} FROM store_extract_rows WHERE _c0 <> '{HEADER_ROW_ID}'"


def _projection_sql(mapping) -> str:
    cols = ", ".join(f'"{src}" AS "{dst}"' for dst, src in mapping)
    return f"SELECT {cols} FROM ({_staging_sql()})"


def _fact_sql(join: str) -> str:
    cols = ", ".join(f'{alias}."{src}" AS "{dst}"' for dst, alias, src in FACT_COLUMNS)
    return (
        f"WITH c AS ({_projection_sql(DIM_CUSTOMERS)}), o AS ({_projection_sql(DIM_ORDERS)}), "
        f"p AS ({_projection_sql(DIM_PRODUCTS)}) "
        f'SELECT {cols} FROM (c JOIN o ON c."orderID" = o."orderKey") {join} p ON o."productID" = p."productKey"'
    )


STAGE_EXTRACT_ROWS_SQL = _staging_sql()
DIM_CUSTOMERS_SQL = _projection_sql(DIM_CUSTOMERS)
DIM_PRODUCTS_SQL = _projection_sql(DIM_PRODUCTS)
DIM_ORDERS_SQL = _projection_sql(DIM_ORDERS)
FACT_SALES_INNER_SQL = _fact_sql("JOIN")
FACT_SALES_RIGHT_OUTER_SQL = _fact_sql("RIGHT JOIN")
FACT_SALES_IN_DATABASE_SQL = FACT_SALES_INNER_SQL
FACT_SALES_LINE_GRAIN_SQL = "SELECT " + ", ".join(
    f'"{dict(DIM_CUSTOMERS + DIM_ORDERS + DIM_PRODUCTS)[src]}" AS "{dst}"' for dst, _, src in FACT_COLUMNS
) + f" FROM ({_staging_sql()})"
FACT_SIZE_FORECAST_SQL = f"""
WITH s AS ({_staging_sql()}),
     o AS (SELECT "OrderID", count(*) AS n_o FROM s WHERE "OrderID" IS NOT NULL GROUP BY 1),
     p AS (SELECT "ProductID", count(*) AS n_p FROM s WHERE "ProductID" IS NOT NULL GROUP BY 1),
     inner_rows AS (SELECT coalesce(sum(o.n_o * p.n_p), 0) AS n FROM s
                    JOIN o ON s."OrderID" = o."OrderID" JOIN p ON s."ProductID" = p."ProductID"),
     matched AS (SELECT DISTINCT "ProductID" FROM s WHERE "OrderID" IS NOT NULL AND "ProductID" IS NOT NULL),
     unmatched AS (SELECT count(*) AS n FROM s
                   WHERE "ProductID" IS NULL OR "ProductID" NOT IN (SELECT "ProductID" FROM matched))
SELECT (SELECT count(*) FROM s) AS staging_rows,
       CAST((SELECT n FROM inner_rows) AS BIGINT) AS inner_rows,
       CAST((SELECT n FROM inner_rows) + (SELECT n FROM unmatched) AS BIGINT) AS right_outer_rows
"""
DIMENSION_RELOAD_APPEND_SQL = f"{DIM_PRODUCTS_SQL} UNION ALL {DIM_PRODUCTS_SQL}"
STAGING_DATABASE_ROUND_TRIP_SQL = _staging_sql()
ARCHIVE_SEARCH_SQL = "SELECT path, length FROM store_extract_archives WHERE suffix(path, '.zip')"
_INPUT_WIDTH = {
    "product_master": 4, "order_detail_lines": 6, "inventory_moves": 6, "title_rows": 20,
    "title_json_files": 2, "store_extract_rows": 21, "store_extract_archives": 4, "collection_files": 2,
}
WAREHOUSE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, CAST({width} AS INTEGER) AS columns FROM {name}"
    for name, width in _INPUT_WIDTH.items()
)
