"""One sales fact with real dates and numbers, from landed archives and extract rows together.

Staging keeps every cell as text. Here each line's dates, amounts and quantity are converted; a
line with a cell that doesn't convert is kept apart, unchanged, with the column that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numbers import plain_decimal
from sparkwright.plans.sales import order_date
from sparkwright.plans.warehouse import FACT_NAMES, staging_from_rows, staging_of, zip_archives
from sparkwright.schemas import DIM_CUSTOMERS, DIM_ORDERS, DIM_PRODUCTS, FACT_COLUMNS, STAGING_COLUMNS
from sparkwright.session import work_path
from sparkwright.sources.archives import problems_of, records_of, zip_csv_scan
from sparkwright.sources.table_sets import TableSet


def _amount(cell: Column) -> Column:
    return plain_decimal(cell).try_cast("decimal(19,4)")


def _whole(cell: Column) -> Column:
    """A whole number, written with or without zeros behind the point."""
    return F.when(cell.rlike(r"^[+-]?[0-9]+(\.0+)?\z"), F.regexp_extract(cell, "^[+-]?[0-9]+", 0).try_cast("int"))


#: How typed fact columns are read, in the order of the fact.
CONVERSIONS = {"orderDate": order_date, "shipDate": order_date, "price": _amount, "quantity": _whole, "discount": _amount, "profit": _amount}


def typed_lines(staging: DataFrame) -> DataFrame:
    """Staging lines with the fact's columns in ``fact`` and the first cell that doesn't convert as ``bad_column``.

    A null cell stays null and is no failure.
    """
    source = dict(DIM_CUSTOMERS + DIM_ORDERS + DIM_PRODUCTS)
    cells = {name: F.col(source[column]) for name, _, column in FACT_COLUMNS}
    typed = {name: CONVERSIONS[name](cell) if name in CONVERSIONS else cell for name, cell in cells.items()}
    failed = [F.when(cells[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name in CONVERSIONS]
    return staging.select(*STAGING_COLUMNS, F.struct(*[typed[name].alias(name) for name in FACT_NAMES]).alias("fact"),
                          F.coalesce(*failed).alias("bad_column"))


def load_typed_sales(archives: DataFrame, rows: DataFrame, tables: TableSet) -> DataFrame:
    """Replace ``typed_sales``, ``rejected_lines`` and ``unreadable_archives`` together; returns the fact.

    Every line of the ``archives`` and of the staged ``rows`` is in one of the first two tables.
    """
    change = tables.change()
    scan = change.replace("archive_lines", zip_csv_scan(archives))  # so that archives are opened once
    change.replace("unreadable_archives", problems_of(scan).where("member is null").select("path", "error"))
    lines = typed_lines(staging_of(records_of(scan)).union(rows.select(*STAGING_COLUMNS)))
    change.replace("typed_sales", lines.where("bad_column is null").select("fact.*"))
    change.replace("rejected_lines", lines.where("bad_column is not null").drop("fact"))
    change.commit()
    return tables.table("typed_sales")


def typed_sales_warehouse(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(spark, work_path(spark, "sw_typed_sales"), "sw_typed_sales")
    return load_typed_sales(zip_archives(spark, root), staging_from_rows(spark, root), tables)
