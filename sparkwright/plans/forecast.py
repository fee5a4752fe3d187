"""Monthly sales per category for the next year, and how far such forecasts have been off.

A forecast is the category's mean month of the last year, times how much its calendar month is
usually above or below the mean. The calendar months are drawn towards the mean, since a few
years say little about each of them. Everything after the monthly sums works on one small row
per category and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.numbers import plain_amount
from sparkwright.plans.sales import order_date
from sparkwright.plans.warehouse import fact_sales_line_grain
from sparkwright.session import work_path
from sparkwright.sources.table_sets import TableSet

YEAR = 12


def monthly_sales(lines: DataFrame) -> DataFrame:
    """``category``, ``n`` and ``sales`` of every month from the first to the last of all ``lines``, 0 where none are.

    ``n`` counts months since the year 0. Lines without a real date are left out; null is a category of its own.
    """
    day = order_date(F.col("orderDate"))
    sums = lines.select("category", (F.year(day) * YEAR + F.month(day) - 1).alias("n"), plain_amount("price").alias("price")).where(
        "n is not null").groupBy("category", "n").agg(F.coalesce(F.sum("price").cast("double"), F.lit(0.0)).alias("sales"))
    ends = sums.agg(F.min("n").alias("first"), F.max("n").alias("last"))
    every = sums.select("category").distinct().withColumn(
        "n", F.explode(F.sequence(ends.select("first").scalar(), ends.select("last").scalar())))
    return every.withColumn("sales", F.lit(0.0)).union(sums).groupBy("category", "n").agg(F.sum("sales").alias("sales"))


def forecast_months(history: DataFrame, last: Column, months: int = YEAR, trust: float = 1.0) -> DataFrame:
    """``category``, ``n`` and ``forecast`` for the ``months`` after month ``last``, from ``history`` up to it.

    ``trust`` is how many years the mean counts for beside the years seen of a calendar month.
    """
    known = history.where(F.col("n") <= last)
    means = known.groupBy("category").agg(F.avg("sales").alias("mean"), F.avg(F.when(F.col("n") > last - YEAR, F.col("sales"))).alias("level"))
    seasons = known.groupBy(F.col("category").alias("_category"), (F.col("n") % YEAR).alias("_month")).agg(
        F.sum("sales").alias("sales"), F.count("*").alias("years"))
    ahead = means.withColumn("n", F.explode(F.sequence(last + 1, last + months)))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("n") % YEAR == F.col("_month"))
    usual = (F.col("sales") + trust * F.col("mean")) / ((F.col("years") + trust) * F.col("mean"))
    # Where returns outweigh sales, or a calendar month was never seen, the mean month has to do.
    factor = F.when((F.col("mean") > 0) & F.col("years").isNotNull(), usual).otherwise(1.0)
    return ahead.join(seasons, same, "left").select("category", "n", (F.col("level") * factor).alias("forecast"))


def _month(n: Column) -> Column:
    return F.make_date(F.floor(n / YEAR).cast("int"), (n % YEAR + 1).cast("int"), F.lit(1))


def sales_forecast_of(lines: DataFrame, tables: TableSet) -> DataFrame:
    """Forecast the twelve months after the last one, and replace ``forecast`` and ``backtest`` together.

    The backtest forecasts the last months, a year or half of a shorter history, from earlier ones only,
    and sets them beside their actual sales.
    """
    change = tables.change()
    history = change.replace("history", monthly_sales(lines))
    ends = history.agg(F.min("n").alias("first"), F.max("n").alias("last")).first()
    if ends["last"] is None:
        ends = {"first": 0, "last": 0}
    held_out = min(YEAR, (ends["last"] - ends["first"] + 1) // 2)
    found = change.replace("forecast", forecast_months(history, F.lit(ends["last"])).select("category", _month(F.col("n")).alias("month"), "forecast"))
    tried = forecast_months(history, F.lit(ends["last"] - held_out), max(held_out, 1)).withColumnsRenamed({"category": "_category", "n": "_n"})
    change.replace("backtest", tried.join(history, F.col("_category").eqNullSafe(F.col("category")) & (F.col("_n") == F.col("n"))).select(
        "category", _month(F.col("n")).alias("month"), "forecast", F.col("sales").alias("actual")))
    change.commit()
    return found


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return sales_forecast_of(fact_sales_line_grain(spark, root), TableSet(spark, work_path(spark, "sw_forecast"), "sw_forecast"))
