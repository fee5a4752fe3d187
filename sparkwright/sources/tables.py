"""Parquet inputs and catalog tables that are replaced atomically.

A :class:`Warehouse` is a catalog database whose tables live under one folder.
Replacing a table writes a brand-new version folder first and only then points the
catalog entry at it, so readers never see a half-written table and a failed job
leaves the previous version in place. Earlier version folders are kept; pruning
them is a retention decision for the operator of the storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``path`` and ``body`` of the files held by input table ``name``, dealt out to all tasks.

    A small Parquet file may hold very much text, which one task would otherwise parse alone.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_table(spark, root, name).select("path", "body").repartition(tasks)


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Warehouse:
    """A catalog database rooted at ``location`` whose tables are swapped in whole.

    The jobs use databases named ``sw_<area>`` so they do not collide with a
    user's own databases in a shared catalog.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.database = _ident(database)
        self.location = location.rstrip("/")
        self.format = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_ident(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_ident(name)}")

    def _point(self, name: str, path: str, fmt: str, schema: StructType) -> None:
        table = self.qualified(name)
        columns = lambda s: [(f.name, f.dataType.simpleString()) for f in s]
        if self.exists(name) and columns(self.table(name).schema) == columns(schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:  # the catalog keeps a table's columns, so other columns need a new entry; no files go
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{path}'")

    def new_version_path(self, name: str) -> str:
        return f"{self.location}/{_ident(name)}/v-{uuid.uuid4().hex}"

    def replace(self, df: DataFrame, name: str, fmt: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and switch the table to it."""
        fmt = fmt or self.format
        path = self.new_version_path(name)
        df.write.format(fmt).mode("errorifexists").save(path)
        self._point(name, path, fmt, df.schema)
        return self.spark.table(self.qualified(name))

    def replace_each(self, df: DataFrame, by: str, names: Sequence[str], fmt: str | None = None) -> dict[str, DataFrame]:
        """Replace several tables by one write: table ``names[i]`` gets the rows whose ``by`` is its name, without ``by``."""
        fmt = fmt or self.format
        path = self.new_version_path("_".join(["each", by]))
        df.where(F.col(by).isin([_ident(name) for name in names])).write.format(fmt).partitionBy(by).save(path)
        schema = df.drop(by).schema
        filled = {row[0] for row in self.spark.read.schema(df.schema).format(fmt).load(path).select(by).distinct().collect()} if names else set()
        for name in names:
            if name in filled:
                self._point(name, f"{path}/{by}={name}", fmt, schema)
            else:
                self.recreate_empty(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), fmt)
        return {name: self.table(name) for name in names}

    def recreate_empty(self, name: str, schema_ddl: str, fmt: str | None = None) -> DataFrame:
        """Drop-and-create semantics: point ``name`` at a new, empty folder with ``schema_ddl``."""
        fmt = fmt or self.format
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        path = self.new_version_path(name)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({schema_ddl}) USING {fmt} LOCATION '{path}'")
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str, columns: Sequence[str] | None = None) -> None:
        """Append rows, matching columns by position as ``INSERT INTO t SELECT`` does.

        With ``columns``, the rows fill these columns of the table in this order, and its
        other columns are null.
        """
        if columns is not None:
            given = df.toDF(*columns)
            df = given.select(*[F.col(f"`{f.name}`") if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in self.table(name).schema])
        df.write.insertInto(self.qualified(name), overwrite=False)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def sizes(self, names: Sequence[str], name_col: str = "table_name") -> DataFrame:
        """``name_col, rows, columns`` of each table (columns of its own schema); all
        tables are counted together in one job when the result is evaluated."""
        parts = []
        for name in names:
            t = self.table(name)
            parts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias(name_col), "rows", F.lit(len(t.columns)).cast("int").alias("columns")
            ))
        return reduce(DataFrame.unionAll, parts)
