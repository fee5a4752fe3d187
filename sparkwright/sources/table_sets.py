"""Tables that belong together and change together.

A fact whose numbers point into dimensions is wrong beside the dimensions of another run, so
these tables must never be switched one by one. Here all new data is written to folders of its
own first, and then a single small file that lists every table's folders is added. Readers go by
the last complete list: before it is there they see all old tables, afterwards all new ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableSet:
    """Parquet tables under ``location``. With ``database``, each is also a view there, renewed after a change.

    One process at a time may change a set. Folders of earlier versions are kept; pruning them is a
    retention decision for the operator of the storage.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark, self.location, self.database = spark, location.rstrip("/"), database

    def current(self) -> tuple[int, dict]:
        """The last complete version and what it lists: parts and schema of each table."""
        lists = self.spark.read.schema("version long, tables string")
        try:
            last = lists.parquet(f"{self.location}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (last["version"], json.loads(last["tables"])) if last else (0, {})

    def _read(self, name: str, entry: dict) -> DataFrame:
        schema, folder = StructType.fromJson(entry["schema"]), f"{self.location}/{name}"
        if not entry["parts"]:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/part={part}" for part in entry["parts"]])
        return found.select(*schema.names)

    def table(self, name: str) -> DataFrame:
        return self._read(name, self.current()[1][name])

    def change(self) -> Change:
        return Change(self)


class Change:
    """Changes to some tables of a set that nobody sees before :meth:`commit`."""

    def __init__(self, tables: TableSet):
        self.set = tables
        self.version, self.entries = tables.current()

    def _written(self, name: str, rows: DataFrame, by: Sequence[str]) -> dict:
        part = f"v{uuid.uuid4().hex}"
        rows.write.partitionBy(*by).parquet(f"{self.set.location}/{name}/part={part}")
        columns = [c for c in rows.columns if c not in by] + list(by)
        entry = {"parts": [part], "schema": rows.select(*columns).schema.jsonValue()}
        return entry | {"parts": []} if self.set._read(name, entry).isEmpty() else entry

    def replace(self, name: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write all rows of a table anew, in one folder per value of ``by``; returns them as written."""
        self.entries[name] = self._written(name, rows, by)
        return self.set._read(name, self.entries[name])

    def add(self, name: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write rows to add to a table, with the columns it has; returns these rows as written."""
        new, before = self._written(name, rows, by), self.entries.get(name)
        if before:
            if {*map(str, StructType.fromJson(before["schema"]))} != {*map(str, StructType.fromJson(new["schema"]))}:
                raise ValueError(f"{name} has other columns")
            self.entries[name] = before | {"parts": before["parts"] + new["parts"]}
        else:
            self.entries[name] = new
        return self.set._read(name, new)

    def commit(self) -> None:
        """Make all changes visible at once."""
        spark, location = self.set.spark, self.set.location
        if self.set.current()[0] != self.version:
            raise RuntimeError(f"another change of {location} was committed meanwhile")
        row = spark.createDataFrame([(self.version + 1, json.dumps(self.entries))], "version long, tables string")
        row.coalesce(1).write.mode("append").parquet(f"{location}/versions")
        if self.set.database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.set.database}`")
            for name, entry in self.entries.items():
                cell = "CAST(NULL AS {1}) AS `{0}`" if not entry["parts"] else "CAST(`{0}` AS {1}) AS `{0}`"
                cells = ", ".join(cell.format(f.name, f.dataType.simpleString()) for f in StructType.fromJson(entry["schema"]))
                parts = ", ".join(f"'{part}'" for part in entry["parts"])
                source = f"FROM parquet.`{location}/{name}` WHERE part IN ({parts})" if parts else "WHERE false"
                spark.sql(f"CREATE OR REPLACE VIEW `{self.set.database}`.`{name}` AS SELECT {cells} {source}")
