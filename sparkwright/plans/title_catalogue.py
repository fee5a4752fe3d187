"""One catalogue of titles, kept up to date from listings and exports that arrive in any order.

Every title id is stored once. Each of its cells holds the newest value that any record gives, and
beside it the place of that record, so it doesn't matter when a record is loaded, or how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.missing import is_missing
from sparkwright.schemas import TITLE_COLUMNS
from sparkwright.sources.table_sets import TableSet

ID, CELLS = TITLE_COLUMNS[0], TITLE_COLUMNS[1:]


def merge_titles(tables: TableSet, records: DataFrame, source: int) -> None:
    """Merge ``records`` into ``catalogue``; those without a title id are listed in ``without_id_<source>``.

    ``records`` has the title columns and a place: ``path`` and ``position``. A record is newer than another
    if its ``source`` is higher, then by path and position. Missing cells never replace a value. Both tables
    change in one step, so a failed merge leaves the catalogue as it was.
    """
    place = [F.lit(source).alias("source"), F.col("path").cast("string").alias("path"), F.col("position").cast("long").alias("position")]
    newest = lambda cell: F.max(cell).alias(cell)
    cells = [F.when(~is_missing(c), F.struct(*place, F.col(c).alias("value"))).alias(c) for c in CELLS]
    change = tables.change()
    change.replace(f"without_id_{source}", records.where(is_missing(ID)).select("path", "position", *TITLE_COLUMNS))
    new = records.where(~is_missing(ID)).select(ID, *cells).groupBy(ID).agg(*map(newest, CELLS))
    if "catalogue" in change.entries:
        new = tables.table("catalogue").unionByName(new).groupBy(ID).agg(*map(newest, CELLS))
    change.replace("catalogue", new)
    change.commit()


def catalogue(tables: TableSet) -> DataFrame:
    """The catalogue as plain title rows, one for each id."""
    return tables.table("catalogue").select(ID, *[F.col(c)["value"].alias(c) for c in CELLS])
