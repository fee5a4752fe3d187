"""The title catalogue: the newest value of each cell, whatever the order and number of loads."""

import itertools

import pytest

from sparkwright.plans.title_catalogue import catalogue, merge_titles
from sparkwright.schemas import TITLE_COLUMNS
from sparkwright.sources.table_sets import TableSet
from tests.conftest import rows_of


def _records(spark, *rows):
    """Made-up records: id, title, rating, path and position; all other cells are missing."""
    cells = lambda i, title, rating: [{"imdb_id": i, "title": title, "rating": rating}.get(c, "NA") for c in TITLE_COLUMNS]
    return spark.createDataFrame([(*cells(*row[:3]), *row[3:]) for row in rows], ", ".join(f"`{c}` string" for c in TITLE_COLUMNS) + ", path string, position long")


def test_any_order_of_loads_gives_the_newest_cells(spark, tmp_path):
    listing = (0, [("a", "old", "7", "", 1), ("a", "", "8", "", 2), ("b", "only", None, "", 3), (None, "lost", "1", "", 4)])
    export = (1, [("a", "new", "N/A", "x", 0), ("c", "C", "9.5", "x", 1)])
    later = (1, [("a", "newest", "", "é", 0), ("A", "other id", "1", "é", 1)])
    for k, loads in enumerate(itertools.permutations([listing, export, later])):
        tables = TableSet(spark, str(tmp_path / str(k)))
        for source, rows in [*loads, loads[0]]:  # the first load is repeated
            merge_titles(tables, _records(spark, *rows), source)
        found = catalogue(tables)
        assert found.columns == TITLE_COLUMNS
        assert rows_of(found.select("imdb_id", "title", "rating", "plot").collect()) == rows_of(
            [("a", "newest", "8", None), ("b", "only", None, None), ("c", "C", "9.5", None), ("A", "other id", "1", None)])
        assert [r["title"] for r in tables.table("without_id_0").collect()] == ["lost"]
        if k == 2:
            break


def test_a_failed_merge_leaves_the_catalogue(spark, scratch):
    tables = TableSet(spark, scratch)
    merge_titles(tables, _records(spark, ("a", "A", "1", "", 1)), 0)
    broken = _records(spark, ("a", "B", "1", "", 2)).selectExpr("* except (title)", "cast(1 / (position - 2) AS string) AS title")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        merge_titles(tables, broken, 1)
    assert [r["title"] for r in catalogue(tables).collect()] == ["A"]
