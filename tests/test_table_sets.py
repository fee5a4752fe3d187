"""Tables that change together: readers see all of a change or nothing of it."""

import pytest

from sparkwright.plans.sales import write_star_schema
from sparkwright.plans.warehouse import FACT_NAMES
from sparkwright.sources.table_sets import TableSet
from tests.conftest import rows_of


def _lines(spark, *values):
    """Made-up fact lines whose cells all hold one value."""
    return spark.createDataFrame([[value] * len(FACT_NAMES) for value in values], ", ".join(f"{name} string" for name in FACT_NAMES))


def test_a_stopped_run_leaves_the_old_tables(spark, scratch, monkeypatch):
    tables = TableSet(spark, scratch, "table_set_test")
    assert rows_of(write_star_schema(_lines(spark, "a", "b", "b"), tables).select(*FACT_NAMES).collect()) == rows_of(_lines(spark, "a", "b", "b").collect())
    change = type(tables.change())
    write = change.replace

    def stop_at_fact(self, name, rows, by=()):
        if name == "star_sales":
            raise RuntimeError("stopped")
        return write(self, name, rows, by)

    monkeypatch.setattr(change, "replace", stop_at_fact)
    with pytest.raises(RuntimeError, match="stopped"):
        write_star_schema(_lines(spark, "c"), tables)
    monkeypatch.undo()
    joined = tables.table("star_sales").join(tables.table("star_customers"), "customer_sk")
    assert sorted(r["customerID"] for r in joined.collect()) == ["a", "b", "b"]
    assert spark.table("table_set_test.star_customers").count() == 2
    assert write_star_schema(_lines(spark, "c"), tables).count() == 1
    assert spark.table("table_set_test.star_sales").count() == 1


def test_added_rows_join_the_earlier_ones(spark, scratch):
    tables = TableSet(spark, scratch, "table_set_test")
    for ids in ((0, 3), (3, 3), (3, 5)):  # the second change is empty
        change = tables.change()
        rows = spark.range(*ids).selectExpr("cast(id % 2 AS int) AS half", "id")
        assert change.add("numbers", rows, by=["half"]).count() == ids[1] - ids[0]
        change.replace("last", rows)
        change.commit()
    assert sorted(tuple(r) for r in tables.table("numbers").collect()) == [(0, 0), (1, 1), (2, 0), (3, 1), (4, 0)]
    assert tables.table("last").count() == 2
    assert spark.table("table_set_test.numbers").count() == 5
    with pytest.raises(ValueError):
        tables.change().add("numbers", spark.range(1))


def test_only_one_of_two_changes_at_once_is_taken(spark, scratch):
    tables = TableSet(spark, scratch)
    one, other = tables.change(), tables.change()
    for change in (one, other):
        change.replace("t", spark.range(1))
    one.commit()
    with pytest.raises(RuntimeError, match="meanwhile"):
        other.commit()
