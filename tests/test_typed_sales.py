"""Typed sales: every line is either converted or kept apart with the column that failed."""

import datetime
import os
from decimal import Decimal

import pytest

from sparkwright.plans import typed_sales as TS
from sparkwright.plans import warehouse as W
from sparkwright.schemas import STAGING_COLUMNS
from tests.conftest import rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accepted_and_rejected_lines_add_up(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    given = W.stage_extract_archives(spark, root).union(W.staging_from_rows(spark, root))
    for _ in range(2):  # a rerun replaces the tables
        accepted = TS.typed_sales_warehouse(spark, root)
        rejected = spark.table("sw_typed_sales.rejected_lines")
        assert accepted.count() + rejected.count() == given.count()
    kept = given.exceptAll(rejected.select(*STAGING_COLUMNS))
    assert rows_of(accepted.select("orderID", "customerName").collect()) == rows_of(kept.select("OrderID", "CustomerName").collect())
    bad = spark.table("sw_typed_sales.unreadable_archives").select("path").collect()
    assert sorted(bad) == sorted(W._store(spark).table("archive_quarantine").select("path").distinct().collect())


def test_cells_convert_only_in_the_stated_forms(spark):
    # made-up lines with one cell changed each; the last column says which one is refused
    good = {"OrderDate": "1/2/2020", "ShipDate": "2020-01-03", "Sales": "0.00005", "Quantity": "3.0", "Discount": None, "Profit": "-7"}
    cases = [({}, None), ({"OrderDate": ""}, "orderDate"), ({"ShipDate": "2020-13-01", "Profit": "x"}, "shipDate"), ({"Sales": "1e3"}, "price"),
             ({"Sales": "9" * 16}, "price"), ({"Sales": "0" * 40 + "9"}, None), ({"Quantity": "2.5"}, "quantity"),
             ({"Quantity": "3000000000"}, "quantity"), ({"Discount": " 1"}, "discount"), ({"Profit": "1,000"}, "profit"), ({"Sales": None}, None)]
    rows = [[(good | change).get(name, name) for name in STAGING_COLUMNS] for change, _ in cases]
    found = TS.typed_lines(spark.createDataFrame(rows, ", ".join(f"{name} string" for name in STAGING_COLUMNS))).collect()
    assert [row["bad_column"] for row in found] == [column for _, column in cases]
    fact = found[0]["fact"]
    assert (fact["orderDate"], fact["price"], fact["quantity"], fact["profit"]) == (datetime.date(2020, 1, 2), Decimal("0.0001"), 3, Decimal("-7.0000"))
