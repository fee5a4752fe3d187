"""Sales forecasts: constant and seasonal histories, scale, and the backtest. All sales are made up."""

import datetime

import pytest

from sparkwright.plans.forecast import sales_forecast_of
from sparkwright.sources.table_sets import TableSet


def _lines(spark, rows):
    return spark.createDataFrame(rows, "category string, orderDate string, price string")


@pytest.fixture()
def history():
    months = [(year, month) for year in (2020, 2021, 2022) for month in range(1, 13)]
    rows = [("same", f"{m}/5/{y}", "100.5") for y, m in months] + [(None, f"{y}-{m:02}-01", "9.99") for y, m in months]
    rows += [("season", f"{m}/28/{y}", "300" if m == 12 else "100") for y, m in months for _ in range(2)]
    return rows + [("rare", "2/1/2021", "50"), ("rare", "no date", "1e9"), ("same", "2/30/2021", "7"), ("back", "1/1/2020", "-20")]


def test_forecasts_follow_level_season_and_scale(spark, scratch, history):
    tables = TableSet(spark, scratch)
    found = {(r["category"], r["month"]): r["forecast"] for r in sales_forecast_of(_lines(spark, history), tables).collect()}
    months = [datetime.date(2023, m, 1) for m in range(1, 13)]
    assert sorted(found, key=str) == sorted([(c, m) for c in ("same", None, "season", "rare", "back") for m in months], key=str)
    assert all(found["same", m] == pytest.approx(100.5) and found[None, m] == pytest.approx(9.99) for m in months)
    assert found["season", months[11]] > 1.5 * found["season", months[5]] > 0
    assert all(found["rare", m] >= 0 for m in months)
    tenfold = [(c, d, str(round(10 * float(p), 4)) if "e" not in p else p) for c, d, p in history]
    for r in sales_forecast_of(_lines(spark, tenfold), tables).collect():
        assert r["forecast"] == pytest.approx(10 * found[r["category"], r["month"]])


def test_backtest_uses_earlier_months_only(spark, scratch, history):
    tables = TableSet(spark, scratch)
    jump = [row if "2022" not in row[1] else (row[0], row[1], "5000") for row in history]
    sales_forecast_of(_lines(spark, jump), tables)
    tried = tables.table("backtest").where("category = 'same'").collect()
    assert sorted(r["month"] for r in tried) == [datetime.date(2022, m, 1) for m in range(1, 13)]
    assert all(r["forecast"] == pytest.approx(100.5) and r["actual"] == 5000 for r in tried)


@pytest.mark.parametrize("rows,count", [([], 0), ([("one", "1/1/2020", "5")], 12)])
def test_short_histories(spark, scratch, rows, count):
    found = sales_forecast_of(_lines(spark, rows), TableSet(spark, scratch)).collect()
    assert len(found) == count and all(r["forecast"] == pytest.approx(5) for r in found)
