"""Jobs that start from files: title listings, a landing folder, and loads on top of a filled warehouse."""

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from sparkwright.plans import titles as T
from sparkwright.plans import warehouse as W
from sparkwright.schemas import STAGING_COLUMNS, TITLE_COLUMNS
from sparkwright.sources.table_sets import TableSet
from tests.conftest import rows_of


def _line(row: str) -> list[str]:
    """A made-up extract line whose cells name their place."""
    return [row, *[f"{name}-{row}" for name in STAGING_COLUMNS[1:]]]


def _csv(*lines: list[str]) -> str:
    return "".join(",".join(line) + "\n" for line in lines)


def _zip(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.csv", text)
    return out.getvalue()


def _put(folder: str, path: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
    with open(os.path.join(folder, path), "wb") as out:
        out.write(content)


def test_landing_folder_fills_the_warehouse_and_logs_each_file(spark, scratch):
    header = ["Row ID", *STAGING_COLUMNS[1:]]
    _put(scratch, "a b/new+1%.zip", _zip(one=_csv(header, _line("1"), _line("1")), two=_csv(_line("2"))))
    _put(scratch, "a b/deep/cut.zip", _zip(one=_csv(_line("9")))[:60])
    _put(scratch, "loose.csv", _csv(header, _line("3"), ["too", "short"]).encode())
    _put(scratch, "OTHER.CSV", _csv(_line("8")).encode())
    want = [("a b/deep/cut.zip", "rejected", 0), ("a b/new+1%.zip", "loaded", 3), ("loose.csv", "loaded", 1),
            ("OTHER.CSV", "ignored", 0)]
    for _ in range(2):  # a rerun replaces the tables
        assert rows_of(W.refresh_from_folder(spark, scratch, "sw_landing_test").collect()) == rows_of(want)
        store = W._store(spark, "sw_landing_test")
        assert rows_of(store.table("staging").collect()) == rows_of([_line("1"), _line("1"), _line("2"), _line("3")])
        assert store.table("dim_orders").count() == 4
        assert store.table("fact_sales").count() == 2 * 2 * 2 + 2
    assert [r["error"] is None for r in store.table("landing_log").orderBy("path").collect()].count(False) == 1


def test_new_lines_are_added_once(spark, scratch):
    tables = TableSet(spark, scratch)
    lines = lambda *rows: spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    dated = lambda row, day: [*_line(row)[:2], day, *_line(row)[3:]]
    gap, shifted = [*_line("2")[:-2], "x", None], [*_line("2")[:-2], None, "x"]
    first = [_line("1"), _line("1"), gap, dated("5", "1/9/2020"), dated("5", "2020-01-09"), dated("6", "3/1/2021")]
    held = [_line("1"), *first[2:]]
    assert W.add_new_lines(tables, lines(*first)) == 5
    for added in (4, 0):  # a second run adds nothing
        assert W.add_new_lines(tables, lines(gap, shifted, _line("2"), _line("3"), _line("3"), dated("7", "3/2/2021"), first[-1])) == added
    held += [shifted, _line("2"), _line("3"), dated("7", "3/2/2021")]
    assert rows_of(tables.table("staging").select(*STAGING_COLUMNS).collect()) == rows_of(held)
    assert rows_of(tables.table("fact_sales_lines").select("orderID").collect()) == rows_of([(line[1],) for line in held])
    assert tables.current()[0] == 2


def test_an_increment_reads_only_its_months(spark, scratch):
    tables = TableSet(spark, scratch)
    day = F.concat(F.lit("1/1/20"), F.lpad(F.col("id").cast("string"), 2, "0"))
    cells = lambda ids: ids.select(*[day.alias(c) if c == "OrderDate" else F.col("id").cast("string").alias(c) for c in STAGING_COLUMNS])
    W.add_new_lines(tables, cells(spark.range(10, 20)))
    known = tables.table("staging").where(F.col("month").isin([201201]))
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert known.count() == 1 and "PartitionFilters: [isnotnull(month" in plan
    assert W.add_new_lines(tables, cells(spark.range(18, 22))) == 2


def test_incremental_load_holds_every_distinct_line(spark, sf):
    both = W.stage_extract_archives(spark, sf).union(W.staging_from_rows(spark, sf)).distinct()
    got = W.warehouse_incremental_load(spark, sf)
    assert rows_of(got.collect()) == rows_of(both.collect())
    assert spark.table("sw_incremental.fact_sales_lines").count() == got.count()


def test_title_files_of_both_kinds_load_into_one_table(spark, scratch):
    # made-up titles: a good one with commas and quotes, one with a bad number, one without a rating
    cells = {c: "1" for c in TITLE_COLUMNS}
    good, bad, missing = {**cells, "title": 'A, "B"\nC'}, {**cells, "title": "D", "numVotes": "1,000"}, {**cells, "rating": "NA"}
    quoted = lambda row: ",".join('"' + row[c].replace('"', '""') + '"' for c in TITLE_COLUMNS) + "\n"
    _put(scratch, "csv/t.csv", (",".join(TITLE_COLUMNS) + "\n" + "".join(map(quoted, (good, good, bad, missing)))).encode())
    _put(scratch, "json/a.json", json.dumps({"E": {**cells, "title": "E"}, "F": {**cells, "title": "F", "type": ""}}).encode())
    _put(scratch, "json/b.json", b'{"cut": {')
    load = T.load_title_files(spark, f"{scratch}/csv", f"{scratch}/json", "title_files_test")
    assert sorted(r["title"] for r in load.loaded.collect()) == ['A, "B"\nC', 'A, "B"\nC', "E"]
    assert [(r["file"].rsplit("/", 1)[-1], r["bad_column"]) for r in load.rejected.collect()] == [("t.csv", "numVotes")]
    store = T._store(spark)
    assert [r["path"].rsplit("/", 1)[-1] for r in store.table("title_files_test_quarantine").collect()] == ["b.json"]
    files = {r["file"].rsplit("/", 1)[-1]: (r["records"], r["columns"]) for r in store.table("title_files_test_files").collect()}
    assert files == {"t.csv": (4, 19), "a.json": (2, 19)}


def test_title_load_keeps_the_first_rows_if_limited(spark, sf):
    first = T.complete_rows(T.title_rows(spark, sf)).orderBy(T.POS).limit(5)
    assert T.title_etl(spark, sf, "CSV", "title_limit_test", limit=5).summary.where("side = 'frame'").first()["records"] == first.count()
