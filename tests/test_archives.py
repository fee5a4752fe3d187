"""Archive jobs checked against members unpacked with zipfile and parsed by DuckDB."""

import datetime
import io
import os
import tempfile
import zipfile

import duckdb
import pytest

from sparkwright.plans import warehouse as W
from sparkwright.schemas import HEADER_ROW_ID
from tests.conftest import rows_of


def _expected_records(root):
    con = duckdb.connect()
    files = con.execute(f"SELECT path, content FROM read_parquet('{root}/store_extract_archives.parquet')").fetchall()
    records, bad, members = [], [], []
    tmp = tempfile.mkdtemp(prefix="zip-oracle-")
    cols = ", ".join(f"'_c{i}': 'VARCHAR'" for i in range(21))
    for path, content in files:
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            assert zf.testzip() is None
        except Exception:
            bad.append(path)
            continue
        for info in zf.infolist():
            members.append((path, info.filename, info.file_size, info.is_dir(), datetime.datetime(*info.date_time)))
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            local = os.path.join(tmp, f"m{len(os.listdir(tmp))}.csv")
            with open(local, "wb") as fh:
                fh.write(zf.read(info))
            rows = con.execute(
                f"SELECT * FROM read_csv('{local}', header=false, columns={{{cols}}}, quote='\"', escape='\"', "
                f"allow_quoted_nulls=false, delim=',', strict_mode=true)"
            ).fetchall()
            records += [(path, info.filename, *r) for r in rows]
    return records, bad, members


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_csv_scan(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want, _, _ = _expected_records(root)
    got = W.archive_csv_scan(spark, root).collect()
    assert len(got) == len(want)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stage_extract_archives_and_quarantine(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    records, bad, _ = _expected_records(root)
    want = [r[2:] for r in records if r[2] is not None and r[2] != HEADER_ROW_ID]
    got = W.stage_extract_archives(spark, root).collect()
    assert rows_of(got) == rows_of(want)
    quarantined = W._store(spark).table("archive_quarantine").collect()
    assert sorted(r["path"] for r in quarantined) == sorted(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_manifest(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    _, bad, members = _expected_records(root)
    got = W.archive_manifest(spark, root).select("path", "member", "size", "is_dir", "modified").collect()
    assert rows_of(got) == rows_of(members)
    problems = W._store(spark).table("archive_problems").collect()
    assert sorted(r["path"] for r in problems) == sorted(bad)


def test_warehouse_refresh_is_repeatable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = {r["table_name"]: (r["rows"], r["columns"]) for r in W.warehouse_refresh(spark, root).collect()}
    again = {r["table_name"]: (r["rows"], r["columns"]) for r in W.warehouse_refresh(spark, root).collect()}
    assert first == again
    assert {k: v[1] for k, v in first.items()} == {
        "staging": 21, "dim_customers": 9, "dim_products": 7, "dim_orders": 6, "fact_sales": 20}
    records, _, _ = _expected_records(root)
    assert first["staging"][0] == len([r for r in records if r[2] is not None and r[2] != HEADER_ROW_ID])
    assert first["dim_customers"][0] == first["staging"][0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_problems_name_the_unreadable_archives(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    _, bad, _ = _expected_records(root)
    got = W.archive_problems(spark, root).collect()
    assert sorted(r["path"] for r in got) == sorted(bad)
    assert all(r["member"] is None and r["error"] for r in got)
