"""WARC packages: what is written reads back, and foreign or damaged packages give defined rows.

All pages here are made up for the tests.
"""

import gzip
import io
import os
import zipfile

import pytest

from sparkwright.llm import web_archives
from sparkwright.session import fresh_path

SCHEMA = "page_id long, url string, html string, digest string, path int"  # with columns of clashing names


@pytest.fixture(scope="module")
def pages():
    long, other = "<p>ä\r\n\r\n</p>" * 40, "WARC/1.1\r\n" * 30
    rows = [(7, "http://a.example/ ü\n?q=%20", long), (3, "http://b.example/", long), (9, None, long), (4, "u", None), (5, "u", ""),
            (1, "u", "x" * 99), (2, "u", "x" * 99), (6, "u", "y" * 100), (8, "u", "y" * 100), (10, "u", other), (11, "u", "z" * 3_000_000),
            (3, "http://b.example/", long), (12, "u", other), (12, "u", "own"), (None, "u", long)]
    return rows + [(i, f"http://site{i}.example/", f"<p>{i}</p>" * 50) for i in range(100, 400)]


def test_pages_read_back_with_copies_as_revisits(spark, pages):
    given = spark.createDataFrame([(*page, "x", 1) for page in pages], SCHEMA).repartition(3)
    packages = web_archives.write_packages(given, fresh_path(spark, "packages"), package_bytes=4000)
    assert packages.count() > 3 and packages.agg({"n_records": "sum"}).first()[0] == len(pages)
    ranges = web_archives.record_ranges(packages, range_bytes=1000)
    assert ranges.count() > packages.count()
    found = web_archives.read_packages(packages, range_bytes=1000, batch_bytes=100).where("error is null").collect()
    first = {}
    for page, _, html in pages:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    want = []
    for page, _, html in pages:
        again = page is not None and first.get(html, page) != page
        payload = (html or "").encode()
        want.append((f"urn:page:{'' if page is None else page}", f"urn:page:{first[html]}" if again else None, len(payload), None if again else payload))
    got = [(r["record_id"], r["refers_to"], r["full_bytes"], r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r["url"] for r in found if r["record_id"] == "urn:page:7"} == {"http://a.example/%20%C3%BC%0A?q=%20"}


def test_no_pages_give_no_package(spark):
    packages = web_archives.write_packages(spark.createDataFrame([], SCHEMA), fresh_path(spark, "packages"))
    assert packages.count() == 0 and web_archives.read_packages(packages).count() == 0


def test_directory_of_more_members_than_a_short_count_holds():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(65_600):
            package.writestr(zipfile.ZipInfo(f"{i}"), b"")
        with package.open("last", "w", force_zip64=True) as file:
            file.write(b"data")
        package.comment = b"PK\5\6 in a comment of more than twenty-two bytes"
    members = web_archives.zip_members(io.BytesIO(out.getvalue()), len(out.getvalue()))
    assert len(members) == 65_601 and members[-1].name == "last" and members[-1].length == 4
    start = web_archives._data_start(io.BytesIO(out.getvalue()), members[-1])
    assert out.getvalue()[start : start + 4] == b"data"


def test_foreign_and_damaged_packages(spark, scratch):
    record = web_archives.warc_record(1, "u", b"text", "0", None, "2020-01-01T00:00:00Z")
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    files = {"plain.wacz": ("a.warc", info + record * 3, zipfile.ZIP_STORED), "packed.wacz": ("a.warc", record, zipfile.ZIP_DEFLATED),
             "cut.wacz": ("a.warc.gz", gzip.compress(record) + gzip.compress(record)[:40], zipfile.ZIP_STORED)}
    for name, (member, data, method) in files.items():
        with zipfile.ZipFile(os.path.join(scratch, name), "w", method) as package:
            package.writestr(member, data)
    with open(os.path.join(scratch, "text.wacz"), "w") as file:
        file.write("no package")
    paths = spark.createDataFrame([(os.path.join(scratch, name),) for name in [*files, "text.wacz", "absent.wacz"]], "path string")
    got = {}
    for row in web_archives.read_packages(paths).orderBy("error").collect():
        got.setdefault(os.path.basename(row["path"]), []).append(row["record_type"] or "error")
    assert {name: sorted(kinds) for name, kinds in got.items()} == {
        "plain.wacz": ["response", "response", "response", "warcinfo"], "packed.wacz": ["error"], "cut.wacz": ["error", "response"],
        "text.wacz": ["error"], "absent.wacz": ["error"]}
