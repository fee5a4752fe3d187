"""Shared fixtures: one local Spark session, the test-data folder, a DuckDB oracle."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from sparkwright.session import build_session


def _data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return folder


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    """The smallest scale, for fast checks against the oracle."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="sparkwright-tests-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": checkpoints})
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sparkwright-case-")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    return ("s", v)


def rows_of(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str, tables=None) -> list:
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, root: str, sql: str) -> None:
    got = rows_of(df.collect())
    want = rows_of(duckdb_rows(root, sql))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
