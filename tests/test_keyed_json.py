"""Keyed JSON scan and the JSON title load, checked against plain-Python parsing."""

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from sparkwright.plans import titles as TT
from sparkwright.schemas import MISSING_TOKENS, TITLE_COLUMNS, TITLE_DROPPED, TITLE_TARGET
from tests.conftest import rows_of


def _files(root):
    con = duckdb.connect()
    return con.execute(f"SELECT path, body FROM read_parquet('{root}/title_json_files.parquet')").fetchall()


def _records(root):
    out, bad = [], []
    for path, body in _files(root):
        try:
            pairs = json.loads(body, object_pairs_hook=lambda kv: kv)
        except ValueError:
            bad.append(path)
            continue
        if not isinstance(pairs, list) or not all(isinstance(v, list) for _, v in pairs):
            bad.append(path)
            continue
        order, last = [], {}
        for k, v in pairs:
            if k not in last:
                order.append(k)
            last[k] = dict(v)
        for pos, k in enumerate(order):
            rec = last[k]
            out.append((path, pos, k, *[rec.get(c) for c in TITLE_COLUMNS]))
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keyed_scan_matches_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want, bad = _records(root)
    got = TT.keyed_title_json_scan(spark, root).collect()
    assert rows_of(got) == rows_of(want)
    quarantine = TT._store(spark).table("title_json_quarantine").collect()
    assert sorted(r["path"] for r in quarantine) == sorted(bad)


def _to_int(text):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -(2**31) <= value < 2**31 else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_title_load_matches_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    records, _ = _records(root)
    want = []
    for rec in records:
        cells = dict(zip(TITLE_COLUMNS, rec[3:]))
        cells = {k: (None if v == "" else v) for k, v in cells.items() if k not in TITLE_DROPPED}
        if any(v is None for v in cells.values()):
            continue
        typed = []
        for name, kind in TITLE_TARGET:
            v = cells[name]
            if kind == "int":
                v = _to_int(v)
            elif len(v) > 255:
                v = None
            if v is None:
                break
            typed.append(v)
        else:
            want.append(tuple(typed))
    got = TT.title_json_etl(spark, root).collect()
    assert rows_of(got) == rows_of(want)
