"""Hard negatives against a brute-force version over small vectors, odd ones among them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, windows int"  # with columns of clashing names


def brute_force(rows, every):
    kept = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    units = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in kept.items()}
    out = []
    for anchor, (own, a) in units.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, (label, v) in units.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [(i, -s) for s, i, label in scored if label != own and -30 * minus <= -100 * s <= -90 * minus][:10]
            out += [(anchor, positive, rank + 1, i, -minus, s) for rank, (i, s) in enumerate(fitting)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(5)
    point = lambda n=6: [draw.choice([-0.5, 0.0, 0.25, 0.3, 0.7, 1.0]) for _ in range(n)]  # few values, so many ties
    rows = [(i, draw.randint(0, 2), point()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[9][2]) for i in range(120)]  # many copies of one vector
    rows += [rows[10], (10, 0, point()), (20, 1, [0.0] * 6), (420, 1, [0.0] * 6), (421, 1, [0.5]), (422, 0, []), (423, 2, point(9)),
             (430, None, point()), (440, 1, None), (450, 1, [None] * 6), (460, 1, [math.nan] * 6), (470, 0, [math.inf] * 6), (None, 1, point())]
    return rows


def test_hard_negatives_equal_brute_force(spark, vectors):
    given = spark.createDataFrame([(*row, "x", 1) for row in vectors], SCHEMA).repartition(7)
    want = brute_force(vectors, 10)
    for block_rows in (32_768, 20):
        found = mine_hard_negatives(given, F.col("vec_id") % 10 == 0, block_rows=block_rows)
        assert sorted(tuple(row) for row in found.collect()) == want
    assert len({row[0] for row in want}) > 30


def test_no_rows_and_no_partners(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], "x", 1), (2, 2, [1.0], "x", 1)], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_inner_products_of_large_components_are_exact():
    a, b = np.array([[2.0**40, 3.0], [1.0, 1.0]]), np.array([[2.0**20, 1.0], [2.0**90, 0.0]])
    assert inner_products(a, b).tolist() == [[2**60 + 3, 2**63 - 1], [2**20 + 1, 2**63 - 1]]
