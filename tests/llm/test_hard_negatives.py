"""Exact scores and hard negatives against brute force on small invented vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import hard_negatives
from vitrine.llm.hard_negatives import exact_products, mine_hard_negatives, moduli

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("columns, most", [(1, 5), (64, 300), (300, 70_000), (700, 1_000_000)])
def test_residue_products_equal_integer_products(columns, most):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-most, most + 1, (9, columns)), draw.integers(-most, most + 1, (13, columns))
    a[0], b[0], b[1] = most, most, -most  # the greatest and the least score there can be
    assert (exact_products(a, b, moduli(columns, columns * most * most)) == a @ b.T).all()


def _brute_force(rows, positives=5, negatives=10, low=30, high=90):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor in (r for r in rows if r[0] is not None and r[0] % 10 == 0):
        score = lambda r: sum(x * y for x, y in zip(anchor[1], r[1]))
        order = sorted((r for r in rows if r is not anchor), key=lambda r: (-score(r), r[0] is None, r[0]))
        for p in [r for r in order if r[2] == anchor[2]][:positives]:
            fits = [n for n in order if n[2] != anchor[2] and low * score(p) <= 100 * score(n) <= high * score(p)]
            found += [(anchor[0], p[0], k, n[0], score(p), score(n)) for k, n in enumerate(fits[:negatives], 1)]
    return found


def _mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "label_id": F.lit("x")}).repartition(3)
    return [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]


def test_negatives_in_many_blocks_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    draw = random.Random(2)
    vector = lambda: [round(draw.gauss(0.1, 0.3), 1) for _ in range(4)]  # few values, so scores tie
    rows = [(i, vector(), draw.randrange(3)) for i in range(150)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5], 1) for i in range(30)]  # one vector many times
    rows += [(300, None, 1), (310, [0.1, None, 0.1, 0.1], 1), (320, [0.1, math.nan, 0.1, 0.1], 2),
             (330, [0.1, math.inf, 0.1, 0.1], 2), (340, vector(), None), (350, [], 1), (360, [0.7, 0.7], 2),
             (20, rows[20][1], rows[20][2]), (None, vector(), 1), (1, rows[1][1], rows[1][2])]
    want = _brute_force(rows)
    assert sorted(_mined(spark, rows), key=repr) == sorted(want, key=repr) and len(want) > 100


def test_tables_without_pairs(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(10, [1.0], 1)]) == []
    assert _mined(spark, [(10, [1.0], 1), (11, [1.0], 2)]) == []


def test_vectors_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="too large"):
        _mined(spark, [(10, [1e30], 1)])
