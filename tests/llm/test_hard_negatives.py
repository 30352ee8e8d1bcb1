"""Hard negatives against a search that scores every pair of rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.hard_negatives import hard_negatives, strassen

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
SCHEMA = "vec_id long, embedding array<float>, label int, score string, r int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 81), (64, 64, 128), (33, 200, 47), (0, 3, 4)])
@pytest.mark.parametrize("size", [9, 1 << 29])
def test_strassen_is_exact(shape, size):
    n, k, m = shape
    rng = np.random.default_rng(5)
    a, b = rng.integers(-size, size, (n, k)), rng.integers(-size, size, (k, m))
    assert (strassen(a, b) == a @ b).all()


def _searched(rows, positives=5, negatives=3):
    usable = {
        i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for a in (i for i in usable if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(v, usable[a][1])) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and usable[i][0] == usable[a][0]][:positives]:
            near = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near[:negatives], 1)]
    return sorted(found)


def _mined(spark, rows, **settings):
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 5 == 0, **settings).select(COLUMNS).collect()))


def _rows(n, ids=range):
    rng = random.Random(3)
    return [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(5)], rng.choice([0, 0, 0, 1, 2])) for i in ids(n)]


def test_equals_full_search_with_ties_and_many_tiles(spark):
    rows = _rows(90)
    assert _mined(spark, rows) == _mined(spark, rows, tile=7) == _searched(rows) != []


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(100, None, 0), (101, [1.0, None, 1.0], 0), (102, [nan, 1.0], 1), (105, [inf, 1.0], 0), (110, [1.0, 1.0], None), (115, [], 0),
           (116, [0.5], 1), (117, [1.0, 0.5, 1.0, 1.0, 1.0, 0.25, 9.0], 0)]
    rows = _rows(40) + odd
    assert _mined(spark, [*rows, (None, [1.0], 0)]) == _searched(rows)


def test_repeated_rows_count_once(spark):
    rows = _rows(30)
    assert _mined(spark, rows + rows[:12]) == _searched(rows)


def test_no_rows_or_no_anchor(spark):
    assert _mined(spark, []) == [] and _mined(spark, [(1, [1.0], 0), (2, [1.0], 1)]) == []
