"""Mined negatives equal a plain search with Python's whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from attackscope.llm.hard_negatives import exact_scores, hard_negatives, primes_for, residues

SCHEMA = "vec_id long, embedding array<float>, label int"


def searched(rows, every: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    result = []
    for i, v, c in usable:
        if i % every == 0:
            ranked = sorted((-score(v, w), j, d) for j, w, d in usable if j != i)
            for p, j, _ in [r for r in ranked if r[2] == c][:5]:
                inside = [(s, k) for s, k, d in ranked if d != c and 30 * -p <= 100 * -s <= 90 * -p][:10]
                result += [(i, j, at, k, -p, -s) for at, (s, k) in enumerate(inside, 1)]
    return sorted(result)


@pytest.mark.parametrize("at_once", [4096, 7])
def test_equals_a_plain_search(spark, at_once):
    # Made-up vectors around one direction, with copies, unusable rows and one short vector.
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in (draw.normal(0.3, 0.4, 6)).astype(np.float32)], int(draw.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(60)]
    rows += [(400, None, 1), (410, [1.0, None, 1.0], 1), (420, [math.nan] * 6, 1), (430, [math.inf] + [0.0] * 5, 2), (440, [0.5] * 6, None), (450, [0.5, 0.25], 3)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as vector", "1 as score").repartition(5)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == searched(rows, 10)


def test_nothing_to_compare(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives(spark.createDataFrame([(10, [], 1), (20, [], 1), (30, [1.0], 2)], SCHEMA), F.col("vec_id") % 10 == 0).count() == 2


@pytest.mark.parametrize(("width", "peak"), [(1, 3), (64, 300), (3000, 1 << 10), (9, (1 << 24) - 1)])
def test_scores_are_exact(width, peak):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-peak, peak + 1, (20, width)) for _ in range(2))
    a[0], b[0], b[1] = peak, peak, -peak
    primes = primes_for(width * peak**2)
    want = a.astype(object) @ b.T.astype(object)
    assert (exact_scores(residues(a, primes), residues(b, primes), primes) == want).all()
