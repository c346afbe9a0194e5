"""Exact top scores and suffix arrays against plain sorting."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm.suffix_sort import suffix_array
from carepulse.llm.top_scores import top_scores


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, rng.integers(1, 5) + 1, rng.integers(0, 40)).tolist() for _ in range(500)]
    for t in [*texts, [0] * 50, [0, 1] * 30, list(b"mississippi" * 5)]:
        assert suffix_array(np.array(t, np.int64)).tolist() == sorted(range(len(t)), key=lambda k: t[k:])


def test_top_scores_equal_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.3, 8).tolist()) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(30)]  # ties
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, []), (305, [0.5] * 3), (None, [0.1] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_scores(vectors, F.col("vec_id") % 10 == 0, 7).collect()}
    whole = {k: [math.floor(64 * x) for x in v] for k, v in rows if k is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q, a in whole.items():
        if q % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), k) for k, b in whole.items() if k != q and len(a) == len(b))[:7]
            want |= {(q, place, k, -score) for place, (score, k) in enumerate(best, 1)}
    assert got == want
    assert top_scores(vectors.limit(0), F.col("vec_id") % 10 == 0, 7).collect() == []
