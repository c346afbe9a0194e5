"""The bucketed overlap join returns exactly the pairs of the naive all-pairs comparison."""

from __future__ import annotations

import random

from carepulse.functions.intervals import overlapping_pairs, spans_meeting

WIDTH = 10


def _naive(rows):
    out = set()
    for i, (k1, id1, s1, e1) in enumerate(rows):
        for k2, id2, s2, e2 in rows[i + 1:]:
            if k1 == k2 and id1 != id2 and s1 < e2 and s2 < e1:
                a, b = sorted([(id1, s1, e1), (id2, s2, e2)])
                out.add((k1, a[0], b[0], a[1], b[1], a[2], b[2]))
    return out


def _edge_rows():
    # back-to-back, nested, identical, zero and negative length, spanning many buckets,
    # a bucket edge, negative times, and a NULL key that never pairs
    return [
        ("r1", "a", 0, 10), ("r1", "b", 10, 20),
        ("r1", "c", 0, 100), ("r1", "d", 30, 35),
        ("r1", "e", 30, 35),
        ("r1", "f", 40, 40), ("r1", "g", 39, 41),
        ("r1", "h", 60, 50), ("r1", "i", 55, 58),
        ("r2", "a", -25, -5), ("r2", "b", -6, 3),
        ("r2", "c", 9, 11), ("r2", "d", 10, 12),
        (None, "x", 0, 10), (None, "y", 0, 10),
    ]


def _random_rows(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["k1", "k2", "k3", "hot", "hot", "hot"])
        start = rng.randint(-50, 300)
        length = rng.choice([0, -3, 1, 5, 10, 25, 70])
        rows.append((key, f"id{i:04d}", start, start + length))
    return rows


def _pairs(spark, rows):
    df = spark.createDataFrame(rows, "k string, id string, s long, e long")
    got = overlapping_pairs(df, ["k"], "id", "s", "e", WIDTH).select(
        "k", "a_id", "b_id", "a_s", "b_s", "a_e", "b_e"
    )
    return [tuple(r) for r in got.collect()]


def test_edge_cases_match_naive(spark):
    rows = _edge_rows()
    got = _pairs(spark, rows)
    assert len(got) == len(set(got)), "a pair was emitted twice"
    naive = _naive([r for r in rows if r[0] is not None])
    assert set(got) == naive
    ids = {(r[0], r[1], r[2]) for r in got}
    assert ("r1", "a", "b") not in ids  # touching spans do not overlap
    assert ("r1", "d", "e") in ids and ("r1", "c", "d") in ids
    # a reversed span still pairs whenever the two strict inequalities hold
    assert ("r1", "c", "h") in ids and ("r1", "h", "i") not in ids
    assert ("r2", "a", "b") in ids


def test_random_spans_match_naive(spark):
    rows = _random_rows()
    got = _pairs(spark, rows)
    assert len(got) == len(set(got))
    assert set(got) == _naive(rows)


def test_spans_meeting_counts_each_pair_once(spark):
    left = spark.createDataFrame(
        [("r1", "L1", 0, 35), ("r1", "L2", 50, 51), ("r2", "L3", 0, 100)],
        "k string, lid string, ls long, le long",
    )
    right = spark.createDataFrame(
        [("r1", "R1", 5, 60), ("r1", "R2", 35, 40), ("r2", "R3", 99, 200), ("r3", "R4", 0, 9)],
        "k string, rid string, rs long, re long",
    )
    got = spans_meeting(left, right, ["k"], "ls", "le", "rs", "re", WIDTH)
    pairs = sorted((r["lid"], r["rid"]) for r in got.collect())
    assert pairs == [("L1", "R1"), ("L2", "R1"), ("L3", "R3")]
