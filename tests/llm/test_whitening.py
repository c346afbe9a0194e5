"""Whitened vectors against the same steps in one matrix."""

from __future__ import annotations

import numpy as np
import pytest

from carepulse.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened string, _part int"


def whitened(rows, folder, components=8):
    rows = whitening.usable(rows, "vector")
    return whitening.whiten(rows, "vector", whitening.column_sums(rows, "vector"), folder, components)


def test_rows_equal_those_of_one_matrix(spark, folder):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3_000, 5)) @ rng.normal(size=(5, 5)) * 50 + 1e5
    x[:400] = x[0]
    good = [(k % 2_900, row.tolist(), "old", 1) for k, row in enumerate(x)]
    odd = [(None, None, "", 0), (1, [1.0, None, 1.0, 1.0, 1.0], "", 0), (2, [float("nan")] * 5, "", 0), (3, [float("-inf")] * 5, "", 0), (4, [], "", 0), (5, [1.0], "", 0)]
    got = whitened(spark.createDataFrame(good + odd, SCHEMA).repartition(5), folder, 3).collect()
    assert len(got) == len(x)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    best = np.argsort(-variances)[:3]
    want = {tuple(row): y for row, y in zip(x, (x - x.mean(axis=0)) @ directions[:, best] / np.sqrt(variances[best]))}
    found, true = np.array([r.whitened for r in got]), np.array([want[tuple(r.vector)] for r in got])
    signs = np.sign((found * true).sum(axis=0))
    np.testing.assert_allclose(found * signs, true, atol=1e-7)
    np.testing.assert_allclose(got[0].explained, variances[best] / variances.sum(), rtol=1e-9)
    assert got[0].identity_error < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0)], [(1, [1.0, 2.0], "", 0)] * 3])
def test_tables_without_variance_have_no_components(spark, folder, rows):
    got = whitened(spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert [r.whitened for r in got] == [[]] * len([r for r in rows if r[1]])


def test_a_direction_without_variance_is_left_out(spark, folder):
    rows = [(k, [float(k), 2.0 * k, float(k % 3)], "", 0) for k in range(50)]
    got = whitened(spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert {len(r.whitened) for r in got} == {2} and got[0].identity_error < 1e-8
