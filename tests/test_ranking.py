"""Distributed ranks equal the single-task window ranks they replace."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.functions.ranking import rank_all, rank_top


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        if i % 3 == 0:
            value = 7  # one value holds a third of the rows
        elif i % 17 == 0:
            value = None
        else:
            value = rng.randint(-20, 20)
        rows.append((f"id{i:04d}", value))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("unique", [False, True])
def test_rank_all_matches_window(spark, seed, unique):
    df = spark.createDataFrame(_rows(seed), "id string, v int")
    order = [F.col("v").desc_nulls_last()]
    if unique:
        order.append(F.col("id"))
    want_fn = F.row_number() if unique else F.rank()
    want = df.withColumn("r", want_fn.over(Window.orderBy(*order)).cast("int"))
    got = rank_all(df, order, "r", unique=unique, partitions=5)
    assert got.columns == ["id", "v", "r"]
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_all_on_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "id string, v int")
    assert rank_all(empty, [F.col("v").desc()], "r").count() == 0
    one = spark.createDataFrame([("a", None)], "id string, v int")
    assert [r["r"] for r in rank_all(one, [F.col("v").desc()], "r").collect()] == [1]


@pytest.mark.parametrize("k", [1, 3, 140, 1000])
def test_rank_top_matches_full_rank(spark, k):
    df = spark.createDataFrame(_rows(3), "id string, v int")
    order = [F.col("v").desc_nulls_last()]
    full = df.withColumn("r", F.rank().over(Window.orderBy(*order)).cast("int"))
    want = full.orderBy(*order, F.col("id")).limit(k).collect()
    got = rank_top(df, order, k, "r", [F.col("id")]).orderBy(*order, F.col("id")).collect()
    assert got == want
