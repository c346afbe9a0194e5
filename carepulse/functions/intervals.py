"""Interval-overlap pairs found with an equi-join on (resource, time bucket).

A plain self-join on the resource alone compares every pair of intervals of one doctor or room,
which is quadratic in a busy resource's history. Here each interval is cut into fixed-width
buckets; the earlier-starting interval of a pair is present in every bucket it spans, the later
one only in the bucket holding its start. An overlapping pair therefore meets in exactly one
bucket, where the exact predicate (each starts strictly before the other ends) is checked, so a
pair is emitted once and only buckets shared in time are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("long")


def overlapping_pairs(df: DataFrame, keys: list[str], id_col: str, start: str, end: str,
                      width: int, carry: list[str] | None = None) -> DataFrame:
    """Pairs of rows of ``df`` with equal ``keys`` whose ``[start, end)`` spans overlap.

    ``start`` and ``end`` are numeric columns (seconds or microseconds); ``width`` is the bucket
    width in the same unit. An end before its start is allowed: the span is then empty but the
    strict inequalities still decide. Returns ``keys`` plus, for the two rows ``a`` (the one with
    the smaller id) and ``b``: ``a_<col>`` and ``b_<col>`` for the id, start, end and ``carry``.
    """
    carry = carry or []
    cols = [id_col, start, end, *carry]
    base = df.select(*keys, *cols)
    first = base.select(
        *keys,
        *[F.col(c).alias(f"e_{c}") for c in cols],
        F.explode(
            F.sequence(
                _bucket(F.col(start), width),
                _bucket(F.greatest(F.col(start), F.col(end)), width),
            )
        ).alias("_bucket"),
    )
    second = base.select(
        *keys,
        *[F.col(c).alias(f"l_{c}") for c in cols],
        _bucket(F.col(start), width).alias("_bucket"),
    )
    e_start, l_start = F.col(f"e_{start}"), F.col(f"l_{start}")
    cond = (
        ((e_start < l_start) | ((e_start == l_start) & (F.col(f"e_{id_col}") < F.col(f"l_{id_col}"))))
        & (l_start < F.col(f"e_{end}"))
        & (e_start < F.col(f"l_{end}"))
    )
    pairs = first.join(second, [*keys, "_bucket"]).filter(cond)
    e_first = F.col(f"e_{id_col}") < F.col(f"l_{id_col}")
    out = [F.col(k) for k in keys]
    for c in cols:
        out.append(F.when(e_first, F.col(f"e_{c}")).otherwise(F.col(f"l_{c}")).alias(f"a_{c}"))
        out.append(F.when(e_first, F.col(f"l_{c}")).otherwise(F.col(f"e_{c}")).alias(f"b_{c}"))
    return pairs.select(*out)


def spans_meeting(left: DataFrame, right: DataFrame, keys: list[str], left_start: str,
                  left_end: str, right_start: str, right_end: str, width: int) -> DataFrame:
    """Rows of ``left`` x ``right`` with equal ``keys`` whose spans overlap strictly, each once.

    Both sides are cut into the buckets of ``width`` they touch. A pair that overlaps shares the
    bucket holding the later of the two starts (an overlap begins there), so the pair is kept
    only in that bucket and is emitted exactly once.
    """

    def cut(df: DataFrame, s: str, e: str) -> DataFrame:
        return df.withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    _bucket(F.least(F.col(s), F.col(e)), width),
                    _bucket(F.greatest(F.col(s), F.col(e)), width),
                )
            ),
        )

    joined = cut(left, left_start, left_end).join(cut(right, right_start, right_end),
                                                  [*keys, "_bucket"])
    return joined.filter(
        (F.col(left_start) < F.col(right_end))
        & (F.col(right_start) < F.col(left_end))
        & (F.col("_bucket") == _bucket(F.greatest(F.col(left_start), F.col(right_start)), width))
    ).drop("_bucket")
