"""Every report is compared with its plain-SQL statement run by DuckDB over the same files.

The SQL beside each report states what it returns without any of the Spark-side strategy
(bucketed overlap joins, ordered folds, broadcast calendars), so agreement on the regular and
the odd tables (nulls, repeated rows, repeated keys) checks the strategy as well as the logic.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from carepulse.plans import jobs
from carepulse.sql import reference_sql

REPORTS = sorted(reference_sql())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, folder, report):
    result = getattr(jobs, report)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in result.collect()), key=_sort_key)
    rel = _duck(folder).execute(reference_sql()[report])
    want_cols = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)
    assert result.columns == want_cols
    assert got == want
