"""Build small typed clinic tables from a few hand-written rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from carepulse import schema

EPOCH = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    """An ISO instant; a missing offset means UTC."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def money(text: str | int | float) -> decimal.Decimal:
    return decimal.Decimal(str(text)).quantize(decimal.Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of table ``name`` in its declared schema; unnamed columns are NULL, created_at is fixed."""
    cols = schema.columns(name)
    data = []
    for row in rows:
        unknown = set(row) - set(cols)
        if unknown:
            raise KeyError(f"{name} has no columns {sorted(unknown)}")
        full = {c: None for c in cols}
        if "created_at" in full:
            full["created_at"] = EPOCH
        full.update(row)
        data.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(data, schema.struct(name))
