"""Bulk inserts given with a partial column list: cast, fill defaults, generate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.functions import columns as C
from carepulse.operators.revenue import _instant, _utc_literal
from carepulse.sources.snapshots import write_snapshot
from carepulse.sources.tables import Tables

def conform_inserts(batch: DataFrame, table: str, as_of) -> DataFrame:
    """Rows of ``batch`` made into full rows of ``table``.

    Columns present in the batch are cast to their declared types (UUID columns lower-cased);
    explicit nulls stay null. Omitted columns take their declared default, or null; an omitted
    primary key gets a new random version-4 UUID; ``as_of`` is the moment of the insert.
    The generated keys are not reproducible, so write the result before using it twice, as
    ``insert_rows`` does.
    """
    as_of = _instant(as_of)
    defaults = schema.defaults(table)
    key = schema.key_column(table)
    out = []
    for col in schema.TABLES[table]:
        if col.name in batch.columns:
            c = F.col(col.name)
            c = C.uuid_key(c) if col.uuid else c
            out.append(c.cast(col.dtype).alias(col.name))
        elif col.name == key:
            out.append(F.expr("uuid()").alias(col.name))
        elif defaults.get(col.name) == schema.NOW:
            out.append(_utc_literal(as_of).alias(col.name))
        elif col.name in defaults:
            out.append(F.lit(defaults[col.name]).cast(col.dtype).alias(col.name))
        else:
            out.append(F.lit(None).cast(col.dtype).alias(col.name))
    return batch.select(*out)


def insert_rows(spark: SparkSession, batches: dict[str, DataFrame], as_of, folder: str) -> Tables:
    """Complete the rows of every batch and write them as the new snapshot ``folder``.

    Returns the rows as written. Keys are drawn in that one write, so whatever reads the result,
    once or many times, sees the same keys.
    """
    return write_snapshot(spark, {t: conform_inserts(df, t, as_of) for t, df in batches.items()}, folder)


def filled_columns(batches: dict[str, DataFrame], written: Tables) -> DataFrame:
    """What an insert filled in: ``table_name, column_name, filled_rows, distinct_values``.

    One row per table and column that its batch omitted and that has a default or is the key.
    """
    parts = []
    for table, batch in batches.items():
        key = schema.key_column(table)
        omitted = [c for c in schema.columns(table) if c not in batch.columns and (c == key or c in schema.defaults(table))]
        if not omitted:
            continue
        # A default is one value, so its set stays small; keys are counted by a distinct aggregation.
        distinct = [F.count_distinct(c) if c == key else F.size(F.collect_set(c)) for c in omitted]
        counts = written[table].agg(F.count(F.lit(1)).alias("n"), *(d.cast("long").alias(c) for c, d in zip(omitted, distinct)))
        cells = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("values")) for c in omitted))
        parts.append(counts.select(F.lit(table).alias("table_name"), "n", F.explode(cells).alias("c")).select(
            "table_name", F.col("c.name").alias("column_name"), F.col("n").alias("filled_rows"), F.col("c.values").alias("distinct_values")))
    return reduce(DataFrame.unionByName, parts)
