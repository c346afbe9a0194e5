"""Deletes along the schema's foreign keys: cascade, set null and restrict, at any depth.

Every request is judged as if it were the only one, and each row that it deletes or changes is traced
to it. The rows reached by cascades are followed table by table, parents before their children, as
joins on the keys; how deep a delete goes depends on the schema, not on the data.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.functions import columns as C

_ROOT = ["root_table", "root_key"]


def parents_first() -> list[str]:
    """All tables with foreign keys or referenced by one, each after the tables it refers to."""
    graph: dict[str, set[str]] = {}
    for child, _, parent, _ in schema.FOREIGN_KEYS:
        graph.setdefault(child, set()).add(parent)
    return list(TopologicalSorter(graph).static_order())


def _edges(db, action: str, *, parents: list[str]) -> list[tuple[str, str, str]]:
    """(child, column, parent) of the foreign keys with ``action`` whose parent is in ``parents``."""
    return [(c, col, p) for c, col, p, act in schema.FOREIGN_KEYS if act == action and p in parents and db.has(c)]


def reached_rows(db, requests: dict[str, DataFrame]) -> DataFrame:
    """Every row that a request would delete: ``root_table, root_key, table_name, key`` (lower case).

    ``requests`` maps tables to the rows to delete, or just their first column.
    """
    reached: dict[str, DataFrame] = {}
    for table in parents_first():
        pk, parts = schema.key_column(table), []
        if table in requests:
            asked = requests[table].where(F.col(pk).isNotNull())
            parts.append(asked.select(F.lit(table).alias("root_table"), C.uuid_key(pk).alias("root_key"), C.uuid_key(pk).alias("key")))
        for child, col, parent in _edges(db, "cascade", parents=list(reached)):
            if child == table:
                rows = db[table].select(C.uuid_key(col).alias("_parent"), C.uuid_key(pk).alias("_own"))
                parts.append(rows.join(reached[parent], F.col("_parent") == F.col("key")).select(*_ROOT, F.col("_own").alias("key")))
        if parts:
            reached[table] = reduce(DataFrame.unionByName, parts).distinct()
    return reduce(DataFrame.unionByName, [df.withColumn("table_name", F.lit(t)) for t, df in reached.items()])


def delete_rows(db, requests: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Delete the requested rows with the schema's delete actions; ids compare ignoring case.

    A request is refused whole when a row that it would delete is named through a restricting key.
    Otherwise rows that refer to a deleted row through a cascading key go too, and other
    references to deleted rows are cleared. Requests without a key are left out, and those for one
    key count once. Returns

    * the outcomes: ``table_name, row_key`` (as requested), ``outcome`` ('deleted' or 'refused');
    * the effects of the accepted ones: ``table_name, row_key`` (in lower case), the table concerned, the column
      cleared (null: rows deleted) and ``n``, copies of a row counted once;
    * the new contents of every table that changes. No row in them names a deleted one.

    The rows reached are written once below ``folder``; everything else reads them from there.
    """
    spark = db.spark
    reached_rows(db, requests).write.partitionBy("table_name").parquet(f"{folder}/reached")
    reached = spark.read.schema("root_table string, root_key string, key string, table_name string").parquet(f"{folder}/reached")
    cascading = {t for t in parents_first() if t in requests}
    for table in parents_first():
        if any(c == table for c, _, _ in _edges(db, "cascade", parents=list(cascading))):
            cascading.add(table)
    of = lambda df, table: df.where(F.col("table_name") == table)

    refused = of(reached, "").select(*_ROOT)
    for child, col, parent in _edges(db, "restrict", parents=list(cascading)):
        # Distinct before the join: a doctor's thousands of visits are one name.
        named = db[child].select(C.uuid_key(col).alias("key")).distinct()
        refused = refused.unionByName(of(reached, parent).join(named, "key", "left_semi").select(*_ROOT))
    refused.distinct().write.parquet(f"{folder}/refused")
    refused = spark.read.parquet(f"{folder}/refused")
    accepted = reached.join(refused, _ROOT, "left_anti")

    outcomes = []
    for table, rows in requests.items():
        pk = schema.key_column(table)
        asked = rows.where(F.col(pk).isNotNull()).groupBy(C.uuid_key(pk).alias("root_key")).agg(F.min(pk).alias("row_key"))
        no = refused.where(F.col("root_table") == table).select("root_key", F.lit("refused").alias("outcome"))
        outcomes.append(asked.join(no, "root_key", "left").select(F.lit(table).alias("table_name"), "row_key", F.coalesce("outcome", F.lit("deleted")).alias("outcome")))

    besides = accepted.where((F.col("table_name") != F.col("root_table")) | (F.col("key") != F.col("root_key")))
    effects = [besides.groupBy(*_ROOT, F.col("table_name").alias("changed_table"), F.lit(None).cast("string").alias("cleared_column")).agg(F.count(F.lit(1)).alias("n"))]
    cleared = _edges(db, "set_null", parents=list(cascading))
    for child, col, parent in cleared:
        rows = db[child].dropDuplicates([schema.key_column(child)]) if child in schema.TABLES_WITH_COPIES else db[child]
        # Counted for each name before the join, so a much-named row is no hot key in it.
        names = rows.where(F.col(col).isNotNull()).groupBy(C.uuid_key(col).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        hit = of(accepted, parent).join(names, "key").groupBy(*_ROOT).agg(F.sum("n").alias("n"))
        effects.append(hit.select(*_ROOT, F.lit(child).alias("changed_table"), F.lit(col).alias("cleared_column"), "n"))

    gone = lambda table, name: of(accepted, table).select(F.col("key").alias(name)).distinct()
    snapshots = {}
    for table in parents_first():
        columns = [(col, parent) for child, col, parent in cleared if child == table]
        if table not in cascading and not columns or not db.has(table):
            continue
        rows = db[table]
        if table in cascading:
            rows = rows.join(gone(table, "_gone"), C.uuid_key(schema.key_column(table)) == F.col("_gone"), "left_anti")
        for col, parent in columns:
            rows = rows.join(gone(parent, "_gone"), C.uuid_key(col) == F.col("_gone"), "left")
            rows = rows.withColumn(col, F.when(F.col("_gone").isNull(), F.col(col))).drop("_gone")
        snapshots[table] = rows
    traced = reduce(DataFrame.unionByName, effects).withColumnsRenamed({"root_table": "table_name", "root_key": "row_key"})
    return reduce(DataFrame.unionByName, outcomes), traced, snapshots


def effect_counts(outcomes: DataFrame, effects: DataFrame, **counted: F.Column) -> DataFrame:
    """``outcomes`` with the sum of the effects that each condition in ``counted`` picks, 0 where there are none."""
    sums = effects.groupBy("table_name", F.col("row_key").alias("_key")).agg(*(F.sum(F.when(c, F.col("n"))).alias(name) for name, c in counted.items()))
    joined = outcomes.withColumn("_key", C.uuid_key("row_key")).join(sums, ["table_name", "_key"], "left")
    return joined.select(*outcomes.columns, *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted))
