"""Snapshot folders: every table of one consistent state, written once and never overwritten.

A snapshot is a folder holding one ``<table>.parquet`` folder per table and, once every table is
written, a ``_SNAPSHOT_COMPLETE`` marker. Readers treat a folder without the marker as absent, so
a failed write never looks complete. Single results (a report, a quarantine) are written to a
staging folder and renamed into place, which is atomic on HDFS-like file systems.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.sources.tables import Tables, table_path

COMPLETE_MARKER = "_SNAPSHOT_COMPLETE"
# Says up to which seq a snapshot's lines hold the feed of line changes.
APPLIED_CHANGES = "applied_changes"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their declared types."""
    return df.select([df[c.name].cast(c.dtype).alias(c.name) for c in schema.TABLES[table]])


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                   declared: bool = True) -> Tables:
    """Write every table into the new snapshot ``folder`` and mark it complete last.

    Refuses a folder that already exists. Tables are written in their declared columns and types
    (``declared=False`` writes them as given). Returns the snapshot as a :class:`Tables` bundle.
    """
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder {folder} already exists")
    for name, df in tables.items():
        out = conform(df, name) if declared and name in schema.TABLES else df
        out.write.mode("errorifexists").parquet(table_path(folder, name))
    _touch(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")
    return Tables(spark, folder)


def read_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Open a complete snapshot; a folder without the completion marker is refused."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} is not a complete snapshot")
    return Tables(spark, folder)


def write_result(df: DataFrame, folder: str) -> str:
    """Write one result to ``folder`` through a staging folder renamed into place.

    The staging folder is new for each call and starts with an underscore, so readers of the parent
    folder skip it. A failed write removes it again: nothing is left behind and the call can be
    repeated.
    """
    spark = df.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    parent, _, name = folder.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        rename(spark, staging, folder)
    except Exception:
        fs, path = _fs(spark, staging)
        fs.delete(path, True)
        raise
    return folder


def applied_seq(spark: SparkSession, root: str | None) -> int | None:
    """The largest seq of the line-change feed that the snapshot ``root`` holds; None if none is."""
    if root is None or not path_exists(spark, table_path(root, APPLIED_CHANGES)):
        return None
    return spark.read.schema("seq long").parquet(table_path(root, APPLIED_CHANGES)).agg(F.max("seq")).first()[0]


def pending_changes(db: Tables) -> tuple[DataFrame, DataFrame]:
    """The line changes that the snapshot does not hold yet, and the record of how far it then will.

    The record goes into the new snapshot as its table ``applied_changes``. Without it, a feed that is applied
    twice could change lines again: an update that came before its line's insert would find the line.
    """
    done = applied_seq(db.spark, db.root)
    feed = db.line_change if done is None else db.line_change.where(F.col("seq") > done)
    last = F.greatest(F.max("seq"), F.lit(done).cast("long"))
    return feed, db.line_change.agg(last.alias("seq"))
