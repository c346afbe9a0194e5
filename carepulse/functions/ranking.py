"""Ranks over a whole table without gathering it into one task.

``rank()`` or ``row_number()`` over a window with no partition moves every row to a single task.
Here the rows are range-partitioned by the ranking order instead, so every row of one range
partition sorts after every row of the partitions before it, and rows that tie share a
partition. Each partition ranks its own rows; a row's global rank is its local rank plus the
number of rows in earlier partitions. The only single-task step is a running sum over one row
per partition. The locally ranked rows are checkpointed to the session's shared folder once,
so both uses of the partitioning read the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import shared_dir

_PART = "_rank_part"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def rank_all(df: DataFrame, order: list[Column], name: str, unique: bool = False,
             partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name``: the rank of each row over the whole table by ``order``.

    Ties share a rank and leave gaps, as SQL ``RANK()``. With ``unique=True`` the result is
    ``ROW_NUMBER()``: positions 1..n, ties broken arbitrarily unless ``order`` decides them.
    ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    local_fn = F.row_number() if unique else F.rank()
    local = parted.withColumn(_LOCAL, local_fn.over(Window.partitionBy(_PART).orderBy(*order)))
    # The range bounds are sampled from the rows, whose order after a shuffle may vary between
    # runs; ranks and partition sizes must see the same partitioning, so it is written once.
    shared_dir(spark)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    # One row per partition: bounded by the partition count, not by the data.
    return local.join(F.broadcast(offsets), _PART).select(
        *df.columns, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int").alias(name)
    )


def rank_top(df: DataFrame, order: list[Column], k: int, name: str,
             tie_break: list[Column] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (then ``tie_break``), with their ``RANK()`` by ``order``.

    A row's rank counts the rows strictly ahead of it, and all of those are among the first
    ``k``, so ranking only the ``k`` rows kept gives the same ranks as ranking the whole table.
    The top ``k`` is taken per partition and merged, so only ``k`` rows meet in one task.
    """
    top = df.orderBy(*order, *(tie_break or [])).limit(k)
    return top.withColumn(name, F.rank().over(Window.orderBy(*order)).cast("int"))
