"""State of streaming queries: kept for groups of keys, and the session settings it starts with.

A stateful processor is called once for each group, with several round trips to the state store. For
single keys these calls would take far longer than the work itself. So keys are dealt into groups by
their hash, and a group's state is a few texts (JSON) that hold the rows of all its keys. A micro-batch
reads only the groups of the keys that arrive.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ListState, ValueState

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Checkpoints hold state by group, so this number can't change while they are in use.
KEY_GROUPS = 1024
#: The schema of a state that holds packed rows.
PACKED = "rows string"


def key_group(*key: str | Column) -> Column:
    """The group that a key belongs to."""
    return F.pmod(F.xxhash64(*key), F.lit(KEY_GROUPS)).cast("int")


def rows_of(part: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    """The rows of ``part`` as plain Python values."""
    return zip(*(part[c].tolist() for c in columns))


def packed(rows: Iterable) -> tuple[str]:
    return (json.dumps(list(rows), separators=(",", ":")),)


def by_key(state: ValueState) -> dict[Any, Any]:
    """What was packed from the items of a dictionary."""
    text = state.get()
    return dict(json.loads(text[0])) if text else {}


def rows_by_key(state: ListState, keys: Container) -> dict[Any, list[tuple]]:
    """The rows of ``keys`` in a list of packed rows, by their first value and without it."""
    found: dict[Any, list[tuple]] = defaultdict(list)
    if keys:
        for text, in state.get():
            for key, *row in json.loads(text):
                if key in keys:
                    found[key].append(tuple(row))
    return found


@contextmanager
def keyed_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, in ``partitions`` parts.

    Every part costs each micro-batch a fixed time, so the default is one for each core of the
    cluster, not the session's shuffle partitions. A query keeps the settings it starts with, and
    the number of parts for as long as its checkpoint lives; the session gets its own back.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
