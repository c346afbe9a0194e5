"""Text columns of Arrow batches as flat byte arrays, cut into slabs of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLAB_BYTES = 4 << 20
BATCH_BYTES = 8 << 20


_held: dict[object, object] = {}


def worker_object(key: object, make: Callable[[], object]) -> object:
    """This Python worker's one large object. Workers outlive a stage, so another key drops the last one."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send texts to Python in batches of bounded size.

    The default counts rows only, and ten thousand long texts do not fit a worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def documents_frame(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null text: empty), sent to Python in small batches."""
    return small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def hashed_ids(rows: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` distinct ``doc_id`` of ``rows``, the first by a hash of the id; small enough to broadcast."""
    ids = rows.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id")
    return F.broadcast(ids.limit(n).select("doc_id").distinct())


def text_slabs(column: pa.Array, limit: int = SLAB_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first_row, end_row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    ``offsets`` has one more entry than the run has rows and starts at 0. A longer row is a run
    of its own, whole.
    """
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(len(column), max(row + 1, end))
        yield row, end, flat[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    # Workers of earlier stages stay alive, so what they no longer use goes back to the machine.
    pa.default_memory_pool().release_unused()


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + lengths[i]]``, one after the other."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    before = np.cumsum(lengths) - lengths
    kind = np.int32 if max(total, len(values)) < 1 << 31 else np.int64
    at = np.repeat((starts - before).astype(kind), lengths)
    at += np.arange(total, dtype=kind)
    return values[at]
