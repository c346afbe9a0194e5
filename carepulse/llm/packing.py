"""Pack tokenised documents into as few fixed-size sequences as local search finds.

Only documents longer than a sequence are cut: into whole sequences and one shorter first piece.
Pieces meet in groups of bounded size, dealt by a hash of their key, so no group grows with the
data. The underfull sequences of all groups are packed again in fewer groups, with full ones of many
short pieces that fill gaps, as long as this saves sequences. Within a group, best fit gives a first
packing; then pieces move or are exchanged between underfull sequences, one for one or two for
one, as long as the sum of squared fills grows. That empties the least filled sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame, text_slabs
from carepulse.llm.tokens import encoder

GROUP_PIECES = 8_192


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """One row per piece: ``piece_key, doc_id, piece, start, length`` and ``ids`` (little-endian uint32).

    ``piece_key`` is unique, also where rows repeat or have no ``doc_id``. ``start`` counts the document's ids before the piece. Null and empty texts are the end id alone.
    """
    schema = pa.schema([("piece_key", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, end, text, offsets in text_slabs(batch.column("text")):
                ids, bounds = encoder(tokenizer_file).encode(text, offsets, end_id)
                total = np.diff(bounds)
                count = -(-total // size)
                first = total - (count - 1) * size
                of = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                start = np.where(piece == 0, 0, first[of] + (piece - 1) * size)
                length = np.where(piece == 0, first[of], size)
                cuts = np.append(bounds[:-1][of] + start, bounds[-1]) * 4
                payload = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                doc = batch.column("doc_id").slice(row, end - row).take(pa.array(of))
                yield pa.RecordBatch.from_arrays([pa.array(key + np.arange(len(of))), doc, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), payload.cast(pa.binary())], schema=schema)
                key += len(of)

    return documents_frame(docs).mapInArrow(pieces, "piece_key long, doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Piece numbers per sequence: the longest first, each into the fullest sequence with room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, (lengths[k], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = size, len(bins)
            bins.append([])
        bins[b].append(k)
        if left > lengths[k]:
            insort(room, (left - lengths[k], b))
    return bins


def _improve(low: list[int], high: list[int], gap: int, lengths: list[int]) -> bool:
    """Fill the fuller sequence ``high`` from ``low`` by one move or exchange, the tightest possible."""
    best, change = 0, None
    gives = [(lengths[k], (k,)) for k in low]
    gives += [(lengths[a] + lengths[b], (a, b)) for i, a in enumerate(low) for b in low[i + 1 :]]
    takes = [(0, ())] + [(lengths[k], (k,)) for k in high]
    sizes = sorted(takes)
    for given, out in gives:
        at = bisect_left(sizes, (given - gap, ()))
        if at < len(sizes) and given - sizes[at][0] > best:
            best, change = given - sizes[at][0], (out, sizes[at][1])
    if change:
        out, back = change
        low[:] = [k for k in low if k not in out] + list(back)
        high[:] = [k for k in high if k not in back] + list(out)
    return bool(change)


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty the least filled sequences into the other underfull ones while squared fill grows.

    Every change moves tokens to the fuller of two sequences, so the sum of squares rises and the
    search ends.
    """
    fill = lambda b: sum(lengths[k] for k in b)
    done = [b for b in bins if fill(b) == size]
    under = sorted((b for b in bins if fill(b) < size), key=fill)
    while len(under) > 1 and sum(map(fill, under)) <= (len(under) - 1) * size:
        low = under.pop(0)
        changed = True
        while low and changed:
            changed = False
            for high in reversed(under):
                if low and fill(high) >= fill(low) and size > fill(high):
                    changed |= _improve(low, high, size - fill(high), lengths)
        done += [b for b in under if fill(b) == size] + ([low] if low else [])
        under = sorted((b for b in under if fill(b) < size), key=fill)
    return done + under


def pack_groups(pieces: DataFrame, size: int, first: int, groups: int) -> DataFrame:
    """Place ``pieces`` (``piece_key, length``) in ``groups`` groups, numbered from ``first`` on.

    Adds ``sequence_id, offset`` and ``open``: whether to pack the piece's sequence again with those of
    other groups. That holds for underfull ones and, up to half of all pieces, full ones of most pieces.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece_key", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = local_search(best_fit(lengths, size), lengths, size)
        order = np.array([k for b in bins for k in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        length = rows["length"].to_numpy()[order]
        end = np.cumsum(length)
        first = np.searchsorted(number, number)
        out = rows.loc[order, ["piece_key", "length"]].reset_index(drop=True)
        out["sequence_id"] = (int(rows["group"].iloc[0]) << 32) + number
        out["offset"] = end - length - (end - length)[first]
        full, count = np.bincount(number, length) == size, np.bincount(number)
        by_use = np.lexsort((-count, full))
        chosen = ~full
        chosen[by_use[np.cumsum(count[by_use]) <= len(rows) // 2]] = True
        out["open"] = chosen[number]
        return out

    group = F.pmod(F.xxhash64("piece_key", F.lit(first)), F.lit(groups)) + first
    return pieces.select("piece_key", "length", group.alias("group")).groupBy("group").applyInPandas(pack, "piece_key long, length long, sequence_id long, offset long, open boolean")


def place(pieces: DataFrame, size: int, folder: str) -> DataFrame:
    """``piece_key, sequence_id, offset`` of every piece given by ``piece_key, length``.

    A full-size piece is a sequence of its own. Where one group does not hold all others, each round
    of packing is written below ``folder``, and the pieces of its open sequences are packed again.
    """
    keys, columns = pieces.select("piece_key", "length"), ["piece_key", "sequence_id", "offset"]
    # Numbers below zero are free for sequences that one piece fills.
    placed = keys.where(F.col("length") == size).select(
        "piece_key", (-1 - F.col("piece_key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = keys.where(F.col("length") < size)
    first, groups = 0, max(1, -(-rest.count() // GROUP_PIECES))
    if groups == 1:
        return placed.unionByName(pack_groups(rest, size, first, groups).select(columns))
    last, before = None, float("inf")
    while True:
        pack_groups(rest, size, first, groups).write.parquet(f"{folder}/{first}")
        packed = pieces.sparkSession.read.parquet(f"{folder}/{first}")
        left = packed.agg(F.count_if("open").alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences"), F.sum("length").alias("tokens")).first()
        # Sequences beyond those that all tokens need.
        spare = left["sequences"] - -(-left["tokens"] // size)
        if spare >= before:
            return placed.unionByName(last.select(columns))
        fewer = -(-left["pieces"] // GROUP_PIECES)
        if not spare or fewer >= groups:
            return placed.unionByName(packed.select(columns))
        placed = placed.unionByName(packed.where("not open").select(columns))
        last = rest = packed.where("open")
        first, groups, before = first + groups, fewer, spare


def pack_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Tokenise, cut and pack ``docs``: every piece with its ``ids`` and its place.

    Pieces are written below ``folder`` once and read back, so packing and the ids' readers share one
    tokenisation. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokenized_pieces(docs, tokenizer_file, end_id, size).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    return pieces.join(place(pieces, size, f"{folder}/rounds"), "piece_key")
