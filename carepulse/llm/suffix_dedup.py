"""Remove byte strings of a given length that occur earlier in the corpus, exactly.

Every string of ``length`` bytes holds an anchor, the run of ANCHOR bytes with the smallest hash in
it, so equal strings have equal anchors at equal places. Neighbouring strings with one anchor form a
snippet. Snippets meet by their anchor's hash: copies of a whole snippet are folded into the
earliest at once, and only where an anchor stands in different snippets are their bytes sent on.
There, suffix arrays over blocks of bytes, built by Lyndon grouping, bring equal strings
together, and all but the earliest of each are removed. An anchor in more different snippets than a
task should hold, as at the edges of a passage that many documents quote, has its snippets cut into
single strings instead, of which an aggregate by their bytes finds the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.ranking import rank_all
from carepulse.llm.batches import small_batches, text_slabs
from carepulse.llm.shingles import mixed, span_hashes
from carepulse.llm.suffix_sort import suffix_array

ANCHOR = 24
#: Bytes that are one symbol of a suffix array.
BLOCK = 20
#: Snippets that are sorted together; those of an anchor with more are compared string by string.
SNIPPETS_AT_ONCE = 10_000


def snippets(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor and content hashes, document, start, count of strings and place of the anchor.

    A snippet covers ``count`` strings of ``length`` bytes, which start at consecutive bytes.
    """
    n, width = len(text) - ANCHOR + 1, length - ANCHOR + 1
    if len(text) < length:
        return *(np.zeros(0, np.uint64) for _ in range(2)), *(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(n)
    hashes = span_hashes(text, at, at + ANCHOR, exact=True)
    # The smallest hash of each window, the leftmost of equal ones; the low half holds its place.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    low = np.minimum(low[: n - width + 1], low[width - span : width - span + n - width + 1])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[1:][doc]
    start = np.flatnonzero(inside & np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]))
    ends = np.flatnonzero(inside & np.append((anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~inside[1:], True))
    content = span_hashes(text, start, ends + length, exact=True) ^ (anchor[start] - start).astype(np.uint64)
    return hashes[anchor[start]], content, doc[start], start - offsets[doc[start]], ends - start + 1, anchor[start] - start


def repeated_strings(first: np.ndarray, size: np.ndarray, anchor: np.ndarray, text: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of all strings in a set of snippets that occur earlier among them.

    Snippet k is ``text[first[k] : first[k] + size[k]]``, has its anchor at ``anchor[k]`` and stands at
    byte ``place[k]`` of document ``doc[k]``.
    """
    # Blocks are cut where the anchor says, so equal strings have equal blocks.
    lead = anchor % BLOCK
    count = (size - lead + BLOCK - 1) // BLOCK
    of = np.repeat(np.arange(len(first)), count + 1)
    number = np.arange(len(of)) - np.repeat(np.cumsum(count + 1) - count - 1, count + 1)
    at = first[of] + lead[of] + number * BLOCK
    padded = np.append(text, np.zeros(length + BLOCK, np.uint8))
    blocks = np.lib.stride_tricks.sliding_window_view(padded, BLOCK)[np.minimum(at, len(text))].copy()
    blocks[np.arange(BLOCK) >= (first + size)[of][:, None] - at[:, None]] = 0
    symbols = np.unique(blocks.view(f"V{BLOCK}").ravel(), return_inverse=True)[1] + 1
    symbols[number == count[of]] = 0
    order = suffix_array(symbols)
    order = order[symbols[order] > 0]
    at, of = at[order], of[order]

    left = (first + size)[of] - at
    rows = np.lib.stride_tricks.sliding_window_view(padded, length)
    common = np.zeros(len(order), np.int64)
    for k in range(1, len(order), 65_536):
        other = rows[at[k : k + 65_536]] != rows[at[k - 1 : k + 65_535][: len(at[k : k + 65_536])]]
        common[k : k + 65_536] = np.where(other.any(axis=1), other.argmax(axis=1), length)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))

    spot = at - first[of] + place[of]
    rank = np.lexsort((spot, doc[of]))
    before, found = np.zeros(len(order), np.uint64), []
    for back in range(BLOCK):
        # Strings that start ``back`` bytes before a block: the block's suffix and those bytes agree.
        if back:
            before = mixed(before + padded[np.maximum(at - back, 0)].astype(np.uint64) + np.uint64(1))
        group = np.cumsum(common < length - back)
        valid = (at - back >= first[of]) & (left + back >= length) & (np.bincount(group)[group] > 1)
        mine = rank[valid[rank]]
        key = mixed(group[mine].astype(np.uint64) + np.uint64(1)) + before[mine]
        again = np.ones(len(mine), bool)
        again[np.unique(key, return_index=True)[1]] = False
        found.append((doc[of[mine[again]]], spot[mine[again]] - back))
    return tuple(np.concatenate(x) for x in zip(*found))


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of documents, joined where they touch or overlap."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    # Documents follow each other on one line, so that the furthest end so far is a running maximum.
    turn = np.append(0, np.cumsum(doc[1:] != doc[:-1])) * (int(end.max()) + 2)
    far = np.maximum.accumulate(end + turn)
    new = np.append(True, start[1:] + turn[1:] > far[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(doc)) - 1
    return doc[firsts], start[firsts], far[lasts] - turn[lasts]


def repeated_ranges(docs: DataFrame, folder: str, length: int) -> DataFrame:
    """``n, ranges``: the byte ranges to remove from each document of ``docs`` (``n``, ``text``).

    ``n`` is unique and says which document comes first. Intermediate tables go below ``folder``.
    """
    spark = docs.sparkSession
    found = pa.schema([(c, pa.int64()) for c in ("anchor", "content", "n", "place")] + [("known", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            for row, _, text, offsets in text_slabs(batch.column("text"), 2 << 20):
                anchor, content, doc, start, count, offset = snippets(text, offsets, length)
                content, place = content >> np.uint64(16), (start << 16) + (count << 8) + offset
                # Of equal snippets in one slab only the earliest has to meet those of other slabs. The
                # others are known to repeat it and are dealt out evenly, so a common snippet is no hot key.
                same = mixed(anchor) + content
                order = np.lexsort((place, n[row + doc], same))
                known = np.zeros(len(order), bool)
                known[order[1:]] = same[order[1:]] == same[order[:-1]]
                anchor = np.where(known, mixed(anchor + place.astype(np.uint64) + doc.astype(np.uint64)), anchor)
                columns = anchor.view(np.int64), content.view(np.int64), n[row + doc], place
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(known)], schema=found)

    if length - ANCHOR >= 256:
        raise ValueError("strings of more than 279 bytes are not supported")
    rows = docs.mapInArrow(find, "anchor long, content long, n long, place long, known boolean")
    ordered = Window.partitionBy("anchor", "content").orderBy("n", "place")
    rows = rows.withColumn("again", F.col("known") | (F.row_number().over(ordered) > 1))
    rows.select("anchor", "n", "place", "again").write.partitionBy("again").parquet(f"{folder}/snippets")
    known = spark.read.schema("anchor long, n long, place long, again boolean").parquet(f"{folder}/snippets")
    # An anchor may stand in as many different snippets as there are documents: those are only counted.
    firsts = known.where("not again")
    shared = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    crowd = (F.col("different") > SNIPPETS_AT_ONCE).alias("crowded")
    firsts.join(shared, "anchor").select("anchor", "n", "place", crowd).write.partitionBy("crowded").parquet(f"{folder}/differing")
    differing = spark.read.schema("anchor long, n long, place long, crowded boolean").parquet(f"{folder}/differing")
    start, count = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255)
    whole = known.where("again").select("n", start.alias("start"), (start + count + length - 1).alias("end"))

    sent = pa.schema([(c, pa.int64()) for c in ("anchor", "n", "place")] + [("bytes", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text, spots in zip(*(batch.column(c) for c in ("n", "text", "spots"))):
                data, spots = text.as_py().encode(), spots.as_py()
                own = [data[s["place"] >> 16 : (s["place"] >> 16) + (s["place"] >> 8 & 255) + length - 1] for s in spots]
                yield pa.RecordBatch.from_arrays([pa.array([s["anchor"] for s in spots]), pa.array([n.as_py()] * len(spots)), pa.array([s["place"] for s in spots]), pa.array(own, pa.binary())], schema=sent)

    def pieces(chosen: DataFrame) -> DataFrame:
        spots = chosen.groupBy("n").agg(F.collect_list(F.struct("anchor", "place")).alias("spots"))
        return docs.join(spots, "n").mapInArrow(cut, "anchor long, n long, place long, bytes binary")

    ranges = pa.schema([(c, pa.int64()) for c in ("n", "start", "end")])

    def compare(table: pa.Table) -> pa.RecordBatch:
        n, place = table["n"].to_numpy(), table["place"].to_numpy()
        data = table["bytes"].combine_chunks().cast(pa.large_binary())
        _, _, text, offsets = next(text_slabs(data, 1 << 62))
        doc, at = repeated_strings(offsets[:-1], np.diff(offsets), place & 255, text, n, place >> 16, length)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in merged(doc, at, at + length)], schema=ranges)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SNIPPETS_AT_ONCE:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                whole_groups = int(np.searchsorted(anchor, anchor[-1]))
                if whole_groups:
                    yield compare(table.slice(0, whole_groups))
                    held, rows = table.slice(whole_groups).to_batches(), rows - whole_groups
        if rows:
            yield compare(pa.Table.from_batches(held))

    few = pieces(differing.where("not crowded"))
    repeats = whole.unionByName(few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "n long, start long, end long"))
    crowded = differing.where("crowded")
    if not crowded.isEmpty():
        pieces(crowded).select("n", "place", "bytes").write.parquet(f"{folder}/crowded")
        crowded = spark.read.parquet(f"{folder}/crowded")
        strings = crowded.select("n", "place", "bytes", F.explode(F.sequence(F.lit(0), count.cast("int") - 1)).alias("k"))
        spot = F.shiftleft("place", 8) + F.col("k")
        strings = strings.select("n", spot.alias("spot"), F.substring("bytes", F.col("k") + 1, F.lit(length)).alias("string"))
        # Tasks find the earliest of equal strings before the shuffle; a snippet's other strings are repeats.
        earliest = strings.groupBy("string").agg(F.min(F.struct("n", "spot")).alias("first")).select("first.*")
        earliest = earliest.groupBy("n", F.shiftright("spot", 8).alias("place")).agg(F.collect_list(F.col("spot").bitwiseAND(255)).alias("firsts"))
        others = F.array_except(F.sequence(F.lit(0).cast("long"), count - 1), F.coalesce("firsts", F.array().cast("array<long>")))
        later = crowded.select("n", "place").join(earliest, ["n", "place"], "left").select("n", start.alias("first"), F.explode(others).alias("k"))
        later = later.select("n", (F.col("first") + F.col("k")).alias("start"))
        repeats = repeats.unionByName(later.withColumn("end", F.col("start") + length))
    return repeats.groupBy("n").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def without_ranges(text: np.ndarray, offsets: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray, whole_characters: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slab's texts outside some ranges, and where each text then begins and ends.

    The ranges are ``merged``. With ``whole_characters``, a character that lost a byte goes whole.
    """
    steps = np.zeros(len(text) + 1, np.int8)
    steps[offsets[doc] + start] += 1
    steps[offsets[doc] + end] -= 1
    kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
    if whole_characters and len(text):
        first = np.flatnonzero((text & 0xC0) != 0x80)
        kept = np.repeat(np.logical_and.reduceat(kept, first), np.diff(np.append(first, len(text))))
    return text[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def remove_repeats(docs: DataFrame, folder: str, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay, UTF-8), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that is covered by a string of ``length`` bytes which also starts earlier: in a
    document with a smaller ``doc_id``, or before it in the same one. Strings are compared as they
    stand in the input, and never reach over the end of a document. Null texts count as empty.
    Documents without ``doc_id`` come first; those that share one follow each other by text.
    Columns of ``docs`` with the names of new ones are replaced. With ``whole_characters``, what is
    left of a character that a removal cuts goes too, so that ``kept`` is valid text.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = small_batches(docs).drop(*new).withColumn("text", F.coalesce("text", F.lit("")))
    # The row travels as one struct beside the operator's own columns, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times")).where("doc_id is null or times > 1")
    if ids.isEmpty():
        numbered = rows.select("row", F.col("doc_id").alias("n"))
    else:
        numbered = rank_all(rows, [F.asc_nulls_first("doc_id"), F.asc("text")], "n", unique=True).select("row", F.col("n").cast("long").alias("n"))
    spans = repeated_ranges(numbered.select("n", F.col("row.text").alias("text")), folder, length)
    kinds = {"kept": pa.binary(), **{c: pa.int64() for c in new[1:]}}

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        flat = ranges.flatten()
        doc = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        doc, start, end = merged(doc, *(flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "end")))
        parts = []
        for first, last, text, offsets in text_slabs(texts, 1 << 20):
            a, b = np.searchsorted(doc, (first, last))
            of, size = doc[a:b] - first, end[a:b] - start[a:b]
            left, bounds = without_ranges(text, offsets, of, start[a:b], end[a:b], whole_characters)
            data = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(left)])
            removed = np.bincount(of, size, last - first).astype(np.int64)
            columns = [data.cast(pa.binary()), np.diff(offsets), removed, np.bincount(of, minlength=last - first)]
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, kinds.values())], list(kinds)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(kinds.items())))

    return numbered.join(spans, "n", "left").select("row", keep("row.text", "ranges").alias("cut")).select("row.*", "cut.*")
