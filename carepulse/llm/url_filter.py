"""Judge addresses by rules and a list of blocked addresses of any length.

An address is written canonically as host and path. A listed address covers its host, all hosts
below it and every path that begins with its own, so an address is covered by those of its own
parts that are listed: ends of its host joined with beginnings of its path. A blocked Bloom filter
over all listed addresses tells at once that most parts are not listed. What it lets through goes to an
exact hash join with the list, so its false hits never show in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import small_batches, text_slabs
from carepulse.llm.shingles import mixed, span_hashes

#: A block is eight words of 64 bits, and a key sets one bit in each: a probe touches one cache line.
LANES = 8
KEYS_PER_BLOCK = 32
#: The filter never takes more than 32 MB. A longer list gives more false hits, and the same result.
MAX_BLOCKS_BITS = 19
#: Lists of up to so many bytes are sent whole to every task for the join; longer ones are shuffled.
BROADCAST_BYTES = 8 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOT = ord(".")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``.

    The host ends at the first ``/``, ``?`` or ``#``, the path at the first ``?`` or ``#``.
    """
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def block_bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block among ``2 ** bits`` and the word that it sets in each of the block's lanes."""
    block = (hashes >> np.uint64(40)).astype(np.int64) & ((1 << bits) - 1)
    lanes = mixed(hashes[:, None] + np.arange(1, LANES + 1, dtype=np.uint64)) >> np.uint64(58)
    return block, np.uint64(1) << lanes


def listed_addresses(rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """One row for each listed address: ``key``, ``host_bytes``, ``rule`` (verdict or null), ``blocked``."""
    host, path = host_and_path(F.col("url"))
    both = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").unionByName(
        blocked.select(host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict")))
    both = both.where("host != ''")
    # Of two rules for one address the one that blocks counts.
    return both.groupBy(F.concat("host", "path").alias("key"), F.octet_length("host").alias("host_bytes")).agg(
        F.max("verdict").alias("rule"), F.max(F.col("verdict").isNull()).alias("blocked"))


def build_filter(keys: DataFrame, count: int) -> np.ndarray:
    """A blocked Bloom filter over ``key``, as blocks of words; Spark fills the blocks, the driver holds them."""
    bits = min(MAX_BLOCKS_BITS, max(0, (count // KEYS_PER_BLOCK).bit_length()))
    names = [f"w{k}" for k in range(LANES)]
    schema = pa.schema([("block", pa.int64()), *((n, pa.int64()) for n in names)])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, offsets in text_slabs(batch.column("key")):
                block, words = block_bits(span_hashes(text, offsets[:-1], offsets[1:], exact=True), bits)
                yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(words[:, k].view(np.int64)) for k in range(LANES))], schema=schema)

    filled = small_batches(keys).select("key").mapInArrow(fill, "block long, " + ", ".join(f"{n} long" for n in names))
    rows = filled.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()
    words = np.zeros((1 << bits, LANES), np.uint64)
    if rows.num_rows:
        words[rows["block"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], axis=1).view(np.uint64)
    return words


def possible_hits(words: np.ndarray, path_lengths: np.ndarray, labels: int, text: np.ndarray, offsets: np.ndarray, host_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte and end of those parts of a slab's addresses that the filter lets through.

    Parts begin at the host or behind one of its dots, with up to ``labels`` labels left, and have a
    path as long as one that is listed.
    """
    bits = len(words).bit_length() - 1
    host_end, path_bytes = offsets[:-1] + host_bytes, np.diff(offsets) - host_bytes
    dots = np.flatnonzero(text == _DOT)
    row = np.searchsorted(offsets, dots, side="right") - 1
    inside = dots < host_end[row]
    row, start = np.append(np.flatnonzero(host_bytes > 0), row[inside]), np.append(offsets[:-1][host_bytes > 0], dots[inside] + 1)
    dots_before = np.concatenate([[0], np.cumsum(text == _DOT)])
    near = dots_before[host_end[row]] - dots_before[start] < labels
    row, start = row[near], start[near]
    # A cut inside a character's bytes is no beginning of a path.
    follows = np.append((text & 0xC0) == 0x80, False)
    found = []
    for length in path_lengths:
        fits = path_bytes[row] >= length
        fits[fits] &= ~follows[host_end[row[fits]] + length]
        r, a = row[fits], start[fits]
        b = host_end[r] + length
        block, wanted = block_bits(span_hashes(text, a, b, exact=True), bits)
        hit = ((words[block] & wanted) != 0).all(axis=1)
        found.append((r[hit], a[hit], b[hit]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (row[:0],) * 3


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); ``blocked`` has ``url``. The
    longest rule that covers an address decides and is named as host and path; of rules of one length
    the one with the longer host does. Without a rule, an address is blocked if ``blocked`` covers it
    (``listed``), else allowed.

    Null addresses, and those without ``://``, have an empty host and path, fit no rule and are
    allowed. Repeated rows stay, ids may be null, and other columns are left out. An address that
    ends with its host has an empty path, which no rule for ``/`` covers. The list is kept below ``folder``.
    """
    spark = pages.sparkSession
    listed_addresses(rules, blocked).write.parquet(folder)
    listed = spark.read.parquet(folder)
    path_length = F.octet_length("key") - F.col("host_bytes")
    labels = F.length(F.regexp_replace(F.substring_index("key", "/", 1), "[^.]", "")) + 1
    size = listed.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("key")).alias("bytes"), F.max(labels).alias("labels"), F.collect_set(path_length).alias("lengths")).first()
    lengths, most_labels = np.array(sorted(size.lengths), np.int64), size.labels or 0
    sent = spark.sparkContext.broadcast(build_filter(listed, size.n))
    schema = pa.schema([("row", pa.int64()), ("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("keys", pa.list_(pa.string()))])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, text, offsets in text_slabs(batch.column("address"), 1 << 20):
                part = batch.slice(first, end - first)
                row, a, b = possible_hits(sent.value, lengths, most_labels, text, offsets, part.column("host_bytes").to_numpy())
                order, data = np.argsort(row, kind="stable"), text.tobytes()
                keys = pa.array([data[x:y].decode() for x, y in zip(a[order].tolist(), b[order].tolist())], pa.string())
                bounds = np.searchsorted(row[order], np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("row", "page_id", "host", "path")), pa.ListArray.from_arrays(pa.array(bounds), keys)], schema=schema)

    host, path = host_and_path(F.col("url"))
    parts = small_batches(pages).select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("address", F.concat("host", "path")).withColumn("host_bytes", F.octet_length("host").cast("long"))
    probed = parts.mapInArrow(probe, "row long, page_id long, host string, path string, keys array<string>")

    small = (size.bytes or 0) <= BROADCAST_BYTES
    hits = probed.select("row", "page_id", "host", "path", F.explode_outer("keys").alias("key")).join(F.broadcast(listed) if small else listed.hint("shuffle_hash"), "key", "left")
    of_rule = F.when(F.col("rule").isNotNull(), F.struct(F.octet_length("key").alias("size"), "host_bytes", "key", "rule"))
    judged = hits.groupBy("row", "page_id", "host", "path").agg(F.max(of_rule).alias("best"), F.coalesce(F.max("blocked"), F.lit(False)).alias("listed"))
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.rule", other).alias("verdict"), "listed")
