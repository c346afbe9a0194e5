"""Merkle fingerprints of documents: roots test equality, differing branches locate edits.

Leaves are pieces of sentences, their parents the paragraphs (lines), then sections (runs of
paragraphs that end at a blank line or where a paragraph's own digest says so), then the root.
Every boundary depends on the text around it, so an edit changes only the branches that hold it.

A fingerprint is text: the root, then sections split by ``/``, their paragraphs by ``.`` and the
leaves in each, six characters a leaf. The inner nodes follow from the leaves.
"""

from __future__ import annotations

import hashlib
import re
from base64 import urlsafe_b64encode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame

#: Longest leaf in bytes. Sentences are split at this length.
LEAF_BYTES = 80
#: One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 8

_LEAF = re.compile(rb"\.*[^.]{1,%d}|\.+" % LEAF_BYTES)


class Tree(NamedTuple):
    """``leaves``: one digest each; ``paragraphs`` and ``sections``: where each starts, in leaves."""

    root: bytes
    leaves: np.ndarray
    paragraphs: list[int]
    sections: list[int]


def build_tree(text: bytes) -> Tree:
    """The tree of a whole UTF-8 text; an empty text has one empty paragraph and no leaf."""
    leaves: list[int] = []
    paragraphs, sections, nodes, groups = [], [0], [], []
    digest = xxhash.xxh3_64_intdigest
    for line in text.split(b"\n"):
        paragraphs.append(len(leaves))
        own = [digest(piece) for piece in _LEAF.findall(line)]
        leaves += own
        node = xxhash.xxh3_128_digest(np.array(own, np.uint64).tobytes())
        nodes.append(node)
        if not own or node[0] % SECTION_PARAGRAPHS == 0:
            groups.append(hashlib.blake2b(b"".join(nodes), digest_size=16).digest())
            nodes = []
            sections.append(len(leaves))
    groups.append(hashlib.blake2b(b"".join(nodes), digest_size=16).digest())
    root = hashlib.blake2b(b"".join(groups), digest_size=16).digest()
    return Tree(root, np.array(leaves, np.uint64), paragraphs, sections)


def to_text(tree: Tree) -> str:
    """The fingerprint of a tree."""
    short = tree.leaves.astype("<u4").view(np.uint8).reshape(-1, 4)
    padded = np.zeros((len(short), 6), np.uint8)
    padded[:, :4] = short
    code = np.frombuffer(urlsafe_b64encode(padded.tobytes()), np.uint8).reshape(-1, 8)[:, :6].tobytes().decode()
    cut = {p: "." for p in tree.paragraphs[1:]} | {s: "/" for s in tree.sections[1:]}
    parts, at = [tree.root.hex(), ":"], 0
    for place in sorted(cut):
        parts += [code[at * 6 : place * 6], cut[place]]
        at = place
    return "".join([*parts, code[at * 6 :]])


def likeness(a: Tree, b: Tree) -> float:
    """Share of leaves that two trees have in common, 0 to 1; 1 only for equal roots."""
    if a.root == b.root:
        return 1.0
    total = len(a.leaves) + len(b.leaves)
    if not len(a.leaves) or not len(b.leaves):
        return 0.0
    values, at = np.unique(np.concatenate([a.leaves, b.leaves]), return_inverse=True)
    one = np.bincount(at[: len(a.leaves)], minlength=len(values))
    two = np.bincount(at[len(a.leaves) :], minlength=len(values))
    return min(2.0 * int(np.minimum(one, two).sum()) / total, 1.0 - 1.0 / (total + 1))


def edited_paragraphs(a: Tree, b: Tree) -> list[int]:
    """Numbers of ``b``'s paragraphs that ``a`` does not have."""
    def branches(t: Tree) -> list[bytes]:
        return [t.leaves[p:q].tobytes() for p, q in zip(t.paragraphs, [*t.paragraphs[1:], len(t.leaves)])]

    known = set(branches(a))
    return [k for k, x in enumerate(branches(b)) if x not in known]


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows in runs: ``bucket, tail, doc_id, text``, sorted by descending ``doc_id`` within a bucket.

    The row after each one is the next document. A bucket ends with a ``tail`` row, the head of the
    next bucket (of the first, after the last), so runs can be walked apart from each other. Each
    text is shuffled once. Rows without ``doc_id`` come last; equal ids are ordered by text.
    """
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("place", F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))))
    cuts = sorted(c for c in set(keyed.approxQuantile("place", [k / n for k in range(1, n)], 0.25 / n)) if c < float("inf")) if n > 1 else []
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="place", outputCol="slot").transform(keyed)
    keyed = keyed.withColumn("bucket", F.col("slot").cast("int")).drop("place", "slot")
    # One number for each bucket, as many as there are partitions.
    heads = sorted(keyed.groupBy("bucket").agg(F.max("doc_id").alias("head")).collect(), key=lambda r: r.bucket)
    follows = spark.createDataFrame([(heads[k - 1][0], head) for k, (_, head) in enumerate(heads)], "follows int, head long")
    tails = (keyed.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("head")))
             .groupBy("follows", "doc_id").agg(F.min("text").alias("text"))
             .select(F.col("follows").alias("bucket"), F.lit(1).alias("tail"), "doc_id", "text"))
    rows = keyed.select("bucket", F.lit(0).alias("tail"), "doc_id", "text").unionByName(tails)
    return rows.repartition(n, "bucket").sortWithinPartitions("bucket", "tail", F.desc("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the same text with its last third taken from the next document.

    Measures how a fingerprint answers to an edit and to another text: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, edited_paragraphs``.
    Null texts count as empty; an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("edited_paragraphs", pa.list_(pa.int32()))])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, out, held = None, [], 0
        for batch in batches:
            for bucket, tail, doc, text in zip(*(batch.column(k) for k in range(4))):
                bucket, tail, doc, text = bucket.as_py(), tail.as_py(), doc.as_py(), text.as_py()
                tree = build_tree(text.encode())
                if last and last[0] == bucket:
                    _, of, own, mine = last
                    k = len(own) // 3
                    edited = (own[: len(own) - k] + text[:k]).encode()
                    new = build_tree(edited)
                    row = (of, len(own), hashlib.sha256(edited).hexdigest(), to_text(mine), to_text(new),
                           likeness(mine, new), likeness(mine, tree), edited_paragraphs(mine, new))
                    out.append(row)
                    held += len(row[3]) + len(row[4])
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out, held = [], 0
                last = None if tail else (bucket, doc, text, tree)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return with_next_document(documents_frame(docs)).mapInArrow(
        walk, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, edited_paragraphs array<int>")
