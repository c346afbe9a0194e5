"""Token-id archive: documents' ids in order, each document compressed on its own.

A training run reads single, often short, documents at random. Compressing each one alone keeps
that cheap, and a dictionary trained on serialized ids of a sample gives short documents the
ratio of long ones. An archive is a folder of two Parquet tables:

* ``dictionary``: ``dictionary_hash`` and the dictionary's bytes (one row);
* ``blocks``: runs of documents in ascending ``doc_id`` order. ``payload`` holds their compressed
  frames; ``doc_ids``, ``ends`` (the offset index into ``payload``) and ``n_tokens`` are aligned
  lists; ``first_token`` counts the ids of the shard before the block; ``id_bytes`` is the width
  of an id.

Spark writes both tables, so a lost executor's shard is written again and only whole shards appear.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame, hashed_ids, text_slabs
from carepulse.llm.tokens import encoder

#: The dictionary is trained on the first characters of so many documents, picked by their id's hash.
SAMPLED_DOCUMENTS = 800
SAMPLED_CHARS = 4_000
DICTIONARY_BYTES = 64 << 10
#: A block is closed at so many compressed bytes or documents.
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 20_000

BLOCKS = ("shard int, block int, dictionary_hash string, id_bytes int, first_doc long, last_doc long, "
          "first_token long, tokens long, doc_ids array<long>, ends array<long>, n_tokens array<long>, payload binary")


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, id_bytes: int) -> bytes:
    """A shared dictionary from serialized ids; empty where the sample is too small to train on."""
    sample = docs.join(hashed_ids(docs, SAMPLED_DOCUMENTS), "doc_id").groupBy("doc_id").agg(F.min(F.substring("text", 1, SAMPLED_CHARS)).alias("text"))
    texts = [r.text for r in sorted(sample.collect())]
    samples = []
    for _, _, text, offsets in text_slabs(pa.array(texts, pa.string())):
        ids, bounds = encoder(tokenizer_file).encode(text, offsets, end_id)
        samples += [ids[a:b].astype(f"<u{id_bytes}").tobytes() for a, b in zip(bounds, bounds[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_archive(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text (null: empty), end it with ``end_id`` and write the archive to ``folder``.

    An empty table gives an archive without blocks. Rows with a repeated ``doc_id`` are all kept,
    side by side; rows without one come first.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    docs = documents_frame(docs)
    id_bytes = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer_file, end_id, id_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()), ("id_bytes", pa.int32()),
                        *((c, pa.int64()) for c in ("first_doc", "last_doc", "first_token", "tokens")),
                        *((c, pa.list_(pa.int64())) for c in ("doc_ids", "ends", "n_tokens")), ("payload", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        compressor = zstandard.ZstdCompressor(level=3, **_codec(dictionary))
        doc_ids, frames, sizes, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None]
            row = (shard, block, digest, id_bytes, min(known, default=None), max(known, default=None), before, sum(sizes),
                   doc_ids, np.cumsum([len(f) for f in frames]).tolist(), sizes, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for row, _, text, offsets in text_slabs(batch.column("text")):
                ids, bounds = encoder(tokenizer_file).encode(text, offsets, end_id)
                ids = ids.astype(f"<u{id_bytes}")
                for k, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()), row):
                    frames.append(compressor.compress(ids[a:b]))
                    doc_ids.append(keys[k])
                    sizes.append(b - a)
                    held += len(frames[-1])
                    if held >= BLOCK_BYTES or len(frames) == BLOCK_DOCUMENTS:
                        yield close()
                        block, before = block + 1, before + sum(sizes)
                        doc_ids, frames, sizes, held = [], [], [], 0
        if frames:
            yield close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def _dictionary(spark: SparkSession, folder: str) -> bytes:
    return bytes(spark.read.parquet(f"{folder}/dictionary").first().dictionary)


def read_archive(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian uint32).

    With ``doc_ids`` only those documents are decompressed, from the blocks that can hold them.
    """
    dictionary = _dictionary(spark, folder)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row per shard, as many as the archive's files.
    sizes = blocks.groupBy("shard").agg(F.sum("tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        hit = F.lit(False)
        for d in wanted:
            hit = hit | F.lit(d).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.where(hit)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_codec(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                payload, width = memoryview(r["payload"].as_buffer()), r["id_bytes"].as_py()
                start, a, out = r["shard_start"].as_py() + r["first_token"].as_py(), 0, []
                for doc, b, n in zip(r["doc_ids"].as_py(), r["ends"].as_py(), r["n_tokens"].as_py()):
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(decompressor.decompress(payload[a:b]), f"<u{width}")
                        out.append((doc, start, n, ids.astype("<u4").tobytes()))
                    if len(out) == 1_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out = []
                    a, start = b, start + n
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    narrow = blocks.join(F.broadcast(shards), "shard").select("shard_start", "first_token", "id_bytes", "doc_ids", "ends", "n_tokens", "payload")
    return narrow.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
