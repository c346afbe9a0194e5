"""Ready-to-run jobs over a folder of corpus tables, with production parameters.

Each takes ``(spark, folder)``, reads whole tables and returns the per-document summary a
pipeline monitors; the operators beside this module return the texts, ids, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import (fill_in_middle, fingerprints, licenses, line_dedup, near_dedup, packing, segmentation, suffix_dedup,
                           token_archive, top_scores, toxicity, url_filter, whitening)
from carepulse.session import new_run_dir
from carepulse.sources.tables import table_path

END_ID = 2
SEQUENCE_TOKENS = 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as an archive, read it back: place, size and checksum per document."""
    archive = new_run_dir(spark, "token-archive")
    token_archive.write_archive(documents(spark, folder), archive, tokenizer_file("word_bpe_49k.json"), END_ID)
    ids = token_archive.read_archive(spark, archive)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: every piece's place and checksum."""
    packed = packing.pack_documents(documents(spark, folder), new_run_dir(spark, "pieces"),
                                    tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Shared lines dropped from all documents: line counts and a checksum of what stays."""
    kept = line_dedup.dedup_lines(documents(spark, folder), new_run_dir(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, with their likeness."""
    return fingerprints.fingerprint_edits(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring neighbours of every twentieth embedding, exactly."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, k=20)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, exact phrases and near matches."""
    return licenses.scan_licenses(documents(spark, folder))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Strings of 100 bytes that occur earlier, removed from all documents: counts and a checksum."""
    kept = suffix_dedup.remove_repeats(documents(spark, folder), new_run_dir(spark, "repeats"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of all documents: sizes, scores, and checksums of ids and decoded text."""
    found = segmentation.segment(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), n=3)
    return found.select("doc_id", "n_pieces", "score", F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.transform("others", lambda o: o["score"]).alias("other_scores"), "others")


#: A score from which a text counts as toxic.
TOXIC = 0.7


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels; the rest measures it."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    third = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.fit(docs, labels.where(third() != 1))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (third() == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words."""
    return near_dedup.near_duplicates(documents(spark, folder), new_run_dir(spark, "near"), width=4, percent=80)


#: Whole sites and parts of sites that are allowed or blocked, whatever else is known of a page.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Addresses known for spam, gambling, adverts or adult content; each stands for all below it.
BLOCKED_SITES = [f"http://{site}.example.{end}/" for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm") for end in ("com", "net", "org")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages' addresses allowed or blocked, by site rules and a list of known bad sites."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([(url,) for url in BLOCKED_SITES], "url string")
    return url_filter.judge_urls(pages, rules, blocked, new_run_dir(spark, "addresses"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as whole numbers, whitened: one row for each embedding and component."""
    vectors = whitening.usable(spark.read.parquet(table_path(folder, "embeddings")), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = vectors.select("vec_id", steps.alias("x"))
    n, sums = whitening.column_sums(vectors, "x")
    whitened = whitening.whiten(vectors, "x", (n, sums), new_run_dir(spark, "whitening"), components=8)
    off = F.zip_with("x", F.lit(sums) if sums else F.array().cast("array<long>"), lambda x, s: (n * x - s) * (n * x - s))
    whitened = whitened.withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda a, b: a + b))
    cells = whitened.select("vec_id", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("k", "value"))
    return cells.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        F.col("value").alias("whitened"), F.get("explained", F.col("k")).alias("explained"), "identity_error")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle examples: form, cuts, and checksums of each example and the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(documents(spark, folder), seed=1)
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
