"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the documents that the one before it kept and returns the same columns; the last
returns packed pieces. A stage's result is a Parquet table in the session's shared folder, so a lost
executor or a failed stage never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import jobs, line_dedup, near_dedup, packing, suffix_dedup, toxicity
from carepulse.session import new_run_dir
from carepulse.sources.tables import table_path


def _narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, all other columns out of an operator's way in one struct."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("others"))


def _wide(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed``, made from ``_narrow(docs)``, in the columns of ``docs``; ``n_chars`` follows the text."""
    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        if name == "n_chars":
            return F.char_length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("others").getField(name).alias(name)
    return changed.select(*map(column, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic; empty ones, and null texts as empty ones, stay.

    Without labels of both kinds nothing is learned and every document stays.
    """
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _wide(docs, toxicity.score_toxicity(_narrow(docs), model).where(F.col("score") < jobs.TOXIC))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, lines that many of them share kept in one only. Repeated rows all stay."""
    return _wide(docs, line_dedup.dedup_lines(_narrow(docs), new_run_dir(spark, "lines")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents without words or without an id are nobody's duplicates and stay, as do rows that
    repeat the id of a document that stays.
    """
    groups = near_dedup.near_duplicates(docs, new_run_dir(spark, "near"))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long strings that occur earlier; a text may end up empty."""
    kept = suffix_dedup.remove_repeats(_narrow(docs), new_run_dir(spark, "repeats"), whole_characters=True)
    return _wide(docs, kept.withColumn("text", F.col("kept").cast("string")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences; an empty document is its end id alone."""
    return packing.pack_documents(docs.select("doc_id", "text"), new_run_dir(spark, "pieces"), jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("suffix dedup", drop_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
