"""Drop boilerplate lines that many documents share, keeping them in one document.

Lines become small rows of hashes that are range-partitioned and sorted by document and position;
a pass over the sorted rows finds each line's first occurrence per document. What comes back is a
sparse keep bitmap per document, so texts are never shuffled by line, and only once by document.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space, stripped from both ends of a line before comparing.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line's documents are sorted in so many slices, so that a line of a third of all documents is spread out.
SLICES = 64
WORD_BITS = 64


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def _row_key() -> Column:
    """Tells rows that share a ``doc_id`` apart; copies of a whole row are one document."""
    return F.xxhash64("doc_id", "text")


def shared_line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows ``h1, h2, doc_id, row_key, position, first`` of all lines of at least ``min_chars``.

    ``first`` marks a line's first occurrence in its document. The two hashes hold 96 bits.
    """
    lines = docs.select("doc_id", _row_key().alias("row_key"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    lines = lines.withColumn("line", ascii_lower(F.col("line")))
    hashed = lines.select(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), "doc_id", "row_key", "position",
                          F.pmod("row_key", F.lit(SLICES)).cast("int").alias("slice"))
    key = ["h1", "h2", "slice"]
    stream = Window.partitionBy(*key).orderBy(F.desc("doc_id"), "row_key", "position")
    first = ~F.lag("row_key").over(stream).eqNullSafe(F.col("row_key"))
    return hashed.repartitionByRange(*key).withColumn("first", first).drop("slice")


def keep_bitmaps(docs: DataFrame, folder: str, min_chars: int, min_documents: int) -> DataFrame:
    """``doc_id, row_key, n_dropped, keep`` of the documents that lose lines.

    A line held by at least ``min_documents`` documents stays only in the one with the largest
    ``doc_id``. ``keep`` maps a word of 64 line positions to its bits, 1 for a kept line; absent
    words are kept whole. The hashed lines are written to ``folder`` once.
    """
    spark = docs.sparkSession
    shared_line_rows(docs, min_chars).write.parquet(folder)
    lines = spark.read.parquet(folder)
    shared = (lines.where("first").groupBy("h1", "h2")
              .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    lost = lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    words = (lost.groupBy("doc_id", "row_key", F.expr(f"position div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("lost")))
    return words.groupBy("doc_id", "row_key").agg(
        F.sum(F.bit_count("lost")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("lost").alias("bits")))).alias("keep"))


def dedup_lines(docs: DataFrame, folder: str, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Other columns stay as they are. A null text counts as one empty line and comes back empty. Of
    rows that share a ``doc_id``, each is a document; rows that are equal in both ``doc_id`` and
    text count once. A document without ``doc_id`` comes before all others. ``docs`` must not have
    columns named ``row_key``, ``keep``, ``n_lines`` or ``n_dropped``; such columns are dropped.
    """
    docs = docs.drop("row_key", "keep", "n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), folder, min_chars, min_documents)
    keyed = docs.withColumn("row_key", _row_key())
    marks = bitmaps.select("row_key", "n_dropped", "keep")
    lines = lines_of(F.col("text"))

    def kept(_: Column, i: Column) -> Column:
        bits = F.element_at("keep", F.shiftright(i, 6))
        return bits.isNull() | (F.getbit(bits, F.pmod(i, F.lit(WORD_BITS))) == 1)

    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, kept), "\n"))
    joined = keyed.join(marks, "row_key", "left")
    return joined.select(*[text.alias("text") if c == "text" else c for c in docs.columns],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
