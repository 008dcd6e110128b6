"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their key. The hashes are partitioned
by range with the document as second sort key, so the occurrences of a line lie
together, documents in order, and a line that is everywhere still spreads over
many tasks. What comes back is small: for every document that loses lines, a
bitmap of the lines it keeps. The text itself is read, not moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.texts import ASCII_SPACE, ascii_lower
from mailframe.session import scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# The occurrences of one line meet its verdict in so many groups.
SLICES = 32


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII white space is stripped at both ends
    and A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of `documents` (doc_id, text) to keep.

    A key of at least `min_chars` characters found in at least `min_documents`
    documents keeps its lines only in the largest doc_id that holds it.
    Returns (doc_id, text_hash, keep) for documents that lose lines: bit
    i % 64 of element i // 64 of `keep` is 1 where line i stays, and lines past
    its end stay. `text_hash` tells rows apart that share an id; rows equal in
    both are one document. A null doc_id sorts before all others.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "lines")
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("position", "line")
    )
    key = line_key(F.col("line"))
    (
        lines.where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.struct(F.xxhash64("key"), F.xxhash64(F.lit(1), "key")).alias("hash"), "doc_id", "text_hash", "position")
        .write.parquet(path)
    )
    occurrences = (
        spark.read.parquet(path)
        .repartitionByRange("hash", "doc_id")
        .groupBy("hash", "doc_id", "text_hash")
        .agg(F.collect_list("position").alias("positions"))
    )
    shared = (
        occurrences.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    word = F.floor(F.col("position") / 64).cast("int")
    # A line that is in a third of all documents would be one join key; with a
    # slice of the documents in the key it is many.
    sliced = occurrences.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLICES)).cast("int"))
    verdicts = shared.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    dropped = (
        sliced.join(verdicts, ["hash", "slice"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .select("doc_id", "text_hash", F.explode("positions").alias("position"))
        .groupBy("doc_id", "text_hash", word.alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )
    words = F.sequence(F.lit(0), F.array_max(F.map_keys("dropped")))
    keep = F.transform(words, lambda w: F.bitwise_not(F.coalesce(F.try_element_at("dropped", w), F.lit(0).cast("long"))))
    return dropped.select("doc_id", "text_hash", keep.alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; all where it has none."""

    def stays(_: Column, i: Column) -> Column:
        word = F.get(keep, F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(word, i % 64) == 1, F.lit(True))

    return F.when(keep.isNull(), lines_of(text)).otherwise(F.filter(lines_of(text), stays))


def with_keep(documents: DataFrame, bitmaps: DataFrame, column: str = "keep") -> DataFrame:
    """`documents` with their bitmap as a further column, null where every
    line stays."""
    same = documents["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (F.xxhash64(documents["text"]) == bitmaps["text_hash"])
    return documents.join(bitmaps, same, "left").select(documents["*"], bitmaps["keep"].alias(column))
