"""Benchmark passages inside training documents.

A prefix-filtered set join. A benchmark item is cut into windows of
consecutive words. A document that holds a window holds all of its words, so it
is enough to look for one of them, and the rarest in the corpus brings the
fewest candidates. At each place where a document has a window's rarest word,
the window must fit between the ends of the document (positional and length
bounds) and then be equal to the words there.

The windows go to every task in blocks of bounded size; documents are neither
moved nor cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.llm.texts import ascii_lower
from mailframe.session import cut_lineage

WINDOW_WORDS = 10
# Windows or words in one broadcast table, at most some 60 MB.
BLOCK_ROWS = 200_000

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, A-Z
    lower-cased; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def word_total(text: Column) -> Column:
    """The number of `words_of` a text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of `benchmark` (item_id, text): (words, items). An item
    with fewer words than a window is one window; one without words has none."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window_words + 1))
    return (
        words.select("item_id", "all", F.explode(starts).alias("start"))
        .select("item_id", F.slice("all", F.col("start"), window_words).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _blocks(table: DataFrame) -> list[DataFrame]:
    """The table in broadcasts of about BLOCK_ROWS rows."""
    count = max(1, -(-table.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("word"), F.lit(count))
    return [F.broadcast(table.where(block == i)) for i in range(count)]


def _positions(documents: DataFrame) -> DataFrame:
    """Every word of every document with its place. The word array stays in
    the row for comparisons; it is not copied for each word."""
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("all")
    ).select("doc_id", "text_hash", "all", F.posexplode_outer("all").alias("position", "word"))


def contaminated_spans(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Where `documents` (doc_id, text) hold `windows` (words, items): rows of
    (doc_id, text_hash, start, stop, items), in words, stop exclusive."""
    windows = cut_lineage(windows)
    vocabulary = cut_lineage(windows.select(F.explode("words").alias("word")).distinct())
    places = _positions(documents)
    counts = reduce(
        DataFrame.unionByName, (places.select("word").join(b, "word").groupBy("word").count() for b in _blocks(vocabulary))
    )
    # The rarest word of each window; a word that no document has rules the
    # window out.
    rarest = F.min(F.struct("count", "place", "word"))
    anchored = cut_lineage(
        windows.select("*", F.posexplode("words").alias("place", "word"))
        .join(counts, "word", "left")
        .groupBy("words", "items")
        .agg(rarest.alias("rarest"), F.count_if(F.col("count").isNull()).alias("missing"))
        .where("missing = 0")
        .select("words", "items", F.col("rarest.place").alias("place"), F.col("rarest.word").alias("word"))
    )
    start, size = F.col("position") - F.col("place"), F.size("words")

    def matches(block: DataFrame) -> DataFrame:
        fits = (start >= 0) & (start + size <= F.size("all"))
        equal = F.slice("all", F.greatest(start, F.lit(0)) + 1, size) == F.col("words")
        return places.join(block, (places["word"] == block["word"]) & fits & equal).select(
            "doc_id", "text_hash", start.alias("start"), (start + size).alias("stop"), "items"
        )

    return reduce(DataFrame.unionByName, map(matches, _blocks(anchored)))


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted (start, stop) spans."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    step = lambda a, s: F.struct(
        (a["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["reach"]))).alias("words"),
        F.greatest(a["reach"], s["stop"]).alias("reach"),
    )
    return F.aggregate(spans, zero, step, lambda a: a["words"]).cast("long")


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document comes from the benchmark.

    Returns one row per row of `documents` (doc_id, text): doc_id, text_hash,
    n_words, n_hit (words inside any benchmark window) and items, the sorted
    ids of the items found. Null and empty texts have no words. Rows that
    repeat an id and text give equal rows.
    """
    spans = contaminated_spans(documents, benchmark_windows(benchmark, window_words))
    found = spans.groupBy("doc_id", "text_hash").agg(
        _covered(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit", "items")
    own = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_total(F.col("text")).alias("n_words"))
    return own.join(found, own["doc_id"].eqNullSafe(found["_id"]) & (own["text_hash"] == found["_hash"]), "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
    )
