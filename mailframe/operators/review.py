"""What people who review a corpus ask of its messages: the text that each sender
wrote, mail that is referred to but missing, one copy of every message, and the
best matches of many searches.

A place is the path of an archive or file, or the name of a mailbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions import blank_to_null, trim_whitespace, word_count
from mailframe.functions.text import search_terms
from mailframe.schema import EMAIL_COLUMNS
from mailframe.session import scratch_path

# The line above a quoted message, without its spaces and tabs.
_QUOTE_MARK = r"(?i)\A-{2,}originalmessage-{2,}\z"
# What differs between copies of one text that went through different programs.
_LAYOUT = r"[\p{IsWhite_Space}\p{Cc}]+"

# Usual constants of the BM25 ranking: how soon repeats of a term stop to count,
# and how much long messages lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def authored_text(body: Column) -> Column:
    """A body without quoted lines ('>') and without everything from the line
    '-----Original Message-----' on; null when nothing is left."""
    lines = F.split(body, r"\r\n|\n|\r", -1)
    marks = F.transform(lines, lambda line: F.translate(line, " \t", "").rlike(_QUOTE_MARK))
    mark = F.array_position(marks, True).cast("int")
    own = F.filter(F.when(mark > 0, F.slice(lines, 1, mark - 1)).otherwise(lines), lambda line: ~line.rlike(r"\A[ \t]*>"))
    text = trim_whitespace(F.array_join(own, "\n"))
    return F.when(text != "", text)


def authored(messages: DataFrame) -> DataFrame:
    """The own text of every message, and the words before and after: source,
    entry, authored, body_words, authored_words (0 where there is no text)."""
    words = lambda text: F.coalesce(word_count(text), F.lit(0)).cast("long")
    return messages.select("source", "entry", "body", authored_text(F.col("body")).alias("authored")).select(
        "source", "entry", "authored", words("body").alias("body_words"), words("authored").alias("authored_words")
    )


def bare_id(stored: Column | str) -> Column:
    """A stored message id without white space and one pair of angle brackets
    around it; null when nothing is left."""
    return blank_to_null(F.regexp_replace(trim_whitespace(stored), r"(?s)\A<(.*)>\z", "$1"))


def missing_messages(index: DataFrame, items: DataFrame) -> DataFrame:
    """Ids that rows of a header index refer to, but that neither the index nor
    mailbox `items` hold: messageId, mentions (rows), answers (rows that reply to
    it directly), first_mention and senders.

    Mentions are totalled before they meet the ids that exist, so an id that very
    many messages name is one row by then.
    """
    answered = F.coalesce("inReplyTo", F.try_element_at("references", F.lit(-1)))
    named = F.array_distinct(F.array_compact(F.concat("references", F.array("inReplyTo"))))
    mentioned = (
        index.select("from", "sentAt", answered.alias("answered"), F.explode(named).alias("messageId"))
        .groupBy("messageId")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_if(F.col("answered") == F.col("messageId")).alias("answers"),
            F.min("sentAt").alias("first_mention"),
            F.array_sort(F.collect_set("from")).alias("senders"),
        )
    )
    held = index.select("messageId").unionByName(items.select(bare_id("internet_message_id").alias("messageId")))
    return mentioned.join(held.distinct(), "messageId", "left_anti")


def deduplicated(emails: DataFrame) -> DataFrame:
    """One row per message of `emails` (source and the email columns), with the
    number of its copies and their sources.

    Copies agree in id, subject, body and sender, whatever their white space and
    control characters; recipients may differ, as blind copies do. The fields
    come from one of the copies.
    """
    plain = [F.regexp_replace(F.coalesce(F.col(c), F.lit("")), _LAYOUT, "") for c in ("subject", "body", "from")]
    # No control character is left in the parts, so they cannot run together.
    content = F.sha2(F.concat_ws("\0", *plain), 256)
    return (
        emails.select("source", bare_id("messageId").alias("id"), content.alias("content"), F.struct(*EMAIL_COLUMNS[1:]).alias("copy"))
        .groupBy("id", "content")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("source")).alias("sources"), F.first("copy").alias("copy"))
        .select(F.col("id").alias("messageId"), "copy.*", "copies", "sources")
    )


def ranked_search(messages: DataFrame, searches: DataFrame, n: int = 10) -> DataFrame:
    """The `n` best messages for every distinct text in `searches` (search), by
    BM25 over the words of subject and body: search, rank, source, entry, score.

    Ties go by source, then entry. Only words that some search holds leave the
    scan of the messages, counted within each message. Each search then keeps its
    best `n` in every task before they are compared.
    """
    spark = messages.sparkSession
    terms = F.concat(search_terms("subject"), search_terms("body"))
    path = scratch_path(spark, "searched")
    # Messages need a number, as entry names may repeat within an archive.
    messages.select(F.monotonically_increasing_id().alias("message"), "source", "entry", terms.alias("terms")).withColumn(
        "length", F.size("terms")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    total, mean = stored.agg(F.count(F.lit(1)), F.avg("length")).first()
    wanted = searches.select("search").distinct().select("search", F.explode(F.array_distinct(search_terms("search"))).alias("term"))
    counts = (
        stored.select("message", "source", "entry", "length", F.explode("terms").alias("term"))
        .join(wanted.select("term").distinct(), "term")
        .groupBy("message", "source", "entry", "length", "term")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    counts.write.parquet(f"{path}-counts")
    counts = spark.read.parquet(f"{path}-counts")
    holders = counts.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # Without any word there is no mean length, and no row to score either.
    size = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)
    weight = F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * size)
    scored = (
        counts.join(wanted.join(holders.select("term", rarity.alias("rarity")), "term"), "term")
        .groupBy("search", "message", "source", "entry")
        .agg(F.sum(weight).alias("score"))
    )
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_first("source"), F.asc_nulls_first("entry"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("search", "rank", "source", "entry", "score")
