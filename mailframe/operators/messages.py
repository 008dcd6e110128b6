"""What the email table leaves out of a message: send time, reply links,
attachments and an index of its words.

All of it comes from one decoding pass over archive entries and loose files, by
the same selection and failure rules as ingest. A message is named by `source`,
the path of its archive or file, and `entry`, its name in the archive (null for
loose files). Copies are messages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions import blank_to_null
from mailframe.operators.eml import decode_entries, email_fields
from mailframe.operators.ingest import DEFAULT_FORMAT, select_entries_by_extension
from mailframe.operators.mime import ATTACHED_MESSAGES, ATTACHMENTS, IN_REPLY_TO, REFERENCES, SENT_AT, ExtraField
from mailframe.sources.archives import mail_file_entries, selected_archive_entries

_ID = r"<([^<>]+)>"
# A run of letters, combining marks and decimal digits of any script.
_TERM = r"[\p{L}\p{M}\p{Nd}]+"


def ingested_messages(
    archives: DataFrame, files: DataFrame, with_body: bool = False, extra: tuple[ExtraField, ...] = ()
) -> DataFrame:
    """The messages that ingest takes from `archives` and loose `files` (path,
    content): source, entry, the email fields and the `extra` ones."""
    zipped = (
        selected_archive_entries(archives, DEFAULT_FORMAT)
        .where(F.col("file_name").isNotNull() & F.col("read_error").isNull())
        .select(F.col("archive").alias("source"), F.col("file_name").alias("entry"), "content")
    )
    loose = select_entries_by_extension(mail_file_entries(files)).select(
        F.col("file_name").alias("source"), F.lit(None).cast("string").alias("entry"), "content"
    )
    decoded = decode_entries(zipped.unionByName(loose), with_body, extra)
    return email_fields(decoded).where(~F.col("failed")).drop("failed", "reason")


def _ids(header: str) -> Column:
    """The ids between angle brackets in a header, in order."""
    return F.regexp_extract_all(F.coalesce(F.col(header), F.lit("")), F.lit(_ID), 1)


def header_index(archives: DataFrame, files: DataFrame) -> DataFrame:
    """One row per message: source, entry, messageId, from, sentAt, inReplyTo
    (the first id of its header) and references (all ids, in order)."""
    return ingested_messages(archives, files, extra=(SENT_AT, IN_REPLY_TO, REFERENCES)).select(
        "source",
        "entry",
        "messageId",
        "from",
        "sentAt",
        F.get(_ids("in_reply_to_header"), F.lit(0)).alias("inReplyTo"),
        _ids("references_header").alias("references"),
    )


def sender_activity_by_month(index: DataFrame) -> DataFrame:
    """Messages per sender, as written, and UTC month: (sender, month, emails).
    Messages without a sender or send time are left out."""
    # Days since 1970 do not depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("sentAt") / 86_400_000_000).cast("int"))
    month = F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86_400)
    return (
        index.where(F.col("from").isNotNull() & F.col("sentAt").isNotNull())
        .groupBy(F.col("from").alias("sender"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )


def search_index(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Which message holds which word: term, source, entry, inSubject and
    inBody (how often). Rows are sorted by term over all partitions, so Parquet
    files written from them tell by their statistics which few hold a term, and
    a term that is in every message spreads over many files.
    """

    def part(column: str) -> Column:
        terms = F.regexp_extract_all(F.coalesce(F.col(column), F.lit("")), F.lit(_TERM), 0)
        return F.struct(F.lit(int(column == "subject")).alias("subject"), terms.alias("terms"))

    # Entry names may repeat within an archive, so a message needs its own
    # number, given before its parts become rows.
    messages = ingested_messages(archives, files, with_body=True).withColumn("message", F.monotonically_increasing_id())
    parts = messages.select("message", "source", "entry", F.explode(F.array(part("subject"), part("body"))).alias("part"))
    words = parts.select("message", "source", "entry", "part.subject", F.explode("part.terms").alias("term"))
    return (
        words.groupBy("message", "source", "entry", F.lower("term").alias("term"))
        .agg(F.sum("subject").alias("inSubject"), F.sum(1 - F.col("subject")).alias("inBody"))
        .repartitionByRange("term", "source", "message")
        .sortWithinPartitions("term", "source", "message")
        .select("term", "source", "entry", "inSubject", "inBody")
    )


def attachment_inventory(archives: DataFrame, files: DataFrame, items: DataFrame, item_attachments: DataFrame) -> DataFrame:
    """Attachments of all messages and mailbox items, one per row: source,
    entry, itemId, position, name, contentType and size in bytes.

    For an item the source is its mailbox. Attachments whose item does not
    exist are left out; a stored attachment without content has no size.
    """
    sent = ingested_messages(archives, files, extra=(ATTACHMENTS,)).select(
        "source", "entry", F.posexplode("attachments").alias("position", "attachment")
    )
    known = items.select("mailbox", "item_id").distinct()
    kind = F.lower(F.trim(F.substring_index("content_type", ";", 1)))
    stored = item_attachments.select(
        "mailbox", "item_id", "position", "file_name", kind.alias("kind"), F.octet_length("content").cast("long").alias("size")
    ).join(known, ["mailbox", "item_id"], "left_semi")
    return sent.select(
        "source",
        "entry",
        F.lit(None).cast("long").alias("itemId"),
        "position",
        blank_to_null("attachment.name").alias("name"),
        "attachment.contentType",
        "attachment.size",
    ).unionByName(
        stored.select(
            F.col("mailbox").alias("source"),
            F.lit(None).cast("string").alias("entry"),
            F.col("item_id").alias("itemId"),
            "position",
            blank_to_null("file_name").alias("name"),
            blank_to_null("kind").alias("contentType"),
            "size",
        )
    )


def attached_messages(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Emails that were sent inside other emails, at any depth: source and entry
    of the outermost message, position among all those attached to it, depth,
    failed, reason and the email columns.

    What lies inside a failed one is left out, but keeps its position.
    """
    sent = ingested_messages(archives, files, extra=(ATTACHED_MESSAGES,)).withColumn("message", F.monotonically_increasing_id())
    attached = sent.select("message", "source", "entry", F.posexplode("attached_messages").alias("position", "attached"))
    decoded = email_fields(attached.select("message", "source", "entry", "position", "attached.*"))
    # Messages inside another one follow it directly, up to its `last`.
    before = Window.partitionBy("message").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    inside_failed = F.max(F.when(F.col("failed"), F.col("last"))).over(before) >= F.col("position")
    marked = decoded.withColumn("lost", F.coalesce(inside_failed, F.lit(False)))
    return marked.where(~F.col("lost")).drop("lost", "last", "message")
