"""Recipient analytics over the nested email table.

Every operator starts from the recipients array with a generator
(`inline`/`explode`), scores occurrences with built-in expressions and then
aggregates. Aggregations are hash aggregates with a map-side partial step, so
a recipient, sender or domain that holds a large share of all rows is summed
inside each input task before anything is shuffled: the shuffle carries at
most one row per key and task, never the raw occurrences of a hot key.
Rankings end in sort-and-limit, which Spark plans as a per-task top-k
(TakeOrderedAndProject) rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions import address_domain, address_mailbox, address_name, recipient_score
from mailframe.session import cut_lineage

# Rank of the shipped ranking job.
DEFAULT_TOP_N = 100


def recipient_occurrences(emails: DataFrame) -> DataFrame:
    """One row per element of every recipients array, repeats and nulls kept."""
    return emails.select(F.inline(F.col("recipients"))).select("emailAddress", "recipientType")


def recipient_scores(emails: DataFrame) -> DataFrame:
    """Weighted score of every recipient occurrence (To 1, Cc/Bcc 0.5, else 0)."""
    return recipient_occurrences(emails).select(
        F.col("emailAddress").alias("recipient"),
        recipient_score("recipientType").alias("score"),
    )


def recipient_total_scores(emails: DataFrame) -> DataFrame:
    """Total score per exact recipient string; null addresses form one group."""
    return recipient_scores(emails).groupBy("recipient").agg(F.sum("score").alias("totalScore"))


def top_recipients(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n recipients with the highest total score, ties by recipient, null last."""
    return (
        recipient_total_scores(emails)
        .orderBy(F.desc("totalScore"), F.asc_nulls_last("recipient"))
        .limit(n)
    )


def recipient_type_counts(emails: DataFrame) -> DataFrame:
    """Per recipient string: occurrences typed To, Cc, Bcc and anything else."""
    t = F.col("recipientType")
    return (
        recipient_occurrences(emails)
        .groupBy(F.col("emailAddress").alias("recipient"))
        .agg(
            F.count_if(t == "To").cast("long").alias("to_count"),
            F.count_if(t == "Cc").cast("long").alias("cc_count"),
            F.count_if(t == "Bcc").cast("long").alias("bcc_count"),
            F.count_if(t.isNull() | ~t.isin("To", "Cc", "Bcc")).cast("long").alias("other_count"),
        )
    )


def recipients_per_email_histogram(emails: DataFrame) -> DataFrame:
    """Number of emails per recipients-array length."""
    return (
        emails.groupBy(F.size("recipients").cast("int").alias("recipient_count"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )


def broadcast_emails(emails: DataFrame, min_recipients: int = 100) -> DataFrame:
    """Emails whose recipients array has at least `min_recipients` elements."""
    r = F.col("recipients")
    return emails.where(F.size(r) >= min_recipients).select(
        "messageId",
        "from",
        "subject",
        F.size(r).cast("int").alias("recipient_count"),
        F.size(F.filter(r, lambda x: x.recipientType == "To")).cast("int").alias("to_count"),
    )


def self_addressed_emails(emails: DataFrame) -> DataFrame:
    """Senders listing themselves among their own recipients, with row counts."""
    sender = F.col("from")
    return (
        emails.where(sender.isNotNull())
        .where(F.exists("recipients", lambda r: r.emailAddress == sender))
        .groupBy(sender.alias("sender"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )


def _sender_recipient_occurrences(emails: DataFrame) -> DataFrame:
    return (
        emails.where(F.col("from").isNotNull())
        .select(F.col("from").alias("sender"), F.inline("recipients"))
        .where(F.col("emailAddress").isNotNull())
        .select("sender", F.col("emailAddress").alias("recipient"), "recipientType")
    )


def sender_recipient_edges(emails: DataFrame) -> DataFrame:
    """Weighted who-writes-to-whom pairs: occurrences and summed score."""
    return (
        _sender_recipient_occurrences(emails)
        .groupBy("sender", "recipient")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.sum(recipient_score("recipientType")).alias("score"),
        )
    )


def top_sender_recipient_pairs(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n pairs with the highest score, ties by occurrences, sender, recipient."""
    return (
        sender_recipient_edges(emails)
        .orderBy(F.desc("score"), F.desc("occurrences"), F.asc("sender"), F.asc("recipient"))
        .limit(n)
    )


def top_recipients_per_sender(emails: DataFrame, k: int = 3) -> DataFrame:
    """For each sender, its k highest-scoring recipients.

    The rank filter lets Spark insert a partial per-task group limit before the
    window's shuffle, so a sender with millions of recipients ships only k rows
    per task to the final window.
    """
    w = Window.partitionBy("sender").orderBy(F.desc("score"), F.asc("recipient"))
    return (
        sender_recipient_edges(emails)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sender", F.col("rank").cast("int").alias("rank"), "recipient", "score")
    )


def mutual_correspondents(emails: DataFrame) -> DataFrame:
    """Unordered address pairs with mail in both directions, with both counts.

    One aggregation by the ordered pair counts each direction, so no single
    address concentrates the work.
    """
    sender, recipient = F.col("sender"), F.col("recipient")
    return (
        _sender_recipient_occurrences(emails)
        .where(sender != recipient)
        .groupBy(F.least(sender, recipient).alias("address_a"), F.greatest(sender, recipient).alias("address_b"))
        .agg(F.count_if(sender < recipient).alias("a_to_b"), F.count_if(sender > recipient).alias("b_to_a"))
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def _mailbox_occurrences(emails: DataFrame) -> DataFrame:
    return (
        recipient_occurrences(emails)
        .where(F.col("emailAddress").isNotNull())
        .select(address_mailbox("emailAddress").alias("mailbox"), "recipientType")
        .where(F.col("mailbox").isNotNull())
    )


def recipient_domain_counts(emails: DataFrame) -> DataFrame:
    """Per recipient domain: occurrences, distinct folded mailboxes, total score."""
    return (
        _mailbox_occurrences(emails)
        .groupBy(address_domain("mailbox").alias("domain"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("mailbox").alias("distinct_mailboxes"),
            F.sum(recipient_score("recipientType")).alias("totalScore"),
        )
    )


def top_recipient_mailboxes(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top n recipients after folding spellings of one mailbox together."""
    return (
        _mailbox_occurrences(emails)
        .groupBy("mailbox")
        .agg(F.sum(recipient_score("recipientType")).alias("totalScore"))
        .orderBy(F.desc("totalScore"), F.asc("mailbox"))
        .limit(n)
    )


def sender_domain_counts(emails: DataFrame) -> DataFrame:
    """Mail volume sent per sender domain: rows and distinct folded sender
    mailboxes. Senders are folded like recipients; bare names and directory
    paths drop out."""
    folded = emails.select(address_mailbox("from").alias("mailbox")).where(F.col("mailbox").isNotNull())
    return folded.groupBy(address_domain("mailbox").alias("domain")).agg(
        F.count(F.lit(1)).alias("emails"), F.countDistinct("mailbox").alias("distinct_senders")
    )


def sender_reach(emails: DataFrame) -> DataFrame:
    """Per exact sender: rows sent, recipient occurrences and distinct
    recipient strings reached."""
    first = F.coalesce(F.col("position") == 0, F.lit(True))
    pairs = (
        emails.where(F.col("from").isNotNull())
        .select(F.col("from").alias("sender"), F.posexplode_outer("recipients").alias("position", "r"))
        .groupBy("sender", F.col("r.emailAddress").alias("recipient"))
        .agg(F.count_if(first).alias("emails"), F.count("r.emailAddress").alias("occurrences"))
    )
    # One row per recipient of each sender, so counting them counts distinct ones.
    return pairs.groupBy("sender").agg(
        F.sum("emails").alias("emails"),
        F.sum("occurrences").alias("recipient_occurrences"),
        F.count("recipient").alias("distinct_recipients"),
    )


# DuckDB statements over a view named `emails` that state what the operators
# above return; tests compare both on the same tables.
_UNNESTED = "(SELECT u.r.emailAddress AS emailAddress, u.r.recipientType AS recipientType, e.\"from\" AS sender FROM emails e, unnest(e.recipients) AS u(r))"
_SCORE = "CAST(CASE WHEN recipientType = 'To' THEN 1.0 WHEN recipientType IN ('Cc', 'Bcc') THEN 0.5 ELSE 0.0 END AS DOUBLE)"

RECIPIENT_OCCURRENCES_SQL = f"SELECT emailAddress, recipientType FROM {_UNNESTED}"

RECIPIENT_SCORES_SQL = f"SELECT emailAddress AS recipient, {_SCORE} AS score FROM {_UNNESTED}"

RECIPIENT_TOTAL_SCORES_SQL = (
    f"SELECT emailAddress AS recipient, SUM({_SCORE}) AS totalScore FROM {_UNNESTED} GROUP BY 1"
)

TOP_RECIPIENTS_SQL = (
    f"SELECT emailAddress AS recipient, SUM({_SCORE}) AS totalScore FROM {_UNNESTED} "
    "GROUP BY 1 ORDER BY totalScore DESC, recipient ASC NULLS LAST LIMIT 100"
)

RECIPIENT_TYPE_COUNTS_SQL = f"""
SELECT emailAddress AS recipient,
  CAST(count(*) FILTER (WHERE recipientType = 'To') AS BIGINT) AS to_count,
  CAST(count(*) FILTER (WHERE recipientType = 'Cc') AS BIGINT) AS cc_count,
  CAST(count(*) FILTER (WHERE recipientType = 'Bcc') AS BIGINT) AS bcc_count,
  CAST(count(*) FILTER (WHERE recipientType IS NULL OR recipientType NOT IN ('To', 'Cc', 'Bcc')) AS BIGINT) AS other_count
FROM {_UNNESTED} GROUP BY 1
"""

RECIPIENTS_PER_EMAIL_HISTOGRAM_SQL = """
SELECT CAST(len(recipients) AS INTEGER) AS recipient_count, CAST(count(*) AS BIGINT) AS emails
FROM emails GROUP BY 1
"""

BROADCAST_EMAILS_SQL = """
SELECT messageId, "from", subject, CAST(len(recipients) AS INTEGER) AS recipient_count,
  CAST(len(list_filter(recipients, lambda x: x.recipientType = 'To')) AS INTEGER) AS to_count
FROM emails WHERE len(recipients) >= 100
"""

SELF_ADDRESSED_EMAILS_SQL = """
SELECT "from" AS sender, CAST(count(*) AS BIGINT) AS emails FROM emails
WHERE "from" IS NOT NULL AND len(list_filter(recipients, lambda x: x.emailAddress = "from")) > 0
GROUP BY 1
"""

SENDER_RECIPIENT_EDGES_SQL = f"""
SELECT sender, emailAddress AS recipient, CAST(count(*) AS BIGINT) AS occurrences, SUM({_SCORE}) AS score
FROM {_UNNESTED} WHERE sender IS NOT NULL AND emailAddress IS NOT NULL GROUP BY 1, 2
"""

TOP_SENDER_RECIPIENT_PAIRS_SQL = f"""
SELECT * FROM ({SENDER_RECIPIENT_EDGES_SQL}) ORDER BY score DESC, occurrences DESC, sender, recipient LIMIT 100
"""

TOP_RECIPIENTS_PER_SENDER_SQL = f"""
SELECT sender, CAST(rank AS INTEGER) AS rank, recipient, score FROM (
  SELECT *, row_number() OVER (PARTITION BY sender ORDER BY score DESC, recipient) AS rank
  FROM ({SENDER_RECIPIENT_EDGES_SQL})) WHERE rank <= 3
"""

MUTUAL_CORRESPONDENTS_SQL = f"""
WITH l AS (SELECT sender AS a, emailAddress AS b, CAST(count(*) AS BIGINT) AS n FROM {_UNNESTED}
           WHERE sender IS NOT NULL AND emailAddress IS NOT NULL AND sender <> emailAddress GROUP BY 1, 2)
SELECT x.a AS address_a, x.b AS address_b, x.n AS a_to_b, y.n AS b_to_a
FROM l x JOIN l y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

_WS_CHARS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_MAILBOXES = f"""(SELECT lower(CASE WHEN length(t) >= 2 AND ((left(t, 1) = chr(39) AND right(t, 1) = chr(39))
    OR (left(t, 1) = '"' AND right(t, 1) = '"')) THEN substr(t, 2, length(t) - 2) ELSE t END) AS mailbox, recipientType
  FROM (SELECT trim(CASE WHEN regexp_matches(emailAddress, '<[^<>]*>')
      THEN regexp_extract(emailAddress, '(?s)^.*<([^<>]*)>', 1) ELSE emailAddress END, {_WS_CHARS}) AS t, recipientType
    FROM {_UNNESTED} WHERE emailAddress IS NOT NULL))"""

RECIPIENT_DOMAIN_COUNTS_SQL = f"""
WITH m AS {_MAILBOXES}
SELECT split_part(mailbox, '@', -1) AS domain, CAST(count(*) AS BIGINT) AS occurrences,
  CAST(count(DISTINCT mailbox) AS BIGINT) AS distinct_mailboxes, SUM({_SCORE}) AS totalScore
FROM m WHERE contains(mailbox, '@') GROUP BY 1
"""

TOP_RECIPIENT_MAILBOXES_SQL = f"""
WITH m AS {_MAILBOXES}
SELECT mailbox, SUM({_SCORE}) AS totalScore FROM m WHERE contains(mailbox, '@')
GROUP BY 1 ORDER BY totalScore DESC, mailbox LIMIT 100
"""

SENDER_DOMAIN_COUNTS_SQL = f"""
WITH m AS (SELECT lower(CASE WHEN length(t) >= 2 AND ((left(t, 1) = chr(39) AND right(t, 1) = chr(39))
    OR (left(t, 1) = '"' AND right(t, 1) = '"')) THEN substr(t, 2, length(t) - 2) ELSE t END) AS mailbox
  FROM (SELECT trim(CASE WHEN regexp_matches("from", '<[^<>]*>')
      THEN regexp_extract("from", '(?s)^.*<([^<>]*)>', 1) ELSE "from" END, {_WS_CHARS}) AS t
    FROM emails WHERE "from" IS NOT NULL))
SELECT split_part(mailbox, '@', -1) AS domain, CAST(count(*) AS BIGINT) AS emails,
  CAST(count(DISTINCT mailbox) AS BIGINT) AS distinct_senders
FROM m WHERE contains(mailbox, '@') GROUP BY 1
"""

SENDER_REACH_SQL = f"""
SELECT s.sender, s.emails, CAST(coalesce(r.occ, 0) AS BIGINT) AS recipient_occurrences,
  CAST(coalesce(r.d, 0) AS BIGINT) AS distinct_recipients
FROM (SELECT "from" AS sender, CAST(count(*) AS BIGINT) AS emails FROM emails WHERE "from" IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT sender, count(*) AS occ, count(DISTINCT emailAddress) AS d FROM {_UNNESTED}
           WHERE sender IS NOT NULL AND emailAddress IS NOT NULL GROUP BY 1) r ON r.sender = s.sender
"""


def address_directory(emails: DataFrame) -> DataFrame:
    """Every distinct sender and recipient string with its mailbox: (address,
    mailbox, occurrences).

    A string without a mailbox of its own is looked up by name: it gets the
    mailbox that stands behind the same name elsewhere, and null where none or
    several do.
    """
    written = emails.select(F.col("from").alias("address")).unionByName(
        emails.select(F.inline("recipients")).select(F.col("emailAddress").alias("address"))
    )
    addresses = cut_lineage(
        written.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("address", address_mailbox("address").alias("own"), address_name("address").alias("name"), "occurrences")
    )
    named = (
        addresses.where(F.col("own").isNotNull() & F.col("name").isNotNull() & F.col("address").rlike("<[^<>]*>"))
        .groupBy("name")
        .agg(F.min("own").alias("mailbox"), F.max("own").alias("_last"))
        .where(F.col("mailbox") == F.col("_last"))
        .select("name", "mailbox")
    )
    # Only addresses without a mailbox need the look-up.
    looked_up = addresses.where(F.col("own").isNull()).join(named, "name", "left").select("address", "mailbox", "occurrences")
    return addresses.where(F.col("own").isNotNull()).select("address", F.col("own").alias("mailbox"), "occurrences").unionByName(looked_up)
