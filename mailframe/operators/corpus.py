"""Corpus-wide questions over the email table: body lengths, senders,
subjects, terms, repeats and completeness.

All operators are built-in expressions and hash aggregates with map-side
partial aggregation; none moves a group's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions import body_terms, power_of_two_bucket, word_count
from mailframe.schema import EMAIL_COLUMNS

DEFAULT_TOP_N = 100

# Reply and forward markers stripped from the front of a subject to find its
# thread, matched in any letter case.
THREAD_PREFIX = r"\A(?:\s*(?i:re|fwd?):)*"


def body_word_counts(emails: DataFrame) -> DataFrame:
    """Every row's body with its word count (null body: null count)."""
    return emails.select("body", word_count("body").alias("word_count"))


def average_body_length(emails: DataFrame) -> DataFrame:
    """One row: mean word count over non-null bodies (null when none)."""
    return emails.agg(F.avg(word_count("body")).cast("double").alias("avg_body_length"))


def body_length_histogram(emails: DataFrame) -> DataFrame:
    """Emails per power-of-two bucket of body word count (0 has its own bucket)."""
    return (
        emails.where(F.col("body").isNotNull())
        .groupBy(power_of_two_bucket(word_count("body")).alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("emails"))
    )


def avg_body_length_by_sender(emails: DataFrame) -> DataFrame:
    """Per exact sender: number of rows and mean word count of its bodies."""
    return (
        emails.where(F.col("from").isNotNull())
        .groupBy(F.col("from").alias("sender"))
        .agg(
            F.count(F.lit(1)).alias("emails"),
            F.avg(word_count("body")).cast("double").alias("avg_body_length"),
        )
    )


def top_senders(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n senders with the most rows, ties by sender."""
    return (
        emails.where(F.col("from").isNotNull())
        .groupBy(F.col("from").alias("sender"))
        .agg(F.count(F.lit(1)).alias("emails"))
        .orderBy(F.desc("emails"), F.asc("sender"))
        .limit(n)
    )


def top_subjects(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n most frequent subject lines exactly as stored, ties by subject."""
    return (
        emails.where(F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("emails"))
        .orderBy(F.desc("emails"), F.asc("subject"))
        .limit(n)
    )


def thread_subject(subject) -> F.Column:
    """Subject with leading reply/forward prefixes and surrounding whitespace removed."""
    s = F.col(subject) if isinstance(subject, str) else subject
    stripped = F.regexp_replace(s, THREAD_PREFIX, "")
    return F.regexp_replace(stripped, r"\A\s+|\s+\z", "")


def subject_threads(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest threads by subject without prefixes: rows and distinct senders."""
    return (
        emails.where(F.col("subject").isNotNull())
        .groupBy(thread_subject("subject").alias("thread"))
        .agg(F.count(F.lit(1)).alias("emails"), F.countDistinct("from").alias("senders"))
        .orderBy(F.desc("emails"), F.asc("thread"))
        .limit(n)
    )


def _terms(emails: DataFrame) -> DataFrame:
    return emails.where(F.col("body").isNotNull()).select(F.explode(body_terms("body")).alias("term"))


def top_body_terms(emails: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n most frequent whitespace-delimited terms over all bodies."""
    return (
        _terms(emails)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("term"))
        .limit(n)
    )


def body_term_document_frequency(emails: DataFrame) -> DataFrame:
    """For every term, the number of rows whose body contains it."""
    return (
        emails.where(F.col("body").isNotNull())
        .select(F.explode(F.array_distinct(body_terms("body"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("emails"))
    )


def distinct_emails(emails: DataFrame) -> DataFrame:
    """The email table without exact repeats (all five columns compared)."""
    return emails.select(*EMAIL_COLUMNS).distinct()


def content_fingerprint(*cols: str) -> F.Column:
    """A 96-bit fingerprint of column values (nulls and positions distinguished).

    Two independent hashes (64-bit xxHash and 32-bit Murmur3) of the values
    plus their null flags, so ('x', null) and (null, 'x') differ. Grouping on
    it shuffles 12 bytes per row instead of whole bodies; two different
    contents collide with probability about n^2 / 2^97, negligible even for
    10^12 rows.
    """
    parts = []
    for c in cols:
        col = F.col(c)
        if c == "recipients":
            col = F.transform(
                col,
                lambda r: F.struct(
                    r.emailAddress, r.emailAddress.isNull(), r.recipientType, r.recipientType.isNull()
                ),
            )
        parts += [col, F.col(c).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def duplicate_message_ids(emails: DataFrame) -> DataFrame:
    """Message ids on two or more rows: copies and distinct content versions.

    Two aggregation levels over (id, content fingerprint): copies of a hot id
    collapse map-side, and only the few versions per id remain for the
    second level.
    """
    versions = (
        emails.where(F.col("messageId").isNotNull())
        .groupBy("messageId", content_fingerprint("subject", "body", "from", "recipients").alias("fp"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("messageId")
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
    )


def email_field_profile(emails: DataFrame) -> DataFrame:
    """One row of completeness counts, including the number of distinct rows
    (counted over row fingerprints, so whole rows are never shuffled)."""
    null_flags = {
        "m": F.col("messageId").isNull(),
        "s": F.col("subject").isNull(),
        "b": F.col("body").isNull(),
        "f": F.col("from").isNull(),
        "r": F.size("recipients") == 0,
    }
    grouped = emails.select(
        content_fingerprint(*EMAIL_COLUMNS).alias("fp"), *[v.alias(k) for k, v in null_flags.items()]
    ).groupBy("fp", *null_flags).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("long")

    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        rows_where("m").alias("null_message_ids"),
        rows_where("s").alias("null_subjects"),
        rows_where("b").alias("null_bodies"),
        rows_where("f").alias("null_senders"),
        rows_where("r").alias("no_recipients"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


_WC = """CASE WHEN body IS NULL THEN NULL WHEN body = '' THEN 1
  WHEN NOT regexp_matches(body, '[^ \\t\\n\\x0B\\f\\r]') THEN 0
  ELSE len(regexp_extract_all(body, '[^ \\t\\n\\x0B\\f\\r]+'))
    + CASE WHEN regexp_matches(body, '^[ \\t\\n\\x0B\\f\\r]') THEN 1 ELSE 0 END END"""

BODY_WORD_COUNTS_SQL = f"SELECT body, CAST({_WC} AS INTEGER) AS word_count FROM emails"

AVERAGE_BODY_LENGTH_SQL = f"SELECT CAST(avg({_WC}) AS DOUBLE) AS avg_body_length FROM emails"

BODY_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN wc = 0 THEN 0 ELSE pow(2, floor(log2(wc))) END AS BIGINT) AS bucket_low,
  CAST(count(*) AS BIGINT) AS emails
FROM (SELECT {_WC} AS wc FROM emails WHERE body IS NOT NULL) GROUP BY 1
"""

AVG_BODY_LENGTH_BY_SENDER_SQL = f"""
SELECT "from" AS sender, CAST(count(*) AS BIGINT) AS emails, CAST(avg({_WC}) AS DOUBLE) AS avg_body_length
FROM emails WHERE "from" IS NOT NULL GROUP BY 1
"""

TOP_SENDERS_SQL = """
SELECT "from" AS sender, CAST(count(*) AS BIGINT) AS emails FROM emails WHERE "from" IS NOT NULL
GROUP BY 1 ORDER BY emails DESC, sender LIMIT 100
"""

TOP_SUBJECTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS emails FROM emails WHERE subject IS NOT NULL
GROUP BY 1 ORDER BY emails DESC, subject LIMIT 100
"""

SUBJECT_THREADS_SQL = """
SELECT thread, CAST(count(*) AS BIGINT) AS emails, CAST(count(DISTINCT "from") AS BIGINT) AS senders
FROM (SELECT regexp_replace(regexp_replace(subject, '^(?:[ \\t\\n\\x0B\\f\\r]*(?i:re|fwd?):)*', ''),
        '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS thread, "from"
      FROM emails WHERE subject IS NOT NULL)
GROUP BY 1 ORDER BY emails DESC, thread LIMIT 100
"""

_TERMS = "(SELECT unnest(regexp_extract_all(body, '[^ \\t\\n\\x0B\\f\\r]+')) AS term FROM emails WHERE body IS NOT NULL)"

TOP_BODY_TERMS_SQL = f"""
SELECT term, CAST(count(*) AS BIGINT) AS occurrences FROM {_TERMS}
GROUP BY 1 ORDER BY occurrences DESC, term LIMIT 100
"""

BODY_TERM_DOCUMENT_FREQUENCY_SQL = """
SELECT term, CAST(count(*) AS BIGINT) AS emails FROM (
  SELECT unnest(list_distinct(regexp_extract_all(body, '[^ \\t\\n\\x0B\\f\\r]+'))) AS term
  FROM emails WHERE body IS NOT NULL) GROUP BY 1
"""

DISTINCT_EMAILS_SQL = 'SELECT DISTINCT messageId, subject, body, "from", recipients FROM emails'

DUPLICATE_MESSAGE_IDS_SQL = """
SELECT messageId, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants FROM (
  SELECT messageId, subject, body, "from", recipients, count(*) AS n FROM emails
  WHERE messageId IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(n) >= 2
"""

EMAIL_FIELD_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE messageId IS NULL) AS BIGINT) AS null_message_ids,
  CAST(count(*) FILTER (WHERE subject IS NULL) AS BIGINT) AS null_subjects,
  CAST(count(*) FILTER (WHERE body IS NULL) AS BIGINT) AS null_bodies,
  CAST(count(*) FILTER (WHERE "from" IS NULL) AS BIGINT) AS null_senders,
  CAST(count(*) FILTER (WHERE len(recipients) = 0) AS BIGINT) AS no_recipients,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT messageId, subject, body, "from", recipients FROM emails)) AS distinct_rows
FROM emails
"""
