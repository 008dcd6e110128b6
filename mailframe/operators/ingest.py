"""Ingest rules: entry selection, decoder routing, outcomes, statistics and
the failure list.

The outcome table has one row per decoded file or failed source, so emails,
failures and counts are all filters and aggregates over one decoding pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions import file_extension
from mailframe.operators.eml import decode_files
from mailframe.schema import EMAIL_COLUMNS, EMAIL_SCHEMA
from mailframe.sources.archives import mail_file_entries, read_entry_refs, selected_archive_entries, selected_entry_refs

# Formats the ingest can route to a decoder.
DECODERS = ("eml", "pst")
DEFAULT_FORMAT = "eml"


def select_entries_by_extension(entries: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Entries whose file extension equals `fmt` exactly (case-sensitive)."""
    return entries.where(file_extension("file_name") == F.lit(fmt))


def route_entries_by_format(entries: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Tag each entry with its decoder: the extension when it equals `fmt` and a
    decoder exists for it, else null (such entries yield nothing)."""
    ext = file_extension("file_name")
    decoder = F.when((ext == F.lit(fmt)) & ext.isin(*DECODERS), ext)
    return entries.select("archive", "file_name", decoder.alias("decoder"))


def archive_outcomes_by_path(paths: DataFrame, fmt: str = DEFAULT_FORMAT, partitions: int | None = None) -> DataFrame:
    """archive_outcomes for archives read by path: only central directories
    are read per archive, and references to runs of entries are spread over
    `partitions` tasks, which inflate and decode them. An archive holding a
    large share of all entries is thereby split across the cluster, and only
    references are shuffled. `paths` has a `path` column (see archive_paths)."""
    return outcomes_of_refs(selected_entry_refs(paths, fmt), fmt, partitions)


def outcomes_of_refs(refs: DataFrame, fmt: str = DEFAULT_FORMAT, partitions: int | None = None) -> DataFrame:
    """Decode the entries that `refs` of selected_entry_refs point at."""
    spark = refs.sparkSession
    if fmt != "eml":
        # No message decoder for this format: keep only the archive summaries.
        refs = refs.where(F.col("positions").isNull())
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _outcomes_from_entries(read_entry_refs(refs.repartition(n, "archive", "positions")))


def archive_outcomes(archives: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """One decoding pass over archives, in the tasks that read them.

    Rows: one per selected entry (failed, reason and email fields), and one
    summary row per archive with a null file_name, `skipped` = unselected
    entries and `failed` = true when the archive cannot be opened.
    Columns: archive, file_name, skipped, failed, reason, email columns.
    """
    # Only message files have a decoder here; mailbox files go through
    # ingest_mailbox_archives with a caller-supplied decoder, and entries of
    # any other format yield neither an email nor a failure.
    return _outcomes_from_entries(selected_archive_entries(archives, fmt, emit=fmt == "eml"))


def _outcomes_from_entries(raw: DataFrame) -> DataFrame:
    decoded = decode_files(raw)
    read_error = F.col("read_error")
    failed = F.when(read_error.isNotNull(), F.lit(True)).when(F.col("file_name").isNull(), F.lit(False)).otherwise(F.col("failed"))
    reason = F.coalesce(read_error, F.when(F.col("file_name").isNotNull(), F.col("reason")))
    return decoded.select(
        "archive",
        "file_name",
        F.coalesce(F.col("skipped"), F.lit(0)).alias("skipped"),
        failed.alias("failed"),
        reason.alias("reason"),
        *[F.when(read_error.isNull(), F.col(c)).alias(c) for c in EMAIL_COLUMNS],
    )


def file_outcomes(files: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """One decoding pass over loose files (path, content, ...): one row per
    selected file. Columns as archive_outcomes (archive null, skipped 0)."""
    entries = select_entries_by_extension(mail_file_entries(files), fmt)
    decoded = decode_files(entries)
    return decoded.select(
        "archive", "file_name", F.lit(0).cast("long").alias("skipped"), "failed", "reason", *EMAIL_COLUMNS
    )


def failed_outcomes(failures: DataFrame) -> DataFrame:
    """A failure list (archive, file_name, reason) in the form of an outcome table."""
    return failures.select(
        "archive",
        "file_name",
        F.lit(0).cast("long").alias("skipped"),
        F.lit(True).alias("failed"),
        "reason",
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in EMAIL_SCHEMA.fields),
    )


def account_of_files(files: DataFrame, selected: DataFrame, failures: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """What became of every file of a folder: path, length, emails and failures.

    `files` lists all files (path, length), `selected` the number of selected
    entries of each archive (archive, entries), and `failures` is the failure list.
    Emails are the selected entries that did not fail; skipped files have none.
    """
    failed = failures.groupBy(F.coalesce("archive", "file_name").alias("path")).agg(
        F.count(F.lit(1)).alias("failures"), F.count("file_name").alias("decoded_in_vain")
    )
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    taken = F.when(file_extension("path") == F.lit(fmt), F.lit(1)).otherwise(none("entries"))
    return (
        files.join(selected.withColumnRenamed("archive", "path"), "path", "left")
        .join(failed, "path", "left")
        .select("path", "length", (taken - none("decoded_in_vain")).alias("emails"), none("failures").alias("failures"))
    )


def is_email() -> Column:
    return F.col("file_name").isNotNull() & ~F.col("failed")


def emails_of(outcomes: DataFrame) -> DataFrame:
    """The email-table rows of an outcome table."""
    return outcomes.where(is_email()).select(*EMAIL_COLUMNS)


def failures_of(outcomes: DataFrame) -> DataFrame:
    """Failed files and unreadable archives: archive, file_name, reason."""
    return outcomes.where(F.col("failed")).select("archive", "file_name", "reason")


def in_one_table(outcomes: DataFrame) -> DataFrame:
    """Emails and failures of an outcome table as rows of one shape, so that one
    write stores both: the email columns and `failed`. A failure keeps its archive,
    file name and reason in the first three; see `failures_from_one_table`."""
    names = dict(zip(EMAIL_COLUMNS, ("archive", "file_name", "reason")))
    columns = [F.when(F.col("failed"), F.col(names[c]) if c in names else None).otherwise(F.col(c)).alias(c) for c in EMAIL_COLUMNS]
    return outcomes.where(is_email() | F.col("failed")).select(*columns, "failed")


def failures_from_one_table(rows: DataFrame) -> DataFrame:
    """The failed rows of `in_one_table` as archive, file_name and reason."""
    names = zip(EMAIL_COLUMNS, ("archive", "file_name", "reason"))
    return rows.select(*(F.col(c).alias(name) for c, name in names))


def parse_counts() -> list[Column]:
    """Aggregates over an outcome table: emails parsed and sources that failed."""
    return [
        F.count_if(is_email()).cast("long").alias("success_count"),
        F.count_if(F.col("failed")).cast("long").alias("failure_count"),
    ]


def parse_stats(outcomes: DataFrame) -> DataFrame:
    """One row: emails parsed and sources that failed (0, never null)."""
    return outcomes.agg(*parse_counts())


def parse_stats_by_archive(outcomes: DataFrame) -> DataFrame:
    """Per archive: emails parsed, files failed and entries skipped."""
    return outcomes.groupBy("archive").agg(
        F.count_if(is_email()).cast("long").alias("emails"),
        F.count_if(F.col("failed")).cast("long").alias("failures"),
        F.sum("skipped").cast("long").alias("skipped"),
    )


def archive_inventory(listing: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Per archive: readable or not, entries, entries with extension `fmt` and
    uncompressed bytes (the three counts null when unreadable)."""
    readable = F.col("readable")
    return listing.groupBy("archive").agg(
        F.first("length").alias("length"),
        F.bool_and(readable).alias("readable"),
        F.when(F.bool_and(readable), F.count("file_name")).alias("entries"),
        F.when(F.bool_and(readable), F.count_if(file_extension("file_name") == F.lit(fmt))).cast("long").alias("eml_entries"),
        F.when(F.bool_and(readable), F.coalesce(F.sum("size"), F.lit(0))).cast("long").alias("bytes"),
    )


def archive_extension_counts(listing: DataFrame) -> DataFrame:
    """Entries and uncompressed bytes per file extension (case kept)."""
    return (
        listing.where(F.col("file_name").isNotNull())
        .groupBy(file_extension("file_name").alias("extension"))
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("size").cast("long").alias("bytes"))
    )
