"""End-to-end batch jobs: ingest, average body length, top recipients.

Each job reads its inputs, runs the operators and writes Parquet with save
mode `errorifexists`, so a rerun never silently replaces earlier output.
Inputs may be paths (read with Spark's binaryFile or Parquet sources) or
DataFrames with the same columns.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.functions import file_extension
from mailframe.operators import corpus, ingest, mailbox_files, mailboxes, messages, recipients
from mailframe.schema import EMAIL_SCHEMA
from mailframe.session import arrow_batch_rows, cut_lineage, open_writers, scratch_folder, scratch_path
from mailframe.sources.archives import (
    archive_listing,
    archive_paths,
    listed_files,
    read_binary_files,
    read_listed_files,
    selected_entry_refs,
    with_empty_files,
)
from mailframe.sources.files import delete_made, exists, opens_in_tasks, put_in_place, storage_settings
from mailframe.sources.tables import read_email_table, write_table

log = logging.getLogger(__name__)

# A message is decoded in memory; larger files are no messages.
MAX_MESSAGE_BYTES = 1 << 30


def failures_path_for(output_path: str) -> str:
    """Where a job writes the failure list: beside the email table."""
    return output_path.rstrip("/") + "_failures"


def files_path_for(output_path: str) -> str:
    """Where a job writes what became of every file: beside the email table."""
    return output_path.rstrip("/") + "_files"


def _files(spark: SparkSession, source, glob: str | None) -> DataFrame:
    return with_empty_files(read_binary_files(spark, source, glob=glob)) if isinstance(source, str) else source


def _file_outcomes(spark: SparkSession, files, fmt: str) -> DataFrame:
    if not isinstance(files, str):
        return ingest.file_outcomes(files, fmt)
    if opens_in_tasks(files, storage_settings(spark)):
        return _outcomes_of_listed(listed_files(spark, files), fmt)
    # Spark tests the length before it reads a file.
    listed = _files(spark, files, f"*.{fmt}")
    fitting = ingest.file_outcomes(listed.where(F.col("length") <= MAX_MESSAGE_BYTES), fmt)
    return fitting.unionByName(_too_large(listed))


def _outcomes_of_listed(listed: DataFrame, fmt: str) -> DataFrame:
    """Outcomes of the loose messages of a listing (path, length)."""
    messages = listed.where(F.col("path").endswith(f".{fmt}"))
    fitting = read_listed_files(messages.where(F.col("length") <= MAX_MESSAGE_BYTES))
    return ingest.file_outcomes(fitting, fmt).unionByName(_too_large(messages))


def _too_large(listed: DataFrame) -> DataFrame:
    failures = listed.where(F.col("length") > MAX_MESSAGE_BYTES).select(
        F.lit(None).cast("string").alias("archive"), F.col("path").alias("file_name"), F.lit("larger than a message can be").alias("reason")
    )
    return ingest.failed_outcomes(failures)


def _archive_outcomes(spark: SparkSession, archives, fmt: str, glob: str | None, partitions: int | None = None) -> DataFrame:
    if isinstance(archives, str) and opens_in_tasks(archives, storage_settings(spark)):
        return ingest.archive_outcomes_by_path(archive_paths(spark, archives, glob), fmt, partitions)
    return ingest.archive_outcomes(_files(spark, archives, glob), fmt)


def _write_outcomes(
    outcomes: DataFrame, output_path: str, failures_path: str | None, more_emails: DataFrame | None = None
) -> dict:
    """Write the emails and the failure list of an outcome table, and count both.

    One write decodes and stores everything in a folder of its own; the counts are
    taken on the way. The finished tables are then moved to their paths, emails
    last, so that a run that fails leaves no table at the output path. Both paths
    must be on one file system.
    """
    spark = outcomes.sparkSession
    failures_path = failures_path or failures_path_for(output_path)
    for path in (output_path, failures_path):
        if exists(spark, path):
            raise FileExistsError(f"the output path {path} exists already")
    made = f"{output_path.rstrip('/')}_unfinished-{uuid.uuid4().hex}"
    counts = Observation("parsed and failed")
    rows = ingest.in_one_table(outcomes.observe(counts, *ingest.parse_counts()))
    if more_emails is not None:
        rows = rows.unionByName(more_emails.withColumn("failed", F.lit(False)))
    emails, failures = f"{made}/rows/failed=false", f"{made}/failures"
    try:
        with arrow_batch_rows(spark), open_writers(spark, 2):
            rows.write.partitionBy("failed").parquet(f"{made}/rows")
        stored = spark.read.schema(T.StructType([*EMAIL_SCHEMA.fields, T.StructField("failed", T.BooleanType())]))
        ingest.failures_from_one_table(stored.parquet(f"{made}/rows").where("failed")).write.parquet(failures)
        if not exists(spark, emails):
            spark.createDataFrame([], EMAIL_SCHEMA).write.parquet(emails)
        put_in_place(spark, failures, failures_path)
        put_in_place(spark, emails, output_path)
    finally:
        delete_made(spark, made)
    log.info("ingest wrote %s: %s", output_path, counts.get)
    return dict(counts.get)


def ingest_archives_job(
    spark: SparkSession,
    archives,
    output_path: str,
    fmt: str = ingest.DEFAULT_FORMAT,
    glob: str | None = None,
    failures_path: str | None = None,
    partitions: int | None = None,
    decoder=None,
) -> dict:
    """ZIP archives to the email table, with the failure list and counts.

    `archives` is a path or glob (one archive per file) or a DataFrame with
    path and content columns. Entries whose extension equals `fmt` are
    decoded; a file that fails is counted and listed, and the job continues.

    Archives given by path may have any size: tasks read their directories first,
    and then share out the entries, so one huge archive does not stall a single
    task. On file systems that only Spark can open, an archive is read as a whole
    by one task and is limited to 2 GB.

    With `fmt` "pst" the entries are mailbox files and go through `decoder`; see
    ingest_mailbox_archives_job. Without a decoder that raises at once.
    """
    if fmt == "pst":
        return ingest_mailbox_archives_job(spark, archives, output_path, decoder, fmt, glob, failures_path)
    return _write_outcomes(_archive_outcomes(spark, archives, fmt, glob, partitions), output_path, failures_path)


def ingest_mail_files_job(
    spark: SparkSession,
    files,
    output_path: str,
    fmt: str = ingest.DEFAULT_FORMAT,
    failures_path: str | None = None,
) -> dict:
    """Loose message files (listed recursively under a folder) to the email table."""
    return _write_outcomes(_file_outcomes(spark, files, fmt), output_path, failures_path)


def ingest_folder_job(
    spark: SparkSession, folder: str, output_path: str, fmt: str = ingest.DEFAULT_FORMAT, partitions: int | None = None
) -> dict:
    """Everything that was delivered below `folder` to the email table: archives
    (extension zip) and loose messages, in any depth and of any size.

    Beside the email table go the failure list and, at files_path_for(output_path),
    an account of every file: path, length, emails and failures, both 0 for files
    that are neither. Files whose names start with a dot or an underscore do not
    count as delivered, as everywhere in Spark.
    """
    if opens_in_tasks(folder, storage_settings(spark)):
        # Only names and places of entries; kept, as decoding and account need them.
        listed = listed_files(spark, folder)
        refs = cut_lineage(selected_entry_refs(listed.where(F.col("path").endswith(".zip")).repartition("path"), fmt))
        selected = refs.groupBy("archive").agg(F.sum(F.coalesce(F.size("positions"), F.lit(0))).alias("entries"))
        zipped = ingest.outcomes_of_refs(refs, fmt, partitions)
        loose = _outcomes_of_listed(listed, fmt)
    else:
        archives = _files(spark, folder, "*.zip")
        listing = archive_listing(archives).where(file_extension("file_name") == F.lit(fmt))
        selected = listing.groupBy("archive").agg(F.count(F.lit(1)).alias("entries"))
        zipped = ingest.archive_outcomes(archives, fmt)
        listed, loose = archive_paths(spark, folder), _file_outcomes(spark, folder, fmt)
    stats = _write_outcomes(zipped.unionByName(loose), output_path, None)
    failures = spark.read.parquet(failures_path_for(output_path))
    with arrow_batch_rows(spark):
        account = ingest.account_of_files(listed, selected, failures, fmt)
        write_table(account, files_path_for(output_path))
    return stats


def message_table_job(table: DataFrame, output_path: str) -> None:
    """Write a table of `mailframe.operators.messages`, such as the header or
    the search index, decoding whole files in small batches."""
    with arrow_batch_rows(table.sparkSession):
        write_table(table, output_path)


def ingest_attached_messages_job(spark: SparkSession, archives: DataFrame, files: DataFrame, output_path: str) -> None:
    """Write the emails found inside other emails, and beside them the list of
    attached messages that fail. Every file is decoded once."""
    with scratch_folder(spark, "attached") as folder:
        message_table_job(messages.attached_messages(archives, files), f"{folder}/all")
        found = spark.read.parquet(f"{folder}/all")
        write_table(found.where("failed").select("source", "entry", "position", "depth", "reason"), failures_path_for(output_path))
        write_table(found.where("NOT failed").drop("failed", "reason"), output_path)


def ingest_mailboxes_job(
    spark: SparkSession, folders, items, item_recipients, output_path: str
) -> None:
    """Decoded mailbox tables (paths or DataFrames) to the email table."""

    def table(t):
        return spark.read.parquet(t) if isinstance(t, str) else t

    write_table(mailboxes.flatten_mailboxes(table(folders), table(items), table(item_recipients)), output_path)


def ingest_all_sources_job(
    spark: SparkSession,
    archives,
    files,
    folders,
    items,
    item_recipients,
    output_path: str,
    fmt: str = ingest.DEFAULT_FORMAT,
    failures_path: str | None = None,
    archives_glob: str | None = None,
) -> dict:
    """One corpus email table from archives, loose files and mailboxes.

    Rows are the multiset union of the three ingests, each by its own rules;
    nothing is deduplicated. Failures of the two file sources are written
    beside the email table.
    """

    def table(t):
        return spark.read.parquet(t) if isinstance(t, str) else t

    outcomes = _archive_outcomes(spark, archives, fmt, archives_glob).unionByName(
        _file_outcomes(spark, files, fmt)
    )
    mail = mailboxes.flatten_mailboxes(table(folders), table(items), table(item_recipients))
    return _write_outcomes(outcomes, output_path, failures_path, mail)


def ingest_mailbox_archives_job(
    spark: SparkSession,
    archives,
    output_path: str,
    decoder,
    fmt: str = "pst",
    glob: str | None = None,
    failures_path: str | None = None,
) -> dict:
    """Mailbox files inside archives to the email table through `decoder`, such as
    mailframe.sources.pst.read_mailbox.

    Each mailbox file decodes once, into a folder of the job's own below the
    checkpoint folder; a file that does not decode is one failure. By path,
    archives and mailboxes may have any size.
    """
    if decoder is None:
        raise ValueError("a mailbox decoder is required to ingest mailbox files")
    made = scratch_path(spark, "decoded-mailboxes")
    try:
        with arrow_batch_rows(spark):
            if isinstance(archives, str) and opens_in_tasks(archives, storage_settings(spark)):
                refs = selected_entry_refs(archive_paths(spark, archives, glob), fmt)
                decoded = mailbox_files.decode_mailbox_refs(refs, decoder)
            else:
                decoded = mailbox_files.decode_mailbox_files(_files(spark, archives, glob), decoder, fmt)
            decoded.write.parquet(made)
        decoded = spark.read.parquet(made)
        failures = ingest.failed_outcomes(mailbox_files.mailbox_failures(decoded))
        mail = mailboxes.flatten_mailboxes(*mailbox_files.mailbox_tables(decoded))
        stats = _write_outcomes(failures, output_path, failures_path, mail)
    finally:
        delete_made(spark, made)
    return stats | {"success_count": spark.read.parquet(output_path).count()}


def average_length_job(spark: SparkSession, processed_path: str, output_path: str) -> float | None:
    """Mean words per body over the email table; writes one row and returns it."""
    write_table(corpus.average_body_length(read_email_table(spark, processed_path)), output_path)
    value = spark.read.parquet(output_path).first()["avg_body_length"]
    log.info("avg_body_length = %s", value)
    return value


def top_recipients_job(spark: SparkSession, processed_path: str, output_path: str, top_n: int = 100) -> None:
    """The top_n recipients by weighted count over the email table."""
    write_table(recipients.top_recipients(read_email_table(spark, processed_path), top_n), output_path)
