"""Named reports over a folder of tables, one function per report.

Each function takes a SparkSession and a folder holding the tables as
`<name>.parquet`, reads what it needs and returns the report as a lazy
DataFrame. They are thin: the work lives in `mailframe.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.functions import blank_to_null, trim_whitespace
from mailframe.operators import (
    approx,
    classify,
    corpus,
    eml,
    graph,
    ingest,
    mailboxes,
    messages,
    recipients,
    review,
    similarity,
    threads,
    topics,
)
from mailframe.plans import configured, jobs, resume
from mailframe.session import arrow_batch_rows, scratch_path
from mailframe.sources import archives as zips
from mailframe.sources import pst
from mailframe.sources.tables import read_email_table, read_table, table_pattern
from mailframe.streaming import aggregates as streaming_aggregates
from mailframe.streaming import ingest as streaming_ingest


def _emails_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/emails.parquet"


def _emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_email_table(spark, _emails_path(tables_dir))


# --- the email table -------------------------------------------------------


def read_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _emails(spark, tables_dir)


def recipient_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipient_occurrences(_emails(spark, tables_dir))


def recipient_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipient_scores(_emails(spark, tables_dir))


def recipient_total_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipient_total_scores(_emails(spark, tables_dir))


def top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking that the top-recipients job writes."""
    out = scratch_path(spark, "ranking")
    jobs.top_recipients_job(spark, _emails_path(tables_dir), out, 100)
    return spark.read.parquet(out)


def recipient_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipient_type_counts(_emails(spark, tables_dir))


def recipients_per_email_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipients_per_email_histogram(_emails(spark, tables_dir))


def broadcast_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.broadcast_emails(_emails(spark, tables_dir), 100)


def self_addressed_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.self_addressed_emails(_emails(spark, tables_dir))


def sender_recipient_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.sender_recipient_edges(_emails(spark, tables_dir))


def top_sender_recipient_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.top_sender_recipient_pairs(_emails(spark, tables_dir), 100)


def top_recipients_per_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.top_recipients_per_sender(_emails(spark, tables_dir), 3)


def mutual_correspondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.mutual_correspondents(_emails(spark, tables_dir))


def recipient_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.recipient_domain_counts(_emails(spark, tables_dir))


def top_recipient_mailboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.top_recipient_mailboxes(_emails(spark, tables_dir), 100)


def sender_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.sender_domain_counts(_emails(spark, tables_dir))


def sender_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.sender_reach(_emails(spark, tables_dir))


def body_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.body_word_counts(_emails(spark, tables_dir))


def average_body_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one row that the average-length job writes."""
    out = scratch_path(spark, "average")
    jobs.average_length_job(spark, _emails_path(tables_dir), out)
    return spark.read.parquet(out)


def body_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.body_length_histogram(_emails(spark, tables_dir))


def avg_body_length_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.avg_body_length_by_sender(_emails(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.top_senders(_emails(spark, tables_dir), 100)


def top_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.top_subjects(_emails(spark, tables_dir), 100)


def subject_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.subject_threads(_emails(spark, tables_dir), 100)


def top_body_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.top_body_terms(_emails(spark, tables_dir), 100)


def body_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.body_term_document_frequency(_emails(spark, tables_dir))


def distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.distinct_emails(_emails(spark, tables_dir))


def duplicate_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.duplicate_message_ids(_emails(spark, tables_dir))


def email_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.email_field_profile(_emails(spark, tables_dir))


def approx_distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_recipients(_emails(spark, tables_dir))


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_body_length_quantiles(_emails(spark, tables_dir))


def approx_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_recipients(_emails(spark, tables_dir), 100)


# --- archives and message files --------------------------------------------

FORMAT = ingest.DEFAULT_FORMAT


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_archives")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_files")


def _selected_files(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    entries = zips.mail_file_entries(_files(spark, tables_dir), *keep)
    return ingest.select_entries_by_extension(entries, FORMAT)


def list_archive_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zips.list_archive_entries(_archives(spark, tables_dir))


def mail_file_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zips.mail_file_entries(_files(spark, tables_dir))


def _entry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zips.archive_listing(_archives(spark, tables_dir)).where(F.col("file_name").isNotNull())


def select_entries_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.select_entries_by_extension(_entry_names(spark, tables_dir), FORMAT).select(
        "archive", "file_name"
    )


def route_entries_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.route_entries_by_format(_entry_names(spark, tables_dir), FORMAT)


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.archive_inventory(zips.archive_listing(_archives(spark, tables_dir)), FORMAT)


def archive_extension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.archive_extension_counts(zips.archive_listing(_archives(spark, tables_dir)))


def _decoded_files(spark: SparkSession, tables_dir: str, with_body: bool = False) -> DataFrame:
    return eml.decode_entries(_selected_files(spark, tables_dir), with_body)


def decode_eml_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        eml.email_fields(_decoded_files(spark, tables_dir, with_body=True))
        .select(F.col("file_name").alias("path"), "failed", "messageId", "subject", "body", "from", "recipients")
    )


def extract_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = trim_whitespace("message_id_raw")
    return _decoded_files(spark, tables_dir).select(
        F.col("file_name").alias("path"), raw.alias("raw"), eml.message_id("message_id_raw").alias("messageId")
    )


def decode_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_files(spark, tables_dir).select(
        F.col("file_name").alias("path"), blank_to_null("subject_raw").alias("subject")
    )


def decode_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_files(spark, tables_dir, with_body=True).select(
        F.col("file_name").alias("path"), blank_to_null("body_raw").alias("body")
    )


def extract_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eml.email_fields(_decoded_files(spark, tables_dir)).select(
        F.col("file_name").alias("path"), "from"
    )


def parse_recipient_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        eml.email_fields(_decoded_files(spark, tables_dir))
        .where(~F.col("failed"))
        .select(F.col("file_name").alias("path"), F.posexplode("recipients").alias("position", "r"))
        .select(
            "path",
            F.col("position").cast("int").alias("position"),
            F.col("r.emailAddress").alias("emailAddress"),
            F.col("r.recipientType").alias("recipientType"),
        )
    )


def empty_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = _selected_files(spark, tables_dir, "length")
    return (
        eml.decode_files(entries)
        .where(F.col("failed"))
        .select(F.col("file_name").alias("path"), "length")
    )


def ingest_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email table that the message-file job writes."""
    out = scratch_path(spark, "mail-files")
    jobs.ingest_mail_files_job(spark, _files(spark, tables_dir), out, FORMAT)
    return read_email_table(spark, out)


def _run_archive_ingest(spark: SparkSession, tables_dir: str) -> tuple[str, dict]:
    out = scratch_path(spark, "archives")
    return out, jobs.ingest_archives_job(spark, _archives(spark, tables_dir), out, FORMAT)


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email table that the archive job writes."""
    return read_email_table(spark, _run_archive_ingest(spark, tables_dir)[0])


def ingest_parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that the archive job reports."""
    _, stats = _run_archive_ingest(spark, tables_dir)
    return spark.createDataFrame([stats], "success_count long, failure_count long")


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure list that the archive job writes beside the email table."""
    out, _ = _run_archive_ingest(spark, tables_dir)
    return spark.read.parquet(jobs.failures_path_for(out))


def parse_stats_by_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_stats_by_archive(ingest.archive_outcomes(_archives(spark, tables_dir), FORMAT))


# --- decoded mailboxes ------------------------------------------------------


def _mailbox_tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "mailbox_folders"),
        read_table(spark, tables_dir, "mailbox_items"),
        read_table(spark, tables_dir, "mailbox_recipients"),
    )


def mailbox_folder_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.folder_paths(read_table(spark, tables_dir, "mailbox_folders"))


def mailbox_folder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders, items, _ = _mailbox_tables(spark, tables_dir)
    return mailboxes.folder_item_counts(folders, items)


def orphan_mailbox_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders, items, _ = _mailbox_tables(spark, tables_dir)
    return mailboxes.orphan_items(folders, items)


def mailbox_item_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders, items, _ = _mailbox_tables(spark, tables_dir)
    return mailboxes.item_walk_order(folders, items)


def normalize_mailbox_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.normalize_items(read_table(spark, tables_dir, "mailbox_items"))


def mailbox_recipient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, items, recips = _mailbox_tables(spark, tables_dir)
    return mailboxes.recipient_lists(items, recips)


def ingest_mailboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email table that the mailbox job writes."""
    out = scratch_path(spark, "mailboxes")
    jobs.ingest_mailboxes_job(spark, *_mailbox_tables(spark, tables_dir), out)
    return read_email_table(spark, out)


def mailbox_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.top_recipients(ingest_mailboxes(spark, tables_dir), 100)


def mailbox_average_body_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.average_body_length(ingest_mailboxes(spark, tables_dir))


def mailbox_item_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.item_class_counts(read_table(spark, tables_dir, "mailbox_items"))


def mailbox_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.duplicate_messages(read_table(spark, tables_dir, "mailbox_items"))


def mailbox_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.monthly_volume(read_table(spark, tables_dir, "mailbox_items"))


# --- jobs that write their results -----------------------------------------


def run_configured_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, average and ranking, each run through a configuration: one row
    per job with the figures that it reports."""
    base, out = tables_dir.rstrip("/"), scratch_path(spark, "configured")
    runs = [
        {"processor": "preprocess", "emailsPath": f"{base}/mail_archives.parquet", "inputFormat": "parquet"},
        {"processor": "average", "processedPath": f"{base}/emails.parquet"},
        {"processor": "topRecipients", "processedPath": f"{base}/emails.parquet", "topN": "100"},
    ]
    rows = []
    for config in runs:
        figures = configured.run_configured_job(spark, config | {"outputPath": f"{out}/{config['processor']}"})
        name = figures.pop("processor")
        rows.append((name, {k: None if v is None else float(v) for k, v in figures.items()}))
    return spark.createDataFrame(rows, "processor string, figures map<string, double>")


def ingest_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives, loose files and mailboxes ingested into one written email table."""
    out = scratch_path(spark, "corpus")
    folders, items, recips = _mailbox_tables(spark, tables_dir)
    jobs.ingest_all_sources_job(
        spark, _archives(spark, tables_dir), _files(spark, tables_dir), folders, items, recips, out
    )
    return read_email_table(spark, out)


# --- single messages and conversations --------------------------------------


def _loose_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    threads = read_table(spark, tables_dir, "thread_files").select("path", "content")
    return _files(spark, tables_dir).select("path", "content").unionByName(threads)


def _written(table: DataFrame, name: str) -> DataFrame:
    """`table` as its job writes it."""
    out = scratch_path(table.sparkSession, name)
    jobs.message_table_job(table, out)
    return table.sparkSession.read.parquet(out)


def message_header_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(messages.header_index(_archives(spark, tables_dir), _loose_files(spark, tables_dir)), "headers")


def message_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(messages.search_index(_archives(spark, tables_dir), _loose_files(spark, tables_dir)), "words")


def mailbox_attachment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, stored = (read_table(spark, tables_dir, t) for t in ("mailbox_items", "mailbox_attachments"))
    found = messages.attachment_inventory(_archives(spark, tables_dir), _loose_files(spark, tables_dir), items, stored)
    return _written(found, "attachments")


def sender_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.sender_activity_by_month(message_header_index(spark, tables_dir))


def thread_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    trees = threads.conversation_trees(message_header_index(spark, tables_dir))
    return trees.select("messageId", "parentId", "threadId", "depth")


def reply_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_times(message_header_index(spark, tables_dir))


def address_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recipients.address_directory(_emails(spark, tables_dir))


def ingest_attached_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emails that were sent as attachments of other emails."""
    out = scratch_path(spark, "attached-messages")
    jobs.ingest_attached_messages_job(spark, _archives(spark, tables_dir), _loose_files(spark, tables_dir), out)
    return spark.read.parquet(out)


# --- review --------------------------------------------------------------------


def _whole_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.ingested_messages(_archives(spark, tables_dir), _loose_files(spark, tables_dir), with_body=True)


def authored_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sender wrote, without the mail that they quoted or forwarded."""
    return _written(review.authored(_whole_messages(spark, tables_dir)), "authored")


def missing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that others refer to but that no source holds."""
    return review.missing_messages(message_header_index(spark, tables_dir), read_table(spark, tables_dir, "mailbox_items"))


def deduplicated_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every message of all sources, with the places that hold it."""
    mail = mailboxes.flatten_mailboxes(*_mailbox_tables(spark, tables_dir), "mailbox").withColumnRenamed("mailbox", "source")
    sent = _whole_messages(spark, tables_dir).select(*mail.columns)
    return _written(review.deduplicated(sent.unionByName(mail)), "deduplicated")


def ranked_message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best messages for each of the largest conversations' subjects."""
    searches = subject_threads(spark, tables_dir).select(F.col("thread").alias("search"))
    with arrow_batch_rows(spark):
        return review.ranked_search(_whole_messages(spark, tables_dir), searches)


# --- correspondent graph ----------------------------------------------------


def correspondent_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    emails = _emails(spark, tables_dir)
    return graph.connected_components(graph.correspondent_nodes(emails), graph.correspondent_edges(emails))


def correspondent_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    emails = _emails(spark, tables_dir)
    return graph.hop_distances(graph.correspondent_edges(emails), graph.busiest_sender(emails))


def correspondent_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    emails = _emails(spark, tables_dir)
    return graph.pagerank(graph.correspondent_nodes(emails), graph.correspondent_edges(emails))


# --- streaming ---------------------------------------------------------------


def _ingest_stream(spark: SparkSession, tables_dir: str) -> str:
    location = scratch_path(spark, "stream-ingest")
    files = streaming_ingest.table_file_stream(spark, table_pattern(tables_dir, "mail_files"))
    streaming_ingest.start_mail_file_ingest(files, location, FORMAT).awaitTermination()
    return location


def stream_ingest_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_ingest.ingested_emails(spark, _ingest_stream(spark, tables_dir))


def stream_parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = _ingest_stream(spark, tables_dir)
    rows = streaming_ingest.parse_stats_stream(streaming_ingest.outcome_stream(spark, location))
    streaming_ingest.start_running_aggregate(rows, location, "parse_stats", "complete").awaitTermination()
    return streaming_ingest.latest_versions(spark, f"{location}/parse_stats", [])


def stream_hourly_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = _ingest_stream(spark, tables_dir)
    rows = streaming_ingest.hourly_file_counts_stream(streaming_ingest.outcome_stream(spark, location))
    streaming_ingest.start_running_aggregate(rows, location, "hourly_file_counts", "update").awaitTermination()
    return streaming_ingest.latest_versions(spark, f"{location}/hourly_file_counts", ["window_start"])


def stream_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = scratch_path(spark, "stream-top")
    emails = streaming_aggregates.email_stream(spark, table_pattern(tables_dir, "emails"))
    streaming_aggregates.start_top_recipients(emails, location, 100).awaitTermination()
    return streaming_ingest.latest_versions(spark, f"{location}/top_recipients", []).orderBy(
        F.desc("totalScore"), F.asc_nulls_last("recipient")
    )


def stream_average_body_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = scratch_path(spark, "stream-average")
    emails = streaming_aggregates.email_stream(spark, table_pattern(tables_dir, "emails"))
    streaming_aggregates.start_average_body_length(emails, location).awaitTermination()
    return streaming_ingest.latest_versions(spark, f"{location}/average_body_length", [])


def ingest_archives_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ingest run as a restartable job, read back from its committed output."""
    location = scratch_path(spark, "archive-ingest")
    archives = resume.archive_table_stream(spark, table_pattern(tables_dir, "mail_archives"))
    resume.run_resumable_archive_ingest(archives, location, FORMAT)
    return resume.resumable_emails(spark, location)


def ingest_mailbox_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The email table of all mailbox files inside the mailbox archives."""
    out = scratch_path(spark, "mailbox-archives")
    archives = read_table(spark, tables_dir, "mailbox_archives")
    jobs.ingest_mailbox_archives_job(spark, archives, out, pst.read_mailbox)
    return read_email_table(spark, out)


# --- learned and exploratory reports ----------------------------------------


def folder_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.folder_classifier(*_mailbox_tables(spark, tables_dir))


def _all_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = read_email_table(spark, f"{tables_dir.rstrip('/')}/project_emails.parquet")
    return _emails(spark, tables_dir).unionByName(projects).select("body")


def near_duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_bodies(_all_bodies(spark, tables_dir))


def email_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.email_topic_clusters(_all_bodies(spark, tables_dir))
