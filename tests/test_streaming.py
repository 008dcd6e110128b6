"""Streaming ingest and running aggregates, stopped and restarted.

All messages here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mailframe.operators import ingest, recipients
from mailframe.plans import catalog
from mailframe.schema import EMAIL_SCHEMA
from mailframe.sources.archives import read_binary_files
from mailframe.streaming import aggregates, ingest as streaming
from tests.conftest import canonical_rows


def write_files(folder: str, start: int, stop: int, mtime: float | None = None) -> None:
    for i in range(start, stop):
        sub = os.path.join(folder, f"box{i % 3}")
        os.makedirs(sub, exist_ok=True)
        if i % 7 == 3:
            data = b"junk"
        else:
            data = f"Message-ID: <s{i}@example.org>\nFrom: a{i % 4}@example.org\nTo: b{i % 5}@example.org\nSubject: s{i}\n\nhello {i}".encode()
        path = os.path.join(sub, f"{i:05d}.eml")
        with open(path, "wb") as fh:
            fh.write(data)
        if mtime is not None:
            os.utime(path, (mtime, mtime))
    with open(os.path.join(folder, f"decoy{start}.txt"), "w") as fh:
        fh.write("not selected")


def test_stream_ingest_restarts_without_loss_or_repeats(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    location = os.path.join(scratch_dir, "stream")
    os.makedirs(inbox)
    write_files(inbox, 0, 10)
    streaming.start_mail_file_ingest(streaming.file_stream(spark, inbox, max_files=3), location).awaitTermination()
    first = streaming.ingested_emails(spark, location).count()
    # A restart with new files, some of them older than the ones already seen.
    write_files(inbox, 10, 20, mtime=946684800.0)
    streaming.start_mail_file_ingest(streaming.file_stream(spark, inbox, max_files=4), location).awaitTermination()
    # A restart with nothing new changes nothing.
    streaming.start_mail_file_ingest(streaming.file_stream(spark, inbox), location).awaitTermination()

    batch = ingest.emails_of(ingest.file_outcomes(read_binary_files(spark, inbox)))
    got = streaming.ingested_emails(spark, location)
    assert first < got.count()
    assert canonical_rows(got.collect()) == canonical_rows(batch.collect())
    assert streaming.ingest_failures(spark, location).count() == 3

    stats = streaming.parse_stats_stream(streaming.outcome_stream(spark, location))
    streaming.start_running_aggregate(stats, location, "parse_stats", "complete").awaitTermination()
    (row,) = streaming.latest_versions(spark, f"{location}/parse_stats", []).collect()
    assert (row.success_count, row.failure_count) == (17, 3)

    hourly = streaming.hourly_file_counts_stream(streaming.outcome_stream(spark, location))
    streaming.start_running_aggregate(hourly, location, "hourly", "update").awaitTermination()
    counts = streaming.latest_versions(spark, f"{location}/hourly", ["window_start"]).collect()
    assert sum(r.files for r in counts) == 20
    assert all(r.files == r.emails + r.failures for r in counts)
    assert any(r.window_start.year == 2000 for r in counts)


def test_empty_files_are_failures_of_a_stream(spark, scratch_dir):
    inbox, location = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "stream")
    write_files(inbox, 0, 3)
    open(os.path.join(inbox, "empty.eml"), "wb").close()
    streaming.start_mail_file_ingest(streaming.file_stream(spark, inbox), location).awaitTermination()
    for _ in range(2):  # noted once, however often it is asked for
        streaming.note_empty_files(spark, inbox, location)
    (failure,) = streaming.ingest_failures(spark, location).collect()
    assert failure.file_name == f"file:{inbox}/empty.eml" and failure.reason
    stats = streaming.parse_stats_stream(streaming.outcome_stream(spark, location))
    streaming.start_running_aggregate(stats, location, "parse_stats", "complete").awaitTermination()
    (row,) = streaming.latest_versions(spark, f"{location}/parse_stats", []).collect()
    assert (row.success_count, row.failure_count) == (3, 1)


def test_running_top_recipients_and_average(spark, scratch_dir):
    from mailframe.schema import EMAIL_SCHEMA

    src = os.path.join(scratch_dir, "emails")
    location = os.path.join(scratch_dir, "agg")
    part1 = [("1", "s", "a b", "x", [("A", "To"), ("B", "Cc")]), ("2", "s", None, "x", [("C", "To"), (None, "Bcc")])]
    part2 = [("3", "s", "", "y", [("A", "Cc"), ("C", "to")]), ("4", None, " x y ", "y", [])]
    spark.createDataFrame(part1, EMAIL_SCHEMA).write.parquet(os.path.join(src, "p1"))
    aggregates.start_top_recipients(aggregates.email_stream(spark, src + "/*"), location, 2).awaitTermination()
    aggregates.start_average_body_length(aggregates.email_stream(spark, src + "/*"), location).awaitTermination()
    spark.createDataFrame(part2, EMAIL_SCHEMA).write.parquet(os.path.join(src, "p2"))
    aggregates.start_top_recipients(aggregates.email_stream(spark, src + "/*"), location, 2).awaitTermination()
    aggregates.start_average_body_length(aggregates.email_stream(spark, src + "/*"), location).awaitTermination()

    both = spark.createDataFrame(part1 + part2, EMAIL_SCHEMA)
    top = streaming.latest_versions(spark, f"{location}/top_recipients", []).collect()
    assert canonical_rows(top) == canonical_rows(recipients.top_recipients(both, 2).collect())
    (avg,) = streaming.latest_versions(spark, f"{location}/average_body_length", []).collect()
    assert avg.avg_body_length == (2 + 1 + 3) / 3
    assert both.where(F.col("body").isNotNull()).count() == 3


def test_running_top_follows_recipients_that_grow(spark, scratch_dir):
    from mailframe.schema import EMAIL_SCHEMA

    src = os.path.join(scratch_dir, "grow")
    location = os.path.join(scratch_dir, "grow-agg")
    batches = [
        [("1", "s", "b", "f", [("X", "To")] * 3 + [("Y", "To")] * 2 + [("Z", "To"), (None, "To")])],
        [("2", "s", "b", "f", [("Z", "To")] * 3 + [(None, "Cc")])],
        [("3", "s", "b", "f", [("W", "To"), ("Y", "bcc")])],
    ]
    seen = []
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, EMAIL_SCHEMA).write.parquet(os.path.join(src, f"p{k}"))
        aggregates.start_top_recipients(aggregates.email_stream(spark, src + "/*"), location, 2).awaitTermination()
        snap = streaming.latest_versions(spark, f"{location}/top_recipients", []).collect()
        seen.append(sorted((r.recipient, r.totalScore) for r in snap))
        seen_all = [row for b in batches[: k + 1] for row in b]
        assert canonical_rows(snap) == canonical_rows(recipients.top_recipients(spark.createDataFrame(seen_all, EMAIL_SCHEMA), 2).collect())
    assert seen == [[("X", 3.0), ("Y", 2.0)], [("X", 3.0), ("Z", 4.0)], [("X", 3.0), ("Z", 4.0)]]


def test_stop_between_batches_then_resume(spark, scratch_dir):
    import time

    inbox = os.path.join(scratch_dir, "inbox2")
    location = os.path.join(scratch_dir, "stream2")
    os.makedirs(inbox)
    write_files(inbox, 0, 12)
    # A continuous query taking one file per batch, stopped after its first batches.
    query = streaming.start_mail_file_ingest(
        streaming.file_stream(spark, inbox, max_files=1), location, available_now=False, interval="0 seconds"
    )
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    query.stop()
    partial = streaming.ingested_emails(spark, location).count()
    streaming.start_mail_file_ingest(streaming.file_stream(spark, inbox, max_files=5), location).awaitTermination()
    batch = ingest.emails_of(ingest.file_outcomes(read_binary_files(spark, inbox)))
    got = streaming.ingested_emails(spark, location)
    assert partial < got.count()
    assert canonical_rows(got.collect()) == canonical_rows(batch.collect())


def test_a_folder_without_selected_files_gives_empty_results(spark, scratch_dir):
    import os

    from mailframe.streaming import ingest

    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "note.txt"), "w") as fh:
        fh.write("not a message")
    ingest.start_mail_file_ingest(ingest.file_stream(spark, folder), f"{scratch_dir}/out").awaitTermination()
    assert ingest.ingested_emails(spark, f"{scratch_dir}/out").count() == 0
    assert ingest.ingest_failures(spark, f"{scratch_dir}/out").count() == 0


PART_ROWS = [(str(i), "s", "one two " * i, "x", [(f"r{i % 3}", "To"), (None, "Cc")]) for i in range(6)]


def test_running_average_of_a_table_in_part_files(spark, scratch_dir):
    spark.createDataFrame(PART_ROWS, EMAIL_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/emails.parquet")
    (row,) = catalog.stream_average_body_length(spark, scratch_dir).collect()
    assert row == catalog.average_body_length(spark, scratch_dir).first()


def test_running_ranking_of_a_table_in_part_files(spark, scratch_dir):
    spark.createDataFrame(PART_ROWS, EMAIL_SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/emails.parquet")
    ranking = catalog.stream_top_recipients(spark, scratch_dir).collect()
    assert len(ranking) == 4 and ranking == catalog.top_recipients(spark, scratch_dir).collect()
