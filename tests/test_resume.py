"""Restartable archive ingest: reruns neither lose nor double any email.

All archives here are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
from pathlib import Path

from mailframe.operators import ingest
from mailframe.plans import catalog, resume
from mailframe.schema import BINARY_FILE_SCHEMA
from mailframe.sources.archives import read_binary_files
from tests.conftest import canonical_rows
from tests.test_jobs import message, write_archive


def test_restarts_match_one_uninterrupted_run(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "zips")
    location = os.path.join(scratch_dir, "ingest")
    os.makedirs(folder)
    for k in range(3):
        write_archive(folder, f"p{k}_xml.zip", {f"p{k}/mail/{i}.eml": message(10 * k + i) for i in range(4)})
    with open(os.path.join(folder, "broken_xml.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04truncated")
    resume.run_resumable_archive_ingest(resume.archive_stream(spark, folder, archives_per_batch=1), location)
    first = resume.committed_archives(spark, location).count()
    for k in range(3, 5):
        write_archive(folder, f"p{k}_xml.zip", {f"p{k}/mail/{i}.eml": message(10 * k + i) for i in range(4)} | {f"p{k}/mail/x.eml": b""})
    resume.run_resumable_archive_ingest(resume.archive_stream(spark, folder, archives_per_batch=2), location)
    resume.run_resumable_archive_ingest(resume.archive_stream(spark, folder, archives_per_batch=2), location)

    once = ingest.archive_outcomes(read_binary_files(spark, folder, glob="*.zip"))
    assert first == 4
    assert resume.committed_archives(spark, location).count() == 6
    got = resume.resumable_emails(spark, location).collect()
    assert canonical_rows(got) == canonical_rows(ingest.emails_of(once).collect())
    assert canonical_rows(resume.resumable_failures(spark, location).collect()) == canonical_rows(
        ingest.failures_of(once).collect()
    )
    (stats,) = resume.resumable_stats(spark, location).collect()
    assert (stats.success_count, stats.failure_count) == (20, 3)


def test_archives_of_a_table_in_part_files(spark, scratch_dir):
    for k in range(3):
        write_archive(scratch_dir, f"p{k}.zip", {f"{i}.eml": message(10 * k + i) for i in range(4)})
    archives = read_binary_files(spark, scratch_dir, glob="*.zip").repartition(3, "path")
    archives.write.parquet(f"{scratch_dir}/parts/mail_archives.parquet")
    spark.read.parquet(f"{scratch_dir}/parts/mail_archives.parquet").coalesce(1).write.parquet(f"{scratch_dir}/one")
    (single,) = Path(scratch_dir, "one").glob("*.parquet")
    os.makedirs(f"{scratch_dir}/file")
    shutil.copy(single, f"{scratch_dir}/file/mail_archives.parquet")
    expected = canonical_rows(ingest.emails_of(ingest.archive_outcomes(archives)).collect())
    assert len(expected) == 12
    for stored in ("parts", "file"):
        got = catalog.ingest_archives_resume(spark, f"{scratch_dir}/{stored}")
        assert canonical_rows(got.collect()) == expected


def test_a_table_without_archives_gives_no_emails(spark, scratch_dir):
    spark.createDataFrame([], BINARY_FILE_SCHEMA).write.parquet(f"{scratch_dir}/mail_archives.parquet")
    assert catalog.ingest_archives_resume(spark, scratch_dir).count() == 0
