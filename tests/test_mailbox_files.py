"""Mailbox files in archives, read through a decoder supplied by the caller.

The decoder and its byte format here are made up for the tests: a mailbox
file is JSON holding the three row lists.
"""

from __future__ import annotations

import io
import json
import os
import sys
import zipfile

import pytest
from pyspark import cloudpickle

from mailframe.operators import mailbox_files
from mailframe.plans import jobs
from mailframe.sources import pst
from mailframe.sources.tables import read_email_table
from tests.conftest import data_dir
from tests.test_jobs import write_archive


def json_decoder(file):
    doc = json.loads(file.read().decode())
    for kind in ("folder", "item", "recipient"):
        for row in doc[f"{kind}s"]:
            yield kind, row
    if doc.get("explode_at_the_end"):
        raise ValueError("corrupt mailbox")


# Executors do not have this test module installed: ship the decoder by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAILBOX = {
    "folders": [[1, None, 0, ""], [2, 1, 0, "Top of Personal Folders"], [3, 2, 0, "Inbox"], [9, 77, 0, "Lost"]],
    "items": [
        [10, 3, 0, "IPM.Appointment", None, "standup", "  agenda \n", "Unknown", None],
        [11, 3, 1, "IPM.Note", "<x@y>", "", " ", "me@example.org", None],
        [12, 9, 0, "IPM.Note", "<z@y>", "lost", "gone", "me@example.org", None],
    ],
    "recipients": [[11, 2, "b@example.org", "B", 2], [11, 1, "a@example.org", "A", 1], [11, 3, "c@example.org", "C", 3]],
}


def test_mailbox_archive_ingest(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "zips")
    os.makedirs(folder)
    write_archive(folder, "m_xml.zip", {"m/owner.pst": json.dumps(MAILBOX).encode(), "m/note.eml": b"Subject: x\n\ny"})
    write_archive(folder, "n_xml.zip", {"n/bad.pst": json.dumps(MAILBOX | {"explode_at_the_end": True}).encode()})
    out = os.path.join(scratch_dir, "mail")
    stats = jobs.ingest_mailbox_archives_job(spark, folder, out, json_decoder, glob="*.zip")
    assert stats == {"success_count": 2, "failure_count": 1}
    rows = {r.subject: r for r in read_email_table(spark, out).collect()}
    assert rows["standup"].body == "agenda" and rows["standup"].messageId is None and rows["standup"]["from"] == "Unknown"
    assert rows["standup"].recipients == []
    note = rows[""]
    assert note.messageId == "<x@y>" and note.body == ""
    assert [(r.emailAddress, r.recipientType) for r in note.recipients] == [
        ("a@example.org", "To"),
        ("b@example.org", "Cc"),
        ("c@example.org", ""),
    ]
    (failure,) = spark.read.parquet(jobs.failures_path_for(out)).collect()
    assert failure.file_name == "n/bad.pst" and "corrupt mailbox" in failure.reason


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_files_of_one_name_stay_apart(spark, scratch_dir, monkeypatch):
    # Together, the folders of both files would lie inside each other.
    first = {"folders": [[1, None, 0, ""], [2, 1, 0, "a"], [3, 2, 0, "b"]], "items": [[9, 3, 0, "IPM.Note", "1", "s", "b", "x", None]], "recipients": []}
    second = {"folders": [[3, None, 0, ""], [2, 3, 0, "a"], [1, 2, 0, "b"]], "items": [[9, 1, 0, "IPM.Note", "2", "s", "b", "x", None]], "recipients": []}
    folder = os.path.join(scratch_dir, "zips")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "two.zip"), "w") as archive:
        for mailbox in (first, second):
            archive.writestr("owner.pst", json.dumps(mailbox))
    for name, opens in (("ranged", True), ("whole", False)):
        monkeypatch.setattr(jobs, "opens_in_tasks", lambda *_: opens)
        out = os.path.join(scratch_dir, name)
        assert jobs.ingest_mailbox_archives_job(spark, folder, out, json_decoder) == {"success_count": 2, "failure_count": 0}
        assert sorted(r.messageId for r in read_email_table(spark, out).collect()) == ["1", "2"]


def test_rows_leave_while_the_file_is_read():
    def endless(_):
        yield "folder", (1, None, 0, "")
        for i in range(10**12):
            yield "item", (i, 1, i % 1000, "IPM.Note", None, "s", "b" * 1000, None, None)

    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("owner.pst", b"")
    batches = mailbox_files._batches(mailbox_files._decoded_entries(zipfile.ZipFile(data), [0], endless))
    assert [next(batches).num_rows for _ in range(3)] == [1024] * 3


def test_mailbox_archives_of_the_public_format(spark):
    """Every mailbox that is whole gives its items; cut-off files and junk fail."""
    table = spark.read.parquet(f"{data_dir('sf0.1')}/mailbox_archives.parquet")
    decoded = mailbox_files.decode_mailbox_files(table, pst.read_mailbox).cache()
    folders, items, recipients = mailbox_files.mailbox_tables(decoded)
    assert mailbox_files.mailbox_failures(decoded).count() < items.select("mailbox").distinct().count()
    assert items.count() > 100 and items.where("message_class NOT LIKE 'IPM.%' AND message_class NOT LIKE 'REPORT.%'").count() == 0
    # Summary tables list items and folders in full, so nothing is left hanging.
    assert items.join(folders, ["mailbox", "folder_id"], "left_anti").count() == 0
    assert recipients.join(items, ["mailbox", "item_id"], "left_anti").count() == 0
    assert recipients.where("type_code NOT IN (0, 1, 2, 3) OR address IS NULL AND display_name IS NULL").count() == 0
    assert folders.where("parent_id IS NULL").count() == folders.select("mailbox").distinct().count()


def test_damaged_mailboxes_raise():
    for data in (b"", b"junkword", b"!BDN" + b"\0" * 600):
        with pytest.raises(pst.MailboxError):
            list(pst.read_mailbox(io.BytesIO(data)))


def test_decoder_is_required(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.ingest_mailbox_archives_job(spark, scratch_dir, os.path.join(scratch_dir, "x"), None)
