"""Header index, attachments, word index, conversation trees, answer times and
the address directory. All messages are made up for the tests."""

from __future__ import annotations

import base64
import io
import zipfile
from datetime import datetime, timezone

import pytest

from mailframe.operators import messages, recipients
from mailframe.operators.mime import attached_messages, attachments, parse_date, split_header_block
from mailframe.plans import jobs
from mailframe.schema import EMAIL_SCHEMA

FILES = "path string, content binary"
INDEX = "messageId string, `from` string, sentAt timestamp, inReplyTo string, references array<string>"


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("Tue, 4 Jun 2002 09:15:30 +0530 (office (main))", (2002, 6, 4, 3, 45, 30)),
        ("Mon, 4 Jun 2002 09:15:30 -0000", (2002, 6, 4, 9, 15, 30)),
        ("4 Jun 02 09:15 PDT", (2002, 6, 4, 16, 15, 0)),
        ("4 (June) Jun 102 23 : 59 : 60 GMT", (2002, 6, 5, 0, 0, 0)),
        ("4 Jun 2002 09:15:30", None),
        ("31 Jun 2002 09:15:30 GMT", None),
        ("1 Jan 0001 00:00:00 +0100", None),
        ("soon", None),
        ("", None),
        (None, None),
    ],
)
def test_dates(header, expected):
    assert parse_date(header) == (expected and datetime(*expected, tzinfo=timezone.utc))


MIXED = (
    b"Content-Type: multipart/mixed; boundary=cut\r\n\r\n"
    b"--cut\r\nContent-Type: text/html\r\n\r\n<p>Plans enclosed</p>\r\n"
    b"--cut\r\nContent-Type: Application/PDF; name=\"=?utf-8?Q?pl=C3=A4ne.pdf?=\"\r\n"
    b"Content-Transfer-Encoding: base64\r\n\r\nAAECAwQ=\r\n"
    b"--cut\r\nContent-Disposition: attachment; filename*=utf-8''r%C3%A9sum%C3%A9.txt\r\n\r\nabc\r\n\r\n"
    b"--cut\r\nContent-Type: message/rfc822\r\n\r\nSubject: older\r\n\r\nolder text\r\n"
    b"--cut\r\nContent-Type: text/plain\r\n\r\nfooter\r\n--cut--\r\n"
)


def test_attachments_of_a_message():
    got = [(a["name"], a["contentType"], a["size"]) for a in attachments(*split_header_block(MIXED))]
    # The footer is the body: the first inline part of plain text.
    assert got == [
        (None, None, None),
        ("pläne.pdf", "application/pdf", 5),
        ("résumé.txt", "text/plain", 5),
        (None, "message/rfc822", len(b"Subject: older\r\n\r\nolder text")),
    ][1:]


def test_undivided_messages_and_broken_parts():
    pdf = b"Content-Type: application/pdf\n\nxyz"
    assert attachments(*split_header_block(pdf)) == [{"name": None, "contentType": "application/pdf", "size": 3}]
    assert attachments(*split_header_block(b"Subject: x\n\ntext")) == []
    assert attachments(*split_header_block(b"Content-Type: multipart/mixed\n\nno boundary")) == []


@pytest.fixture(scope="module")
def sources(spark):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("a/1.eml", b"Message-ID: <z1>\nFrom: Ida\nDate: 1 Mar 2001 00:30:00 +0100\n\nhe said: Don't")
        z.writestr("a/empty.eml", b"")
        z.writestr("a/note.txt", b"Subject: no message")
    archives = spark.createDataFrame([("/z.zip", archive.getvalue()), ("/bad.zip", b"no archive")], FILES)
    reply = (
        b"message-id: <f1>\nFROM: Bo <bo@pier.example>\nContent-Type: text/plain; charset=utf-8\nSubject: Don and don\n"
        b"In-Reply-To: note of <z1> <other>\nReferences: <r0>\n <r1> <>\nReferences: <z1> <r0>\n\nDON 42 \xc3\x89t\xc3\xa9"
    )
    files = spark.createDataFrame(
        [("/m/1.eml", reply), ("/m/body.eml", b"\nonly a body"), ("/m/date.eml", b"Date: 1 Mar 2001 00:30:00 GMT\n\n"), ("/m/2.EML", reply)],
        FILES,
    )
    return archives, files


def test_header_index(spark, sources):
    rows = {r.source: r for r in messages.header_index(*sources).collect()}
    assert sorted(rows) == ["/m/1.eml", "/m/body.eml", "/z.zip"]
    zipped, loose = rows["/z.zip"], rows["/m/1.eml"]
    assert (zipped.entry, zipped.messageId, zipped["from"], zipped.inReplyTo, zipped.references) == ("a/1.eml", "z1", "Ida", None, [])
    assert (loose.entry, loose.sentAt, loose.inReplyTo, loose.references) == (None, None, "z1", ["r0", "r1", "z1", "r0"])
    months = messages.sender_activity_by_month(messages.header_index(*sources))
    # Half past midnight in the sender's zone is still February in UTC.
    assert [tuple(r) for r in months.selectExpr("sender", "unix_seconds(month)", "emails").collect()] == [
        ("Ida", int(datetime(2001, 2, 1, tzinfo=timezone.utc).timestamp()), 1)
    ]


def test_search_index(sources):
    rows = messages.search_index(*sources).collect()
    assert [tuple(r) for r in rows if r.source == "/m/1.eml"] == [
        ("42", "/m/1.eml", None, 0, 1),
        ("and", "/m/1.eml", None, 1, 0),
        ("don", "/m/1.eml", None, 2, 1),
        ("été", "/m/1.eml", None, 0, 1),
    ]
    assert sorted(r.source for r in rows if r.term == "don") == ["/m/1.eml", "/z.zip"]


def test_attachment_inventory(spark, sources):
    items = spark.createDataFrame([("b.pst", 7), ("b.pst", 7)], "mailbox string, item_id long")
    stored = spark.createDataFrame(
        [("b.pst", 7, 0, " ", "Image/PNG", b"1234"), ("b.pst", 7, 2, "a.doc", "", None), ("b.pst", 8, 0, "lost", None, b"")],
        "mailbox string, item_id long, position int, file_name string, content_type string, content binary",
    )
    files = spark.createDataFrame([("/m/3.eml", b"Subject: plans\r\n" + MIXED)], FILES)
    got = messages.attachment_inventory(sources[0], files, items, stored).orderBy("source", "position").collect()
    assert [tuple(r) for r in got] == [
        ("/m/3.eml", None, None, 0, "pläne.pdf", "application/pdf", 5),
        ("/m/3.eml", None, None, 1, "résumé.txt", "text/plain", 5),
        ("/m/3.eml", None, None, 2, None, "message/rfc822", 28),
        ("b.pst", None, 7, 0, None, "image/png", 4),
        ("b.pst", None, 7, 2, "a.doc", None, None),
    ]


def _around(*contents, kind=b"message/rfc822", head=b""):
    """A message that carries others; the texts are made up."""
    parts = [b"--cut%d\nContent-Type: %s\n\n%s\n" % (len(contents[0]), kind, c) for c in contents]
    return head + b"Content-Type: multipart/mixed; boundary=cut%d\n\n" % len(contents[0]) + b"".join(parts) + b"--cut%d--\n" % len(contents[0])


def test_attached_messages(spark, scratch_dir):
    old, older = b"Subject: old\nFrom: Ida\n\nold text", b"Message-ID: <o>\n\nolder text"
    coded = b"--top\nContent-Type: MESSAGE/RFC822\nContent-Transfer-Encoding: base64\n\n" + base64.encodebytes(_around(old, older, head=b"Subject: outer\n"))
    digest = b"--top\nContent-Type: multipart/digest; boundary=dig\n\n--dig\n\nSubject: in digest\n\n--dig--\n"
    # Without any field of its own this one fails, and takes `old` along.
    failing = b"--top\nContent-Type: message/rfc822\n\n" + _around(old) + b"\n"
    sent = b"Subject: all\nContent-Type: multipart/mixed; boundary=top\n\n" + coded + failing + digest + b"--top--\n"
    files = spark.createDataFrame([("/a.eml", sent), ("/b.eml", old), ("/c.eml", b"Subject: x\nContent-Type: message/rfc822\n\n" + older)], FILES)
    out = f"{scratch_dir}/attached"
    jobs.ingest_attached_messages_job(spark, files.limit(0), files, out)
    got = spark.read.parquet(out).orderBy("source", "position").collect()
    assert [(r.source, r.position, r.depth, r.messageId, r.subject, (r.body or "").strip(), r["from"]) for r in got] == [
        ("/a.eml", 0, 1, None, "outer", "", None),
        ("/a.eml", 1, 2, None, "old", "old text", "Ida"),
        ("/a.eml", 2, 2, "o", None, "older text", None),
        ("/a.eml", 5, 1, None, "in digest", "", None),
        ("/c.eml", 0, 1, "o", None, "older text", None),
    ]
    failed = spark.read.parquet(jobs.failures_path_for(out)).collect()
    assert [(r.source, r.position, r.depth) for r in failed] == [("/a.eml", 3, 1)]


def test_messages_attached_in_each_other_many_times():
    content = b"Subject: 0\n\ntext"
    for k in range(1, 1500):
        content = b"Subject: %d\nContent-Type: message/rfc822\n\n%s" % (k, content)
    found = attached_messages(*split_header_block(content))
    assert [m["depth"] for m in found] == list(range(1, 1500)) and {m["last"] for m in found} == {1498}


def _at(minute):
    return datetime(2001, 5, 1, 8, minute, tzinfo=timezone.utc)


def test_address_directory(spark):
    names = ["Ann Lee <ann@x>", '"Lee,  Ann" <ANN@x>', "ann lee", "'Lee, Ann'", "Bo <bo@x>", "Bo <bo@y>", "Bo", "", "/O=X/CN=CY", "ann lee"]
    rows = [("m", None, None, None, [(n, "To") for n in names] + [(None, "To")]), ("n", None, None, "Bo", [])]
    got = recipients.address_directory(spark.createDataFrame(rows, EMAIL_SCHEMA)).collect()
    assert {r.address: (r.mailbox, r.occurrences) for r in got} == {
        "Ann Lee <ann@x>": ("ann@x", 1),
        '"Lee,  Ann" <ANN@x>': ("ann@x", 1),
        "ann lee": ("ann@x", 2),
        "'Lee, Ann'": ("ann@x", 1),
        "Bo <bo@x>": ("bo@x", 1),
        "Bo <bo@y>": ("bo@y", 1),
        "Bo": (None, 2),
        "": (None, 1),
        "/O=X/CN=CY": (None, 1),
    }
