"""Property tests: rendering a message and decoding it gives the fields back,
and report results do not depend on how the input is partitioned.

All generated messages are made up for the tests.
"""

from __future__ import annotations

import base64
import quopri

from hypothesis import given, settings
from hypothesis import strategies as st

from mailframe.operators import corpus, recipients
from mailframe.operators.mime import decode_message
from tests.conftest import canonical_rows, data_dir

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="  \x85"),
    min_size=1,
    max_size=80,
)
BODY = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x85  "),
    min_size=0,
    max_size=400,
)
NAME = st.from_regex(r"[A-Za-z][A-Za-z0-9._-]{0,12}", fullmatch=True)


def render(subject: str, body: str, cte: str, to: list[str], line_end: bytes) -> bytes:
    words = base64.b64encode(subject.encode()).decode()
    data = body.encode("utf-8")
    if cte == "base64":
        payload = base64.encodebytes(data)
    elif cte == "quoted-printable":
        payload = quopri.encodestring(data)
    else:
        payload = data
    head = [
        b"Message-ID: <gen@example.org>",
        b"Subject: =?UTF-8?B?" + words.encode() + b"?=",
        b"From: Sender Name <sender@example.org>",
        b"To: " + ", ".join(to).encode(),
        b"Content-Type: text/plain; charset=utf-8",
        b"Content-Transfer-Encoding: " + cte.encode(),
    ]
    return line_end.join(head) + line_end + line_end + payload


@settings(max_examples=200, deadline=None)
@given(
    subject=TEXT,
    body=BODY,
    cte=st.sampled_from(["8bit", "base64", "quoted-printable"]),
    to=st.lists(NAME, min_size=1, max_size=5),
    line_end=st.sampled_from([b"\n", b"\r\n"]),
)
def test_render_then_decode_round_trips(subject, body, cte, to, line_end):
    mid, subj, got_body, sender, _s, to_h, cc_h, bcc_h, error = decode_message(render(subject, body, cte, to, line_end))
    assert error is None
    assert mid == "<gen@example.org>"
    assert subj == subject
    assert sender == "Sender Name <sender@example.org>"
    assert to_h == ", ".join(to) and cc_h is None and bcc_h is None
    if cte == "8bit":
        assert got_body == body
    else:
        # Encoders may add a final line break; the text itself is unchanged.
        assert got_body.replace("\r\n", "\n").rstrip("\n") == body.replace("\r\n", "\n").rstrip("\n")


def test_reports_do_not_depend_on_partitioning(spark):
    emails = spark.read.parquet(f"{data_dir('sf0.01')}/emails.parquet")
    for report in (recipients.top_recipients, recipients.recipient_total_scores, corpus.average_body_length,
                   corpus.duplicate_message_ids, corpus.email_field_profile):
        one = canonical_rows(report(emails.repartition(1)).collect())
        many = canonical_rows(report(emails.repartition(13, "subject")).collect())
        assert one == many, report.__name__


@settings(max_examples=200, deadline=None)
@given(
    body=BODY,
    cte=st.sampled_from(["7bit", "8bit", "base64", "quoted-printable", "x-unknown"]),
    ctype=st.sampled_from(["text/plain; charset=utf-8", "text/html", "TEXT/PLAIN; charset=\"latin-1\"", "application/pdf", ""]),
)
def test_single_part_fast_path_matches_full_parser(body, cte, ctype):
    from mailframe.operators.mime import decode_body, decode_body_full, split_header_block

    data = body.encode("utf-8")
    payload = {"base64": base64.encodebytes, "quoted-printable": quopri.encodestring}.get(cte, lambda x: x)(data)
    head = b"Content-Transfer-Encoding: " + cte.encode() + b"\n"
    if ctype:
        head = b"Content-Type: " + ctype.encode() + b"\n" + head
    headers, rest = split_header_block(head + b"\n" + payload)
    assert decode_body(headers, rest) == decode_body_full(headers, rest)
