"""Message decoding: header rules, MIME bodies, address splitting, failures.

All messages here are made up for the tests.
"""

from __future__ import annotations

import base64
import quopri

import pytest

from mailframe.functions import file_extension, split_addresses, word_count
from mailframe.operators import eml
from mailframe.operators.mime import decode_encoded_words, decode_message, split_header_block
from mailframe.sources.archives import extension_of

VALID = (
    b"Subject: Boat shed keys\r\n"
    b"Cc: harbour-office@pier.example\r\n"
    b"To: \"Nkemelu, Ada\" <ada@pier.example>,\r\n"
    b"\tYusuf\r\n"
    b"Message-Id:   <keys/77@pier.example>  \r\n"
    b"From: Signe Holm <signe@pier.example>\r\n"
    b"\r\n"
    b"They hang behind the door.\r\n"
    b"Please put them back.\r\n"
)


def decode(spark, contents):
    rows = [(f"/m/{i}.eml", c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "file_name string, content binary")
    out = eml.decode_files(df).orderBy("file_name").collect()
    return out


def test_valid_message(spark):
    (r,) = decode(spark, [VALID])
    assert not r.failed
    assert r.messageId == "keys/77@pier.example"
    assert r.subject == "Boat shed keys"
    assert r.body == "They hang behind the door.\r\nPlease put them back.\r\n"
    assert r["from"] == "Signe Holm <signe@pier.example>"
    assert [(x.emailAddress, x.recipientType) for x in r.recipients] == [
        ('"Nkemelu, Ada" <ada@pier.example>', "To"),
        ("Yusuf", "To"),
        ("harbour-office@pier.example", "Cc"),
    ]


def test_text_that_no_utf8_string_can_hold_does_not_end_the_job(spark):
    # Made-up messages whose charset decodes to a lone surrogate.
    body = b"Subject: odd\nContent-Type: text/plain; charset=utf-7\n\n+2AA-"
    subject = b"Subject: =?utf-7?Q?+2AA-?=\n\nbody"
    odd, coded, good = decode(spark, [body, subject, VALID])
    assert (odd.body, coded.subject, good.failed) == ("\ufffd", "\ufffd", False)


def test_text_of_an_attached_message_is_not_the_body(spark):
    # A made-up HTML message with a plain-text message attached.
    content = (
        b"Subject: outer\nContent-Type: multipart/mixed; boundary=x\n\n"
        b"--x\nContent-Type: text/html\n\n<p>outer</p>\n"
        b"--x\nContent-Type: message/rfc822\nContent-Disposition: attachment\n\n"
        b"Subject: inner\nContent-Type: text/plain\n\ninner text\n--x--\n"
    )
    (r,) = decode(spark, [content])
    assert r.body == "<p>outer</p>"


@pytest.mark.parametrize(
    "content",
    [b"", b"gibberish", b"Date: Mon, 1 Jan 2001 00:00:00 +0000\n", b"one\ntwo words\n"],
)
def test_messages_without_fields_fail(spark, content):
    (r,) = decode(spark, [content])
    assert r.failed
    assert r.reason
    assert r.messageId is None and r.subject is None and r.body is None and r["from"] is None
    assert r.recipients is None


def test_lone_subject_succeeds(spark):
    (r,) = decode(spark, [b"Subject: only this \n"])
    assert not r.failed and r.subject == "only this " and r.recipients == []


@pytest.mark.parametrize(
    "raw, expected",
    [("<a@b>", "a@b"), ("a@b", None), ("<>", ""), ("<a> <b>", "a> <b"), ("  <x@y>  ", "x@y")],
)
def test_message_id_brackets(spark, raw, expected):
    (r,) = decode(spark, [f"Message-ID: {raw}\nSubject: s\n\nbody".encode()])
    assert r.messageId == expected


def test_header_names_case_and_order_and_folding(spark):
    msg = (
        b"SUBJECT: first\r\n"
        b"bcc: hidden@example.org\r\n"
        b"TO: a@example.org,\r\n\tb@example.org\r\n"
        b"CC: c@example.org\r\n"
        b"Subject: second\r\n"
        b"To: d@example.org\r\n"
        b"this line is not a header\r\n"
        b"from: Zed <zed@example.org>\r\n"
        b"\r\n"
        b"line one\r\nline two\r\n"
    )
    (r,) = decode(spark, [msg])
    assert r.subject == "first"
    assert r["from"] == "Zed <zed@example.org>"
    assert [(x.emailAddress, x.recipientType) for x in r.recipients] == [
        ("a@example.org", "To"),
        ("b@example.org", "To"),
        ("d@example.org", "To"),
        ("c@example.org", "Cc"),
        ("hidden@example.org", "Bcc"),
    ]
    assert r.body == "line one\r\nline two\r\n"


def test_address_splitting(spark):
    df = spark.createDataFrame(
        [
            ("Ann Lee, Bo Chan",),
            ('"Lee, Ann" <a@example.com>, b@example.com',),
            ("Lee, Ann </O=ORG/OU=NA/CN=Alee>",),
            ("Lee  Ann <Ann.Lee@EXAMPLE.com>",),
            (" , ,x@y, ",),
            ("(a, comment) q@r",),
            (None,),
        ],
        "h string",
    )
    got = [r.p for r in df.select(split_addresses("h").alias("p")).collect()]
    assert got == [
        ["Ann Lee", "Bo Chan"],
        ['"Lee, Ann" <a@example.com>', "b@example.com"],
        ["Lee", "Ann </O=ORG/OU=NA/CN=Alee>"],
        ["Lee  Ann <Ann.Lee@EXAMPLE.com>"],
        ["x@y"],
        ["(a, comment) q@r"],
        [],
    ]


def test_encoded_subjects():
    b = base64.b64encode("Grüße".encode()).decode()
    assert decode_encoded_words(f"=?UTF-8?B?{b}?=") == "Grüße"
    assert decode_encoded_words("=?utf-8?Q?caf=C3=A9_au_lait?=") == "café au lait"
    assert decode_encoded_words("=?utf-8?Q?a?= =?utf-8?Q?b?=") == "ab"
    assert decode_encoded_words("Re: =?iso-8859-1?Q?na=EFve?= plan") == "Re: naïve plan"
    assert decode_encoded_words("plain  text ") == "plain  text "


@pytest.mark.parametrize("cte", ["8bit", "base64", "quoted-printable"])
def test_body_transfer_encodings_round_trip(cte):
    text = "Zeile mit Umlaut ä\nsecond line  \n\ttabbed λ"
    data = text.encode("utf-8")
    if cte == "base64":
        payload = base64.encodebytes(data)
    elif cte == "quoted-printable":
        payload = quopri.encodestring(data)
    else:
        payload = data
    msg = (
        b"Subject: t\nContent-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: "
        + cte.encode()
        + b"\n\n"
        + payload
    )
    body = decode_message(msg)[2]
    assert body.rstrip("\n") == text.rstrip("\n")


def test_latin1_body():
    msg = b"Subject: t\nContent-Type: text/plain; charset=iso-8859-1\n\ncaf\xe9"
    assert decode_message(msg)[2] == "café"


def test_multipart_picks_inline_text_and_skips_attachments():
    msg = (
        b'Subject: m\nContent-Type: multipart/mixed; boundary="BB"\n\npreamble\n'
        b"--BB\nContent-Type: application/octet-stream\nContent-Disposition: attachment; filename=x.txt\n"
        b"Content-Transfer-Encoding: base64\n\naGVsbG8=\n"
        b"--BB\nContent-Type: multipart/alternative; boundary=CC\n\n"
        b"--CC\nContent-Type: text/html\n\n<p>hi</p>\n"
        b"--CC\nContent-Type: text/plain; charset=utf-8\n\nhi there \n"
        b"--CC--\n--BB--\n"
    )
    assert decode_message(msg)[2] == "hi there "


def test_non_text_body_is_null():
    msg = b"Subject: m\nContent-Type: application/pdf\n\n%PDF"
    assert decode_message(msg)[2] is None


def test_header_block_without_blank_line():
    headers, body = split_header_block(b"Subject: a\nno colon here")
    assert [h[0] for h in headers] == [b"subject"] and body is None


@pytest.mark.parametrize(
    "name, ext",
    [
        ("a.eml", "eml"),
        ("a.EML", "EML"),
        ("a.eml.txt", "txt"),
        ("old.eml/", ""),
        ("dir.x/README", ""),
        ("dir\\file.pst", "pst"),
        (".txt", "txt"),
        ("a.", ""),
    ],
)
def test_file_extension_python_and_spark_agree(spark, name, ext):
    assert extension_of(name) == ext
    got = spark.createDataFrame([(name,)], "n string").select(file_extension("n").alias("e")).first().e
    assert got == ext


@pytest.mark.parametrize(
    "body, n",
    [("a b", 2), ("a b\n", 2), (" a b", 3), (" a b ", 3), ("", 1), (" \n", 0), ("a b", 1), ("\x0bx", 2), (None, None)],
)
def test_word_count_follows_whitespace_split(spark, body, n):
    got = spark.createDataFrame([(body,)], "b string").select(word_count("b").alias("n")).first().n
    assert got == n


def test_tokens_agree_with_word_count(spark):
    from mailframe.functions import tokenize_body

    bodies = [("a b",), (" a b ",), ("",), (" \n",), ("x\ty\n\nz",), (None,)]
    rows = spark.createDataFrame(bodies, "b string").select(
        tokenize_body("b").alias("t"), word_count("b").alias("n")
    ).collect()
    assert [r.t for r in rows] == [["a", "b"], ["", "a", "b"], [""], [], ["x", "y", "z"], None]
    assert all((r.t is None and r.n is None) or len(r.t) == r.n for r in rows)
