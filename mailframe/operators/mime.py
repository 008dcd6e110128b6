"""Per-file decoding of one raw RFC 822 / MIME message (runs in Python workers).

This is the only part of message ingest that Spark has no function for:
splitting the header block, decoding RFC 2047 encoded words, and undoing the
MIME structure, transfer encodings and charsets of the body. It returns raw
field strings; the field rules (id brackets, blanks, address splitting,
recipient order, rejection of empty messages) are Spark expressions in
`mailframe.operators.eml`.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.message
import quopri
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from email import policy

import pyarrow as pa

# A header line is 'Name: value' with a name of printable ASCII other than ':'.
_HEADER_LINE = re.compile(rb"([!-9;-~]+):(.*)", re.S)
_ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?=")
_QP_HEX = re.compile(rb"=([0-9A-Fa-f]{2})")

# Headers the body decoding needs from the top-level header block.
_CONTENT_HEADERS = (b"content-type", b"content-transfer-encoding", b"content-disposition")

# Raw fields handed back to Spark, in this order.
RAW_FIELDS = (
    "message_id_raw",
    "subject_raw",
    "body_raw",
    "from_header",
    "sender_header",
    "to_header",
    "cc_header",
    "bcc_header",
    "error",
)


@dataclass(frozen=True)
class ExtraField:
    """One more field to read from a message: its name, its Spark and Arrow
    types, and a function of the header list and the body bytes."""

    name: str
    spark_type: str
    arrow_type: pa.DataType
    read: Callable[[list, bytes | None], object]


def split_header_block(data: bytes):
    """Split raw bytes into (headers, body).

    Headers are the lines before the first empty line, as (lower-case name,
    name, value bytes) with continuation lines (starting with space or tab)
    unfolded by removing only the line break. Lines that are neither a header
    nor a continuation are ignored. body is None when there is no empty line.
    """
    headers: list[list] = []
    pos, n = 0, len(data)
    body = None
    while pos < n:
        eol = data.find(b"\n", pos)
        nxt = n if eol < 0 else eol + 1
        line = data[pos:nxt]
        if line.endswith(b"\n"):
            line = line[:-1]
            if line.endswith(b"\r"):
                line = line[:-1]
        pos = nxt
        if not line:
            body = data[pos:]
            break
        if line[:1] in (b" ", b"\t"):
            if headers:
                headers[-1][2] += line
            continue
        m = _HEADER_LINE.fullmatch(line)
        if m:
            name = m.group(1)
            headers.append([name.lower(), name, m.group(2)])
    return headers, body


def _text(value: bytes) -> str:
    return value.decode("utf-8", errors="replace")


def _first(headers, name: bytes):
    for h in headers:
        if h[0] == name:
            return _text(h[2]).lstrip(" \t")
    return None


def _joined(headers, name: bytes, separator: str = ","):
    values = [_text(h[2]).lstrip(" \t") for h in headers if h[0] == name]
    return separator.join(values) if values else None


_SURROGATE = re.compile("[\ud800-\udfff]")


def _charset_decode(data: bytes, charset: str) -> str:
    try:
        return data.decode(charset, errors="replace")
    except LookupError:
        return data.decode("utf-8", errors="replace")


def _decode_word(charset: str, encoding: str, text: str) -> str:
    if encoding in "Bb":
        padded = text + "=" * (-len(text) % 4)
        data = base64.b64decode(padded.encode("ascii", errors="replace"), validate=False)
    else:
        raw = text.replace("_", " ").encode("utf-8", errors="replace")
        data = _QP_HEX.sub(lambda m: bytes([int(m.group(1), 16)]), raw)
    return _charset_decode(data, charset.split("*", 1)[0])


def decode_encoded_words(value: str) -> str:
    """Replace RFC 2047 encoded words by their text.

    Whitespace between two adjacent encoded words is dropped; everything
    else, including raw UTF-8 text, stays as written. A word that does not
    decode is kept as written.
    """
    out: list[str] = []
    last_end = 0
    prev_was_word = False
    for m in _ENCODED_WORD.finditer(value):
        between = value[last_end : m.start()]
        try:
            decoded = _decode_word(m.group(1), m.group(2), m.group(3))
        except (binascii.Error, ValueError):
            out.append(between + m.group(0))
            prev_was_word = False
            last_end = m.end()
            continue
        if not (prev_was_word and between.strip(" \t\r\n") == ""):
            out.append(between)
        out.append(decoded)
        prev_was_word = True
        last_end = m.end()
    out.append(value[last_end:])
    return "".join(out)


class _Part(email.message.Message):
    """A MIME part. The parser takes an attached message for plain data, so it
    stays one part with its bytes as they are."""

    def get_content_type(self) -> str:
        kind = super().get_content_type()
        return "application/octet-stream" if kind.startswith("message/") else kind


def _parse(headers, body: bytes | None) -> _Part:
    top = [h for h in headers if h[0] in _CONTENT_HEADERS]
    rebuilt = b"".join(h[1] + b":" + h[2] + b"\n" for h in top) + b"\n" + (body or b"")
    return email.message_from_bytes(rebuilt, _class=_Part, policy=policy.compat32)


def _inline_leaves(msg):
    """Parts shown with the message; nothing inside an attachment, such as the
    text of an attached message, is one."""
    for part in msg.get_payload():
        if part.get_content_disposition() not in (None, "inline"):
            continue
        if part.is_multipart():
            yield from _inline_leaves(part)
        else:
            yield part


def _text_part(msg):
    if not msg.is_multipart():
        return msg if msg.get_content_maintype() == "text" else None
    leaves = list(_inline_leaves(msg))
    for p in leaves:
        if p.get_content_type() == "text/plain":
            return p
    for p in leaves:
        if p.get_content_maintype() == "text":
            return p
    return None


def _single_part_payload(top, body: bytes):
    """Decoded bytes and charset of a single-part text message, without the
    stdlib parser; None when the message needs the full MIME parser."""
    msg = email.message.Message()
    for h in top:
        msg[h[1].decode("ascii")] = _text(h[2]).strip()
    if msg.get_content_maintype() != "text":
        return None
    cte = (msg.get("content-transfer-encoding") or "").strip().lower()
    if cte in ("", "7bit", "8bit", "binary"):
        data = body
    elif cte == "quoted-printable":
        data = quopri.decodestring(body)
    elif cte == "base64":
        joined = b"".join(body.split())
        try:
            data = base64.b64decode(joined + b"=" * (-len(joined) % 4), validate=True)
        except (binascii.Error, ValueError):
            return None
    else:
        return None
    return data, msg.get_content_charset() or "us-ascii"


def decode_body(headers, body: bytes | None) -> str | None:
    """Text of the message body: the message itself when it is text (or has no
    content type), else the first inline text/plain part, else the first
    inline text/* part. Transfer encoding and charset are undone; nothing is
    trimmed and line ends stay as in the file.
    """
    if body is None:
        body = b""
    top = [h for h in headers if h[0] in _CONTENT_HEADERS]
    ctype = next((_text(h[2]).strip().lower() for h in top if h[0] == b"content-type"), "")
    if not ctype.startswith("multipart/"):
        fast = _single_part_payload(top, body)
        if fast is not None:
            return _charset_decode(*fast)
        if ctype and not ctype.startswith("text/") and "/" in ctype:
            return None
    return decode_body_full(headers, body)


def decode_body_full(headers, body: bytes | None) -> str | None:
    """decode_body through the stdlib MIME parser only, without the single-part shortcut."""
    part = _text_part(_parse(headers, body))
    if part is None:
        return None
    payload = part.get_payload(decode=True)
    if payload is None:
        return None
    return _charset_decode(payload, part.get_content_charset() or "us-ascii")


def _valid(value: str | None) -> str | None:
    """`value` with lone surrogates, which some charsets decode to and no UTF-8
    text can hold, replaced by U+FFFD."""
    return None if value is None else _SURROGATE.sub("\ufffd", value)


def attachments(headers, body: bytes | None) -> list[dict]:
    """The attachments of a message in order: name, contentType and size.

    An attachment is a part other than the body text that says so, has a name
    or is no text. An attached message is one attachment. The size counts
    bytes with the transfer encoding undone.
    """
    msg = _parse(headers, body)
    text, found = _text_part(msg), []
    for part in msg.walk():
        if part is text or part.get_content_maintype() == "multipart":
            continue
        name = _valid(decode_encoded_words(part.get_filename() or "")).strip() or None
        if name or part.get_content_disposition() == "attachment" or part.get_content_maintype() != "text":
            kind = email.message.Message.get_content_type(part)
            found.append({"name": name, "contentType": _valid(kind), "size": len(part.get_payload(decode=True) or b"")})
    return found


_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
# Hours from UTC of the named zones; other names count as UTC.
_ZONES = {"EST": -5, "EDT": -4, "CST": -6, "CDT": -5, "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}
_DATE = re.compile(
    r"(?:[a-z]+\s*,)?\s*(\d{1,2})\s+([a-z]{3})\s+(\d{2,4})\s+(\d{1,2})\s*:\s*(\d{2})(?:\s*:\s*(\d{2}))?"
    r"\s*(?:([+-])(\d{2})([0-5]\d)|([a-z]{2,}|[a-ik-z]))",
    re.ASCII | re.IGNORECASE,
)


def _without_comments(value: str) -> str:
    """A structured header with a space for each comment; comments nest."""
    if "(" not in value:
        return value
    kept, depth, escaped = [], 0, False
    for c in value:
        if escaped:
            escaped = False
        elif c == "\\":
            escaped = True
        elif c == "(":
            depth += 1
        elif c == ")" and depth:
            depth -= 1
            c = " "
        if not depth:
            kept.append(c)
    return "".join(kept)


def parse_date(value: str | None) -> datetime | None:
    """The instant of a Date header by RFC 5322, obsolete forms included; None
    without a zone or where there is no such date. The day name is ignored."""
    m = _DATE.fullmatch(_without_comments(value or "").strip())
    if not m:
        return None
    day, month, year, hour, minute, second, sign, zone_hours, zone_minutes, zone = m.groups()
    # Years of two digits are 1950 to 2049, those of three count from 1900.
    full_year = int(year) + (0 if len(year) == 4 else 2000 if len(year) == 2 and int(year) < 50 else 1900)
    if zone:
        offset = timedelta(hours=_ZONES.get(zone.upper(), 0))
    else:
        offset = timedelta(hours=int(zone_hours), minutes=int(zone_minutes)) * (-1 if sign == "-" else 1)
    leap = second == "60"
    try:
        written = datetime(
            full_year, _MONTHS.index(month.lower()) + 1, int(day), int(hour), int(minute), 59 if leap else int(second or 0),
            tzinfo=timezone.utc,
        )
        return written - offset + timedelta(seconds=leap)
    except (ValueError, OverflowError):
        return None


SENT_AT = ExtraField("sentAt", "timestamp", pa.timestamp("us", "UTC"), lambda h, _: parse_date(_first(h, b"date")))
IN_REPLY_TO = ExtraField("in_reply_to_header", "string", pa.string(), lambda h, _: _first(h, b"in-reply-to"))
# The separator cannot close or open an id across two headers.
REFERENCES = ExtraField("references_header", "string", pa.string(), lambda h, _: _joined(h, b"references", "<>"))
ATTACHMENTS = ExtraField(
    "attachments",
    "array<struct<name: string, contentType: string, size: bigint>>",
    pa.list_(pa.struct([("name", pa.string()), ("contentType", pa.string()), ("size", pa.int64())])),
    attachments,
)


def decode_message(data: bytes | None, with_body: bool = True, extra: tuple[ExtraField, ...] = ()) -> tuple:
    """Decode one raw message into the raw fields of RAW_FIELDS and the `extra`
    ones. Without `with_body` the MIME parts are read only where no other field
    has text, because a message with a body alone is a message too.

    Never raises: a message that cannot be decoded comes back with every
    field None and a reason in `error`.
    """
    if data is None:
        return (None,) * 8 + ("no content",) + (None,) * len(extra)
    try:
        headers, body = split_header_block(data)
        subject = _first(headers, b"subject")
        subject = None if subject is None else decode_encoded_words(subject)
        message_id, sender = _first(headers, b"message-id"), _first(headers, b"from")
        recipients = [_joined(headers, name) for name in (b"to", b"cc", b"bcc")]
        with_body = with_body or not any((v or "").strip(" ,\t\r\n\v\f") for v in (sender, *recipients)) and not (subject or "").strip()
        fields = (
            message_id,
            subject,
            decode_body(headers, body) if with_body else None,
            sender,
            _first(headers, b"sender"),
            *recipients,
        )
        return (*map(_valid, fields), None, *(f.read(headers, body) for f in extra))
    except Exception as exc:  # any malformed input is one failed file
        return (None,) * 8 + (f"undecodable message: {type(exc).__name__}: {exc}",) + (None,) * len(extra)


def _attached_contents(headers, body: bytes | None) -> list[bytes]:
    """The messages attached to a message itself, with the transfer encoding undone."""
    kind = email.message.Message.get_content_type
    return [p.get_payload(decode=True) or b"" for p in _parse(headers, body).walk() if kind(p) == "message/rfc822"]


_CONTENTS = ExtraField("contents", "array<binary>", pa.list_(pa.binary()), _attached_contents)


def attached_messages(headers, body: bytes | None) -> list[dict]:
    """All messages attached to a message, also those inside attached ones, in the
    order in which they begin: their RAW_FIELDS, depth (1 for the message's own),
    and `last`, the place in this list of the last message inside."""
    found, outer = [], []
    waiting = [(content, -1) for content in reversed(_attached_contents(headers, body))]
    while waiting:
        content, around = waiting.pop()
        *fields, inside = decode_message(content, extra=(_CONTENTS,))
        waiting += [(c, len(found)) for c in reversed(inside or [])]
        depth = found[around]["depth"] + 1 if around >= 0 else 1
        outer.append(around)
        found.append({"depth": depth, "last": len(found), **dict(zip(RAW_FIELDS, fields))})
    for place in range(len(found) - 1, -1, -1):
        if outer[place] >= 0:
            found[outer[place]]["last"] = max(found[outer[place]]["last"], found[place]["last"])
    return found


ATTACHED_MESSAGES = ExtraField(
    "attached_messages",
    f"array<struct<depth: int, last: int, {', '.join(f'{name}: string' for name in RAW_FIELDS)}>>",
    pa.list_(pa.struct([("depth", pa.int32()), ("last", pa.int32()), *((name, pa.string()) for name in RAW_FIELDS)])),
    attached_messages,
)
