"""Personal data in texts: patterns propose spans, checksums confirm them and the
words around them adjust the score.

Emails, network addresses, payment cards and international phone numbers are
reported wherever they are well formed. Account numbers must pass their
checksum. National phone and social security numbers look like many other
numbers, so they are reported only where the words nearby speak for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The order in which kinds are listed, with the score of a confirmed span.
KINDS = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "ssn": 0.3}
# Kinds that are reported only from this score on.
DOUBTFUL = ("local_phone", "ssn")
MIN_SCORE = 0.5
CONTEXT_STEP = 0.3
# Code points before and after a span in which words count as near.
BEFORE, AFTER = 40, 20

_PHONE_WORDS = "phone telephone tel mobile cell call fax telefon handy telefono móvil teléfono téléphone portable"
# Words that speak for a kind, and words that speak against it.
RELATED = {
    "email": "email mail contact write correo courriel",
    "ip": "ip address host server client login adresse",
    "card": "card credit debit visa mastercard amex karte kreditkarte tarjeta carte",
    "phone": _PHONE_WORDS,
    "iban": "iban bank account konto cuenta compte",
    "local_phone": _PHONE_WORDS,
    "ssn": "ssn social security",
}
_NUMBERED = "order part serial tracking invoice isbn version release build"
CONTRARY = {"ip": _NUMBERED, "card": _NUMBERED, "local_phone": _NUMBERED, "ssn": _NUMBERED}
_RELATED, _CONTRARY = ({k: frozenset(v.split()) for k, v in words.items()} for words in (RELATED, CONTRARY))

# Characters in an international bank account number, by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}

_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
# Shorter runs of digits are no cards, and a run is never entered in its middle.
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?:%s)[0-9]{2}" % "|".join(IBAN_LENGTHS))
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])")
_SSN = re.compile(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]+")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


def luhn(digits: str) -> bool:
    """Whether a payment card number's last digit fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Going back from each host keeps long runs without one from being read
    # again at every character.
    last = 0
    for host in _EMAIL_HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        # Four numbers are an address, and a longer row of them is several.
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def _numbers(pattern: re.Pattern, text: str, fits) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        if fits(_NOT_DIGIT.sub("", m[0])):
            yield m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN_START.finditer(text):
        start, end, account = m.start(), m.start(), ""
        length = IBAN_LENGTHS[m[0][:2]]
        while len(account) < length and end < len(text):
            c = text[end]
            if c.isascii() and (c.isdigit() or c.isupper()):
                account += c
            elif c != " " or text[end - 1] == " ":
                break
            end += 1
        alone = not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
        if len(account) == length and alone and mod97(account):
            yield start, end


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = set(_WORD.findall(f"{text[max(0, start - BEFORE) : start]} {text[end : end + AFTER]}".lower()))
    step = bool(near & _RELATED[kind]) - bool(near & _CONTRARY.get(kind, frozenset()))
    return round(min(1.0, max(0.0, KINDS[kind] + CONTEXT_STEP * step)), 2)


def find_personal_data(text: str) -> list[dict]:
    """Spans of personal data by kind, as listed in KINDS, and then by start.

    Positions count code points and the end is exclusive. Spans of one kind do
    not overlap; a span of one kind may lie inside a span of another, but the
    doubtful kinds leave out what another kind explains.
    """
    found: list[tuple[str, int, int]] = []
    if "@" in text:
        found += [("email", *s) for s in _emails(text)]
    found += [("ip", *s) for s in _addresses(text)]
    found += [("card", *s) for s in _numbers(_CARD, text, lambda d: len(d) <= 19 and luhn(d))]
    if "+" in text:
        found += [("phone", *s) for s in _numbers(_PHONE, text, lambda d: 9 <= len(d) <= 15)]
    found += [("iban", *s) for s in _accounts(text)]
    sure = sorted((start, end) for _, start, end in found)
    starts, reach = [s for s, _ in sure], [0, *accumulate((e for _, e in sure), max)]
    spans = [{"kind": k, "start": s, "end": e, "score": _score(text, k, s, e)} for k, s, e in found]
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("ssn", _SSN)):
        for m in pattern.finditer(text):
            score = _score(text, kind, *m.span())
            # No surer span that starts before the end reaches past the start.
            if score >= MIN_SCORE and reach[bisect_left(starts, m.end())] <= m.start():
                spans.append({"kind": kind, "start": m.start(), "end": m.end(), "score": score})
    return spans


def redact(text: str, spans: list[dict]) -> str:
    """`text` with every span replaced by its kind in angle brackets; spans that
    overlap become one, named by the first."""
    parts, done, last = [], 0, 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= last:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = last = max(last, span["end"])
    return "".join([*parts, text[done:]])


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in `documents` (doc_id, text); other columns are ignored.

    One row per input row, in no order: doc_id and spans, an array of (kind,
    start, end, score) that is empty for texts without any, null and empty ones
    included. Repeated rows and ids stay as they are.
    """

    @F.arrow_udf(SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_personal_data(t.as_py() or "") for t in texts], _SPANS)

    return documents.select("doc_id", spans("text").alias("spans"))


def redacted(text: Column) -> Column:
    """A text column without the personal data in it; null stays null."""

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        read = (t.as_py() for t in texts)
        return pa.array([None if t is None else redact(t, find_personal_data(t)) for t in read], pa.string())

    return clean(text)
