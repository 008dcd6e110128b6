"""Personal data in texts. All names, numbers and addresses are made up for the
tests; the card and account numbers only pass their checksums."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailframe.llm import personal, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4000 0012 3456 7899"


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    """The certain kinds by their patterns alone."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    fits = {
        "email": lambda s: True,
        "ip": lambda s: all(int(part) <= 255 for part in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s)),
        "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits[k](m[0])]


def found(text, kinds=PATTERNS):
    return [(s["kind"], s["start"], s["end"]) for s in personal.find_personal_data(text) if s["kind"] in kinds]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", "b.c", ".", "-", " ", "+", "(", "%", "é", "1", "255", "0256", "4111111111111111", CARD]), max_size=14))
def test_certain_kinds_follow_their_patterns(parts):
    text = "".join(parts)
    assert found(text) == plain_spans(text)


def test_checksums_and_context():
    text = f"Zoë's card {CARD}, or 4000 0012 3456 7890. IBAN GB82 WEST 1234 5698 7654 32 today, GB83WEST12345698765432."
    spans = personal.find_personal_data(text)
    assert [text[s["start"] : s["end"]] for s in spans] == [CARD, "GB82 WEST 1234 5698 7654 32"]
    assert found("call me: 555 010 9999", ["local_phone"]) and not found("part 555 010 9999", ["local_phone"])
    assert found("Social security 219-09-9999", ["ssn"]) and not found("code 219-09-9999", ["ssn"])
    assert not found("phone +1 555 010 9999", ["local_phone"])
    score = lambda t: personal.find_personal_data(t)[0]["score"]
    assert score("server 10.0.0.1") > score("see 10.0.0.1") > score("version 10.0.0.1")


def test_long_texts_take_time_in_proportion():
    long = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "+1(" * 130_000, "a@" * 200_000, "@b.c" * 100_000, "GB82 " * 80_000]
    for text in long:
        personal.find_personal_data(text)


def test_redaction():
    clean = lambda t: personal.redact(t, personal.find_personal_data(t))
    assert clean(f"to ann@example.org or +1 555 010 9999, {CARD}.") == "to <email> or <phone>, <card>."
    assert clean("") == "" and clean("nothing here") == "nothing here"


def test_personal_data_query(spark, scratch_dir):
    texts = [None, "", "ann@example.org", "é " * 30_000 + f"10.0.0.1 {CARD}", "ann@example.org"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "ann@example.org", "clash"), (2, texts[2], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    expected = []
    for i, text, _ in rows:
        spans = plain_spans(text or "")
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        expected.append((i, *(sum(k == kind for k, _, _ in spans) for kind in PATTERNS), hashlib.sha256(listed.encode()).hexdigest(), listed))
    got = queries.personal_data(spark, scratch_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    cleaned = [r[0] for r in table.select(personal.redacted(F.col("text"))).collect()]
    assert sorted(map(str, cleaned))[:3] == ["", "<email>", "<email>"] and None in cleaned
    assert personal.personal_data(table.limit(0)).collect() == []
