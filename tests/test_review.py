"""Reports for reviewers, on messages made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mailframe.operators import review

TO = "array<struct<emailAddress string, recipientType string>>"
MAIL = f"source string, messageId string, subject string, body string, `from` string, recipients {TO}"


@pytest.mark.parametrize(
    ("body", "own"),
    [
        (None, None),
        ("", None),
        (" \t> all quoted\r\n>\r\n", None),
        ("Yes.\r\n> Lunch?\rNo > yes\n\n", "Yes.\nNo > yes"),
        ("Above\n -- ORIGINAL  message---\t\nbelow", "Above"),
        ("--Original Message--\nbelow", None),
        ("a\n-Original Message-\n-- Original Message -- x\n> -----Original Message-----\nb", "a\n-Original Message-\n-- Original Message -- x\nb"),
        (" x" + "\nline" * 20_000, " x" + "\nline" * 20_000),
    ],
)
def test_own_text(spark, body, own):
    row = review.authored(spark.createDataFrame([("/a", None, body)], "source string, entry string, body string")).first()
    words = lambda text: len((text or "").split())
    assert row.authored == own and row.authored_words == words(own and own.replace(" ", "_"))


def test_missing_messages(spark):
    at = lambda minute: datetime(2001, 5, 1, 8, minute, tzinfo=timezone.utc)
    index = spark.createDataFrame(
        [
            ("a", "Ann", at(9), "lost", ["first", "lost", "lost"]),
            ("b", "Bo", at(3), None, ["first", "lost"]),
            ("b", None, None, None, ["lost", "a"]),
            (None, "Cy", None, "filed", []),
            (None, "Cy", None, None, []),
        ],
        "messageId string, `from` string, sentAt timestamp, inReplyTo string, references array<string>",
    )
    items = spark.createDataFrame([(" <filed>\n",), ("",), (None,), ("<>",)], "internet_message_id string")
    got = {r.messageId: (r.mentions, r.answers, r.first_mention and r.first_mention.minute, r.senders) for r in review.missing_messages(index, items).collect()}
    assert got == {"lost": (3, 2, 3, ["Ann", "Bo"]), "first": (2, 0, 3, ["Ann", "Bo"])}


def test_one_copy_of_every_message(spark):
    to = [("x@y", "To")]
    rows = [
        ("/b", "<1>", "Plan", "a b\r\nc", "Ann", to),
        ("/a", " 1 ", "Plan ", "a b\nc\0", "Ann", [*to, ("z@y", "Bcc")]),
        ("/a", "1", "Plan", "ab c", "Ann", []),
        ("/c", "1", "plan", "a b c", "Ann", to),
        ("/c", "1", "Pla", "na b c", "Ann", to),
        ("/d", None, None, "", "Ann", to),
        ("box", " ", "", None, "Ann", []),
    ]
    emails = spark.createDataFrame(rows, MAIL)
    got = review.deduplicated(emails).collect()
    assert sorted((r.messageId or "", r.copies, r.sources) for r in got) == [
        ("", 2, ["/d", "box"]), ("1", 1, ["/c"]), ("1", 1, ["/c"]), ("1", 3, ["/a", "/b"])
    ]
    stored = {(r[2], r[3], r[4], tuple(r[5])) for r in rows}
    assert all((r.subject, r.body, r["from"], tuple(map(tuple, r.recipients))) in stored for r in got)
    assert review.deduplicated(emails.limit(0)).count() == 0


def test_ranked_search_agrees_with_a_plain_ranking(spark):
    texts = ["Gas price", "gas GAS pipeline price", "lunch", "", None, "price of lunch", "été, gas", "gas price"]
    rows = [(f"/{i % 7}", None if i < 7 else "e", None if i % 2 else "Gas", t) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "source string, entry string, subject string, body string")
    searches = ["gas price", "Lunch lunch?", "nothing here", "ÉTÉ", "?", "gas price"]
    found = review.ranked_search(messages, spark.createDataFrame([(s,) for s in searches], "search string"), n=3).collect()
    bags = [Counter((f"{s or ''} {t or ''}").lower().replace(",", "").split()) for _, _, s, t in rows]
    mean, want = sum(b.total() for b in bags) / len(bags), []
    for search in set(searches):
        terms = set(search.lower().replace("?", "").split())
        scores = []
        for (source, entry, _, _), bag in zip(rows, bags):
            score = 0.0
            for t in terms & set(bag):
                n = sum(t in b for b in bags)
                score += math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * bag[t] * 2.2 / (bag[t] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
            if terms & set(bag):
                scores.append((-round(score, 9), source, entry or ""))
        want += [(search, k, source, entry, -score) for k, (score, source, entry) in enumerate(sorted(scores)[:3], 1)]
    assert sorted((r.search, r["rank"], r.source, r.entry or "", round(r.score, 9)) for r in found) == sorted(want)
    assert review.ranked_search(messages.where(F.lit(False)), spark.createDataFrame([("gas",)], "search string")).count() == 0
