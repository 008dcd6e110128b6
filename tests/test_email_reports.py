"""Reports over the email table agree with DuckDB statements of the same question."""

from __future__ import annotations

import pytest

from mailframe.operators import corpus, recipients
from mailframe.plans import catalog
from tests.conftest import canonical_rows, data_dir, duckdb_rows

CASES = {
    "recipient_occurrences": recipients.RECIPIENT_OCCURRENCES_SQL,
    "recipient_scores": recipients.RECIPIENT_SCORES_SQL,
    "recipient_total_scores": recipients.RECIPIENT_TOTAL_SCORES_SQL,
    "top_recipients": recipients.TOP_RECIPIENTS_SQL,
    "recipient_type_counts": recipients.RECIPIENT_TYPE_COUNTS_SQL,
    "recipients_per_email_histogram": recipients.RECIPIENTS_PER_EMAIL_HISTOGRAM_SQL,
    "broadcast_emails": recipients.BROADCAST_EMAILS_SQL,
    "self_addressed_emails": recipients.SELF_ADDRESSED_EMAILS_SQL,
    "sender_recipient_edges": recipients.SENDER_RECIPIENT_EDGES_SQL,
    "top_sender_recipient_pairs": recipients.TOP_SENDER_RECIPIENT_PAIRS_SQL,
    "top_recipients_per_sender": recipients.TOP_RECIPIENTS_PER_SENDER_SQL,
    "mutual_correspondents": recipients.MUTUAL_CORRESPONDENTS_SQL,
    "recipient_domain_counts": recipients.RECIPIENT_DOMAIN_COUNTS_SQL,
    "top_recipient_mailboxes": recipients.TOP_RECIPIENT_MAILBOXES_SQL,
    "sender_domain_counts": recipients.SENDER_DOMAIN_COUNTS_SQL,
    "sender_reach": recipients.SENDER_REACH_SQL,
    "body_word_counts": corpus.BODY_WORD_COUNTS_SQL,
    "average_body_length": corpus.AVERAGE_BODY_LENGTH_SQL,
    "body_length_histogram": corpus.BODY_LENGTH_HISTOGRAM_SQL,
    "avg_body_length_by_sender": corpus.AVG_BODY_LENGTH_BY_SENDER_SQL,
    "top_senders": corpus.TOP_SENDERS_SQL,
    "top_subjects": corpus.TOP_SUBJECTS_SQL,
    "subject_threads": corpus.SUBJECT_THREADS_SQL,
    "top_body_terms": corpus.TOP_BODY_TERMS_SQL,
    "body_term_document_frequency": corpus.BODY_TERM_DOCUMENT_FREQUENCY_SQL,
    "distinct_emails": corpus.DISTINCT_EMAILS_SQL,
    "duplicate_message_ids": corpus.DUPLICATE_MESSAGE_IDS_SQL,
    "email_field_profile": corpus.EMAIL_FIELD_PROFILE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(catalog, name)(spark, tables)
    cols, expected = duckdb_rows(tables, CASES[name])
    assert df.columns == cols
    got = df.collect()
    assert canonical_rows(got) == canonical_rows(expected)


def test_fingerprint_separates_nulls_and_positions(spark):
    from mailframe.operators.corpus import content_fingerprint
    from mailframe.schema import EMAIL_SCHEMA

    rows = [
        ("x", None, "b", "f", [("a", None)]),
        (None, "x", "b", "f", [("a", None)]),
        ("x", None, "b", "f", [(None, "a")]),
        ("x", None, "b", "f", [("a", None), ("c", "To")]),
        ("x", None, "b", "f", [("a", None)]),
    ]
    df = spark.createDataFrame(rows, EMAIL_SCHEMA)
    fps = [r.fp for r in df.select(content_fingerprint(*df.columns).alias("fp")).collect()]
    assert len(set(fps[:4])) == 4
    assert fps[0] == fps[4]


def test_address_folding(spark):
    from mailframe.functions import address_domain, address_mailbox

    values = [
        ("Ann Lee <Ann.Lee@Example.COM>",),
        ("ann.lee@example.com",),
        ("'ANN.LEE@EXAMPLE.COM'",),
        (' "a@b.org" ',),
        ("Ann Lee",),
        ("/O=ORG/OU=NA/CN=ALEE",),
        ("x <first@a.com> <second@b.com>",),
        ("<>",),
        (None,),
    ]
    rows = spark.createDataFrame(values, "a string").select(
        address_mailbox("a").alias("m"), address_domain(address_mailbox("a")).alias("d")
    ).collect()
    assert [(r.m, r.d) for r in rows] == [
        ("ann.lee@example.com", "example.com"),
        ("ann.lee@example.com", "example.com"),
        ("ann.lee@example.com", "example.com"),
        ("a@b.org", "b.org"),
        (None, None),
        (None, None),
        ("second@b.com", "b.com"),
        (None, None),
        (None, None),
    ]
