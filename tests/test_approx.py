"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from mailframe.operators import approx, recipients
from mailframe.plans import catalog
from mailframe.schema import EMAIL_SCHEMA
from tests.conftest import canonical_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_recipients_within_two_percent(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/emails.parquet", columns=["recipients"]).to_pylist()
    exact = len({r["emailAddress"] for row in rows for r in row["recipients"] if r["emailAddress"] is not None})
    (got,) = catalog.approx_distinct_recipients(spark, data_dir(scale)).collect()
    assert abs(got.distinct_recipients - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, scale):
    counts = sorted(r.word_count for r in catalog.body_word_counts(spark, data_dir(scale)).collect() if r.word_count is not None)
    n = len(counts)
    for row in catalog.approx_body_length_quantiles(spark, data_dir(scale)).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.word_count]
        assert ranks and min(abs(r - row.quantile * n) for r in ranks) <= 0.01 * n + 1


def test_quantiles_of_empty_table_are_null(spark):
    empty = spark.createDataFrame([], EMAIL_SCHEMA)
    rows = approx.approx_body_length_quantiles(empty).collect()
    assert [(r.quantile, r.word_count) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_approx_top_matches_exact_top_without_nulls(spark):
    tables = data_dir("sf0.01")
    emails = spark.read.parquet(f"{tables}/emails.parquet")
    exact = recipients.recipient_total_scores(emails).where("recipient is not null")
    want = exact.orderBy(exact.totalScore.desc(), exact.recipient.asc()).limit(100)
    assert canonical_rows(approx.approx_top_recipients(emails).collect()) == canonical_rows(want.collect())


def test_top_recipients_with_a_small_sketch(spark):
    # Addresses made up for the test: few busy ones among very many others, and then even ones.
    busy = [(None, None, None, "s", [(f"b{k}@x", "To"), (f"b{k}@x", "Cc"), (None, "To")]) for k in range(5) for _ in range(400 + k)]
    rare = [(None, None, None, "s", [(f"r{k}@x", "Bcc"), (f"q{k}@x", "other")]) for k in range(3000)]
    for rows, want in ((busy + rare, [(f"b{k}@x", 1.5 * (400 + k)) for k in (4, 3, 2)]), (rare, [(a, 0.5) for a in sorted(f"r{k}@x" for k in range(3000))[:3]])):
        got = approx.approx_top_recipients(spark.createDataFrame(rows, EMAIL_SCHEMA), 3, tracked=64).collect()
        assert [tuple(r) for r in got] == want
    assert approx.approx_top_recipients(spark.createDataFrame([], EMAIL_SCHEMA)).count() == 0
