"""Physical plans: the ranking and average jobs read one column, run no
Python, rank with a per-task top-k, and per-sender ranking limits groups
before its shuffle."""

from __future__ import annotations

import re

from mailframe.operators import corpus, recipients
from mailframe.plans import catalog
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:,|$| )", plan)


def test_average_reads_only_the_body_and_runs_no_python(spark):
    plan = plan_of(corpus.average_body_length(catalog.read_emails(spark, data_dir("sf0.01"))))
    assert "Python" not in plan and "Arrow" not in plan
    assert read_schemas(plan) == ["struct<body:string>"]


def test_top_recipients_reads_recipients_only_and_uses_top_k(spark):
    plan = plan_of(recipients.top_recipients(catalog.read_emails(spark, data_dir("sf0.01")), 100))
    assert "Python" not in plan and "Arrow" not in plan
    assert "TakeOrderedAndProject" in plan
    assert all(s.startswith("struct<recipients:") for s in read_schemas(plan))


def test_per_sender_top_k_limits_groups_before_the_shuffle(spark):
    plan = plan_of(catalog.top_recipients_per_sender(spark, data_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2
