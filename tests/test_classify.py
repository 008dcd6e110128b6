"""The sent-mail classifier meets its accuracy on held-out mailbox items."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mailframe.plans import catalog
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    rows = catalog.folder_classifier(spark, data_dir(scale)).collect()
    assert rows and all(r.item_id % 5 == 0 for r in rows)
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    sent = [r for r in rows if r.label == 1]
    assert accuracy >= 0.9
    assert sent and sum(r.predicted == 1 for r in sent) / len(sent) >= 0.8


def test_items_are_scored_after_counts_were_taken_in_the_session(spark):
    counts = Observation("rows")
    spark.range(5).observe(counts, F.count(F.lit(1)).alias("n")).collect()
    assert counts.get == {"n": 5}
    catalog.folder_classifier(spark, data_dir("sf0.01")).write.format("noop").mode("overwrite").save()
