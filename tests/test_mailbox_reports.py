"""Mailbox walks and item rules agree with DuckDB statements of the same question."""

from __future__ import annotations

import pytest

from mailframe.operators import mailboxes
from mailframe.plans import catalog
from tests.conftest import canonical_rows, data_dir, duckdb_rows

TABLES = ("mailbox_folders", "mailbox_items", "mailbox_recipients")

CASES = {
    "mailbox_folder_paths": mailboxes.MAILBOX_FOLDER_PATHS_SQL,
    "orphan_mailbox_items": mailboxes.ORPHAN_MAILBOX_ITEMS_SQL,
    "mailbox_item_class_counts": mailboxes.MAILBOX_ITEM_CLASS_COUNTS_SQL,
    "mailbox_monthly_volume": mailboxes.MAILBOX_MONTHLY_VOLUME_SQL,
    "normalize_mailbox_items": mailboxes.NORMALIZE_MAILBOX_ITEMS_SQL,
    "mailbox_duplicate_messages": mailboxes.MAILBOX_DUPLICATE_MESSAGES_SQL,
    "mailbox_folder_counts": mailboxes.MAILBOX_FOLDER_COUNTS_SQL,
    "mailbox_recipient_lists": mailboxes.MAILBOX_RECIPIENT_LISTS_SQL,
    "ingest_mailboxes": mailboxes.INGEST_MAILBOXES_SQL,
    "mailbox_item_order": mailboxes.MAILBOX_ITEM_ORDER_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_mailbox_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(catalog, name)(spark, tables)
    cols, expected = duckdb_rows(tables, CASES[name], TABLES)
    assert df.columns == cols
    assert canonical_rows(df.collect()) == canonical_rows(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_order_matches_a_depth_first_walk(spark, scale):
    import pyarrow.parquet as pq

    tables = data_dir(scale)
    folders = pq.read_table(f"{tables}/mailbox_folders.parquet").to_pylist()
    items = pq.read_table(f"{tables}/mailbox_items.parquet").to_pylist()
    children, own, names = {}, {}, {}
    for f in folders:
        names[(f["mailbox"], f["folder_id"])] = f["display_name"] or ""
        children.setdefault((f["mailbox"], f["parent_id"]), []).append(f)
    for it in items:
        own.setdefault((it["mailbox"], it["folder_id"]), []).append(it)
    want = {}
    for root in [f for f in folders if f["parent_id"] is None]:
        box, rank = root["mailbox"], 0

        def visit(folder_id, path):
            nonlocal rank
            subs = sorted(children.get((box, folder_id), []), key=lambda f: (f["position"], f["folder_id"]))
            for sub in subs:
                name = names[(box, sub["folder_id"])]
                visit(sub["folder_id"], name if path is None else f"{path}/{name}")
            for it in sorted(own.get((box, folder_id), []), key=lambda i: (i["position"], i["item_id"])):
                rank += 1
                want[(box, it["item_id"])] = (path or "", rank)

        visit(root["folder_id"], None)
    got = {(r.mailbox, r.item_id): (r.folder_path, r.walk_rank) for r in catalog.mailbox_item_order(spark, tables).collect()}
    assert got == want


def test_folder_walks_end_and_take_few_rounds(spark, monkeypatch):
    chain = [("deep", 0, None, 0, "")] + [("deep", i, i - 1, 0, f"f{i}") for i in range(1, 1001)]
    circle = [("odd", 0, None, 0, ""), ("odd", 1, 0, 3, None), ("odd", 2, 4, 0, "x"), ("odd", 3, 2, 0, "y"), ("odd", 4, 3, 0, "z")]
    leading = [("odd", 5, 4, 0, "into the circle"), ("odd", 6, 6, 0, "own parent"), ("odd", 7, 99, 0, "lost"), ("odd", 1, 2, 0, "repeated id")]
    folders = spark.createDataFrame(chain + circle + leading, "mailbox string, folder_id long, parent_id long, position int, display_name string")
    rounds, cut = [], mailboxes.cut_lineage
    monkeypatch.setattr(mailboxes, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    got = {(r.mailbox, r.folder_id): r for r in mailboxes.reachable_folders(folders).collect()}
    assert len(rounds) <= 12
    assert sorted(f for box, f in got if box == "odd") == [0, 1] and got["odd", 1].path == ""
    last = got["deep", 1000]
    assert last.depth == 1000 and last.ancestors == list(range(1001)) and len(last.walk_key) == 1000
    assert last.path == "/".join(f"f{i}" for i in range(1, 1001)) and len(got) == 1003


def test_sequence_rank_splits_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from mailframe.operators.mailboxes import sequence_rank

    # One group holds most rows; ranks must still be 1..n in key order.
    rows = [("hot", i * 7 % 5003) for i in range(5003)] + [(f"g{j}", k) for j in range(40) for k in range(j + 1)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(13)
    got = {(r.g, r.k): r.rank for r in sequence_rank(df, "g", "k").collect()}
    want = {
        (r.g, r.k): r.rank
        for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()
    }
    assert got == want
