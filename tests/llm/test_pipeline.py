"""The cleaning pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from mailframe import session

COLUMNS = "doc_id long, text string, lang string, n_chars long, keep string, component_id string, words string, score string"
# Names that the stages use or used themselves.
COLUMNS += ", _row string, _lines_kept string, row string, Lines_Kept string"
SHARED = "This footer stands below a great many documents of the table."


def tables(spark, folder, documents):
    rows = [(i, t, None, None if t is None else len(t), "k", "c", "w", None, "r", "l", "R", "L") for i, t in documents]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    # An invented insult marks the toxic documents.
    labels = [(i, 1, int("snotwort" in (t or ""))) for i, t in documents]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"item{k}" for k in range(14))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    prose = [" ".join(word() for _ in range(60)) for _ in range(120)]
    item = " ".join(f"item{k}" for k in range(14))
    documents = [(i, f"{t}\n{SHARED}" if i < 20 else t) for i, t in enumerate(prose)]
    documents += [(200 + i, f"{t} snotwort {word()}") for i, t in enumerate(prose[:0] + [" ".join(word() for _ in range(50)) for _ in range(40)])]
    documents += [(300, prose[50]), (301, prose[50].upper()), (302, f"{prose[3][:200]} {word()} {item} {word()}"), (303, None), (303, None), (304, "")]
    folder, _ = tables(spark, f"{scratch_dir}/t", documents)

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        if number < 4:
            assert [tuple(r) for r in docs.select("_row", "_lines_kept", "row", "lines_kept").distinct().collect()] == [("r", "l", "R", "L")]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(120)) | {300, 301, 302, 303, 304}
    assert kept[1] == kept[0]
    texts = {r.doc_id: (r.text, r.n_chars) for r in spark.read.parquet(f"{scratch_dir}/1").collect()}
    assert [i for i in range(20) if SHARED in texts[i][0]] == [19]
    assert all(text is None or len(text) == n_chars for text, n_chars in texts.values())
    assert kept[2] == kept[1] - {300, 301, 304}
    assert spark.read.parquet(f"{scratch_dir}/2").count() == len(kept[2])
    assert kept[3] == kept[2] - {302}
    assert kept[4] == kept[3]


def test_near_copies_without_an_id_are_not_lost(spark):
    rows = [(None, "one text without an id"), (None, "one text without an id"), (None, None), (1, "a b c d"), (2, "A b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_texts_that_share_an_id_or_have_none_are_compared(spark):
    rows = [(7, "first source has this text"), (7, "another source has other words here"), (8, "First source has this text"),
            (None, "no id on this text"), (None, "No ID on this text"), (None, "Another source has other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == [(0, "no id on this text"), (7, "another source has other words here"), (7, "first source has this text")]


def test_benchmark_passages_are_found_by_id_and_text(spark, scratch_dir):
    folder, item = tables(spark, f"{scratch_dir}/t", [])
    rows = [(None, f"so {item} it is"), (None, "clean without an id"), (1, item), (1, "clean with a shared id"), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_an_empty_table_goes_through(spark, scratch_dir):
    folder, _ = tables(spark, f"{scratch_dir}/t", [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_a_run_leaves_its_result_only(spark, scratch_dir, monkeypatch):
    folder, _ = tables(spark, f"{scratch_dir}/t", [(i, f"text number {i} of a few") for i in range(9)])
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: f"{scratch_dir}/shared")
    packed = corpus_pipeline.run(spark, folder)
    (run,) = os.listdir(f"{scratch_dir}/shared")
    assert os.listdir(f"{scratch_dir}/shared/{run}") == ["4"] and packed.count() == 9
