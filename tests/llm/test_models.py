"""Classifiers by held-out accuracy, nearest neighbours by recall, packing and
chat formatting by exact round trips, on rows made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mailframe.llm import chat, neighbours, packing, quality, queries, toxicity

SYLLABLES = "ka lo mi ne ru ta vo shi".split()


def prose(rng, words=80):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def test_toxicity_learns_from_positives_and_unlabelled_texts(spark):
    rng = random.Random(1)
    bad = ["grumbleflop", "snotwort", "blatherpig"]  # invented insults
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        words = prose(rng, rng.choice([5, 80, 600])).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(bad).upper() + "!"
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_from_tables(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = toxicity.score_texts(pa.array([t for _, t, _ in rows] + ["", None]), model)
    held_out = [(s >= 0.3) == bool(t) for s, (i, _, t) in zip(scores, rows) if i >= 600]
    assert np.mean(held_out) > 0.97
    assert (scores[-2:] < 0.3).all()


def test_toxicity_scores_do_not_depend_on_the_batch(monkeypatch):
    model = toxicity.ToxicityModel(toxicity._buckets(toxicity.word_hashes(np.frombuffer(b"snotwort", np.uint8))[0]), np.array([5.0]), -3.0)
    texts = ["fine words", "a Snotwort, snotwort", None, "", "x " * 3000 + "snotwort"]
    alone = [toxicity.score_texts(pa.array([t], pa.string()), model)[0] for t in texts]
    assert np.allclose(toxicity.score_texts(pa.array(texts), model), alone)
    assert [a > 0.5 for a in alone] == [False, True, False, False, True]


def test_models_without_examples_score_everything(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    texts = pa.array(["a text", None, ""])
    assert len(set(toxicity.score_texts(texts, toxicity.train_from_tables(docs, none)))) == 1
    assert (quality.score_texts(texts, quality.fit_from_tables(docs, none)) == 0).all()


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    spoil = [str.upper, lambda t: t.replace(" ", "### "), lambda t: " ".join([t.split()[0]] * 60)]
    rows = [(i, rng.choice(spoil)(prose(rng)) if i % 4 == 0 else prose(rng), int(i % 4 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_from_tables(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "quality"))
    scored = table.where("doc_id >= 400").select("quality", quality.quality(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97


def test_risk_never_rewards_calling_everything_toxic():
    # Few positives with many features of their own, as in small tables.
    rng = np.random.default_rng(3)
    common, marks = np.arange(40), np.arange(1000, 1030)
    positives = [np.union1d(rng.choice(common, 20), rng.choice(marks, 9)) for _ in range(30)]
    unlabelled = [np.union1d(rng.choice(common, 20), [5000 + i]) for i in range(400)] + positives
    model = toxicity.train(positives, unlabelled, prior=0.1)
    score = lambda words: 1 / (1 + np.exp(-model.bias - model.weights[np.isin(model.buckets, words)].sum()))
    assert max(score(u) for u in unlabelled[:400]) < 0.3 < min(score(p) for p in positives)


def test_repeated_ids_do_not_enlarge_the_training_samples(spark, monkeypatch):
    rows = [(7, f"text {i}", 1) for i in range(500)] + [(i, "other text", i % 2) for i in range(20, 60)] + [(None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("toxic", F.col("quality"))
    sizes = []
    monkeypatch.setattr(toxicity, "train", lambda p, u, prior: sizes.append((len(p), len(u))))
    monkeypatch.setattr(quality, "fit", lambda shares, labels: sizes.append(len(labels)))
    toxicity.train_from_tables(table, table, max_positives=10, max_unlabelled=15)
    quality.fit_from_tables(table, table, max_labelled=10)
    assert sizes[0][0] <= 10 and sizes[0][1] <= 15 and sizes[1] <= 20


def test_votes_agree_with_all_neighbours():
    rng = random.Random(9)
    texts = [prose(rng) if i % 2 else prose(rng).upper() for i in range(60)]
    labels = np.array([i % 2 for i in range(60)])
    model = quality.fit(quality.term_shares(pa.array(texts)), labels)
    asked = pa.array([prose(rng), prose(rng).upper(), "", None])
    vectors = quality._unit(quality.term_shares(asked) @ model.projection)
    for vector, score in zip(vectors, quality.score_texts(asked, model)):
        cosines = np.array([float(vector @ other) for other in model.vectors])
        nearest = np.argsort(-cosines)[: quality.NEIGHBOURS]
        votes = np.maximum(cosines[nearest], 0)
        assert np.isclose(score, (votes * labels[nearest]).sum() / votes.sum() if votes.sum() else 0, atol=1e-5)


def test_scored_documents_without_an_id_are_not_held_out(spark, scratch_dir):
    rows = [(i, "some text", 1, 0) for i in range(30)] + [(None, "text", 1, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(f"{scratch_dir}/documents.parquet")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    for query, folds, held, least in ((queries.document_quality, 3, 1, 0.5), (queries.document_toxicity, 4, 2, 0.3)):
        for r in query(spark, scratch_dir).collect():
            assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == held)
            assert r.predicted == int(r.score >= least)


def test_nearest_vectors_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16)).astype(np.float32)
    vectors[500:900] = vectors[500]  # one vector under many ids
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 2000, 50))
    hits = 0
    for q, found in got.items():
        far = np.linalg.norm(vectors.astype(float) - vectors[q].astype(float), axis=1)
        far[q] = np.inf
        true = np.lexsort((np.arange(2000), far))[:10]
        hits += len(set(true) & {v for v, _ in found.values()})
        assert sorted(found) == list(range(1, 11))
        assert all(abs(far[v] - s) < 1e-9 for v, s in found.values())
        if 500 <= q < 900:
            assert [found[k][0] for k in sorted(found)] == [i for i in range(500, 511) if i != q][:10]
    assert hits / (10 * len(got)) >= 0.9


def test_nearest_vectors_in_clusters_far_apart():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 32)) * 100
    vectors = (centres[rng.integers(12, size=4096)] + rng.normal(size=(4096, 32))).astype(np.float32)
    queries = vectors[::20]
    found, _ = neighbours.beam_search(queries, vectors, *neighbours.build_graph(vectors))
    far = np.linalg.norm(queries[:, None].astype(float) - vectors[None], axis=2)
    true = np.argsort(far, axis=1)[:, :11]
    assert np.mean([len(set(a) & set(b[:11])) / 11 for a, b in zip(true, found)]) >= 0.95


def test_nearest_vectors_far_from_the_origin_keep_double_precision(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 600)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PASS", 9)
    vectors = np.random.default_rng(5).normal(size=(1500, 12)) + 1e7
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits, rows = 0, neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=5).collect()
    for q in range(0, 1500, 50):
        far = np.linalg.norm(vectors - vectors[q], axis=1)
        far[q] = np.inf
        own = {r.vec_id: r.score for r in rows if r.query_id == q}
        assert len(own) == 5 and all(abs(far[v] - s) < 1e-12 for v, s in own.items())
        hits += len(set(np.argsort(far)[:5]) & set(own))
    assert hits >= 0.9 * len(rows)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_packing_covers_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "PIECES_PER_TASK", 40)
    tokenizer_json = packing.read_tokenizer()
    tokenizer, rng = Tokenizer.from_str(tokenizer_json), random.Random(4)
    texts = [prose(rng, rng.choice([3, 30, 200])) for _ in range(150)]
    texts += [None, "", " \n", "It's 'LL <|endoftext|> a|b | É ẍ H̱ Σ\x1cx", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id = 7")), tokenizer_json, sequence_tokens=256).collect()
    want = []
    for doc_id, text in [*enumerate(texts), (7, texts[7])]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(doc_id, k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())) for k in range(0, len(ids), 256)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(w[3] for w in want) / 256 + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_json).count() == 0


def test_chats_read_back_from_every_layout(spark):
    # Made-up turns, some with the format's own control strings.
    hard = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|> \\ <|", "line\nline", "", None]
    turns = [(n, ("user", "assistant")[k % 2], t) for n in (1, 2) for k, t in enumerate(hard)]
    by_turn = spark.createDataFrame([(n, k % 5, r, t, 0) for k, (n, r, t) in enumerate(turns)], "conv_id long, turn int, role string, text string, turns int")
    listed = spark.createDataFrame([(1, [(r, t) for n, r, t in turns if n == 1]), (3, None)], "conv_id long, messages array<struct<role string, content string>>")
    paired = spark.createDataFrame([(4, "Add", "1 2", "3"), (5, None, None, None)], "conv_id long, instruction string, input string, output string")
    odd_role = spark.createDataFrame([(6, 1, "a\\n\nb<|", "x"), (6, None, None, "first")], "conv_id long, turn int, role string, text string")
    got = {}
    for table in (by_turn, listed, paired, odd_role):
        written = chat.format_chats(chat.canonical_turns(table))
        for r in written.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect():
            got[table is listed, r.conv_id] = ([tuple(t) for t in r.turns], r.loss)
    want = [(r, t or "") for n, r, t in turns if n == 1]
    loss = "".join(t for r, t in want if r == "assistant")
    assert got[False, 1] == got[False, 2] == got[True, 1] == (want, loss)
    assert got[True, 3] == ([], "")
    assert got[False, 4] == ([("user", "Add\n\n1 2"), ("assistant", "3")], "3")
    assert got[False, 5] == ([("user", ""), ("assistant", "")], "")
    assert got[False, 6] == ([("", "first"), ("a\\n\nb<|", "x")], "")
