"""Whitening and hard negatives against plain numpy versions, on vectors made up
for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailframe.llm import negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, place string"
NAN, INF = float("nan"), float("inf")


def embeddings(spark, seed, count=400, size=6):
    """A table of clustered vectors with odd rows and a column whose name the
    operators use themselves, and its usable rows as (vec_id, vector, label)."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    values = (centres[rng.integers(4, size=count)] + 0.3 * rng.normal(size=(count, size))).astype(np.float32)
    values[count // 2 :: 2] = values[7]  # one vector under many ids
    values[200] = 0
    good = [(i, v.tolist(), int(rng.integers(3)), "x") for i, v in enumerate(values)]
    odd = [None, [], [None] * size, [NAN] + [1.0] * (size - 1), [INF] * size, [1.0] * (size + 1)]
    rows = good + [(1000 + 100 * i, v, 1, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), [row[:3] for row in good]


def test_whitened_vectors_far_from_zero(spark):
    table, rows = embeddings(spark, 1)
    far = vectors.in_steps(table, 64).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    got = {(r.vec_id, r.component): r for r in whitening.whitened_components(far).collect()}
    steps = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    away = fitted - sums / n
    variances, directions = np.linalg.eigh(away.T @ away / n)
    assert len(got) == len(rows) * len(variances)
    for component, at in enumerate(np.argsort(-variances), 1):
        expected = (steps - sums / n) @ directions[:, at] / np.sqrt(variances[at])
        found = np.array([got[i, component].whitened for i, _, _ in rows])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-8)
        assert np.isclose(got[0, component].explained, variances[at] / variances.sum())
    assert all(got[i, 1].deviation == ((n * x - sums) ** 2).sum() for (i, _, _), x in zip(rows, steps))
    assert {r.n for r in got.values()} == {n} and max(r.identity_error for r in got.values()) < 1e-9


@pytest.mark.parametrize("size, count", [(1, 9), (7, 200), (12, 5), (40, 300)])
def test_components_of_a_covariance(size, count):
    rows = np.random.default_rng(size).normal(size=(count, size)) * np.logspace(0, -5, size)
    covariance = np.cov(rows.T, bias=True).reshape(size, size)
    variances, components = whitening.principal_components(covariance)
    assert len(variances) == min(size, count - 1) and (np.diff(variances) <= 0).all()
    assert np.allclose(components.T @ components, np.eye(len(variances)), atol=1e-12)
    assert np.allclose((components * variances) @ components.T, covariance, atol=1e-14)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [3, 4]), (None, [3, 4])], "vec_id long, vector array<long>")
    model = whitening.fit(same, keep=2)
    assert [tuple(r) for r in whitening.whiten(same, model).orderBy("vec_id").collect()] == [(None, [], 0), (1, [], 0)]
    assert whitening.whitened_components(same).collect() == whitening.whitened_components(same.limit(0)).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [2**30]), (2, [-(2**30)]), (3, [0]), (4, [1])], "vec_id long, vector array<long>")
    model = whitening.fit(rows, keep=1)
    got = {r.vec_id: r.deviation for r in whitening.whiten(rows, model).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 9}


def expected_negatives(ids, labels, steps, every):
    found = []
    for i in np.flatnonzero(ids % every == 0):
        scores = steps @ steps[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(ids[i], ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(near[:10], 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives(spark):
    table, rows = embeddings(spark, 2)
    ids, labels = np.array([i for i, _, _ in rows]), np.array([label for _, _, label in rows])
    steps = np.floor(np.array([v for _, v, _ in rows]) * 256).astype(np.int64)
    got = negatives.hard_negatives(vectors.in_steps(table, 256), F.col("vec_id") % 100 == 0).collect()
    assert got and sorted(map(tuple, got)) == expected_negatives(ids, labels, steps, 100)


def test_hard_negatives_in_several_passes_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_PER_PASS", 16)
    rng = np.random.default_rng(5)
    steps, labels = rng.integers(-9, 10, size=(300, 4)), rng.integers(2, size=300)
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, steps))]
    odd = [(None, 1, [1] * 4), (900, None, [1] * 4), (901, 1, None), (902, 1, [2**40] * 4)]
    table = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, label int, vector array<long>")
    got = negatives.hard_negatives(table, F.col("vec_id") % 6 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(np.arange(300), labels, steps, 6)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 6 == 0).collect() == []


def test_walks_end_before_the_last_candidate(monkeypatch):
    monkeypatch.setattr(negatives, "STRIDE", 50)
    rng = np.random.default_rng(6)
    directions = np.repeat(np.eye(8) * 500, 250, axis=0) + rng.normal(scale=20, size=(2000, 8))
    rows = {"ids": np.arange(2000), "labels": np.zeros(2000, int), "vectors": directions.astype(np.int64)}
    anchors = {name: values[::20] for name, values in rows.items()}
    every = (100, 1)
    best = negatives.Best(100, negatives.Wanted(5, True, np.full(every, -(2**62)), np.full(every, 2**62)))
    compared = negatives.walk(negatives.cluster_anchors(anchors["vectors"].astype(float)), anchors, rows, best)
    assert compared < 100 * 2000 / 2
    for anchor in range(100):
        scores = rows["vectors"] @ anchors["vectors"][anchor]
        order = [i for i in np.lexsort((rows["ids"], -scores)) if i != anchor * 20][:5]
        assert best.rows[best.rows[:, 0] == anchor][:, 3].tolist() == order
