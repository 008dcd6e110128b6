"""Toxicity scores from non-negative positive-unlabelled learning.

Only some toxic documents are confirmed; everything else is unlabelled and
holds toxic text as well. The classifier is therefore trained on two samples,
confirmed toxic documents and unlabelled documents, with the risk estimator

    prior * loss(positives, +) + max(0, loss(unlabelled, -) - prior * loss(positives, -))

whose second term takes the toxic share out of the unlabelled sample and is
kept from going below zero, where a model would only be overfitting.

A document is the set of its words and of their beginnings, so one insult in a
very long text counts as much as in a short one, and new forms of a known one
count too. Words and beginnings whose share among the positives stands out
against the unlabelled sample become features; the linear model over them is
trained with numpy on the driver from bounded samples and then scores every
document in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.llm.texts import passes, pieces_of, text_bytes, word_hashes

HASH_BITS = 20
MAX_POSITIVES = 2048
MAX_UNLABELLED = 6144
# Bytes in the beginnings of longer words that are features as well.
BEGINNINGS = (6, 8)
# How many standard errors a word's share among the positives must lie above
# its share in the unlabelled sample.
MIN_Z = 3.0
# Pull of the weights towards zero. Without it, ever larger scores of the positives
# would make room for high scores of all others.
SHRINKAGE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word bucket; a text's score is the logistic function of
    `bias` plus the weights of the distinct feature buckets in it."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and beginnings in `data`, and where each word starts."""
    words, at = word_hashes(data)
    found = [(words, at)] + [word_hashes(data, most) for most in BEGINNINGS]
    return _buckets(np.concatenate([h for h, _ in found])), np.concatenate([a for _, a in found])


def word_buckets(text: Column) -> Column:
    """Distinct buckets of a whole text, as an array of ints."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def buckets(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = []
        for i in range(len(texts)):
            own = [np.unique(_features(p)[0]) for p in pieces_of(data[offsets[i] : offsets[i + 1]])]
            found.append(np.unique(np.concatenate(own)))
        flat = np.concatenate(found) if found else np.zeros(0, np.int32)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32)))

    return buckets(text)


def _without_copies(texts: list[np.ndarray], common: np.ndarray) -> list[np.ndarray]:
    """One text of each group of copies and near copies, told by the smallest
    buckets of their uncommon words. The words that copies share would
    otherwise pass for signs of their class."""
    kept = {}
    for words in texts:
        rare = words[~common[words]]
        kept.setdefault(tuple(rare[:2]) if len(rare) > 1 else words.tobytes(), words)
    return list(kept.values())


def train(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 1500) -> ToxicityModel:
    """Fit the model on the word buckets of both samples.

    `prior` is the share of toxic documents in the unlabelled sample. Without
    any positive or unlabelled document every text scores `prior`.
    """
    prior = float(min(max(prior, 1e-3), 0.999))
    constant = ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not positives or not unlabelled:
        return constant
    size = 1 << HASH_BITS
    common = np.bincount(np.concatenate(positives + unlabelled), minlength=size) > 0.005 * len(positives + unlabelled) + 8
    positives, unlabelled = _without_copies(positives, common), _without_copies(unlabelled, common)
    n_p, n_u = len(positives), len(unlabelled)
    share_p = np.bincount(np.concatenate(positives), minlength=size) / n_p
    share_u = np.bincount(np.concatenate(unlabelled), minlength=size) / n_u
    pooled = (share_p * n_p + share_u * n_u) / (n_p + n_u)
    # One more positive document in the variance keeps words that only a
    # couple of them hold from standing out.
    z = (share_p - share_u) / np.sqrt((pooled + 1 / n_p) * (1 / n_p + 1 / n_u))
    chosen = np.flatnonzero(z >= MIN_Z).astype(np.int32)
    if not len(chosen):
        return constant

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(chosen, t) for t in texts]).astype(np.float64)

    x_p, x_u = matrix(positives), matrix(unlabelled)
    w, b = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    logistic = lambda s: 1 / (1 + np.exp(-np.clip(s, -40, 40)))
    least, best = np.inf, (w, b)
    for step in range(1, steps + 1):
        s_p, s_u = x_p @ w + b, x_u @ w + b
        # Slopes of the logistic losses log(1 + exp(-s)) and log(1 + exp(s)).
        up_p, down_p, down_u = logistic(s_p) - 1, logistic(s_p), logistic(s_u)
        negative_risk = np.logaddexp(0, s_u).mean() - prior * np.logaddexp(0, s_p).mean()
        # Steps against a negative risk can run away from the best model.
        risk = prior * np.logaddexp(0, -s_p).mean() + max(0, negative_risk)
        if risk < least:
            least, best = risk, (w, b)
        negative = np.append(x_u.T @ down_u, down_u.sum()) / n_u - prior * np.append(x_p.T @ down_p, down_p.sum()) / n_p
        positive = prior * np.append(x_p.T @ up_p, up_p.sum()) / n_p
        slope = positive + negative if negative_risk >= 0 else -negative
        slope[:-1] += SHRINKAGE * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(chosen, best[0], float(best[1]))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Toxicity between 0 and 1 of every text, empty and null texts too."""
    data, offsets = text_bytes(texts)
    n, k = len(texts), len(model.buckets)
    raw = np.full(n, model.bias)
    if k:
        feature = np.full(1 << HASH_BITS, -1, np.int32)
        feature[model.buckets] = np.arange(k, dtype=np.int32)
        for first, last in passes(offsets):
            start = int(offsets[first])
            seen = []
            for piece in pieces_of(data[start : offsets[last]]):
                buckets, at = _features(piece)
                hit = feature[buckets]
                keep = hit >= 0
                owner = np.searchsorted(offsets, at[keep] + start, side="right") - 1
                seen.append(owner * k + hit[keep])
                start += len(piece)
            pairs = np.unique(np.concatenate(seen))
            raw += np.bincount(pairs // k, weights=model.weights[pairs % k], minlength=n)
    return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity score of a text column under a trained model."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)


def train_from_tables(
    documents: DataFrame,
    labels: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    Confirmed toxic documents are the positives and documents of any kind the
    unlabelled sample; both samples are bounded, and drawn by a hash of the
    id. The class prior is the toxic share of all labels.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    positives = known.where("toxic = 1").select("doc_id").distinct().orderBy(*by_hash).limit(max_positives)
    anyone = documents.select("doc_id").distinct().orderBy(*by_hash).limit(max_unlabelled)
    # Both id lists are bounded by their limits, so they fit a broadcast.
    drawn = positives.select("doc_id", F.lit(True).alias("positive")).unionByName(
        anyone.select("doc_id", F.lit(False).alias("positive"))
    )
    # An id may be on any number of rows; one text stands for it.
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id", "positive")
        .agg(F.min("text").alias("text"))
        .select("positive", word_buckets(F.col("text")).alias("buckets"))
        .toArrow()
    )
    flags = sample["positive"].to_pylist()
    sets = [x.values.to_numpy() for x in sample["buckets"]]
    return train(
        [s for s, f in zip(sets, flags) if f], [s for s, f in zip(sets, flags) if not f], prior or 0.0
    )
