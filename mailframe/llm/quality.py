"""Quality scores by nearest-neighbour voting among labelled documents.

A document becomes a latent-semantic vector: the shares of its byte trigrams
and of repeated words, weighted by how rare they are, and projected on the
leading singular directions of a labelled sample. Trigrams keep case, digits
and punctuation, which tell prose from shouting, symbol noise, tables and
loops in any language.

The labelled vectors are few (MAX_LABELLED per class) and go to every task.
Each task multiplies its documents' vectors with all of them, block by block,
so the neighbours are exact, and the most similar ones vote with their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.llm.texts import passes, pieces_of, text_bytes, word_hashes

TERMS = 2048
DIMENSIONS = 64
NEIGHBOURS = 15
MAX_LABELLED = 2048

# One digit stands for all, so that numbers do not fill up the term space.
_SYMBOL = np.arange(256, dtype=np.uint32)
_SYMBOL[48:58] = 48


@dataclass(frozen=True)
class QualityModel:
    """Term weights with the projection, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of TERMS hashed terms in every text."""
    data, offsets = text_bytes(texts)
    shares = np.zeros((len(texts), TERMS), np.float32)
    for first, last in passes(offsets):
        counts = np.zeros((last - first) * TERMS)
        ends = offsets[first + 1 : last + 1]
        start = int(offsets[first])
        for piece in pieces_of(data[start : offsets[last]]):
            symbols = _SYMBOL[piece]
            owner = np.searchsorted(ends, np.arange(start, start + len(piece)), side="right")
            code = (symbols[:-2] * np.uint32(65536) + symbols[1:-1] * np.uint32(256) + symbols[2:]) * np.uint32(2654435761)
            term = (code >> np.uint32(21)).astype(np.int64) + owner[:-2] * TERMS
            counts += np.bincount(term[owner[:-2] == owner[2:]], minlength=len(counts))
            # Term 0 counts words that repeat the one before them.
            words, at = word_hashes(piece)
            again = owner[at[1:]][(words[1:] == words[:-1]) & (owner[at[1:]] == owner[at[:-1]])]
            counts += np.bincount(again * TERMS, minlength=len(counts)) * 4.0
            start += len(piece)
        counts = counts.reshape(-1, TERMS)
        shares[first:last] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return shares


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(shares: np.ndarray, labels: np.ndarray) -> QualityModel:
    """The latent space of labelled term shares, and their vectors in it."""
    if not len(shares):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    rarity = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 0.3
    weighted = shares * rarity
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return QualityModel(projection, _unit(shares @ projection), labels.astype(np.float32))


def score_texts(texts: pa.Array, model: QualityModel, block: int = 512) -> np.ndarray:
    """Quality between 0 and 1 of every text. A text without any neighbour of
    positive similarity, such as an empty one, scores 0."""
    scores = np.zeros(len(texts))
    k = min(NEIGHBOURS, len(model.labels))
    for start in range(0, len(texts) if k else 0, block):
        vectors = _unit(term_shares(texts.slice(start, block)) @ model.projection)
        cosines = vectors @ model.vectors.T
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0)
        total = votes.sum(axis=1)
        scores[start : start + block] = (votes * model.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
    return np.clip(scores, 0, 1)


def quality(text: Column, model: QualityModel) -> Column:
    """Quality score of a text column under a fitted model."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)


def fit_from_tables(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on `documents` (doc_id, text) that `labels` (doc_id, quality) marks
    0 or 1: at most `max_labelled` of each, drawn by a hash of the id."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    classes = [known.where(F.col("quality") == q).orderBy(*by_hash).limit(max_labelled) for q in (0, 1)]

    @F.arrow_udf(T.BinaryType())
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for start in range(0, len(texts), 512) for row in term_shares(texts.slice(start, 512))])

    # The limits bound the drawn ids, so they fit a broadcast. An id may be on any
    # number of rows; one text stands for it.
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(classes[0].unionByName(classes[1])), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", shares("text").alias("shares"))
        .toArrow()
        .sort_by("doc_id")
    )
    rows = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(-1, TERMS)
    return fit(rows, sample["quality"].to_numpy())
