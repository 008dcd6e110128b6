"""Whitening of embeddings: principal components scaled to unit variance.

Vectors are whole numbers of steps, so counts, sums and distances to the mean
are exact. Their scatter around the mean is summed where the rows are, and only
that matrix reaches the Spark driver, whatever the number of rows. There it is
factored by Cholesky with pivoting, and one-sided Jacobi rotations make the
columns of the triangular factor orthogonal: their squared lengths are then the
variances and their directions the components. Working on the factor instead of
the matrix keeps small variances as precise as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.vectors import matrix
from mailframe.session import scratch_path

# What is left of the variance below this share of the largest is rounding.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number of fitted vectors, their sum by dimension,
    unit components in columns, the variance along each, the variance of all
    dimensions together, and how far the covariance of the whitened vectors is
    from the identity, as the largest absolute difference of an entry."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean. The whole part of the mean goes
        first, which loses no digits however far from zero the vectors are."""
        whole, rest = np.divmod(self.sums, self.count)
        return (vectors - whole) - rest / self.count

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with G @ G.T equal to a positive semidefinite `matrix`, and as many
    columns as its rank. Each column takes out the dimension with most variance
    left; in that order of the rows G is triangular."""
    left = matrix.diagonal().copy()
    least = LEAST_SHARE * left.max(initial=0.0)
    factor = np.zeros_like(matrix)
    for k in range(len(matrix)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor[:, k] = column
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns of `factor` among each other until all are orthogonal.
    A sweep meets every pair once, half of the columns with the other half at a
    time."""
    size = factor.shape[1]
    columns = np.hstack([factor, np.zeros((len(factor), size % 2))])
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            size_ab = np.sqrt(aa * bb)
            turn = np.abs(ab) > tolerance * size_ab
            worst = max(worst, float((np.abs(ab[turn]) / size_ab[turn]).max(initial=0)))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            tangent[~turn] = 0
            cosine = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= 4 * tolerance * len(factor):
            break
    return columns[:, :size]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components in columns; those without
    variance are left out. The largest entry of a component is positive."""
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-lengths, kind="stable")
    components = rotated[:, order] / lengths[order]
    if components.size:
        components = components * np.sign(np.take_along_axis(components, np.abs(components).argmax(axis=0)[None], axis=0))
    return lengths[order] ** 2, components


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `part`, an array of one size, over all batches of `vectors`.
    Each task adds up its own, and Spark adds up the tasks' entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(matrix(batch["vector"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    added = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return added.toArrow().sort_by("place")["value"].to_numpy()


def fit(vectors: DataFrame, keep: int) -> Whitening | None:
    """Fit on the distinct rows of `vectors` (vector, an array of longs, all of
    one length), keeping the `keep` components of most variance. None where
    there is no row."""
    spark = vectors.sparkSession
    path = scratch_path(spark, "whitening")
    vectors.select("vector").distinct().write.parquet(path)
    fitted = spark.read.parquet(path)
    count_and_sums = _summed(fitted, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(count_and_sums):
        return None
    count, sums = int(count_and_sums[0]), count_and_sums[1:]

    def covariance(centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        products = _summed(fitted, lambda x: (centred(x).T @ centred(x)).ravel(), "double")
        size = round(len(products) ** 0.5)
        return products.reshape(size, size) / count

    mean = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    scatter = covariance(mean.centred)
    variances, components = principal_components((scatter + scatter.T) / 2)
    model = Whitening(count, sums, components[:, :keep], variances[:keep], float(np.trace(scatter)))
    if not len(model.variances):
        return model
    return replace(model, identity_error=float(np.abs(covariance(model.whiten) - np.eye(len(model.variances))).max()))


def _squared_deviations(vectors: np.ndarray, model: Whitening) -> pa.Array:
    away = model.count * vectors - model.sums
    if np.square(away.astype(np.float64)).sum(axis=1).max(initial=0) < 2**62:
        return pa.array(np.square(away).sum(axis=1))
    exact = [sum(int(a) ** 2 for a in row) for row in away]
    return pa.array([e if e < 2**63 else None for e in exact], pa.int64())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Whiten `rows` (vec_id, vector) under a fitted model.

    One row per input row: vec_id, whitened (an entry for each component) and
    deviation, the exact squared distance of count * vector to the sum of the
    fitted vectors, null where a long cannot hold it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch["vector"])
            white = model.whiten(vectors)
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(ends, pa.array(white.ravel())), _squared_deviations(vectors, model)],
                ["vec_id", "whitened", "deviation"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation long")


COMPONENTS_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whitened_components(rows: DataFrame, keep: int = 16) -> DataFrame:
    """Fit on the distinct vectors of `rows` (vec_id, vector) and whiten all rows.

    One row for each input row and component, up to `keep` of them: vec_id,
    component (from 1, by falling variance), n (fitted vectors), deviation (see
    `whiten`), whitened, explained (the component's share of all variance) and
    identity_error (see `Whitening`). Without rows or variance there are none.
    """
    spark = rows.sparkSession
    model = fit(rows, keep)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], COMPONENTS_SCHEMA)
    shares = F.lit([float(v / model.total) for v in model.variances])
    entries = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return entries.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
