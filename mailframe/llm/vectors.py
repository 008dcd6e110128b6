"""Embedding columns: which vectors can be used, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger entries would not leave room for exact sums in a long.
LARGEST = 2.0**24


def finite(vector: Column, below: float = float("inf")) -> Column:
    """True where a vector is there and holds no null, NaN or infinite entry, nor
    one whose size is `below` or more."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < below) & ~F.isnan(x))
    return F.coalesce(whole, F.lit(False))


def in_steps(rows: DataFrame, per_unit: int) -> DataFrame:
    """`rows` with `embedding` replaced by `vector`, which counts in whole steps,
    `per_unit` of them to 1, rounded down: sums and products of longs are exact.

    Rows without a usable vector are left out: null, with an entry that is null,
    not finite or at least LARGEST, or not of the most common length (of two, the
    smaller).
    """
    usable = rows.where(finite(F.col("embedding"), below=LARGEST))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * per_unit))
    length = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    return usable.where(F.size("embedding") == F.lit(length)).withColumn("vector", steps).drop("embedding")


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of one length as a matrix, a row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
