"""Hard negatives for contrastive training: rows of another label that come close
to an anchor, but not too close, by inner product.

Anchors are grouped into clusters of similar direction. For every cluster a task
sorts its candidates once, by the largest inner product per unit of length that
any member can have with them, which follows from the angles to the cluster's
centre and the angle of the farthest member. All members walk that one list from
the top, and each stops where the bound proves that nothing further down can
enter its result. The results are therefore those of a full comparison.

Candidates stay where they are stored. The anchors come to them, in passes of at
most ANCHORS_PER_PASS, and every task returns its few best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.vectors import matrix
from mailframe.session import scratch_path

# Anchors whose vectors are sent to all tasks at a time: 32 MB at 64 entries.
ANCHORS_PER_PASS = 1 << 16
# Candidates that members meet between two looks at their bounds.
STRIDE = 1024
# Members of a cluster at most; larger groups are split.
MEMBERS = 1024
# Longest usable vector, so that a hundred times an inner product fits a long.
MAX_LENGTH = 2.0**28


@dataclass(frozen=True)
class Cluster:
    """Anchors of similar direction: their places among all anchors, the unit
    centre, and the largest angle of a member to it."""

    members: np.ndarray
    centre: np.ndarray
    width: float


@dataclass(frozen=True)
class Wanted:
    """What each anchor looks for: `slots` lists of the `keep` best scores
    between `low` and `high` (a row for each anchor, a column for each slot), in
    the anchor's own label or in others. An empty range needs nothing."""

    keep: int
    same_label: bool
    low: np.ndarray
    high: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def _angles(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centre, -1, 1))


def cluster_anchors(vectors: np.ndarray, rounds: int = 5) -> list[Cluster]:
    """Group anchors around as many centres as the square root of their number."""
    units = _unit(vectors)
    count = max(1, round(len(units) ** 0.5))
    centres = units[np.random.default_rng(0).choice(len(units), count, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(units, count)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    clusters = []
    for number, centre in enumerate(centres):
        group = np.flatnonzero(nearest == number)
        parts = np.array_split(group, -(-len(group) // MEMBERS)) if len(group) else []
        clusters += [Cluster(p, centre, float(_angles(units[p], centre).max())) for p in parts]
    return clusters


def _product(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole-number vectors, whose lengths multiply to
    `longest` at most; up to 2**53 floating-point numbers are exact."""
    if longest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Best:
    """The best candidates so far of every anchor and slot, by falling score and
    then by rising id."""

    def __init__(self, anchors: int, wanted: Wanted):
        self.wanted = wanted
        self.rows = np.zeros((0, 4), np.int64)  # anchor, slot, score, id
        # A score below its entry here cannot enter the list.
        self.least = wanted.low.copy()

    def add(self, members: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates with their `scores` to `members`, where `fits`."""
        keep, found = self.wanted.keep, []
        for slot in range(self.least.shape[1]):
            least, high = self.least[members, slot, None], self.wanted.high[members, slot, None]
            enters = fits & (scores >= least) & (scores <= high)
            if scores.shape[1] > keep and enters.sum() > 4 * keep * len(members):
                inside = np.where(enters, scores, np.iinfo(np.int64).min)
                enters &= scores >= np.partition(inside, -keep, axis=1)[:, -keep, None]
            at, which = np.nonzero(enters)
            found.append(np.stack([members[at], np.full(len(at), slot), scores[at, which], ids[which]], axis=1))
        new = np.concatenate(found)
        if not len(new):
            return
        touched = np.zeros(len(self.least), bool)
        touched[new[:, 0]] = True
        old = touched[self.rows[:, 0]]
        rows = np.concatenate([self.rows[old], new])
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        group = rows[:, 0] * self.least.shape[1] + rows[:, 1]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(rows)) - np.repeat(first, np.diff(first, append=len(rows)))
        full = rows[place == keep - 1]
        self.least[full[:, 0], full[:, 1]] = full[:, 2]
        self.rows = np.concatenate([self.rows[~old], rows[place < keep]])

    def reach(self, members: np.ndarray) -> np.ndarray:
        """The lowest score that any list of each member still needs."""
        open_slots = self.wanted.low[members] <= self.wanted.high[members]
        return np.where(open_slots, self.least[members], np.iinfo(np.int64).max).min(axis=1)


def walk(
    clusters: list[Cluster], anchors: dict[str, np.ndarray], candidates: dict[str, np.ndarray], best: Best
) -> int:
    """Let the members of every cluster walk the candidates, and return how many
    pairs were compared. Both sides have ids, labels and vectors."""
    lengths = np.linalg.norm(candidates["vectors"].astype(np.float64), axis=1)
    units = _unit(candidates["vectors"].astype(np.float64))
    own_lengths = np.linalg.norm(anchors["vectors"].astype(np.float64), axis=1)
    longest, compared = lengths.max(initial=0) * own_lengths.max(initial=0), 0
    for cluster in clusters:
        bound = lengths * np.cos(np.maximum(_angles(units, cluster.centre) - cluster.width, 0))
        order = np.argsort(-bound, kind="stable")
        walking = cluster.members
        for start in range(0, len(order), STRIDE):
            # Rounding must not end a walk early.
            highest = own_lengths[walking] * bound[order[start]]
            walking = walking[highest + 1e-6 * (1 + np.abs(highest)) >= best.reach(walking)]
            if not len(walking):
                break
            some = order[start : start + STRIDE]
            same = anchors["labels"][walking, None] == candidates["labels"][some]
            other = anchors["ids"][walking, None] != candidates["ids"][some]
            scores = _product(anchors["vectors"][walking], candidates["vectors"][some], longest)
            best.add(walking, scores, other & (same == best.wanted.same_label), candidates["ids"][some])
            compared += scores.size
    return compared


def _columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    vector = table["vector"]
    vector = vector.combine_chunks() if isinstance(vector, pa.ChunkedArray) else vector
    return {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(), "vectors": matrix(vector)}


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], clusters: list[Cluster], wanted: Wanted) -> DataFrame:
    """The best `rows` (vec_id, label, vector) for every anchor and slot:
    anchor and slot as numbers, rank from 1, score and vec_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors["ids"]), wanted)
        for batch in batches:
            if len(batch):
                walk(clusters, anchors, _columns(batch), best)
        if len(best.rows):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows.T], ["anchor", "slot", "score", "vec_id"])

    # One result comes from each task, so there are no more tasks than cores.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    found = rows.coalesce(cores).mapInArrow(run, "anchor long, slot long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted.keep)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For every anchor and each of its `positives` best rows of the same label,
    the `negatives` best rows of other labels whose score lies in `band`, in per
    cent of the positive's score.

    `rows` has vec_id, label and vector, an array of longs, all of one length;
    scores are inner products. `is_anchor` is a condition on these columns. Ties
    go to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; an anchor without a positive
    or a positive without a negative has no row. Rows with a null in any column,
    or a vector longer than MAX_LENGTH, take no part. Of rows that share an id
    the one with the smallest label, then vector, counts.
    """
    spark = rows.sparkSession
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna()
    one = usable.where(length < MAX_LENGTH**2).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    path = scratch_path(spark, "negatives")
    one.select("vec_id", "row.*").write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    anchors = stored.where(is_anchor)
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    # Parts differ in size, so several are half as large as a pass on average.
    passes = 2 * passes if passes > 1 else passes
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, passes)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    for number in range(passes):
        own = _columns(anchors.where(part == number).toArrow())
        if not len(own["ids"]):
            continue
        clusters, every = cluster_anchors(own["vectors"].astype(np.float64)), (len(own["ids"]), 1)
        anything = Wanted(positives, True, np.full(every, -(2**62)), np.full(every, 2**62))
        near = _search(stored, own, clusters, anything).toArrow()
        at, slot = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        scores, ids = (np.zeros((len(own["ids"]), positives), np.int64) for _ in range(2))
        low, high = np.ones_like(scores), np.zeros_like(scores)
        scores[at, slot], ids[at, slot] = near["score"].to_numpy(), near["vec_id"].to_numpy()
        low[at, slot], high[at, slot] = -(-band[0] * scores[at, slot] // 100), band[1] * scores[at, slot] // 100
        pairs = pa.table({
            "anchor": at, "slot": slot.astype(np.int64), "anchor_id": own["ids"][at],
            "positive_id": ids[at, slot], "positive_score": scores[at, slot],
        })
        found = _search(stored, own, clusters, Wanted(negatives, False, low, high))
        # A pass has a bounded number of anchors, and so have its pairs.
        found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(schema).parquet(f"{path}/found")
