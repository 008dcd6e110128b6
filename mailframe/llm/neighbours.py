"""Approximate nearest neighbours over sharded, robust-pruned graphs.

Distinct vectors are spread over shards of bounded size. In each shard a
directed graph is grown in batches: a greedy beam search proposes neighbours for
the new points, and pruning keeps the nearest proposal and drops those that it
already leads to, with the distance relaxed by SLACK so that some long edges
survive. Edges may all stay inside a cluster, so each search starts from the
nearest of many entry points that are spread over the shard.

A shard stays in the file that it was written to. The queries come to it, in
passes of about QUERIES_PER_PASS, run a wider beam search there, and the best
answers of all shards are merged.

Searches work in single precision, relative to the middle of their shard, so
vectors may lie far from the origin. Distances that come back are exact Euclidean
distances of the stored vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.llm.vectors import matrix
from mailframe.session import arrow_batch_rows, scratch_path, split_bytes

SHARD_VECTORS = 16384
# Queries whose vectors are sent to all tasks at a time: 16 MB at 64 floats.
QUERIES_PER_PASS = 1 << 16
QUERIES_PER_BLOCK = 512
DEGREE = 32
BEAM = 64  # while the graph grows
SEARCH_BEAM = 160
SLACK = 1.2
ENTRIES = 256  # entry points of a shard
STARTS = 16  # entry points that a search starts from


def beam_search(
    queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray, beam: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest vectors found for each query, nearest first, and all
    vectors whose edges were followed; -1 fills up both. The search starts from
    the nearest of the `entries`."""
    n, norms = len(queries), np.einsum("nd,nd->n", vectors, vectors)
    own = np.einsum("nd,nd->n", queries, queries)
    ids = np.full((n, beam), -1, np.int32)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    starts = min(STARTS, beam, len(entries))
    gap = own[:, None] + norms[entries] - 2 * queries @ vectors[entries].T
    nearest = np.argsort(gap, axis=1, kind="stable")[:, :starts]
    ids[:, :starts], done[:, :starts] = entries[nearest], False
    far[:, :starts] = np.take_along_axis(gap, nearest, axis=1)
    followed = []
    active = np.arange(n)
    while len(active):
        at = np.argmin(done[active], axis=1)
        here = ids[active, at]
        done[active, at] = True
        step = np.full(n, -1, np.int32)
        step[active] = here
        followed.append(step)
        near = graph[here]
        gap = own[active, None] + norms[near] - 2 * np.einsum("nrd,nd->nr", vectors[near], queries[active])
        known = (near[:, :, None] == ids[active][:, None, :]).any(axis=2)
        gap[(near < 0) | known] = np.inf
        all_far = np.concatenate([far[active], gap], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), order, axis=1)
        new = np.zeros_like(near, bool)
        done[active] = np.take_along_axis(np.concatenate([done[active], new], axis=1), order, axis=1) | np.isinf(far[active])
        active = active[~done[active].all(axis=1)]
    ids[np.isinf(far)] = -1
    return ids, np.stack(followed, axis=1)


def prune(points: np.ndarray, proposals: np.ndarray, vectors: np.ndarray, degree: int, slack: float = SLACK) -> np.ndarray:
    """At most `degree` diverse neighbours for each point among its row of
    proposals (-1: none). The nearest proposal is kept, and every proposal
    that is closer to it, times `slack`, than to the point goes; and so on."""
    proposals = np.sort(proposals, axis=1)
    repeated = np.zeros_like(proposals, bool)
    repeated[:, 1:] = proposals[:, 1:] == proposals[:, :-1]
    alive = (proposals >= 0) & ~repeated & (proposals != points[:, None])
    found = vectors[proposals]
    norms = np.einsum("nmd,nmd->nm", found, found)
    own = vectors[points]
    far = norms + np.einsum("nd,nd->n", own, own)[:, None] - 2 * np.einsum("nmd,nd->nm", found, own)
    kept = np.full((len(points), degree), -1, np.int32)
    rows = np.arange(len(points))
    for r in range(degree):
        if not alive.any():
            break
        best = np.argmin(np.where(alive, far, np.inf), axis=1)
        some = alive[rows, best]
        kept[some, r] = proposals[rows, best][some]
        chosen = found[rows, best]
        between = norms + norms[rows, best][:, None] - 2 * np.einsum("nmd,nd->nm", found, chosen)
        alive &= slack**2 * between > far
        alive[rows, best] = False
    return kept


def spread_points(vectors: np.ndarray, count: int = ENTRIES) -> np.ndarray:
    """The medoid, then each time the vector farthest from all chosen ones."""
    chosen = [int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))]
    far = np.full(len(vectors), np.inf, np.float32)
    while len(chosen) < min(count, len(vectors)):
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        far[chosen[-1]] = -1
        chosen.append(int(np.argmax(far)))
    return np.array(chosen, np.int32)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (-1: none) of a navigable graph, and its entry points."""
    n = len(vectors)
    graph = np.full((n, degree), -1, np.int32)
    entries = spread_points(vectors)
    order = np.random.default_rng(n).permutation(n).astype(np.int32)
    order = np.concatenate((entries, order[~np.isin(order, entries)])).astype(np.int32)
    at = 1
    while at < n:
        new = order[at : at + min(batch, at)]
        at += len(new)
        found, followed = beam_search(vectors[new], vectors, graph, entries[: at - len(new)], beam)
        graph[new] = prune(new, np.concatenate([found, followed], axis=1), vectors, degree)
        # Every new edge also leads back; full lists are pruned again.
        source, target = np.repeat(new, degree), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        points, first, counts = np.unique(target, return_index=True, return_counts=True)
        by_count = np.argsort(counts, kind="stable")
        for some in np.array_split(by_count, -(-len(by_count) // 256)):
            width = int(counts[some].max())
            place = first[some][:, None] + np.arange(width)
            back = np.where(np.arange(width) < counts[some][:, None], source[np.minimum(place, len(source) - 1)], -1)
            both = np.concatenate([graph[points[some]], back], axis=1)
            fits = (both >= 0).sum(axis=1) <= degree
            graph[points[some[fits]]] = -np.sort(-both[fits], axis=1)[:, :degree]
            if not fits.all():
                graph[points[some[~fits]]] = prune(points[some[~fits]], both[~fits], vectors, degree)
    return graph, entries


def usable(vector: Column) -> Column:
    """True where a vector has a direction: no null, infinite or NaN component
    and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _local(vectors: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """`vectors` in single precision, counted from the middle of `shard` in units
    of its largest extent. Those very far outside are cut off at the side, as
    their squares would not fit; the whole shard is equally far from them."""
    centre = shard.mean(axis=0, dtype=np.float64)
    extent = np.abs(shard - centre).max() or 1.0
    return np.clip((vectors - centre) / extent, -1e9, 1e9).astype(np.float32)


def _index_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("first_id", "ascending")]).combine_chunks()
    vectors = matrix(shard["vector"].combine_chunks())
    graph, entries = build_graph(_local(vectors, vectors))
    return pa.table({
        "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "graph": pa.array([graph.tobytes()], pa.binary()),
        "entries": pa.array([entries.tobytes()], pa.binary()),
    })


def build_index(rows: DataFrame, keep: int) -> DataFrame:
    """Index `rows` (vec_id, vector), all usable and of one length.

    Equal vectors are one point, which lists its `keep` smallest ids: no more
    of them can be among the nearest `keep`. One row per shard comes back.
    """
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    points = (
        rows.distinct()
        .withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= keep)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    path = scratch_path(rows.sparkSession, "vectors")
    points.write.parquet(path)
    points = rows.sparkSession.read.parquet(path)
    shards = max(1, -(-points.count() // SHARD_VECTORS))
    return (
        points.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.col("ids")[0].alias("first_id"), "ids", "vector")
        .repartitionByRange(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_index_shard, "ids array<array<long>>, vectors binary, graph binary, entries binary")
    )


def _searcher(query_ids: np.ndarray, queries: np.ndarray, keep: int):
    """Finds the `keep` nearest points of each shard for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.frombuffer(row["vectors"], queries.dtype).reshape(len(row["ids"]), -1)
            graph = np.frombuffer(row["graph"], np.int32).reshape(len(vectors), -1)
            entries, local = np.frombuffer(row["entries"], np.int32), _local(vectors, vectors)
            ids = pa.array(row["ids"], pa.list_(pa.int64()))
            for start in range(0, len(queries), QUERIES_PER_BLOCK):
                some = queries[start : start + QUERIES_PER_BLOCK]
                found, _ = beam_search(_local(some, vectors), local, graph, entries, SEARCH_BEAM)
                exact = np.linalg.norm(vectors[found].astype(np.float64) - some.astype(np.float64)[:, None], axis=2)
                exact[found < 0] = np.inf
                best = np.argsort(exact, axis=1, kind="stable")[:, :keep]
                found, exact = (np.take_along_axis(a, best, axis=1) for a in (found, exact))
                query, place = np.nonzero(found >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[start + query]), ids.take(pa.array(found[query, place])), pa.array(exact[query, place])],
                    ["query_id", "ids", "score"],
                )

    return search


def nearest(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The `k` nearest other rows of every query row.

    `rows` has `vec_id` and `embedding`, an array of numbers; `is_query` is a
    condition on vec_id. Returns query_id, rank (from 1), vec_id and score, the
    Euclidean distance; ties go to the smaller vec_id. Rows whose vector is not
    `usable` or not of the most common length take no part. Repeated rows
    count once; rows that share an id count as one, at its best distance.
    """
    spark = rows.sparkSession
    single = rows.schema["embedding"].dataType.elementType.typeName() == "float"
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    valid = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    valid = valid.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = valid.agg(F.mode(F.size("vector"), True)).first()[0]
    valid = valid.where(F.size("vector") == F.lit(length))
    path, schema = scratch_path(spark, "neighbours"), "query_id long, ids array<long>, score double"
    build_index(valid, k + 1).write.option("maxRecordsPerFile", 1).parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    queries = valid.where(is_query).distinct()
    passes = -(-queries.count() // QUERIES_PER_PASS)
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    for number in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(passes)) == number).toArrow().combine_chunks()
        if not len(own):
            continue
        search = _searcher(own["vec_id"].to_numpy(), matrix(own["vector"].combine_chunks()), k + 1)
        with arrow_batch_rows(spark, 1), split_bytes(spark, 1 << 20):
            index.mapInArrow(search, schema).write.mode("append").parquet(f"{path}/found")
    found = spark.read.schema(schema).parquet(f"{path}/found").select("query_id", F.explode("ids").alias("vec_id"), "score")
    best = found.where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
