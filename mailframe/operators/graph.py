"""The who-writes-to-whom graph: connected components, hop distances from a
source, and PageRank.

Nodes are the exact non-null sender and recipient strings; each recipient
occurrence with both ends non-null is an edge from the row's sender to the
recipient (self-loops ignored), weighted by its number of occurrences.

All three algorithms are iterative DataFrame joins over a node table and an
aggregated edge table. Every iteration is materialised in the shared
checkpoint folder, which keeps plans short and lets a job survive lost
executors; only a scalar per iteration (a count or a sum) reaches the driver.
A sender with a large share of all edges is one join key: its edges meet a
single node row, and adaptive execution splits such a skewed join partition
across tasks; the per-destination sums are pre-aggregated before shuffling.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.session import cut_lineage

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-13
CHECK_EVERY = 5


def correspondent_nodes(emails: DataFrame) -> DataFrame:
    """Distinct non-null addresses seen as sender or recipient: (address)."""
    senders = emails.select(F.col("from").alias("address"))
    recips = emails.select(F.inline("recipients")).select(F.col("emailAddress").alias("address"))
    return senders.unionByName(recips).where(F.col("address").isNotNull()).distinct()


def correspondent_edges(emails: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, weight); self-loops removed."""
    return (
        emails.where(F.col("from").isNotNull())
        .select(F.col("from").alias("src"), F.inline("recipients"))
        .where(F.col("emailAddress").isNotNull() & (F.col("emailAddress") != F.col("src")))
        .groupBy("src", F.col("emailAddress").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def component_labels(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected `links` (a, b) with the smallest node of
    their component: (node, label).

    Alternates two steps until nothing changes. The large star points every
    larger neighbour of a node at the smallest node it sees, the small star
    does the same with the node and its smaller neighbours. Trees flatten by
    halves, so the rounds grow with the logarithm of the component's size.
    Links with a null end or two equal ends are ignored.
    """
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        lowest = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("label") > F.col("node"))
            .select(F.col("label").alias("node"), F.col("low").alias("label"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("label").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.when(F.col("label") == F.col("low"), F.col("node")).otherwise(F.col("label")).alias("node"), F.col("low").alias("label"))
            .distinct()
        )
        edges = cut_lineage(small)
        # Equal edge sets have equal sums of hashes, whatever their order.
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return edges.unionByName(edges.select(F.col("label").alias("node"), "label").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest address of its undirected component.
    Returns (address, component); a node without edges is its own component."""
    labels = component_labels(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.join(labels, nodes["address"] == labels["node"], "left").select(
        "address", F.coalesce("label", "address").alias("component")
    )


def busiest_sender(emails: DataFrame) -> str | None:
    """The non-null sender with the most rows, ties by code-point order."""
    row = (
        emails.where(F.col("from").isNotNull())
        .groupBy("from")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("from"))
        .select("from")
        .first()
    )
    return None if row is None else row[0]


def hop_distances(edges: DataFrame, source: str | None) -> DataFrame:
    """Breadth-first search along directed edges: (address, hops) for every
    node reachable from `source` (0 for the source itself)."""
    spark = edges.sparkSession
    if source is None:
        return spark.createDataFrame([], "address string, hops int")
    links = cut_lineage(edges.select("src", "dst").distinct())
    visited = cut_lineage(spark.createDataFrame([(source, 0)], "address string, hops int"))
    frontier = visited.select(F.col("address").alias("src"), "hops")
    for round_no in count(1):
        # Hops come from the frontier (not a per-round literal), so each round
        # compiles to the same generated code.
        reached = (
            links.join(frontier, "src")
            .groupBy(F.col("dst").alias("address"))
            .agg((F.min("hops") + 1).cast("int").alias("hops"))
            .join(visited, "address", "left_anti")
        )
        reached = cut_lineage(reached)
        if reached.isEmpty():
            break
        # The visited set is a union of materialised levels; it is rewritten
        # only every few rounds to keep its plan short.
        visited = visited.unionByName(reached)
        if round_no % 8 == 0:
            visited = cut_lineage(visited)
        frontier = reached.select(F.col("address").alias("src"), "hops")
    return visited


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = PAGERANK_TOLERANCE,
) -> DataFrame:
    """PageRank with weighted edges; the rank of nodes without out-edges is
    spread evenly over all nodes. Iterates until the L1 change of the rank
    vector is below `tolerance`, or no longer falls. Returns (address, rank), summing to 1."""
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank"))
    spark = nodes.sparkSession
    edges = cut_lineage(edges)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = cut_lineage(edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(
        nodes.select(F.col("address").alias("node"))
        .join(has_out, "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
    )
    # Rank that would leave through nodes without out-edges is dropped during
    # the iteration and the result is normalised at the end: with dangling
    # rank spread uniformly, like the teleport term, this gives the same
    # vector (the normalised solution of x = (1-d)/N + d M x). Every round
    # then uses the same constants and reuses the same generated code.
    last_change = None
    teleport = F.lit((1.0 - damping) / n)
    for round_no in count(1):
        contrib = (
            transitions.join(ranks, transitions["src"] == ranks["node"])
            .groupBy(transitions["dst"].alias("node"))
            .agg(F.sum(ranks["rank"] * transitions["p"]).alias("c"))
        )
        new_rank = teleport + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        joined = ranks.join(contrib, "node", "left")
        # Convergence is measured every CHECK_EVERY rounds only, so most rounds
        # cost a single job.
        if round_no % CHECK_EVERY:
            ranks = cut_lineage(joined.select("node", "has_out", new_rank.alias("rank")))
            continue
        ranks = cut_lineage(
            joined.select("node", "has_out", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("delta"))
        )
        change = ranks.agg(F.sum("delta")).first()[0]
        ranks = ranks.drop("delta")
        if change is None or change < tolerance or (last_change is not None and change >= last_change):
            break
        last_change = change
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("node").alias("address"), (F.col("rank") / F.lit(total)).alias("rank"))
