"""Near-duplicate email bodies (forwards, re-sent drafts) across a whole table.

Distinct bodies are compared as sets of word 3-shingles, by a prefix-filtered
set join. Words are those of searches, so case, punctuation and line breaks do not
matter. With the shingles of every body sorted from rare to common, two similar
bodies must share one among their first few. Pairs that share such a shingle are
candidates if their sizes, and the shingles left after it, allow the similarity;
candidates are then compared exactly. No similar pair is missed.

Groups are connected components, so not every pair is needed. A first pass links
the bodies that share a rare shingle to the first and last of them only, which
joins large groups of copies at a cost that grows with their size. The second
pass compares all candidates that are still in different groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions.text import search_terms
from mailframe.operators.graph import connected_components
from mailframe.session import cut_lineage

MIN_SIMILARITY = 0.7
SHINGLE_WORDS = 3
# Bodies with one shingle that meet in one task; more are split into chunks.
CHUNK = 2048


def distinct_bodies(emails: DataFrame) -> DataFrame:
    """The distinct non-null bodies that hold words: body, key (a short name for
    the joins) and emails (rows with this body)."""
    return (
        emails.where(F.col("body").isNotNull())
        .groupBy("body")
        .agg(F.count(F.lit(1)).alias("emails"))
        .where(F.size(search_terms("body")) > 0)
        .withColumn("key", F.xxhash64("body"))
    )


def body_shingles(bodies: DataFrame) -> DataFrame:
    """The set of shingle hashes of each of `bodies`, which stands for its text from
    here on: (body_id, name, emails, hashes)."""
    # Words are a column of their own, so the shingle lambda reads them
    # instead of re-splitting the body for every position.
    words = F.col("words")
    n = F.size(words)
    shingles = F.when(n <= SHINGLE_WORDS, F.array(F.concat_ws(" ", words))).otherwise(
        F.transform(
            F.sequence(F.lit(1), n - SHINGLE_WORDS + 1),
            lambda i: F.concat_ws(" ", F.slice(words, i, SHINGLE_WORDS)),
        )
    )
    return (
        bodies.select(F.col("key").alias("body_id"), F.sha2("body", 256).alias("name"), "emails", search_terms("body").alias("words"))
        .select("body_id", "name", "emails", F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))).alias("hashes"))
    )


def _sorted_sets(shingles: DataFrame) -> DataFrame:
    """The shingles that each body shares with others, rare ones first: (body_id,
    size, shingles). `size` also counts the shingles of this body alone, which come
    before all others and of which only the number matters."""
    # Dealt out once: the counts and the join read the same columns of it.
    each = shingles.select("body_id", F.explode("hashes").alias("h")).repartition("h")
    counts = each.groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min("body_id").alias("low"), F.max("body_id").alias("high"))
    shared = counts.where("low != high").select("h", "n").hint("merge")
    ranked = each.join(shared, "h").groupBy("body_id").agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("s"))
    sizes = shingles.select("body_id", F.size("hashes").alias("size"))
    return cut_lineage(ranked.join(sizes, "body_id").select("body_id", "size", F.col("s.h").alias("shingles")))


def _prefixes(sets: DataFrame, min_similarity: float) -> DataFrame:
    """The first shingles of every body, of which similar bodies share one:
    (body_id, size, place, h). Shingles of a single body are left out."""
    size = F.col("size")
    alone = size - F.size("shingles")
    # The small number keeps rounding from shortening a prefix.
    length = size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1
    first = F.slice("shingles", F.lit(1), F.greatest(length - alone, F.lit(0)))
    places = sets.select("body_id", "size", alone.alias("alone"), F.posexplode(first).alias("place", "h")).select(
        "body_id", "size", (F.col("place") + F.col("alone")).alias("place"), "h"
    )
    shared = places.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    return cut_lineage(places.join(shared, "h"))


def _possible(a: str, b: str, min_similarity: float) -> Column:
    """Whether two bodies that share a shingle can be similar, by their sizes
    and by what follows the shingle in both. It holds for the first shingle
    that a similar pair shares."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return most * (1 + min_similarity) >= (size_a + size_b) * min_similarity - 1e-9


def _similar(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The `pairs` (a, b) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("body_id").alias("a"), F.col("size").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("body_id").alias("b"), F.col("size").alias("nb"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    similarity = common / (F.col("na") + F.col("nb") - common)
    return cut_lineage(pairs.join(left, "a").join(right, "b").where(similarity >= min_similarity).select("a", "b"))


def _star_pairs(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Candidates (a, b) of each body with the first and the last body that
    share a shingle with it."""
    member = F.struct("body_id", "size", "place")
    ends = prefixes.groupBy("h").agg(F.min(member).alias("low"), F.max(member).alias("high"))
    both = ends.select("h", F.explode(F.array("low", "high")).alias("end")).select("h", "end.*")
    return (
        prefixes.alias("x")
        .join(both.alias("y"), (F.col("x.h") == F.col("y.h")) & (F.col("x.body_id") != F.col("y.body_id")) & _possible("x", "y", min_similarity))
        .select(F.least("x.body_id", "y.body_id").alias("a"), F.greatest("x.body_id", "y.body_id").alias("b"))
        .distinct()
    )


def _pairs_between_groups(prefixes: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """All candidates (a, b) that are in different `groups` (body_id, group_id)."""
    members = prefixes.join(groups, "body_id")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    mixed = (
        members.groupBy("h")
        .agg(F.count(F.lit(1)).alias("n"), F.min("group_id").alias("low"), F.max("group_id").alias("high"))
        .where("low != high")
        .select("h", chunks.alias("chunks"))
    )
    members = cut_lineage(members.join(mixed, "h").withColumn("own", F.pmod(F.xxhash64("body_id"), F.col("chunks")).cast("int")))
    # Every chunk meets itself and each later one.
    x = members.withColumn("other", F.explode(F.sequence(F.col("own"), F.col("chunks") - 1))).alias("x")
    y = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own")))).alias("y")
    meet = (F.col("x.h") == F.col("y.h")) & (F.col("x.own") == F.col("y.other")) & (F.col("x.other") == F.col("y.own"))
    once = (F.col("x.own") != F.col("y.own")) | (F.col("x.body_id") < F.col("y.body_id"))
    apart = F.col("x.group_id") != F.col("y.group_id")
    return (
        x.join(y, meet & once & apart & _possible("x", "y", min_similarity))
        .select(F.least("x.body_id", "y.body_id").alias("a"), F.greatest("x.body_id", "y.body_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(shingles: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(body_id, group_id) for every row of `body_shingles`; near-identical
    bodies share a group, named by its smallest key."""
    sets = _sorted_sets(shingles)
    prefixes = _prefixes(sets, min_similarity)
    nodes = shingles.select(F.col("body_id").alias("address"))

    def grouped(links: DataFrame) -> DataFrame:
        # Bodies without a link form their own group (their exact copies still
        # group together, as rows sharing one body).
        found = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        return found.select(F.col("address").alias("body_id"), F.col("component").alias("group_id"))

    links = _similar(_star_pairs(prefixes, min_similarity), sets, min_similarity)
    groups = cut_lineage(grouped(links))
    more = _similar(_pairs_between_groups(prefixes, groups, min_similarity), sets, min_similarity)
    return groups if more.isEmpty() else grouped(links.unionByName(more))


def near_duplicate_bodies(emails: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Distinct bodies that several rows of `emails` (body) hold, exactly or nearly.

    One row per body: body_id (SHA-256 of the body), group_id (the smallest
    body_id among all bodies linked by a chain of near copies) and emails (rows
    with exactly this body). Groups of a single row are left out.
    """
    shingles = cut_lineage(body_shingles(distinct_bodies(emails)))
    groups = near_duplicate_groups(shingles, min_similarity)
    named = cut_lineage(shingles.join(groups, "body_id").select(F.col("name").alias("body_id"), "group_id", "emails"))
    # A group may hold a large part of all bodies, so it is summed up, not windowed.
    totals = named.groupBy("group_id").agg(F.min("body_id").alias("first"), F.sum("emails").alias("total")).where("total > 1")
    return named.join(totals, "group_id").select("body_id", F.col("first").alias("group_id"), "emails")
