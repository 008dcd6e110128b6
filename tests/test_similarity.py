"""Near-duplicate bodies and topic clusters on small tables built here.

The bodies are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from mailframe.operators import similarity
from mailframe.operators.corpus import thread_subject
from mailframe.operators.similarity import near_duplicate_bodies
from mailframe.operators.topics import email_topic_clusters
from mailframe.schema import EMAIL_SCHEMA
from tests.conftest import data_dir

BASE = " ".join(f"word{i} filler{i % 7} item{i * 3}" for i in range(60))


def emails(spark, bodies):
    return spark.createDataFrame([(f"id{i}", f"s{i}", b, "x", []) for i, b in enumerate(bodies)], EMAIL_SCHEMA)


def groups_of(spark, bodies):
    """The places in `bodies` of each group, and the rows that each body stands for."""
    rows = near_duplicate_bodies(emails(spark, bodies)).collect()
    places = {}
    for i, body in enumerate(bodies):
        places.setdefault(hashlib.sha256((body or "").encode()).hexdigest(), []).append(i)
    groups = {}
    for r in rows:
        assert r.emails == len(places[r.body_id])
        groups.setdefault(r.group_id, []).append(r.body_id)
    assert all(name == min(members) for name, members in groups.items())
    return sorted(sorted(i for body in members for i in places[body]) for members in groups.values())


def test_groups_agree_with_a_full_comparison(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    bodies = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(60)]
    for _ in range(200):
        parts = rng.choice(bodies).split()
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(words))
        bodies.append(rng.choice([" ", "\n", "; "]).join(rng.choice([p, p.upper()]) for p in parts))
    bodies += [None, "...", ""]

    def runs(body):
        terms = re.findall(r"w\d+", (body or "").lower())
        return {tuple(terms[i : i + 3]) for i in range(max(1, len(terms) - 2))} if terms else set()

    sets, group = [runs(b) for b in bodies], list(range(len(bodies)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.7 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    members = {}
    for i, g in enumerate(group):
        members.setdefault(g, []).append(i)
    assert groups_of(spark, bodies) == sorted(m for m in members.values() if len(m) > 1)


def test_near_copies_group_and_strangers_do_not(spark):
    edited = BASE.replace("word10 ", "wordTEN ", 1)
    forwarded = "---- forwarded ----\n" + BASE
    other = " ".join(f"zeta{i} omega{i % 5}" for i in range(90))
    other2 = " ".join(f"kappa{i} sigma{i % 3}" for i in range(90))
    bodies = [BASE, edited, forwarded, other, other2, other2, None, ""]
    assert groups_of(spark, bodies) == [[0, 1, 2], [4, 5]]


def test_bodies_below_the_threshold_are_no_copies(spark):
    # Pairs share about 0.6 of their shingles; the threshold is 0.7.
    bodies = []
    for i in range(60):
        shared = [f"s{i}x{j}" for j in range(62)]
        bodies += [" ".join(shared + [f"{side}{i}x{j}" for j in range(20)]) for side in "ab"]
    assert near_duplicate_bodies(emails(spark, bodies)).count() == 0


def test_copies_among_bodies_of_one_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CHUNK", 100)
    # Bodies of one template share about 0.6 of their shingles, each pair of
    # copies about 0.75.
    template = [f"t{j}" for j in range(80)]
    bodies = []
    for i in range(150):
        own = [f"o{i}x{j}" for j in range(12)]
        bodies += [" ".join(template + own + [f"{side}{i}x{j}" for j in range(14)]) for side in "ab"]
    assert groups_of(spark, bodies) == [[i, i + 1] for i in range(0, 300, 2)]


def test_topic_clusters_cover_every_body(spark):
    a = [" ".join(["orbit", "rocket", "launch", "payload"] * 5 + ["meeting"] * 9 + [f"n{i}"]) for i in range(6)]
    b = [" ".join(["harvest", "tractor", "wheat", "barley"] * 5 + ["meeting"] * 9 + [f"m{i}"]) for i in range(6)]
    out = email_topic_clusters(emails(spark, a + b + [None, "", "- -", a[0]]), k=2).collect()
    assert len(out) == 14
    by_id = {r.body_id: r for r in out}
    first, second = ([by_id[hashlib.sha256(x.encode()).hexdigest()] for x in part] for part in (a, b))
    assert len({r.topic for r in first}) == len({r.topic for r in second}) == 1
    assert first[0].topic != second[0].topic
    assert "rocket" in first[0].terms and "wheat" in second[0].terms
    assert all(5 <= len(r.terms) <= 10 and r.terms[0] != "meeting" for r in out)
    assert email_topic_clusters(emails(spark, [None])).collect() == []


def test_conversations_stay_within_topics(spark):
    tables = data_dir("sf0.1")
    rows = spark.read.parquet(f"{tables}/project_emails.parquet").where("body IS NOT NULL AND subject IS NOT NULL")
    found = email_topic_clusters(spark.read.parquet(f"{tables}/emails.parquet").select("body").unionByName(rows.select("body")))
    threads = rows.select(F.sha2("body", 256).alias("body_id"), thread_subject("subject").alias("thread")).distinct()
    counts = threads.join(found, "body_id").groupBy("thread", "topic").count().collect()

    def pairs(key):
        sizes = Counter()
        for r in counts:
            sizes[key(r)] += r["count"]
        return sum(n * (n - 1) // 2 for n in sizes.values())

    within, every = pairs(lambda r: r.thread), pairs(lambda r: 0)
    together = pairs(lambda r: (r.thread, r.topic))
    assert together >= 0.85 * within
    assert pairs(lambda r: r.topic) - together <= 0.25 * (every - within)


def test_only_shared_shingles_are_kept_for_the_comparison(spark):
    rows = [("one two three four",), ("one two three five",), ("six seven eight nine ten",)]
    bodies = similarity.distinct_bodies(spark.createDataFrame(rows, "body string"))
    sets = similarity._sorted_sets(similarity.body_shingles(bodies)).collect()
    assert [(r["size"], len(r.shingles)) for r in sets] == [(2, 1), (2, 1)]
