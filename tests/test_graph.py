"""Graph reports checked against small brute-force computations in Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from mailframe.operators import graph
from mailframe.plans import catalog
from tests.conftest import data_dir


def load_graph(tables: str):
    rows = pq.read_table(f"{tables}/emails.parquet", columns=["from", "recipients"]).to_pylist()
    nodes, weights, sends = set(), defaultdict(int), defaultdict(int)
    for r in rows:
        s = r["from"]
        if s is not None:
            nodes.add(s)
            sends[s] += 1
        for rec in r["recipients"]:
            a = rec["emailAddress"]
            if a is not None:
                nodes.add(a)
                if s is not None and a != s:
                    weights[(s, a)] += 1
    return nodes, weights, sends


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_components(spark, scale):
    tables = data_dir(scale)
    nodes, weights, _ = load_graph(tables)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in weights:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    smallest = defaultdict(lambda: None)
    for n in nodes:
        r = find(n)
        smallest[r] = n if smallest[r] is None or n < smallest[r] else smallest[r]
    want = {n: smallest[find(n)] for n in nodes}
    got = {r.address: r.component for r in catalog.correspondent_components(spark, tables).collect()}
    assert got == want


def test_hops(spark, scale):
    tables = data_dir(scale)
    nodes, weights, sends = load_graph(tables)
    source = sorted(sends.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = defaultdict(set)
    for a, b in weights:
        adj[a].add(b)
    dist, q = {source: 0}, deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r.address: r.hops for r in catalog.correspondent_hops(spark, tables).collect()}
    assert got == dist


def test_pagerank(spark, scale):
    tables = data_dir(scale)
    nodes, weights, _ = load_graph(tables)
    order = sorted(nodes)
    idx = {n: i for i, n in enumerate(order)}
    n = len(order)
    out = np.zeros(n)
    for (a, _b), w in weights.items():
        out[idx[a]] += w
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w / out[idx[a]]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    got = {row.address: row.rank for row in catalog.correspondent_pagerank(spark, tables).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert got[name] == pytest.approx(r[i], rel=1e-6, abs=1e-12)


def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    rounds = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    links = spark.range(700).selectExpr("(id * 37) % 701 a", "((id + 1) * 37) % 701 b")
    labels = graph.component_labels(links.unionByName(spark.range(900, 902).selectExpr("id a", "id + 5 b")))
    got = {r.node: r.label for r in labels.collect()}
    assert got == {i: 0 for i in range(701)} | {900: 900, 905: 900, 901: 901, 906: 901}
    assert len(rounds) < 20
