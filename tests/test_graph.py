"""Graph algorithms on small hand-built graphs against plain Python."""

from __future__ import annotations

import collections
import random

import pytest

from mentiongraph.operators import graph as G

# Made-up graph for the test: two triangles joined by one light edge, a
# pendant node, an isolated node, a self-loop and parallel edges.
NODES = ["a", "b", "c", "d", "e", "f", "g", "h"]
EDGES = [
    ("a", "b", 5), ("b", "a", 1), ("b", "c", 4), ("c", "a", 3),
    ("d", "e", 6), ("e", "f", 2), ("f", "d", 7), ("f", "d", 1),
    ("c", "d", 1), ("g", "f", 2), ("a", "a", 9),
]


@pytest.fixture(scope="module")
def graph(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "id string")
    edges = spark.createDataFrame(EDGES, "source string, target string, weight bigint")
    return nodes, edges, G.undirected_weights(nodes, edges)


def _undirected():
    w = collections.Counter()
    for s, t, x in EDGES:
        if s != t:
            w[tuple(sorted((s, t)))] += x
    return w


def test_undirected_weights(graph):
    _, _, pairs = graph
    assert {(r.a, r.b): r.weight for r in pairs.collect()} == dict(_undirected())


def test_connected_components(graph):
    nodes, _, pairs = graph
    got = {r.id: (r.component, r.size) for r in G.connected_components(nodes, pairs).collect()}
    assert got == {
        **{n: ("a", 7) for n in "abcdefg"},
        "h": ("h", 1),
    }


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_of_long_and_crowded_graphs(spark, monkeypatch, shape):
    rng = random.Random(5)
    n = 10_000
    names = [f"n{i:05}" for i in range(n)]
    rng.shuffle(names)
    edges = [(names[0] if shape == "star" else names[i - 1], names[i]) for i in range(1, n) if i % 4_000]
    if shape == "random":
        edges = [(rng.choice(names), rng.choice(names)) for _ in range(n // 2)]
    parent = {v: v for v in names}

    def root(v):
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for a, b in edges:
        lo, hi = sorted((root(a), root(b)))
        parent[hi] = lo
    sizes = collections.Counter(map(root, names))
    rounds, digest = [], G._digest
    monkeypatch.setattr(G, "_digest", lambda edges: rounds.append(1) or digest(edges))
    got = G.connected_components(spark.createDataFrame([(v,) for v in names], "id string"), spark.createDataFrame(edges, "a string, b string"))
    assert {r.id: (r.component, r.size) for r in got.collect()} == {v: (root(v), sizes[root(v)]) for v in names}
    assert len(rounds) < 24


def _label_propagation(rounds):
    adj = collections.defaultdict(dict)
    for (a, b), w in _undirected().items():
        adj[a][b] = w
        adj[b][a] = w
    labels = {n: n for n in NODES}
    for _ in range(rounds):
        new = {}
        for n in NODES:
            if not adj[n]:
                new[n] = labels[n]
                continue
            score = collections.Counter()
            for m, w in adj[n].items():
                score[labels[m]] += w
            new[n] = min(score, key=lambda lab: (-score[lab], lab))
        labels = new
    return labels


def test_label_propagation(graph):
    nodes, _, pairs = graph
    got = {r.id: r.cluster for r in G.label_propagation(nodes, pairs, rounds=10).collect()}
    assert got == _label_propagation(10)


def _modularity(labels):
    pairs = _undirected()
    total = sum(pairs.values())
    deg = collections.Counter()
    inside = collections.Counter()
    for (a, b), w in pairs.items():
        deg[labels[a]] += w
        deg[labels[b]] += w
        if labels[a] == labels[b]:
            inside[labels[a]] += w
    return sum(inside[c] / total - (deg[c] / (2 * total)) ** 2 for c in deg)


def test_modularity(spark, graph):
    _, _, pairs = graph
    labels = _label_propagation(10)
    clusters = spark.createDataFrame(list(labels.items()), "id string, cluster string")
    row = G.modularity(pairs, clusters).first()
    assert row.modularity == pytest.approx(_modularity(labels), abs=1e-12)
    assert row.clusters == len(set(labels.values()))


def test_pagerank(spark, graph):
    nodes, edges, _ = graph
    d, n = 0.85, len(NODES)
    out = collections.defaultdict(lambda: collections.Counter())
    for s, t, w in EDGES:
        if s != t:
            out[s][t] += w
    rank = {v: 1.0 / n for v in NODES}
    for _ in range(1000):
        dangling = sum(rank[v] for v in NODES if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in NODES}
        for s, targets in out.items():
            total = sum(targets.values())
            for t, w in targets.items():
                new[t] += d * rank[s] * w / total
        rank = new
    got = {r.id: r.rank for r in G.pagerank(spark, nodes, edges).collect()}
    assert got.keys() == rank.keys()
    for v in NODES:
        assert got[v] == pytest.approx(rank[v], rel=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_cluster_shares(spark):
    clusters = spark.createDataFrame(
        [(str(i), "x" if i < 2 else ("y" if i < 3 else str(i))) for i in range(6)], "id string, cluster string"
    )
    rows = [tuple(r) for r in G.cluster_shares(clusters, k=2).collect()]
    assert rows == [("x", 2, 33.33), ("3", 1, 16.67)]
