"""Clusters in levels, related communities and link distances against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from mentiongraph.operators import graph as G
from mentiongraph.operators.related import related_communities


def _quality(edges, cluster):
    """Modularity as a fraction; ``edges`` maps pairs (loops included) to weights."""
    total, degree, inside = sum(edges.values()), Counter(), Counter()
    for (a, b), w in edges.items():
        degree[cluster[a]] += w
        degree[cluster[b]] += w
        inside[cluster[a]] += w * (cluster[a] == cluster[b])
    return sum(Fraction(inside[c], total) - Fraction(degree[c], 2 * total) ** 2 for c in degree)


def _levels(nodes, edges):
    assign, out = {v: v for v in nodes}, []
    while edges:
        units = sorted(set(assign.values()))
        near = defaultdict(set)
        for a, b in edges:
            near[a].add(b)
            near[b].add(a)
        state, quality = {u: u for u in units}, _quality(edges, {u: u for u in units})
        turn = undone = 0
        while undone < 2:
            turn, undone, new = turn + 1, undone + 1, dict(state)
            for u in units:
                own, best = state[u], _quality(edges, state)
                for c in sorted({state[v] for v in near[u] - {u}}):
                    if c < own if turn % 2 else c > own:
                        found = _quality(edges, state | {u: c})
                        if found > best:
                            best, new[u] = found, c
            if _quality(edges, new) > quality:
                state, quality, undone = new, _quality(edges, new), 0
        name = {c: min(u for u in units if state[u] == c) for c in state.values()}
        if len(name) == len(units):
            break
        assign = {v: name[state[u]] for v, u in assign.items()}
        merged = Counter()
        for (a, b), w in edges.items():
            merged[tuple(sorted((name[state[a]], name[state[b]])))] += w
        edges = merged
        out.append(assign)
    return {(n, v, c) for n, level in enumerate(out or [assign], 1) for v, c in level.items()}


def test_clusters_are_told_by_their_largest_members(spark):
    rows = [(f"m{i}", "a", [None, 3, 9, 9, -1, 7, 8][i]) for i in range(7)] + [("z", "z", None)]
    clusters = spark.createDataFrame([r[:2] for r in rows], "id string, cluster string")
    nodes = spark.createDataFrame([(r[0], r[2]) for r in rows], "id string, subscribers int")
    got = [tuple(r) for r in G.describe_clusters(clusters, nodes).orderBy("cluster").collect()]
    assert got == [("a", 7, 87.5, "m2, m3, m6, m5, m1"), ("z", 1, 12.5, "z")]


@pytest.mark.parametrize("block", [3, 1000])
def test_related_communities(spark, block):
    rng = random.Random(7)
    pages = {(f"s{i % 5}", f"p{i}"): set(rng.sample("abcdefghijklmnopq", rng.choice([1, 2, 4, 15]))) for i in range(40)}
    known = set("abcdefghijklmno")
    expected = set()
    on = {x: {p for p, names in pages.items() if x in names} for x in known}
    for x in known:
        found = [(-Fraction(len(on[x] & on[y]), len(on[x] | on[y])), y) for y in known - {x} if on[x] & on[y]]
        for rank, (share, y) in enumerate(sorted(found)[:4], 1):
            expected.add((x, y, rank, len(on[x] & on[y]), float(-share)))
    refs = spark.createDataFrame([(s, p, x, 2) for (s, p), names in pages.items() for x in names], "subreddit_from string, name string, subreddit_to string, total long")
    meta = spark.createDataFrame([(x,) for x in known], "key string")
    assert set(map(tuple, related_communities(refs, meta, k=4, block=block).collect())) == expected


def test_link_distances(spark):
    rng = random.Random(3)
    nodes = [f"n{i:02}" for i in range(30)]
    edges = {(rng.choice(nodes[:25]), rng.choice(nodes[:28])): rng.randint(1, 5) for _ in range(45)}
    weight = Counter()
    for (a, b), w in edges.items():
        weight[b] += w * (a != b)
    start = min(nodes, key=lambda v: (-weight[v], v))
    found, last, distance = {start: (0, None)}, {start}, 0
    while last:
        distance += 1
        step = {b: min(a for a, c in edges if c == b and a in last) for a, b in edges if a in last and b not in found}
        found |= {b: (distance, via) for b, via in step.items()}
        last = set(step)
    table = spark.createDataFrame([(*e, w) for e, w in edges.items()], "source string, target string, weight long")
    ids = spark.createDataFrame([(v,) for v in nodes], "id string")
    assert {r.id: tuple(r)[1:] for r in G.link_distances(ids, table).collect()} == {v: found.get(v, (None, None)) for v in nodes}
    assert len({d for d, _ in found.values()}) > 3
    assert G.link_distances(ids.limit(0), table.limit(0)).count() == 0
