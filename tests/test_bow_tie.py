"""The bow tie of a directed graph against plain reachability."""

from __future__ import annotations

import collections
import random

import pytest

from mentiongraph.operators.bow_tie import bow_tie


def _reach(start, links):
    seen, todo = {start}, [start]
    while todo:
        for node in links[todo.pop()] - seen:
            seen.add(node)
            todo.append(node)
    return seen


def _expected(nodes, links):
    along, either = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in links:
        if a in nodes and b in nodes:
            along[a].add(b)
            either[a].add(b)
            either[b].add(a)
    reach = {n: _reach(n, along) for n in nodes}
    groups = {n: {m for m in reach[n] if n in reach[m]} for n in nodes}
    core = min(nodes, key=lambda n: (-len(groups[n]), min(groups[n])))
    joined = _reach(core, either)

    def role(n):
        if n in groups[core]:
            return "core"
        return "in" if core in reach[n] else "out" if n in reach[core] else "side" if n in joined else "apart"

    return {(n, min(groups[n]), len(groups[n]), role(n)) for n in nodes}


def _random_graph(seed, n, m):
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(n)]
    return nodes, [(rng.choice(nodes), rng.choice(nodes)) for _ in range(m)]


@pytest.mark.parametrize(
    ("nodes", "links"),
    [
        _random_graph(1, 40, 45),
        # Two equal rings, one leading to the other, a way in and out, a side branch, strangers.
        (list("abcdefghij"), [*zip("abcdef", "bcaefd"), ("a", "d"), ("g", "a"), ("d", "h"), ("g", "i"), ("j", "j"), ("a", "stranger"), ("stranger", "g")]),
        (["a", "b"], []),
    ],
)
def test_bow_tie(spark, nodes, links):
    got = bow_tie(spark.createDataFrame([(n,) for n in nodes], "id string"), spark.createDataFrame(links, "source string, target string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(nodes) and set(rows) == _expected(set(nodes), links)
