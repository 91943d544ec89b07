"""Corrected names and topics of clusters against plain Python."""

from __future__ import annotations

import collections
import random

import regex

from mentiongraph.operators.corrections import correct_missing_targets
from mentiongraph.operators.topics import cluster_topics


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_correct_missing_targets(spark):
    rng = random.Random(7)
    keys = {"".join(rng.choices("ab_", k=rng.randrange(1, 13))) for _ in range(150)} | {"cat_pictures", "é" * 9, "x" * 300}
    known = {key: rng.choice([None, 5, 5, 70]) for key in keys}
    names = {"".join(rng.choices("ab-", k=rng.randrange(1, 13))) for _ in range(150)} | {"catpictures", "é" * 7, "___", "a" * 21}
    refs = [(name, n) for name in names | set(list(keys)[:20]) for n in (1, 2)]
    want = set()
    for name in names - keys:
        plain, best = name.replace("-", "").replace("_", ""), None
        for key, subscribers in known.items():
            d = _distance(plain, key.replace("-", "").replace("_", ""))
            if d <= 2 and 4 * d < len(plain):
                rank = (d, subscribers is None, -(subscribers or 0), key)
                best = rank if best is None else min(best, rank)
        want.add((name, 3, best and best[3], best and best[0]))
    meta = spark.createDataFrame(list(known.items()), "key string, subscribers int")
    got = [tuple(r) for r in correct_missing_targets(spark.createDataFrame(refs, "subreddit_to string, total long"), meta).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {d for *_, d in want} == {None, 0, 1, 2}
    assert ("catpictures", 3, "cat_pictures", 0) in want


def test_cluster_topics(spark):
    rng = random.Random(9)
    vocabulary = ["Cat", "cat", "dog", "of", "bird2fish", "über", "tea_pot", "log", "sun", "12"]
    clusters = {f"n{i}": "abc"[i % 3] for i in range(60)}
    pages = [("n1", None), ("n2", "")]
    for _ in range(70):
        node = rng.randrange(66)  # each cluster prefers some words; a few pages belong to no node
        pages.append((f"n{node}", " ".join(rng.choices(vocabulary[node % 3 * 3 :][:4] + vocabulary[:1], k=3))))
    words = collections.defaultdict(set)
    for node, text in pages:
        found = {w.lower() for w in regex.findall(r"\p{L}+", text or "") if len(w) > 2}
        if found and node in clusters:
            words[node] |= found
    want = set()
    for cluster in "ab":
        members = [n for n in words if clusters[n] == cluster]
        scored = []
        for word in set().union(*(words[n] for n in members)):
            nodes = sum(word in words[n] for n in members)
            score = nodes / (1 + len(members) * (sum(word in w for w in words.values()) / len(words)))
            if score > 1:
                scored.append((-score, word, nodes))
        want |= {(cluster, word, rank, nodes, -score) for rank, (score, word, nodes) in enumerate(sorted(scored)[:2], 1)}
    got = cluster_topics(
        spark.createDataFrame(list(clusters.items()), "id string, cluster string"),
        spark.createDataFrame(pages, "subreddit string, content string"),
        spark.createDataFrame([("a",), ("b",)], "cluster string"),
        k=2,
    )
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) == 4 and set(rows) == want
