"""Near-duplicate classes against comparing all pairs, and the whole pipeline."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from mentiongraph.llm import near_duplicates as near
from tests.conftest import data_dir


def _bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _brute(docs):
    bags = [(d, _bag(t or "")) for d, t in docs]
    parent = {d: d for d, _ in docs}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for i, (a, x) in enumerate(bags):
        for b, y in bags[:i]:
            small, large = sorted((x.total(), y.total()))
            if small and small >= 0.8 * large and (both := (x & y).total()) >= 0.8 * (small + large - both):
                lo, hi = sorted((root(a), root(b)))
                parent[hi] = lo
    return sorted((d, root(d)) for d, _ in docs)


def test_classes_equal_comparing_all_pairs(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    got = sorted(map(tuple, near.near_duplicate_classes(docs).collect()))
    assert got == _brute([tuple(r) for r in docs.collect()])


def test_odd_texts(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(9, " ".join(base)), (4, " ".join(base[:100] + ["x"] + base[101:])), (2, None), (3, ""), (5, ""), (7, "a b"), (8, "a b"), (6, "a  c"), (None, "a b"), (1, "z " * 500), (0, "z " * 450)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS content", "2 AS class_id")
    got = dict(map(tuple, near.near_duplicate_classes(df).collect()))
    assert got == {9: 4, 4: 4, 2: 2, 3: 3, 5: 5, 7: 7, 8: 7, 6: 6, None: None, 1: 0, 0: 0}
    left = near.one_of_each(df)
    assert left.columns == df.columns and left.count() == 8
    assert near.near_duplicate_classes(df.limit(0)).count() == 0


def test_an_original_links_its_edits_wherever_its_id_lies(spark):
    # Made-up texts: each edit is near to the original, but not to other edits.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(40):
        words = [f"w{k}" for k in range(400)]
        if i != 20:
            for at in rng.choice(49, 8, replace=False) * 8 + rng.integers(5):
                words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    assert {c for _, c in _brute(rows)} == {0} and len({c for _, c in _brute(rows[:20])}) > 10
    got = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(40)]


@pytest.mark.parametrize("shared", [0.5, 0.8])
def test_signatures_estimate_weighted_similarity(shared):
    rng = np.random.default_rng(1)
    hits = []
    for _ in range(60):
        keys = rng.integers(0, 2**63, 50).astype(np.uint64)
        counts = np.full(50, 10)
        less = (counts * shared).astype(np.int64)
        s = near.signatures(np.repeat([0, 1], 50), np.tile(keys, 2), np.concatenate([counts, less]), 2)
        hits.append((s[0] == s[1]).mean())
    assert np.mean(hits) == pytest.approx(shared, abs=0.03)


def test_blocks_of_a_large_band_meet_each_other(spark, monkeypatch):
    # Made-up texts without an original: only some neighbours are linked.
    rows = [(i, " ".join(f"w{k}" for k in range(i, i + 120))) for i in range(0, 400, 4)]
    assert {c for _, c in _brute(rows)} == {0}
    monkeypatch.setattr(near, "BLOCK", 3_000)
    got = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i, _ in rows]


def test_linked_classes_equal_comparing_all_pairs():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("ab"), 30, p=[0.97, 0.03])) for _ in range(60)] + ["a b", ""]
    label, asks, answers = np.arange(62) // 2, rng.random(62) < 0.6, rng.random(62) < 0.6
    bags = [_bag(t) for t in texts]
    expected = set()
    for i in np.flatnonzero(asks):
        for j in np.flatnonzero(answers):
            both = (bags[i] & bags[j]).total()
            if label[i] != label[j] and both and both >= 0.8 * (bags[i].total() + bags[j].total() - both):
                expected.add(tuple(sorted((int(label[i]), int(label[j])))))
    table = near.pa.table({"text": texts, "class": label, "asks": asks, "answers": answers})
    assert expected and set(map(tuple, near.linked_classes(table).to_pandas().to_numpy().tolist())) == expected
