"""Exact duplicates, filter audit and resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from mentiongraph.llm import exact_duplicates, filter_audit, resampling
from tests.conftest import data_dir

ODD = [
    (5, "a b  c"), (3, "ab\tc"), (9, "abc"), (None, " abc "), (4, None), (8, ""), (7, "\n\t"), (1, "Äb c"), (2, "Äbc"),
    (6, "x" * 200 + "y"), (10, "x" * 200 + "z"), (11, "Word # " * 300), (12, "Word # " * 300), (13, "Word # " * 300),
]
DOCS = "doc_id long, text string, lang string, slot int, n int"


def _rows(spark, name):
    if name == "made up":
        return spark.createDataFrame([(d, t, [None, "", "en"][(d or 0) % 3], 1, 1) for d, t in ODD], DOCS)
    return spark.read.parquet(f"{data_dir(name)}/documents.parquet")


def _labels(spark, name):
    if name == "made up":
        return spark.createDataFrame([(5, 1, 0), (9, 1, 1), (11, 0, 1), (13, 1, None)], "doc_id long, quality int, toxic int")
    return spark.read.parquet(f"{data_dir(name)}/labels.parquet")


@pytest.mark.parametrize("name", ["made up", "odd", "sf0.001"])
def test_duplicate_groups(spark, name):
    docs = _rows(spark, name)
    groups = defaultdict(list)
    for d, t in docs.select("doc_id", "text").collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), d is None, d or 0))
    expected = []
    for group in groups.values():
        _, no_id, keep = min(group)
        expected += [(None if n else d, None if no_id else keep, len(group)) for _, n, d in group]
    got = exact_duplicates.duplicate_groups(docs).collect()
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(expected, key=repr)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates.duplicate_groups(docs).collect()) == [False, False, True, True]
    left = exact_duplicates.one_of_each(_rows(spark, "made up"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 5, 6, 7, 10, 11]
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        f for f, bad in zip("ABCD", (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text),
        )) if bad
    )


@pytest.mark.parametrize("name", ["made up", "odd", "sf0.001"])
def test_filter_audit(spark, name):
    docs, labels = _rows(spark, name), _labels(spark, name)
    marks = defaultdict(lambda: [False, False])
    for d, q, t in labels.collect():
        marks[d] = [marks[d][0] or q == 1, marks[d][1] or t == 1]
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    least = {}
    for d, t, _ in rows:
        if d is not None:
            least[t or ""] = min(d, least.get(t or "", d))
    kinds = defaultdict(Counter)
    for d, t, lang in rows:
        fails = _fails(t or "") + ("E" if d is not None and least[t or ""] < d else "")
        kinds[lang or ""][fails, *(marks[d] if d is not None else (False, False))] += 1
    expected = {}
    for part, kind in kinds.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = dict(kind)
            for step, f in enumerate(order, 1):
                gone = {k: n for k, n in left.items() if f in k[0]}
                left = {k: n for k, n in left.items() if f not in k[0]}
                removed = sum(gone.values())
                shapley[f] += removed
                expected[part, "".join(order), step] = [
                    sum(left.values()), removed, sum(n for k, n in kind.items() if f in k[0]) - removed,
                    sum(n for k, n in kind.items() if k[0] == f),
                    sum(n for k, n in gone.items() if k[1]), sum(n for k, n in gone.items() if k[2]),
                ]
        for key in expected:
            if key[0] == part:
                expected[key].append(shapley[key[1][key[2] - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_audit(docs, labels).collect()}
    assert got == expected
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def _grams(text, runs):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("name, runs", [("made up", 1), ("odd", 1), ("sf0.001", 1), ("sf0.001", 3)])
def test_resampling(spark, name, runs):
    docs = _rows(spark, name)
    target = spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet")
    rows = [(r.doc_id, *_grams(r.text, runs)) for r in docs.select("doc_id", "text").collect()]
    bucket = lambda g: zlib.crc32(g.encode()) % 10_000
    corpus = Counter(bucket(g) for _, _, grams in rows for g in grams)
    wanted = Counter(bucket(g) for r in target.select("text").collect() for g in _grams(r.text, runs)[1])
    s_all, t_all = corpus.total(), wanted.total()

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))

    scored = []
    for d, n, grams in rows:
        h = int(hashlib.sha256(f"2024:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(g)) for g in grams)
        scored.append((d, n, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r: i for i, r in enumerate(able[: 10 * len(able) // 100], 1)}
    got = resampling.resample(docs, target, runs=runs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((d, f, w, s, rank.get((d, n, f, w, s))) for d, n, f, w, s in scored), key=repr)
    assert resampling.resample(docs.limit(0), target).count() == 0


def test_ties_in_score_go_to_the_smaller_id(spark):
    rows = spark.createDataFrame([(i, 5 if i < 30 else 7) for i in range(100)], "tie long, fall long")
    fall = resampling.F.col("fall")
    assert [resampling.least_covering(rows, fall, k) for k in (1, 30, 31, 100)] == [5, 5, 7, 7]
    assert resampling.least_covering(rows, (resampling.F.col("tie") - 50) * 10**17, 42) == -9 * 10**17


def test_crc_of_long_words():
    data = np.frombuffer(b"ab" * 40, np.uint8)
    got = resampling.extend_crc(np.zeros(3, np.uint32), data, np.array([0, 0, 1]), np.array([80, 3, 0]))
    assert got.tolist() == [zlib.crc32(b"ab" * 40), zlib.crc32(b"aba"), 0]
