"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from mentiongraph.llm import repeats, suffix_arrays, suffix_trees
from tests.conftest import data_dir


def _brute(docs, unit):
    split = (lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)) if unit == "words" else str.encode
    docs = [(d, split(t or "")) for d, t in docs]
    join = (lambda parts: " ".join(parts).encode()) if unit == "words" else bytes
    key = tuple if unit == "words" else bytes
    first = {}
    for d, s in docs:
        for i in range(len(s) - 49 if d is not None else 0):
            w = hash(key(s[i : i + 50]))
            first[w] = min(d, first.get(w, d))
    for d, s in docs:
        gone = bytearray(len(s))
        for i in range(len(s) - 49 if d is not None else 0):
            if first[hash(key(s[i : i + 50]))] < d:
                gone[i : i + 50] = b"\1" * 50
        kept = join([x for x, g in zip(s, gone) if not g])
        spans = len(re.findall(b"\1+", gone))
        yield (d, len(s), sum(gone), *([spans] if unit == "bytes" else []), hashlib.sha256(kept).hexdigest())


WAYS = [("words", repeats.by_hash), ("bytes", repeats.by_hash), ("words", suffix_trees.in_trees), ("bytes", suffix_arrays.in_arrays)]


@pytest.mark.parametrize("unit, compare", WAYS)
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_comparing_all_windows(spark, name, unit, compare):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text")
    got = sorted(map(tuple, repeats.repeats_report(docs, unit, compare).collect()), key=repr)
    assert got == sorted(_brute([tuple(r) for r in docs.collect()], unit), key=repr)


@pytest.mark.parametrize("unit, compare", WAYS)
def test_odd_texts(spark, unit, compare):
    base = " ".join(f"é{i * 7919 % 1000}" for i in range(120))
    rows = [
        (5, base), (3, "x " + base[40:] + " y"), (3, base), (9, base[:300] + "!" + base[300:]), (None, base), (4, None), (6, ""),
        (7, "a " * 400), (8, "a " * 333 + "b"), (10, "a " * 49), (11, "b" + "a " * 51),
    ]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, repeats int")
    got = sorted(map(tuple, repeats.repeats_report(df, unit, compare).collect()), key=repr)
    assert got == sorted(_brute(rows, unit), key=repr)
    cut = repeats.without_repeats(df, unit)
    assert cut.columns == df.columns and cut.count() == len(rows)
    assert repeats.without_repeats(df.limit(0), unit).count() == 0


def test_empty_table_in_trees(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeats_report(empty, "words", suffix_trees.in_trees).count() == 0


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é"])
def test_induced_order_is_that_of_suffixes(alphabet):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(alphabet), rng.integers(1, 60))).encode() for _ in range(300)] + [b"a" * 99, b"\0b" * 40]
    data = np.frombuffer(b"".join(texts), np.uint8)
    place = suffix_arrays.sort_suffixes(data, np.append(0, np.cumsum([len(t) for t in texts])))
    suffixes = [t[i:] for t in texts for i in range(len(t))]
    rank = {s: r for r, s in enumerate(sorted(set(suffixes)))}
    assert np.unique(place, return_inverse=True)[1].tolist() == [rank[s] for s in suffixes]


@pytest.mark.parametrize("unit, compare", WAYS[2:])
@pytest.mark.parametrize("limit", [0, 3])
def test_crowded_prefixes(spark, monkeypatch, limit, unit, compare):
    """One passage in many documents, each with other words around it."""
    monkeypatch.setattr(suffix_trees, "SUBTREE_STRETCHES", limit)
    passage = " ".join(f"p{i * i % 97}" for i in range(70))
    around = lambda d, side: " ".join(f"{side}{d * 31 + i}" for i in range(60))
    rows = [(d, f"{around(d, 'a')} {passage} {around(d, 'b')}") for d in range(40)] + [(50, passage), (51, "x " * 60 + passage)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, repeats.repeats_report(df, unit, compare).collect()))
    assert got == sorted(_brute(rows, unit))
    assert sum(r[2] for r in got) >= 70 * 41
