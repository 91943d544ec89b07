"""Quality measures against plain Python, and the promise of the cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentiongraph.llm import quality, queries
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measure(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    n, r = len(words), len(covered)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), r, n < 10 or 100 * r > 20 * n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_measures_equal_plain_python(spark, name):
    folder = data_dir(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = queries.quality_verdicts(spark, folder).collect()
    assert sorted((tuple(r)[:7] for r in got), key=repr) == sorted(((r.doc_id, *_measure(r.text)) for r in docs), key=repr)
    assert not any(r.kept and r.base_failed for r in got)


def test_odd_texts(spark):
    texts = [None, "", "\n\n", "a b c d e a b c d e", "a a a a a a a", "x y z", "😀 # \x0b\n# \n# \n", "a b c d e"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = df.select("i", quality.measures(F.col("text")).alias("m")).select("i", "m.*").collect()
    assert sorted(map(tuple, got)) == [(i, *_measure(t)) for i, t in enumerate(texts)]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300, 0.01), (1, 300, 0.01), (5, 2000, 0.01), (80, 10000, 0.01), (0, 5, 0.01)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        expected = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)) if k < n * p else 1.0
        assert got == pytest.approx(expected, rel=1e-8)


def test_junk_goes_and_good_texts_stay(spark):
    good = " ".join(f"w{i}" for i in range(30))
    junk = " ".join(f"w{i}%%%" for i in range(30))
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 6 == 0, junk).otherwise(good).alias("text"),
        F.lit(None).cast("string").alias("lang"), F.lit(1).alias("measures"), F.lit(2).alias("kept"),
    )
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 6 == 0, 0).otherwise(1).alias("quality"))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 5000 and kept.where("doc_id % 6 = 0").count() == 0
    assert quality.keep_good(docs, labels.limit(0)).count() == 6000
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_a_language_with_few_labels_loses_its_junk(spark):
    # Made-up texts; in the junk 1 character in 7 is a symbol.
    good = " ".join(f"word{i}" for i in range(10, 40))
    junk = " ".join(f"word{i}%" for i in range(10, 40))
    docs = spark.range(4 * 330).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 330 < 30, junk).otherwise(good).alias("text"),
        F.concat(F.lit("l"), (F.col("id") / 330).cast("int")).alias("lang"),
    )
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 330 < 30, 0).otherwise(1).alias("quality"))
    kept = quality.keep_good(docs, labels)
    assert kept.count() == 1200 and kept.where("doc_id % 330 < 30").count() == 0
