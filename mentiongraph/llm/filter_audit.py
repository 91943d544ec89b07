"""What each filter removes in every order of applying the filters.

A document is removed at the first step whose filter it fails. With 0 for a
failed filter and infinity for a passed one, and with the step of each filter in
each order, that is a matrix product in which sums are replaced by the minimum
and products by sums. Documents that fail the same filters behave alike, so
they are counted first and only the counts meet the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.llm.texts import byte_class, slices, text_bytes

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT = 50  # per cent of the words
MAX_CAPITALS = 3  # per cent of the characters
_PLAIN = byte_class(b"#$%&*|")
_NO_CAPITAL = byte_class(bytes(range(ord("A"), ord("Z") + 1)))


def _inside(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Failed filters of each text, as bits: A few words, B few distinct words,
    C many capitals, D a symbol that prose lacks. A null text is an empty one."""
    data, offsets = text_bytes(texts)
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    parent = pc.list_parent_indices(words).to_numpy()
    coded = words.flatten().dictionary_encode()
    code = coded.indices.to_numpy()
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[code]
    n_words = np.bincount(parent[real], minlength=len(texts))
    distinct = np.unique(parent[real].astype(np.int64) * (len(coded.dictionary) + 1) + code[real]) // (len(coded.dictionary) + 1)
    n_distinct = np.bincount(distinct, minlength=len(texts))
    chars = _inside(data & 0xC0 != 0x80, offsets)  # bytes that begin a character
    fails = (
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT * n_words,
        100 * _inside(~_NO_CAPITAL[data], offsets) > MAX_CAPITALS * chars,
        _inside(~_PLAIN[data], offsets) > 0,
    )
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        fails = pa.array(failed_filters(batch.column("text")), pa.int32())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "digest")), fails], ["doc_id", "part", "digest", "fails"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, good, toxic, n``: documents by the filters they fail.

    ``part`` is the language (null: empty). Filter E fails a text that a
    smaller doc_id has too; a row without an id neither fails it nor makes
    others fail. Documents without labels are neither good nor toxic; one
    positive label counts if an id has several.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("digest"), "text").mapInArrow(
        _measure, f"doc_id {kind}, part string, digest binary, fails int"
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # Copies of a text are counted before they meet, so no task holds them all:
    # what is left of a text is one row for each part and pair of labels.
    alike = ["digest", "part", "fails", "good", "toxic"]
    ids = rows.groupBy(*alike, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    texts = ids.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least"))
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("digest").isNull(), F.col("n")).when(F.col("least.doc_id") == first, F.col("least.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")),
        F.struct(F.col("fails").bitwiseOR(1 << FILTERS.index("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
    )
    counts = texts.withColumn("originals", originals).select("part", "good", "toxic", F.inline(both))
    return counts.where("n > 0").groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n"))


def removal_steps(fails: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The step that removes each mask of failed filters in each order.

    ``steps[f, o]`` is the step of filter ``f`` in order ``o``. A mask without
    failures gets one step more than there are.
    """
    n = len(steps)
    passed = np.where(fails[:, None] >> np.arange(n) & 1, 0, n + 1)
    return np.minimum((passed[:, :, None] + steps[None]).min(axis=1), n + 1)


def audit(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part; ``rows`` as in :func:`failure_counts`."""
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    steps = np.argsort(orders, axis=1).T + 1
    fails, weight = rows["fails"].to_numpy(), rows["n"].to_numpy(np.int64)
    at = removal_steps(fails, steps)

    def removed(weight: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), n + 2), np.int64)
        np.add.at(out, (np.broadcast_to(np.arange(len(orders)), at.shape), at), np.broadcast_to(weight[:, None], at.shape))
        return out[:, 1 : n + 1]

    gone = removed(weight)
    failing = np.array([weight[fails >> f & 1 == 1].sum() for f in range(n)])
    unique = np.array([weight[fails == 1 << f].sum() for f in range(n)])
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, gone)
    columns = {
        "kept": weight.sum() - np.cumsum(gone, axis=1),
        "removed": gone,
        "redundant": failing[orders] - gone,
        "unique_fails": unique[orders],
        "good_lost": removed(weight * rows["good"].to_numpy(bool)),
        "toxic_lost": removed(weight * rows["toxic"].to_numpy(bool)),
        "shapley": shapley[orders],
    }
    names = np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n)
    keys = {"part": rows["part"].iloc[0], "filter_order": names, "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))}
    return pd.DataFrame(keys | {k: v.ravel() for k, v in columns.items()})


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``kept`` after the step and ``removed`` by it; ``redundant``: failing its
    filter but removed earlier; ``unique_fails``: failing no other filter;
    ``good_lost, toxic_lost``: removed documents with these labels;
    ``shapley``: removed by its filter, summed over all orders. An empty table
    has no parts. Other columns of ``docs`` are ignored.
    """
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    # A part has at most 128 rows by now: 32 masks with two labels.
    return failure_counts(docs, labels).groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in names)
    )
