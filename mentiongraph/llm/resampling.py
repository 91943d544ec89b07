"""Drawing documents that resemble a target text collection.

Runs of words fall into hash buckets. A bucket's gain says how much more
frequent it is in the target than in the corpus; a document weighs the sum of
its gains. Gumbel noise, set by the doc_id, turns taking the highest scores into
a weighted draw without replacement. The cutoff score is found by counting
documents above trial values, so no ranking of the whole corpus is needed.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.llm.texts import Words, byte_class, slices, text_bytes
from mentiongraph.sources.tables import IterationStore

BUCKETS = 10_000
TRIALS = 15  # cutoffs tried in one count
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = byte_class(bytes(range(0x30)), bytes(range(0x3A, 0x61)), bytes(range(0x7B, 0x80)))
_LONG = 32


def _crc_table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (crc >> 1)
    return crc


_CRC = _crc_table()


def extend_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes behind ``crc`` followed by ``data[start:start + length]``."""
    state = ~crc
    rows, k = np.flatnonzero((length > 0) & (length <= _LONG)), 0
    while len(rows):
        old = state[rows]
        state[rows] = _CRC[(old ^ data[start[rows] + k]) & 0xFF] ^ (old >> 8)
        k += 1
        rows = rows[length[rows] > k]
    state = ~state
    for i in np.flatnonzero(length > _LONG):
        state[i] = zlib.crc32(data[start[i] : start[i] + length[i]], int(crc[i]))
    return state


def features(texts: pa.Array, runs: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of all runs of up to ``runs`` words, and the words of each text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    words = Words(data, offsets, _IN_WORD)
    n_words = np.diff(words.first)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    last = np.repeat(words.first[1:], n_words)
    at, crc, found = np.arange(len(doc)), np.zeros(len(doc), np.uint32), []
    space = np.frombuffer(b" ", np.uint8)
    for size in range(runs):
        if size:
            go = at + size < last[at]
            at, crc = at[go], crc[go]
            crc = extend_crc(crc, space, np.zeros(len(at), np.int64), np.ones(len(at), np.int64))
        word = at + size
        crc = extend_crc(crc, data, words.start[word], words.end[word] - words.start[word])
        found.append((doc[at], crc % np.uint32(buckets)))
    docs, hit = (np.concatenate(x) for x in zip(*found))
    return docs, hit.astype(np.int64), n_words


def bucket_counts(texts: DataFrame, runs: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words in the column ``text`` fall into each bucket.

    Each task sends at most one row a bucket, and the driver gets no more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(batch.column("text"), runs, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares, each count raised by one."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def _noise(seed: int, doc_id: int | None) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, runs: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of each document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, bucket, n_words = features(batch.column("text"), runs, len(gains))
            # Sums of whole numbers below 2**53 are exact as doubles.
            weight = np.bincount(doc, gains[bucket], len(batch)).astype(np.int64)
            noise = np.array([_noise(seed, d) for d in batch.column("doc_id").to_pylist()], np.int64)
            counts = np.bincount(doc, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_words, counts, weight, weight + noise))],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    )


def least_covering(rows: DataFrame, value: Column, k: int) -> int | None:
    """The least number ``v`` for which at least ``k`` rows have ``value <= v``.

    Each job counts the rows below ``TRIALS`` trial numbers, which narrows the
    range to a sixteenth.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low is not None and low < high:
        step = -(-(high - low) // (TRIALS + 1))
        trials = [t for t in range(low + step - 1, high, step)]
        counts = rows.agg(*(F.count(F.when(value <= t, 1)) for t in trials)).first()
        for t, n in zip(trials, counts):
            if n >= k:
                high = t
                break
            low = t + 1
    return high


def resample(
    docs: DataFrame, target: DataFrame, per_cent: int = 10, min_words: int = 20, seed: int = 2024, runs: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of each document.

    Of the documents with ``min_words`` words, ``per_cent`` in a hundred are
    drawn: those of highest score, ties by doc_id (null last). Others have a
    null rank. A null text has no words. Repeated ids count as documents of
    their own; which of two rows alike in id and score is drawn is left open.
    """
    store = IterationStore(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, runs, buckets), bucket_counts(target, runs, buckets))
    tie = F.coalesce("doc_id", F.lit(2**63 - 1))
    scores = store.save(score_documents(docs, gains, seed, runs).withColumns({"tie": tie, "fall": -F.col("score")}))
    eligible = scores.where(F.col("n_words") >= min_words)
    k = eligible.count() * per_cent // 100
    drawn = F.lit(False)
    if k:
        cutoff = least_covering(eligible, F.col("fall"), k)
        above = eligible.where(F.col("fall") < cutoff).count()
        last = least_covering(eligible.where(F.col("fall") == cutoff), F.col("tie"), k - above)
        drawn = (F.col("n_words") >= min_words) & ((F.col("fall") < cutoff) | (F.col("fall") == cutoff) & (F.col("tie") <= last))
    ranked = _ranked(scores.where(drawn), store).withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").union(scores.where(~drawn).select(*columns, F.lit(None).cast("bigint")))


def _ranked(rows: DataFrame, store: IterationStore) -> DataFrame:
    """Add ``rank`` by ``fall, tie``: sorted ranges, each numbered in its own task."""
    placed = store.save(
        rows.repartitionByRange("fall", "tie").sortWithinPartitions("fall", "tie").withColumn("at", F.monotonically_increasing_id())
    )
    # The upper bits of the number are the range, the lower 33 the place in it.
    placed = placed.withColumn("range", F.shiftright("at", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(ranges), "range").withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1)
