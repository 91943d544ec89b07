"""Finding benchmark passages in training documents.

The benchmark's word n-grams form a hash set that every task holds. Tasks
scan all word windows of their documents against it, compare the words of
each hit, and report which words and items are involved. One scan holds at
most ``BLOCK_WORDS`` benchmark words; a larger benchmark takes several scans
over the same documents, so what is broadcast never grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm.texts import Words, byte_class, slices, text_bytes, unused_name, window_hash
from mentiongraph.sources.tables import IterationStore

WINDOW = 10
BLOCK_WORDS = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of ASCII letters and digits and of all other non-ASCII text.
_IN_WORD = byte_class(bytes(range(0x30)), bytes(range(0x3A, 0x61)), bytes(range(0x7B, 0x80)))


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return Words(_LOWER[data], offsets, _IN_WORD)


class NgramSet:
    """The distinct windows of some items: hashes, words, and items of each."""

    def __init__(self, items: list[tuple[int, str]]):
        words = _words(pa.array([text for _, text in items], pa.string()))
        at, size, item = [], [], []
        for (item_id, _), lo, hi in zip(items, words.first[:-1], words.first[1:]):
            n = min(WINDOW, hi - lo)
            for i in range(lo, hi - n + 1 if n else lo):
                at.append(i)
                size.append(n)
                item.append(item_id)
        self.by_size = {}
        at, size = np.array(at, np.int64), np.array(size, np.int64)
        for n in np.unique(size).tolist():
            own = np.flatnonzero(size == n)
            hashes, first, same = np.unique(window_hash(words.hash, n)[at[own]], return_index=True, return_inverse=True)
            named: list[set] = [set() for _ in hashes]
            for row, k in zip(own.tolist(), same.tolist()):
                if item[row] is not None:
                    named[k].add(item[row])
            self.by_size[n] = (hashes, words.hash[at[own[first]][:, None] + np.arange(n)], named)

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set]]:
        """Which words a known window covers, and the items found in each text."""
        covered, found = np.zeros(len(words.hash) + 1, np.int64), {}
        for n, (hashes, spelled, named) in self.by_size.items():
            seen, inside = words.windows(n)
            # A small table of leading bits rules out nearly all windows.
            likely = np.zeros(1 << 20, bool)
            likely[hashes >> np.uint64(44)] = True
            at = np.flatnonzero(likely[seen >> np.uint64(44)] & inside)
            k = np.minimum(np.searchsorted(hashes, seen[at]), len(hashes) - 1)
            same = (words.hash[at[:, None] + np.arange(n)] == spelled[k]).all(axis=1)
            at, k = at[same], k[same]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + n, -1)
            docs = np.searchsorted(words.first, at, side="right") - 1
            for doc, window in set(zip(docs.tolist(), k.tolist())):
                found.setdefault(doc, set()).update(named[window])
        return np.cumsum(covered[:-1]) > 0, found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``benchmark_hits`` to each document, a struct of what was found.

    ``n_words``; ``spans``, word positions [from, to) that benchmark windows
    cover; ``items``, the sorted item ids whose windows occur. A window is
    ten words, or a shorter item's whole text. Null texts have no words; items
    without an id cover words but are not listed; repeated items count once.
    The column gets another name if ``docs`` has one of that name.
    """
    hits = unused_name(docs, "benchmark_hits")
    spark = docs.sparkSession
    kind = "struct<n_words:bigint,spans:array<struct<from:bigint,to:bigint>>,items:array<bigint>>"
    found = docs.withColumn(hits, F.lit(None).cast(kind))
    schema = found.schema
    blocks = list(_blocks(benchmark)) or [[]]
    for block in blocks:
        if block is not blocks[0]:
            found = IterationStore(spark, "decontamination").save(found)
        found = found.mapInArrow(_scanner(spark.sparkContext.broadcast(NgramSet(block)), hits), schema)
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in lists of bounded size, one at a time from the cluster."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        if block and size + len(row[1]) // 2 > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1]) // 2 + 1
    if block:
        yield block


def _scanner(known, hits: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _words(batch.column("text"))
            covered, found = known.value.scan(words)
            rows = []
            for doc, old in enumerate(batch.column(hits).to_pylist()):
                lo, hi = words.first[doc], words.first[doc + 1]
                own = covered[lo:hi]
                if old and old["spans"]:
                    own = own.copy()
                    for span in old["spans"]:
                        own[span["from"] : span["to"]] = True
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
                items = found.get(doc, set()) | set(old["items"] if old else ())
                spans = [{"from": a, "to": b} for a, b in zip(edges[::2], edges[1::2])]
                rows.append({"n_words": int(hi - lo), "spans": spans, "items": sorted(items)})
            at = batch.schema.get_field_index(hits)
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return scan


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that no benchmark window occurs in, with their columns."""
    found = find_passages(docs, benchmark)
    return found.where(F.size(F.col(f"`{found.columns[-1]}`.spans")) == 0).select(*[f"`{c}`" for c in docs.columns])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    The digest is of the item ids, sorted as strings and joined by commas.
    """
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    hits = found.columns[-1]
    n_hit = F.aggregate(f"{hits}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["to"] - s["from"])
    names = F.concat_ws(",", F.sort_array(F.transform(f"{hits}.items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        F.col(f"{hits}.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(f"{hits}.items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
