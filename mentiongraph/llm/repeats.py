"""Removing passages that also stand in a document with a smaller id.

A passage is ``WINDOW`` consecutive symbols (bytes or words) of one document.
Comparing the window at every symbol would move many times the corpus, so
windows are compared in runs. Each window has a mark, the least hash of the
short grams in it; neighbours mostly share theirs and form a run. Equal
windows have equal marks, wherever they stand. Thus:

1. A run that a smaller document holds as a whole is repeated as a whole.
2. Single windows are compared only where runs of one mark differ, that is, at
   the edges of passages, and there only in the first document of each run.

The result is that of comparing all windows. What moves is one packed entry for
about every sixteen symbols, dealt to buckets by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm.texts import WHITE_SPACE, Words, byte_class, mix, ragged, slices, text_bytes, unused_name, window_hash
from mentiongraph.sources.tables import IterationStore

WINDOW = 50
GRAM = {"bytes": 20, "words": 8}
SLICE = 1 << 19
# Hashes travel cut to this many bytes; the bucket that they travel in adds at least one more.
HASH_BYTES = 7
BUCKET_BYTES = 64 << 20
_CUT = np.uint64((1 << (8 * HASH_BYTES)) - 1)
_IN_WORD = byte_class(WHITE_SPACE)


class Symbols:
    """The symbols of some texts, their window hashes, and the runs of windows.

    With ``compare=False`` only the symbols themselves are found.
    """

    def __init__(self, texts: pa.Array, unit: str, compare: bool = True):
        self.unit = unit
        self.data, offsets = text_bytes(texts)
        if unit == "words":
            self.words = Words(self.data, offsets, _IN_WORD)
        self.first = self.words.first if unit == "words" else offsets
        if not compare:
            return
        if unit == "words":
            self.window, grams = (window_hash(self.words.hash, n) for n in (WINDOW, GRAM[unit]))
        else:
            self.window, grams = _byte_windows(self.data)
        sizes = np.diff(self.first)
        self.start = np.zeros(0, np.int64)  # first window of each run
        self.length = np.zeros(0, np.int64)  # windows in it
        inside = np.arange(len(grams)) + WINDOW <= np.repeat(self.first[1:], sizes)
        at = np.flatnonzero(inside)
        if not len(at):
            self.mark = self.run = np.zeros(0, np.uint64)
            self.doc = np.zeros(0, np.int64)
            return
        mark = _sliding_min(grams, WINDOW - GRAM[unit] + 1)[at]
        new = np.ones(len(at), bool)
        new[1:] = (mark[1:] != mark[:-1]) | (np.diff(at) > 1)
        # Two texts side by side are WINDOW - 1 symbols apart, so runs never join them.
        begin = np.flatnonzero(new)
        # A periodic text can have one mark throughout; runs are cut at WINDOW.
        since = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
        begin = np.flatnonzero(since % WINDOW == 0)
        self.length = np.diff(np.append(begin, len(at)))
        self.start = at[begin]
        self.mark = mark[begin]
        # First and last window together hold every symbol of the run.
        ends = self.window[self.start + self.length - 1]
        self.run = mix(mix(self.window[self.start], ends), self.length.astype(np.uint64))
        self.doc = np.searchsorted(self.first, self.start, side="right") - 1


def _byte_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 50 and of the 20 bytes from each byte on, out of overlapping words of eight."""
    n, padded = len(data), np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (n + WINDOW - 7,), (1,), writeable=False).copy()
    of_16 = mix(eight[:-8], eight[8:])
    of_32 = mix(of_16[:n], of_16[16 : n + 16])
    of_48 = mix(of_32, of_16[32 : n + 32])
    return mix(of_48, eight[42 : n + 42]), mix(of_16[:n], eight[12 : n + 12])


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of ``n`` values from each position on (fewer at the end)."""
    out, size = values.copy(), 1
    while size < n:
        step = min(size, n - size)
        out[:-step] = np.minimum(out[:-step], out[step:]) if step < len(out) else out[:-step]
        size += step
    return out


def _listed(hashes: np.ndarray, doc: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash, cut to ``HASH_BYTES``, is in the list of its own document."""
    known = lists.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
    # A small table of low bits rules out most hashes.
    low, likely = np.uint64((1 << 20) - 1), np.zeros(1 << 20, bool)
    likely[known & low] = True
    at = np.flatnonzero(likely[hashes & low])
    found = np.zeros(len(hashes), bool)
    found[at] = np.isin(mix(hashes[at] & _CUT, doc[at].astype(np.uint64)), mix(known, owner))
    return found


def _filled(lists: pa.Array) -> pa.Array:
    """A list array without nulls or an offset of its own."""
    return pa.array([x if x is not None else [] for x in lists.to_numpy(zero_copy_only=False)], pa.list_(pa.int64()))


def _packed(values: np.ndarray, size: int = 8) -> bytes:
    """The low ``size`` bytes of all values, byte by byte, so that equal high bytes compress."""
    return values.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpacked(column: pa.ChunkedArray, size: int = 8) -> np.ndarray:
    parts = [np.frombuffer(b, np.uint8).reshape(size, -1).T for b in column.to_pylist()]
    out = np.zeros((sum(map(len, parts)), 8), np.uint8)
    out[:, :size] = np.concatenate(parts)
    return out.view(np.uint64).ravel()


def _dealt(key: np.ndarray, buckets: int, **columns: tuple[np.ndarray, int]) -> pa.RecordBatch:
    """One row for each bucket of ``key``, with the packed values that fall to it."""
    bucket = ((mix(key, np.uint64(11)) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edge = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, np.int64)
    rows = {"bucket": pa.array(bucket[order][edge[:-1]])}
    for name, (values, size) in columns.items():
        values = np.ascontiguousarray(values[order])
        rows[name] = pa.array([_packed(values[a:b], size) for a, b in zip(edge[:-1], edge[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def _ids(batch: pa.RecordBatch, doc: np.ndarray) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False)[doc].astype(np.int64)


def _runs(unit: str, buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            s = Symbols(batch.column("text"), unit)
            yield _dealt(s.mark, buckets, mark=(s.mark, HASH_BYTES), run=(s.run, HASH_BYTES), doc=(_ids(batch, s.doc), 8))

    return emit


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new group of equal keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _compare_runs(table: pa.Table) -> pa.Table:
    """The runs that a smaller document holds, and those to compare window by window."""
    mark, run = (_unpacked(table.column(c), HASH_BYTES) for c in ("mark", "run"))
    doc = _unpacked(table.column("doc")).view(np.int64)
    order = np.lexsort((doc, run, mark))
    mark, run, doc = mark[order], run[order], doc[order]
    groups, same = _starts(mark), _starts(mark, run)
    sizes, copies = np.diff(np.append(groups, len(mark))), np.diff(np.append(same, len(mark)))
    shared = np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups)
    differ = np.diff(np.searchsorted(same, np.append(groups, len(mark)))) > 1
    whole = doc > np.repeat(doc[same], copies)
    edges = same[np.repeat(shared & differ, sizes)[same]]
    return pa.table(
        {
            "doc": np.concatenate([doc[whole], doc[edges]]),
            "run": np.concatenate([run[whole], run[edges]]).view(np.int64),
            "edge": np.repeat([False, True], [int(whole.sum()), len(edges)]),
        }
    )


def _edge_windows(unit: str, runs: str, buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = (b.filter(pc.greater(pc.list_value_length(b.column(runs)), 0)) for b in batches)
        for batch in slices(asking, "text", SLICE):
            s = Symbols(batch.column("text"), unit)
            asked = _listed(s.run, s.doc, _filled(batch.column(runs)))
            at = ragged(s.start[asked], s.length[asked])
            ids = _ids(batch, np.repeat(s.doc[asked], s.length[asked]))
            yield _dealt(s.window[at], buckets, window=(s.window[at], HASH_BYTES), doc=(ids, 8))

    return emit


def _compare_windows(table: pa.Table) -> pa.Table:
    """The windows that a smaller document holds."""
    window, doc = _unpacked(table.column("window"), HASH_BYTES), _unpacked(table.column("doc")).view(np.int64)
    order = np.lexsort((doc, window))
    window, doc = window[order], doc[order]
    same = _starts(window)
    again = doc > np.repeat(doc[same], np.diff(np.append(same, len(doc))))
    return pa.table({"doc": doc[again], "window": window[again].view(np.int64)})


def _cutter(unit: str, runs: str, windows: str, result: str):
    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
        """Documents with repeated passages and those without, apart."""
        for batch in batches:
            sizes = [pc.fill_null(pc.list_value_length(batch.column(c)), 0) for c in (runs, windows)]
            some = pc.greater(pc.add(*sizes), 0)
            for repeated, rows in ((True, some), (False, pc.invert(some))):
                for part in slices(iter([batch.filter(rows)]), "text", SLICE):
                    yield part, repeated

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, repeated in parted(batches):
            s = Symbols(batch.column("text"), unit, repeated)
            change = np.zeros(s.first[-1] + 1, np.int64)
            if repeated:
                whole = _listed(s.run, s.doc, _filled(batch.column(runs)))
                np.add.at(change, s.start[whole], 1)
                np.add.at(change, s.start[whole] + s.length[whole] - 1 + WINDOW, -1)
            if repeated and len((lists := _filled(batch.column(windows))).flatten()):
                doc = np.repeat(np.arange(len(batch)), np.diff(s.first))
                inside = np.arange(len(doc)) + WINDOW <= s.first[1:][doc]
                at = np.flatnonzero(_listed(s.window, doc, lists) & inside)
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows = []
            for lo, hi in zip(s.first[:-1].tolist(), s.first[1:].tolist()):
                own = gone[lo:hi]
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                if unit == "bytes":
                    kept = s.data[lo:hi][~own].tobytes()
                else:
                    stay = lo + np.flatnonzero(~own)
                    kept = b" ".join(s.data[a:b].tobytes() for a, b in zip(s.words.start[stay], s.words.end[stay]))
                rows.append({"size": hi - lo, "removed": int(own.sum()), "spans": spans, "kept": kept})
            at = batch.schema.get_field_index(result)
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return cut


def by_hash(asking: DataFrame, unit: str, runs: str, buckets: int) -> DataFrame:
    """The windows in the runs listed in column ``runs`` that a smaller document holds, as ``doc`` and ``window``."""
    windows = asking.mapInArrow(_edge_windows(unit, runs, buckets), "bucket bigint, window binary, doc binary")
    return windows.groupBy("bucket").applyInArrow(_compare_windows, "doc bigint, window bigint")


def find_repeats(docs: DataFrame, unit: str, compare: Callable[[DataFrame, str, str, int], DataFrame] = by_hash) -> tuple[DataFrame, str]:
    """Add a struct column with what is left of each text; also returns its name.

    ``size`` and ``removed`` count symbols, ``spans`` the removed stretches;
    ``kept`` is the rest as UTF-8 bytes, words joined by one space. A symbol is
    removed if a window over it also starts in a document with a smaller
    ``doc_id``. Null texts are empty. Rows without an id neither lose text nor
    make others lose it; rows of equal id do not affect each other. ``compare``
    finds the repeated windows at the edges of passages, as ``by_hash`` does.
    """
    store = IterationStore(docs.sparkSession, "repeats")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # One bucket is compared in one task, so their number grows with the texts.
    buckets = 256 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    runs = texts.mapInArrow(_runs(unit, buckets), "bucket bigint, mark binary, run binary, doc binary")
    compared = runs.groupBy("bucket").applyInArrow(_compare_runs, "doc bigint, run bigint, edge boolean")
    key, of_runs, of_edges, of_windows, result = (
        unused_name(docs, c) for c in ("repeat_doc", "repeat_runs", "repeat_edges", "repeat_windows", "repeats")
    )
    lists = store.save(
        compared.groupBy(F.col("doc").alias(key)).agg(
            F.collect_set(F.when(~F.col("edge"), F.col("run"))).alias(of_runs), F.collect_set(F.when(F.col("edge"), F.col("run"))).alias(of_edges)
        )
    )
    # Both joins deal ``docs`` by doc_id in the same way, so the texts are shuffled once.
    joined = lambda found: docs.join(found.hint("merge"), docs["doc_id"] == found[key], "left").drop(key)
    single = compare(joined(lists.select(key, of_edges)), unit, of_edges, buckets)
    single = single.groupBy(F.col("doc").alias(key)).agg(F.collect_set("window").alias(of_windows))
    found = lists.select(key, of_runs).join(single, key, "full")
    kind = "struct<size:bigint,removed:bigint,spans:bigint,kept:binary>"
    rows = joined(found).withColumn(result, F.lit(None).cast(kind))
    return rows.mapInArrow(_cutter(unit, of_runs, of_windows, result), rows.schema).drop(of_runs, of_windows), result


def without_repeats(docs: DataFrame, unit: str = "bytes") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a null text stays null.

    Characters of which only some bytes are left go as a whole.
    """
    found, result = find_repeats(docs, unit)

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore")

    text = F.when(F.col(f"{result}.removed") > 0, decoded(F.col(f"{result}.kept"))).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*[f"`{c}`" for c in docs.columns])


def repeats_report(docs: DataFrame, unit: str, compare: Callable[[DataFrame, str, str, int], DataFrame] = by_hash) -> DataFrame:
    """Sizes and a digest of what is left of each document."""
    found, result = find_repeats(docs.select("doc_id", "text"), unit, compare)
    r = F.col(result)
    spans = [r["spans"].alias("n_spans")] if unit == "bytes" else []
    return found.select(
        "doc_id", r["size"].alias(f"n_{unit}"), r["removed"].alias("n_removed"), *spans, F.sha2(r["kept"], 256).alias("kept_sha256")
    )
