"""Packing documents into training sequences of a fixed number of tokens.

Each group of pieces is packed best-fit, longest first; a local search then
moves and swaps pieces between sequences that are not full. Every step must
raise the sum of squared fills, which drives tokens out of the emptiest
sequences until they vanish. Groups have a bounded number of pieces, so the
work spreads over tasks. What lies in the emptiest sequences of all groups is
then packed anew, in ever fewer groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm.texts import slices
from mentiongraph.llm.tokens import WordEncoder, checksum, ends_added
from mentiongraph.sources.tables import IterationStore

GROUP_PIECES = 8192
EMPTY_SHARE = 1 / 8  # sequences with more room than that are packed again with those of other groups


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` and cut only documents longer than ``capacity``.

    Rows: ``doc_id, piece, start, length, ids_crc32`` and ``row``, the rank of
    the document within its task. A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder.of(tokenizer), 0
        for batch in slices(batches, "text"):
            ids, counts = ends_added(*encoder.encode(batch.column("text")), end_id)
            per_doc = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), per_doc)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            start = piece * capacity
            length = np.minimum(capacity, counts[doc] - start)
            at = (np.cumsum(counts) - counts)[doc] + start
            sums = [checksum(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (piece.astype(np.int32), start, length, np.array(sums, np.int64), before + doc))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "row"],
            )
            before += len(counts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, row bigint"
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Offsets leave no gap. Repeated or null doc_ids are
    packed like others; other columns of ``docs`` are ignored.
    """
    store = IterationStore(docs.sparkSession, "packing")
    pieces = store.save(token_pieces(docs, tokenizer, end_id, capacity))
    fields = pieces.schema.simpleString().removeprefix("struct<").removesuffix(">")

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = pack_lengths(lengths.tolist(), capacity)
        at, bin_of, offset = (np.fromiter(x, np.int64, len(rows)) for x in zip(*(
            (i, b, o) for b, members in enumerate(bins) for i, o in _offsets(members, lengths)
        )))
        rows = rows.iloc[at]
        rows["sequence_id"] = rows["group"].to_numpy(np.int64) << 32 | bin_of
        rows["offset"] = offset
        rows["room"] = capacity - np.bincount(bin_of, lengths[at]).astype(np.int64)[bin_of]
        return rows.drop(columns="group")

    done, used, groups = [], 0, None
    while True:
        last, groups = groups, max(1, -(-pieces.count() // GROUP_PIECES))
        # The document's rank in its task keeps rows of one doc_id apart.
        group = used + F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(groups))
        placed = pieces.withColumn("group", group).groupBy("group").applyInPandas(place, f"{fields}, sequence_id bigint, offset bigint, room bigint")
        placed, used = store.save(placed), used + groups
        if groups == 1 or groups == last:
            done.append(placed)
            break
        loose = F.col("room") > capacity * EMPTY_SHARE
        done.append(placed.where(~loose))
        pieces = store.save(placed.where(loose).select(*pieces.columns))
    return reduce(DataFrame.union, done).drop("row", "room")


def _offsets(members: list[int], lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    for i in members:
        yield i, at
        at += int(lengths[i])


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign items to few bins: lists of item indices, each within ``capacity``."""
    bins = _best_fit(lengths, capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    full = [b for b, f in zip(bins, fill) if f == capacity]
    loose = [b for b, f in zip(bins, fill) if f < capacity]
    return full + local_search(loose, lengths, capacity)


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin has r tokens of room
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if room > n:
            by_room[room - n].append(b)
            open_rooms |= 1 << (room - n)
    return bins


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled bins by moves and swaps that raise squared fill.

    A step takes one or two pieces out of a bin and puts them into another one,
    in exchange for nothing or for one smaller piece. It ends when the bins are as
    few as the tokens allow or no bin has a step left.
    """
    pieces = np.array([i for b in bins for i in b], np.int64)
    # One piece without length in each bin stands for an exchange for nothing.
    size = np.concatenate([np.array(lengths, np.int64)[pieces], np.zeros(len(bins), np.int64)])
    home = np.concatenate([np.repeat(np.arange(len(bins)), [len(b) for b in bins]), np.arange(len(bins))]).astype(np.int64)
    fill = np.bincount(home, size, len(bins)).astype(np.int64)
    fewest = -(-int(fill.sum()) // capacity)
    stuck, changed = np.zeros(len(bins), bool), False
    while (fill > 0).sum() > fewest:
        if not ((fill > 0) & ~stuck).any():
            if not changed:
                break
            stuck[:] = changed = False  # a change may give others a step again
        source = int(np.where((fill > 0) & ~stuck, fill, capacity + 1).argmin())
        step = _step(source, size, home, fill, capacity)
        if step is None:
            stuck[source] = True
            continue
        out, back = step
        target, changed = home[back], True
        gain = size[out].sum() - size[back]
        home[out] = target
        if size[back]:
            home[back] = source
        fill[target] += gain
        fill[source] -= gain
        stuck[target] = False
    packed: list[list[int]] = [[] for _ in bins]
    for i, b in zip(pieces.tolist(), home.tolist()):
        packed[b].append(i)
    return [b for b in packed if b]


def _step(source: int, size: np.ndarray, home: np.ndarray, fill: np.ndarray, capacity: int) -> tuple[list[int], int] | None:
    """The exchange that fills another bin best: the pieces out and the one back.

    Pieces of one length are alike, and a bin holds few different lengths, so what
    one or two pieces of the source add up to is a short list.
    """
    own = np.flatnonzero((home == source) & (size > 0))
    length, count = np.unique(size[own], return_counts=True)
    i, j = np.triu_indices(len(length))
    pairs = (i != j) | (count[i] > 1)
    i, j = np.concatenate([np.arange(len(length)), i[pairs]]), np.concatenate([np.full(len(length), -1), j[pairs]])
    total = length[i] + np.where(j < 0, 0, length[j])
    order = np.argsort(total, kind="stable")
    at = np.searchsorted(total[order], capacity - fill[home] + size, side="right") - 1
    gain = np.where(at < 0, 0, total[order[at]]) - size
    # Squared fill rises if the target ends fuller than the source was.
    gain[(home == source) | (fill[home] + gain <= fill[source])] = 0
    back = int(gain.argmax())
    if gain[back] <= 0:
        return None
    out: list[int] = []
    for k in (i[order[at[back]]], j[order[at[back]]]):
        if k >= 0:
            out.append(next(p for p in own.tolist() if size[p] == length[k] and p not in out))
    return out, back
