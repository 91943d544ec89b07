"""Repeated passages of bytes from suffix arrays that are built by induced sorting.

The stretches of text that may repeat are grouped as for ``suffix_trees``, so
each group fits into memory. A group's suffixes are sorted by induction: only
those at local minima are compared with each other, and the order of all others
follows from that of the suffix one byte on. Suffixes that open with the same
byte, repeated equally often, are placed in one step, as a priority queue would
release them.

In the sorted order equal passages are neighbours. Neighbours are compared byte
by byte over ``WINDOW`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mentiongraph.llm import repeats
from mentiongraph.llm.repeats import WINDOW
from mentiongraph.llm.suffix_trees import compare_stretches, emit_stretches
from mentiongraph.llm.texts import ragged, slices, text_bytes
from mentiongraph.sources.tables import IterationStore

# Above every byte of UTF-8.
_TOP = 0xFF


def _dense(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the different keys."""
    return np.unique(keys, return_inverse=True)[1]


def _order_minima(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes at the local minima ``at``; ``end`` is where the stretch of each ends."""
    if not len(at):
        return at
    follows = np.append(end[1:] == end[:-1], False)  # another minimum of the same stretch
    # A piece reaches to the next minimum, included. Where a longer piece goes on
    # instead, it falls there, so it is the smaller one: hence the top byte.
    size = np.where(follows, np.append(at[1:], 0) - at + 2, end - at)
    offsets = np.append(0, np.cumsum(size))
    pieces = np.append(data, np.uint8(0))[ragged(at, size)]
    pieces[offsets[1:][follows] - 1] = _TOP
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(pieces)]).dictionary_encode()
    place = np.empty(len(pieces.dictionary), np.int64)
    place[pc.sort_indices(pieces.dictionary).to_numpy()] = np.arange(len(place))
    rank, known, reach = place[pieces.indices.to_numpy()], len(place), 1
    while True:
        # Ranks over so many pieces give those over twice as many.
        ahead = np.zeros(len(at), np.int64)
        same = end[reach:] == end[:-reach]
        ahead[:-reach][same] = rank[reach:][same] + 1
        rank = _dense(rank * (known + 1) + ahead)
        if rank.max() + 1 == known or 2 * reach >= len(at):
            return rank
        known, reach = rank.max() + 1, 2 * reach


def sort_suffixes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each byte that orders the suffixes of some stretches; equal suffixes get equal ones.

    Stretch ``i`` is ``data[first[i]:first[i + 1]]``. None may be empty or hold 128 equal bytes in a row.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    last = np.zeros(n, bool)
    last[first[1:] - 1] = True
    # The end of each row of equal bytes decides whether its suffixes fall or rise.
    turn = np.flatnonzero(last | np.append(data[1:] != data[:-1], True))
    rises = ~last[turn] & (np.append(data, np.uint8(0))[turn + 1] > data[turn])
    row = np.diff(turn, prepend=-1)
    left = np.repeat(turn, row) - np.arange(n)
    rising = np.repeat(rises, row)
    # Of suffixes with one first byte the falling come first, those with short rows before long ones; the rising, in reverse.
    step = (data.astype(np.uint16) << 8) | np.where(rising, 255 - left, left).astype(np.uint16)
    members = np.argsort(step, kind="stable")
    edge = np.flatnonzero(np.diff(step[members].astype(np.int64), prepend=-1, append=-1))
    groups = [(members[a:b], int(step[members[a]]) << 32) for a, b in zip(edge[:-1], edge[1:])]

    minimum = rising.copy()
    minimum[0] = False
    minimum[1:] &= ~rising[:-1] & ~last[:-1]
    at = np.flatnonzero(minimum)
    place = np.zeros(n, np.int64)
    place[at] = (step[at].astype(np.int64) << 32) | _order_minima(data, at, first[np.searchsorted(first, at, side="right")])

    def induce(own: np.ndarray, base: int) -> None:
        after = np.where(last[own], -1, place[np.minimum(own + 1, n - 1)])
        place[own] = base | _dense(after)

    for own, base in groups:
        if not rising[own[0]]:
            induce(own, base)
    for own, base in reversed(groups):
        if rising[own[0]]:
            induce(own, base)
    return place


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some stretches, their offsets, where windows start, and the stretch of each."""
    data, first = text_bytes(texts)
    count = np.diff(first) - WINDOW + 1
    return data, first, ragged(first[:-1], count), np.repeat(np.arange(len(count)), count)


def _window_keys(data: np.ndarray) -> np.ndarray:
    return (repeats._byte_windows(data)[0] & repeats._CUT).view(np.int64)


def _compare_neighbours(table: pa.Table) -> pa.Table:
    """The windows of a group that a smaller document holds."""
    data, first, at, stretch = _windows(table.column("text").combine_chunks())
    order = np.argsort(sort_suffixes(data, first)[at], kind="stable")
    at, doc = at[order], table.column("doc").to_numpy()[stretch[order]]
    new, eights = np.ones(len(at), bool), _eights(data)
    new[1:] = False
    for ahead in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        part = eights[at + ahead]
        new[1:] |= part[1:] != part[:-1]
    same = np.flatnonzero(new)
    least = np.minimum.reduceat(doc, same) if len(doc) else doc
    again = doc > np.repeat(least, np.diff(np.append(same, len(doc))))
    return pa.table({"doc": doc[again], "window": _window_keys(data)[at[again]]})


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window with its bytes."""
    for batch in slices(batches, "text", repeats.SLICE):
        data, _, at, stretch = _windows(batch.column("text"))
        text = data.tobytes()
        yield pa.RecordBatch.from_pydict(
            {
                "node": pa.array([text[a : a + WINDOW] for a in at.tolist()], pa.binary()),
                "doc": batch.column("doc").to_numpy()[stretch],
                "window": _window_keys(data)[at],
            }
        )


def in_arrays(asking: DataFrame, unit: str, runs: str, buckets: int) -> DataFrame:
    """Like ``repeats.by_hash``, for bytes only."""
    if unit != "bytes":
        raise ValueError("suffix arrays are built over bytes")
    store = IterationStore(asking.sparkSession, "suffix_arrays")
    return compare_stretches(asking, store, buckets, emit_stretches(unit, runs), _compare_neighbours, _single_windows)
