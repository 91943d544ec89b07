"""Columnar helpers that the text jobs run inside Arrow tasks.

Texts are handled as one byte buffer per slice, so words are found and hashed
with whole-array operations. Hashes have 64 bits; equal words or windows
always hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 8 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each.

    A longer text comes alone. Rows keep their order; empty batches vanish.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        for lo, hi in zip(edges, [*edges[1:], len(part)]):
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One buffer of all UTF-8 bytes and the ``n + 1`` offsets of the texts in it."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit values; the order within a pair matters."""
    h = (a * _A) ^ b
    h *= _B
    h ^= h >> _32
    h *= _A
    h ^= h >> _32
    return h


class Words:
    """The words of some texts, in order: hashes and positions in the buffer.

    ``is_word`` says for each byte value whether it belongs to a word. Word
    ``i`` is ``data[start[i]:end[i]]``; text ``d`` has the words
    ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = offsets[:-1][np.diff(offsets) > 0]  # a text's first byte; texts lie side by side
        begins[edge] = inside[edge]
        ends[edge[1:] - 1] = inside[edge[1:] - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = _hash_spans(data, self.start, self.end - self.start)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words from each word on, and which lie in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return window_hash(self.hash, n), np.arange(len(self.hash)) + n <= last


def _hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash ``data[start:start + length]`` for each span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False)
    h = length.astype(np.uint64)
    at, left, rows = start, length, slice(None)
    while len(at):
        chunk = eight[at]
        short = np.minimum(left, 8).astype(np.uint64)
        chunk = chunk & (~np.uint64(0) >> ((np.uint64(8) - short) * np.uint64(8)))
        h[rows] = mix(h[rows], chunk)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def window_hash(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` symbols from each position on; short ends hash as 0-padded."""
    def ahead(x: np.ndarray, k: int) -> np.ndarray:
        return np.concatenate([x[k:], np.zeros(min(k, len(x)), np.uint64)])

    out, done, power, size = None, 0, symbols, 1
    while True:
        if n & size:
            out = power.copy() if out is None else mix(out, ahead(power, done))
            done += size
        if done == n:
            return out
        power, size = mix(power, ahead(power, size)), size * 2


def byte_class(*excluded: bytes) -> np.ndarray:
    """A table of 256 flags: True except for the bytes in ``excluded``."""
    flags = np.ones(256, bool)
    flags[np.frombuffer(b"".join(excluded), np.uint8)] = False
    return flags


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs ``starts[i] ... starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
