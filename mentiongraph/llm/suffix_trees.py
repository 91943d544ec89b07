"""Repeated passages of words from suffix trees that are split by prefix.

A suffix starts at each word that ``WINDOW`` words follow, itself included. It
belongs to the group of its prefix up to the least hashed gram of its first
``WINDOW`` words; suffixes side by side mostly share that gram, so a group gets
their text once, as one stretch. Each group becomes the subtree of its
suffixes. An inner node at depth ``WINDOW`` with leaves of several documents is
a repeated passage, and longer ones are chains of such nodes.

Prefixes have variable length, so that groups fit into memory: where more than
``SUBTREE_STRETCHES`` stretches share a gram, their suffixes are grouped by all
their ``WINDOW`` words instead. Such a group is a single node and needs no tree,
only the least id of its documents.

Trees compare the words themselves. Only stretches that differ between
documents get here; ``repeats`` settles the copied ones before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm import repeats
from mentiongraph.llm.repeats import WINDOW, Symbols
from mentiongraph.llm.texts import WHITE_SPACE, Words, byte_class, mix, ragged, slices, text_bytes, window_hash
from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore

SUBTREE_STRETCHES = 10_000
# Edges of the trees carry this many words; WINDOW is a multiple of it.
EDGE_WORDS = 10
_IN_WORD = byte_class(WHITE_SPACE)
_SEED = np.uint64(0x5851F42D4C957F2D)


def emit_stretches(unit: str, runs: str):
    """The text under each run listed in column ``runs``, with the gram that its suffixes share."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = (b.filter(pc.greater(pc.list_value_length(b.column(runs)), 0)) for b in batches)
        for batch in slices(asking, "text", repeats.SLICE):
            s = Symbols(batch.column("text"), unit)
            asked = np.flatnonzero(repeats._listed(s.run, s.doc, repeats._filled(batch.column(runs))))
            begin, last = s.start[asked], s.start[asked] + s.length[asked] + WINDOW - 2
            begin, end = (s.words.start[begin], s.words.end[last]) if unit == "words" else (begin, last + 1)
            text = s.data.tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "gram": s.mark[asked].view(np.int64),
                    "doc": repeats._ids(batch, s.doc[asked]),
                    "text": pa.array([text[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
                }
            )

    return emit


def _suffixes(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some stretches, where suffixes start, and the stretch of each."""
    words = Words(*text_bytes(texts), _IN_WORD)
    count = np.diff(words.first) - WINDOW + 1
    return words, ragged(words.first[:-1], count), np.repeat(np.arange(len(count)), count)


def _numbered(keys: pa.Array | np.ndarray) -> np.ndarray:
    """A number from 0 on for each different key."""
    keys = pa.array(keys) if isinstance(keys, np.ndarray) else keys
    return keys.dictionary_encode().indices.to_numpy().astype(np.int64)


def _edge_labels(words: Words, data: np.ndarray) -> np.ndarray:
    """Equal numbers where the same ``EDGE_WORDS`` words follow; beyond the end, padding follows."""
    size = words.end - words.start
    offsets = np.append(0, np.cumsum(size))
    joined = data[ragged(words.start, size)]
    label = _numbered(pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])) + 1
    reach = 1
    while reach < EDGE_WORDS:
        step = min(reach, EDGE_WORDS - reach)
        ahead = np.append(label[step:], np.zeros(min(step, len(label)), np.int64))
        label = _numbered(label * (label.max(initial=0) + 1) + ahead) + 1
        reach += step
    return label


def _grow_trees(table: pa.Table) -> pa.Table:
    """Grow the subtrees of a group from the root down and read off its repeated passages.

    Nodes with leaves of one document only hold no repeat and aren't grown further.
    """
    texts = table.column("text").combine_chunks()
    words, at, stretch = _suffixes(texts)
    doc = table.column("doc").to_numpy()[stretch]
    label = _edge_labels(words, text_bytes(texts)[0])
    node, least = np.zeros(len(at), np.int64), np.zeros(1, np.int64)
    for depth in range(0, WINDOW, EDGE_WORDS):
        node = _numbered(node * (label.max(initial=0) + 1) + label[at + depth])
        least = np.full(node.max(initial=-1) + 1, np.iinfo(np.int64).max)
        most = np.full(len(least), np.iinfo(np.int64).min)
        np.minimum.at(least, node, doc)
        np.maximum.at(most, node, doc)
        inner = (least < most)[node]
        at, doc, node = at[inner], doc[inner], node[inner]
    again = doc > least[node]
    return pa.table({"doc": doc[again], "window": _window_keys(words)[at[again]]})


def _window_keys(words: Words) -> np.ndarray:
    return (window_hash(words.hash, WINDOW) & repeats._CUT).view(np.int64)


def _single_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix with the node that all its ``WINDOW`` words lead to, as 128 bits of hashes."""
    for batch in slices(batches, "text", repeats.SLICE):
        words, at, stretch = _suffixes(batch.column("text"))
        halves = (window_hash(words.hash, WINDOW), window_hash(mix(words.hash, _SEED), WINDOW))
        node = np.column_stack([half[at] for half in halves])
        yield pa.RecordBatch.from_pydict(
            {
                "node": pa.array([row.tobytes() for row in node], pa.binary()),
                "doc": batch.column("doc").to_numpy()[stretch],
                "window": _window_keys(words)[at],
            }
        )


def compare_stretches(asking: DataFrame, store: IterationStore, buckets: int, stretches, compare, single_nodes) -> DataFrame:
    """The windows that a smaller document holds, from stretches of text grouped by a gram that they share.

    ``stretches`` emits them, ``compare`` finds the repeated windows of a group
    that fits into memory, and ``single_nodes`` takes apart those of crowded grams.
    """
    stretches = store.save(asking.mapInArrow(stretches, "gram bigint, doc bigint, text binary"))
    # Stored, so that Spark knows its size when it picks the joins.
    crowded = store.save(stretches.groupBy("gram").count().where(F.col("count") > SUBTREE_STRETCHES).select("gram"))
    # Small groups share a task.
    group = F.pmod(F.xxhash64("gram"), F.lit(4 * buckets))
    repeated = stretches.join(crowded, "gram", "left_anti").groupBy(group).applyInArrow(compare, "doc bigint, window bigint")
    if crowded.isEmpty():
        return repeated
    suffixes = store.save(
        stretches.join(crowded, "gram", "left_semi").select("doc", "text").mapInArrow(single_nodes, "node binary, doc bigint, window bigint")
    )
    nodes = suffixes.groupBy("node").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("leaves"))
    nodes = store.save(nodes.where("least < most"))
    return repeated.unionByName(join_groups(suffixes, nodes, "node", "leaves").where("doc > least").select("doc", "window"))


def in_trees(asking: DataFrame, unit: str, runs: str, buckets: int) -> DataFrame:
    """Like ``repeats.by_hash``, for words only."""
    if unit != "words":
        raise ValueError("suffix trees are grown over words")
    store = IterationStore(asking.sparkSession, "suffix_trees")
    return compare_stretches(asking, store, buckets, emit_stretches(unit, runs), _grow_trees, _single_nodes)
