"""Encoding texts with a public tokenizer, and token files for training.

A corpus holds far fewer distinct words than words, so the encoder splits
texts at white space, encodes each distinct word once and puts the ids
together again. That equals encoding whole texts for tokenizers that drop
white space and never join characters across it (``word_bpe`` files).

Token files are ORC: integer run-length encoded ids, a row index, and Bloom
filters on ``doc_id``, written in ascending ``doc_id`` order. Readers split
files by stripe, and a filter on ``doc_id`` skips stripes and row groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.texts import ragged, slices

CACHED_WORDS = 400_000  # some 90 MB
MARKS = ("", ".", ",")


class WordEncoder:
    """Encodes arrays of texts; remembers about ``CACHED_WORDS`` words.

    When the memory is full, only words that came in several slices stay, and at
    most half of them all, so its size is bounded. The words of one slice always fit.
    """

    _by_path: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this process for the tokenizer file ``path``."""
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.start = np.zeros(1 << 16, np.int64)
        self.seen = np.zeros(1 << 16, np.int32)  # slices that held the word
        self.used = 0

    def _forget_rare(self) -> None:
        words, seen, ids, start = list(self.known), self.seen, self.ids, self.start
        common = np.flatnonzero(seen[: len(words)] > 1)
        common = common[np.argsort(-seen[common], kind="stable")[: CACHED_WORDS // 2]]
        length = start[common + 1] - start[common]
        self._forget()
        self._add([words[i] for i in common], ids[ragged(start[common], length)], length)
        self.seen[: len(common)] = (seen[common] + 1) // 2

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.known)
        self.ids = _room(self.ids, self.used + len(ids))
        self.start = _room(self.start, n + len(words) + 1)
        self.seen = _room(self.seen, n + len(words))
        self.ids[self.used : self.used + len(ids)] = ids
        self.start[n + 1 : n + len(words) + 1] = self.used + np.cumsum(lengths)
        self.used += len(ids)
        self.known.update(zip(words, range(n, n + len(words))))

    def _rows(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS and self.known:
            self._forget_rare()
            new = [w for w in dict.fromkeys(words) if w not in self.known]
        for lo in range(0, len(new), 10_000):
            part = new[lo : lo + 10_000]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            self._add(part, np.fromiter((i for ids in coded for i in ids), np.int32, int(lengths.sum())), lengths)
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.seen[rows] += 1
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text (null: none)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        offsets = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        # Upper case and one mark after a letter or digit make no difference to
        # other tokens; "<|" may begin a special token, which case would change.
        # Some letters compose with a separate accent in lower case only.
        if not pc.any(pc.match_substring(distinct, "<|")).as_py():
            distinct = pc.if_else(pc.match_substring_regex(distinct, r"\pM"), distinct, pc.ascii_lower(distinct))
        marked = pc.match_substring_regex(distinct, "[0-9A-Za-z][.,]$")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(distinct, 0, -1), distinct)
        marks = pc.index_in(pc.if_else(marked, pc.utf8_slice_codeunits(distinct, -1), ""), pa.array(MARKS))
        n = len(distinct)
        rows = self._rows([*MARKS, *stems.to_numpy(zero_copy_only=False)])
        rows = np.concatenate([rows[len(MARKS) :], rows[marks.to_numpy()]])
        first, length = self.start[rows], self.start[rows + 1] - self.start[rows]
        pairs = np.stack([coded.indices.to_numpy(), coded.indices.to_numpy() + n], axis=1).ravel()
        per_word = length[:n] + length[n:]
        total = np.concatenate([[0], np.cumsum(per_word[coded.indices.to_numpy()])])
        return self.ids[ragged(first[pairs], length[pairs])], np.diff(total[offsets - offsets[0]])


def _room(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(n, len(a)), a.dtype)])


def ends_added(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end`` after each text."""
    return np.insert(ids, np.cumsum(counts), end).astype(np.int32), counts + 1


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, stripe_bytes: int = 64 << 20) -> str:
    """Encode every text of ``docs`` and write ORC token files to ``path``.

    Rows: ``doc_id``, ``ids`` (with ``end_id`` last; a null or empty text has
    only that), ``start`` (ids before it in its file) and ``part`` (rank of
    the file). Null doc_ids come first; equal ones lie side by side. Other
    columns of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder.of(tokenizer), 0
        for batch in slices(batches, "text"):
            ids, counts = ends_added(*encoder.encode(batch.column("text")), end_id)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before + offsets[:-1]), lists], ["doc_id", "start", "ids"]
            )
            before += int(offsets[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {kind}, start bigint, ids array<int>")
        .withColumn("part", F.spark_partition_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", str(stripe_bytes))
        .option("compression", "zstd")
        .orc(path)
    )
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of token files; ``start`` counts all ids before."""
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("n"))
    # One row for each file: as many as the tasks that wrote them.
    before = sizes.select(
        "part", F.expr("coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before")
    )
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_digests(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` for rows of :func:`read_token_files`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            sums = [checksum(ids[lo:hi]) for lo, hi in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
