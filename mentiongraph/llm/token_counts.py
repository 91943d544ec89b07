"""Counting the tokens of each section of a document.

Whole documents are encoded once, as training sees them. The tokenizer reports
which characters each token covers; a token counts for the section that holds
its first character, also if it reaches into the next one. So the counts of
all sections add up to those of the document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mentiongraph.llm.texts import slices

_coders: dict = {}


def _coder(path: str):
    from tokenizers import Tokenizer

    if path not in _coders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        _coders[path] = Tokenizer.from_file(path)
        _coders[path].encode_special_tokens = True  # their strings are ordinary text
    return _coders[path]


def line_starts(text: str) -> np.ndarray:
    """Where each line begins; a line break belongs to the line it ends."""
    return np.cumsum([0, *(len(line) + 1 for line in text.split("\n")[:-1])])


def section_tokens(docs: DataFrame, tokenizer: str, starts: Callable[[str], np.ndarray] = line_starts) -> DataFrame:
    """``doc_id, section, start, n_chars, n_tokens`` for each section.

    ``starts`` gives the ascending first characters of a text's sections, from
    0 on. A null or empty text is one empty section. Repeated rows are counted
    each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer)
        for batch in slices(batches, "text", 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            doc, section, start, chars, tokens = [], [], [], [], []
            for row, (text, coded) in enumerate(zip(texts, coder.encode_batch(texts, add_special_tokens=False))):
                begin = starts(text)
                first = np.fromiter((a for a, _ in coded.offsets), np.int64, len(coded.ids))
                doc.append(np.full(len(begin), row))
                section.append(np.arange(len(begin), dtype=np.int32))
                start.append(begin)
                chars.append(np.diff(np.append(begin, len(text))))
                tokens.append(np.bincount(np.searchsorted(begin, first, side="right") - 1, minlength=len(begin)))
            columns = [pa.array(np.concatenate(c)) for c in (section, start, chars, tokens)]
            ids = batch.column("doc_id").take(pa.array(np.concatenate(doc)))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "section", "start", "n_chars", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section int, start bigint, n_chars bigint, n_tokens bigint")
