"""Formatting conversations as token sequences with a loss mask.

Texts are encoded apart from the template. Reserved ids above the tokenizer's
own mark where turns begin and end, so no text can forge a turn. The same
sequence also has a written form, in which each reserved id stands for its
control string; a control string inside a text is escaped there by one more
backslash, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>"
ROLES = ("system", "user", "assistant")
# A role outside ROLES is written as text between this string and a line end.
OTHER = "### Role: "
CONTROL = tuple(f"### {role.capitalize()}: " for role in ROLES) + (OTHER, END)
_ESCAPED = re.compile(r"\\*(?:### (?:System|User|Assistant|Role):|</turn>)")


def escape(text: str) -> str:
    """Put one backslash before each control string, after those it has."""
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


class ChatTokenizer:
    """Assembles and reads token sequences of turns.

    Needs a byte-level tokenizer file, whose ids give back every text.
    Reserved ids follow the tokenizer's highest: one for each string of
    ``CONTROL``, in that order.
    """

    _by_path: dict[str, ChatTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.first = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.end = self.first + CONTROL.index(END)

    @classmethod
    def of(cls, path: str) -> ChatTokenizer:
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``(role, text)`` turns, and True where an assistant's text is."""
        segments: list[tuple[int, str, bool]] = []
        for role, text in turns:
            if role in ROLES:
                segments.append((self.first + ROLES.index(role), escape(text), role == "assistant"))
            else:
                segments.append((self.first + CONTROL.index(OTHER), escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n" + escape(text), False))
        coded = [e.ids for e in self.tokenizer.encode_batch_fast([s for _, s, _ in segments], add_special_tokens=False)]
        ids = [x for (begin, _, _), body in zip(segments, coded) for x in (begin, *body, self.end)]
        # +1 where a text to learn begins and -1 after it; the running sum is the mask.
        change = np.zeros(len(ids) + 1, np.int64)
        stop = np.cumsum([len(body) + 2 for body in coded]) - 1
        start = stop - [len(body) for body in coded]
        learn = np.array([x for *_, x in segments], bool)
        np.add.at(change, start[learn], 1)
        np.add.at(change, stop[learn], -1)
        return np.array(ids, np.int32), np.cumsum(change[:-1]) > 0

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""

    def segments(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each turn its control id and the positions of its text's ids."""
        starts = np.flatnonzero((ids >= self.first) & (ids != self.end))
        return zip((ids[starts] - self.first).tolist(), (starts + 1).tolist(), np.flatnonzero(ids == self.end).tolist())

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns that :meth:`assemble` got."""
        turns = []
        for control, lo, hi in self.segments(ids):
            text = self.decode(ids[lo:hi])
            if control < len(ROLES):
                turns.append((ROLES[control], unescape(text)))
            else:
                role, _, text = text.partition("\n")
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                turns.append((role, unescape(text)))
        return turns

    def written(self, ids: np.ndarray) -> str:
        """The sequence as text, one turn after the other, a line break after each."""
        return "".join(f"{CONTROL[c]}{self.decode(ids[lo:hi])}\n{END}\n" for c, lo, hi in self.segments(ids))


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: ``conv_id, ids, loss_mask``.

    ``rows`` holds ``conv_id, turn, role, text``. Turns follow ``turn``; ties
    follow role and text, and repeated rows are turns of their own. A null
    text is empty, a null role is the role "". A conversation is one training
    example, so its turns meet in one row. Other columns are ignored.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatTokenizer.of(tokenizer)
        for batch in batches:
            done = [chat.assemble([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([i for i, _ in done], pa.list_(pa.int32())), pa.array([m for _, m in done], pa.list_(pa.bool_()))],
                ["conv_id", "ids", "loss_mask"],
            )

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(assemble, f"conv_id {kind}, ids array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break for
    each turn), ``loss_chars, loss_sha256`` (all text under the loss mask) and
    ``formatted_chars`` (of the written form).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatTokenizer.of(tokenizer)
        for batch in batches:
            rows = []
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss_mask"))):
                ids, mask = np.array(ids, np.int32), np.array(mask, bool)
                said = "".join(f"{role}\n{text}\n" for role, text in chat.read(ids))
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
                learnt = "".join(unescape(chat.decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))
                n_turns = int((ids == chat.end).sum())
                rows.append((conv, n_turns, _sha(said), len(learnt), _sha(learnt), len(chat.written(ids))))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [batch.column("conv_id"), *(pa.array(c) for c in list(zip(*rows))[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
