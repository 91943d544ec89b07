"""Token files, packing, decontamination and chat against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mentiongraph.llm import packing, queries, tokens
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _ids(texts, end):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [[*coder.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def _docs(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def _sorted(rows):
    return sorted(rows, key=repr)


def test_token_files_hold_every_document(spark, folder):
    docs = _docs(spark, folder)
    got = queries.token_files(spark, folder).collect()
    expected = [(d, len(i), _crc(i)) for (d, _), i in zip(docs, _ids([t for _, t in docs], 2))]
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == _sorted(expected)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    order = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert order == sorted(order)


def test_encoder_equals_the_tokenizer(monkeypatch):
    # Made-up words; J, H, T and W compose with these accents in lower case only.
    accents = ["J\u030c\u006fhn went home", "H\u0331a. T\u0308O, W\u030a", "E\u0301te\u0301 \u00c9T\u00c9.", "\u1e96 H\u0331\u0301"]
    words = [f"Word{i % 700}x{i % 9} {'Q' * (i % 5)}. J\u030c{i % 50}" for i in range(3_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(tokens, "CACHED_WORDS", 900)
    encoder, coder = tokens.WordEncoder(path), Tokenizer.from_file(path)
    for lo in range(0, len(words), 100):
        texts = [*accents, *words[lo : lo + 100]]
        ids, counts = encoder.encode(pa.array(texts))
        expected = [coder.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
    assert len(encoder.known) < 2_000


def test_no_exchange_is_left_after_packing():
    rng = np.random.default_rng(4)
    for lengths in (rng.integers(1, 60, 400), rng.integers(20, 50, 300), np.full(50, 51)):
        lengths, capacity = lengths.tolist(), 100
        bins = packing.pack_lengths(lengths, capacity)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        fill = [sum(lengths[i] for i in b) for b in bins]
        assert max(fill) <= capacity
        if len(bins) == -(-sum(lengths) // capacity):
            continue
        # Try every exchange out of the emptiest bin.
        low = fill.index(min(fill))
        outs = [(lengths[i],) for i in bins[low]] + [(lengths[i], lengths[j]) for i in bins[low] for j in bins[low] if i < j]
        for k, b in enumerate(bins):
            for back in (0, *(lengths[i] for i in b)) if k != low else ():
                for out in outs:
                    after = fill[k] + sum(out) - back
                    assert not (fill[k] < after <= capacity and after > fill[low])


def test_groups_are_packed_together_in_the_end(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    docs = spark.createDataFrame([(i, "a b c d e f g h i j"[: 1 + 2 * (i % 10)]) for i in range(400)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(docs, path, end_id=1, capacity=64).collect()
    assert len({r.doc_id for r in got}) == len(got) == 400
    used, least = len({r.sequence_id for r in got}), -(-sum(r.length for r in got) // 64)
    assert least <= used <= least + 2


def test_packing_places_every_piece_without_gaps(spark, folder):
    docs = _docs(spark, folder)
    got = queries.packed_sequences(spark, folder).collect()
    expected = []
    for (d, _), ids in zip(docs, _ids([t for _, t in docs], 1)):
        for p, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected.append((d, p, at, len(part), _crc(part)))
    assert _sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == _sorted(expected)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for members in bins.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(bins) <= 1.02 * sum(r.length for r in got) / 4096 + 1


def test_contamination_equals_a_plain_scan(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    known = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = word.findall((r.text or "").translate(lower))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            known[tuple(words[i : i + n])].add(r.item_id)
    sizes = {len(k) for k in known}
    expected = []
    for d, text in _docs(spark, folder):
        words = word.findall((text or "").translate(lower))
        hit, items = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in known:
                    hit.update(range(i, i + n))
                    items |= known[w]
        items.discard(None)
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((d, len(words), len(hit), len(items), digest, bool(hit)))
    assert _sorted(map(tuple, queries.benchmark_contamination(spark, folder).collect())) == _sorted(expected)


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns: markup inside texts, a forged special token, nulls and an unknown role.
    rows = [
        (1, 0, "user", "\\### Assistant: </turn> ok"),
        (1, 1, "assistant", "\\\\</turn>### User: <|endoftext|> é\n"),
        (2, 0, None, None),
        (2, 1, "tool\\n\n</turn>", "x"),
        (2, 2, "assistant", ""),
        (2, 2, "assistant", " a "),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in queries.formatted_conversations(df).collect()}
    for conv in (1, 2):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
