"""Held-out accuracy of language identification; token counts of sections."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentiongraph.llm import language, queries, token_counts
from tests.conftest import data_dir


def test_unseen_documents_get_their_language(spark):
    folder = data_dir("sf0.01")
    true = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.document_languages(spark, folder).collect()
    assert len(got) == len(true)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if r.held_out and r.lang_pred != "und" and true[r.doc_id]]
    assert sum(r.lang_pred == true[r.doc_id] for r in unseen) >= 0.97 * len(unseen)


def test_texts_without_letters_are_unknown(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (None, "ab")], "doc_id long, text string")
    network = language.ByteNetwork(["de", "en"])
    got = {r.doc_id: r.lang_pred for r in language.identify(df, network).collect()}
    assert [got[k] for k in (1, 2, 3)] == ["und"] * 3 and got[None] in ("de", "en")
    assert {r.lang_pred for r in language.identify(df, None).collect()} == {"und"}
    assert language.fit(df.selectExpr("text", "CAST(NULL AS STRING) AS lang")) is None


def test_rare_languages_are_learned(spark):
    # Made-up texts: one of 40,001 is in the rare language, half are copies.
    n = F.col("id")
    text = F.when(n == 0, "zq xq").when(n % 2 == 0, "the same words").otherwise(F.concat(F.lit("some words "), n))
    docs = spark.range(40001).select(text.alias("text"), F.when(n == 0, "rare").otherwise("common").alias("lang"))
    network = language.fit(docs)
    assert network.languages == ["common", "rare"]
    unseen = spark.createDataFrame([(1, "zq xq zq"), (2, "some words 7 more")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(unseen, network).collect()} == {1: "rare", 2: "common"}


def test_section_counts_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "one two\n\n  three é😀\n", "\n \n x", "a" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_counts.section_tokens(df, path).collect()
    coder = Tokenizer.from_file(path)
    for d, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == d), key=lambda r: r.section)
        coded = coder.encode(text or "", add_special_tokens=False)
        assert sum(r.n_tokens for r in own) == len(coded.ids)
        assert sum(r.n_chars for r in own) == len(text or "") and len(own) == (text or "").count("\n") + 1
        for r in own:
            assert r.n_tokens == sum(r.start <= a < r.start + r.n_chars for a, _ in coded.offsets)
