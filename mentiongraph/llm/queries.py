"""The corpus jobs over the tables of one folder, with production settings.

Each function takes the session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``conversations``. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm import (
    chat,
    decontamination,
    exact_duplicates,
    filter_audit,
    language,
    near_duplicates,
    packing,
    quality,
    repeats,
    resampling,
    suffix_arrays,
    suffix_trees,
    token_counts,
    tokens,
)
from mentiongraph.sources.tables import checkpoint_root, read_input

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and digest what a reader gets back."""
    path = os.path.join(checkpoint_root(spark), "mentiongraph", "token_files", uuid.uuid4().hex)
    docs = read_input(spark, sf_dir, "documents")
    tokens.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokens.token_digests(tokens.read_token_files(spark, path))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.contamination_report(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    docs = read_input(spark, sf_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as token sequences, read back and digested."""
    path = tokenizer_file("byte_bpe_50k.json")
    return chat.conversation_digests(chat.format_conversations(conversations, path), path)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality.quality_report(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without passages of 50 words that an earlier one holds."""
    return repeats.repeats_report(read_input(spark, sf_dir, "documents"), "words", suffix_trees.in_trees)


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without passages of 50 bytes that an earlier one holds."""
    return repeats.repeats_report(read_input(spark, sf_dir, "documents"), "bytes", suffix_arrays.in_arrays)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_input(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_input(spark, sf_dir, "documents")
    unseen = language.held_out(F.col("doc_id"))
    network = language.fit(docs.where(~unseen).select("text", "lang"))
    return language.identify(docs, network).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each line of each document takes."""
    return token_counts.section_tokens(read_input(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove, keep and lose in each order, by language."""
    return filter_audit.filter_audit(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stands for each one with the same text."""
    docs = read_input(spark, sf_dir, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(exact_duplicates.without_space("text"), 256))
    return exact_duplicates.duplicate_groups(docs, "text_sha256")
