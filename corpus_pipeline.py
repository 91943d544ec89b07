"""From raw documents to packed training sequences, one written table a stage.

Quality rules, then one document of each group of near duplicates, then
repeated passages cut out, then benchmark passages kept out, then packing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm import decontamination, near_duplicates, packing, quality, repeats
from mentiongraph.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from mentiongraph.sources.tables import checkpoint_root, read_input, read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_input(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeated passages go; ``n_chars`` follows the text that is left."""
    return repeats.without_repeats(docs, "bytes").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_passages(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    root = os.path.join(checkpoint_root(spark), "mentiongraph", "corpus", uuid.uuid4().hex)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_table(spark, write_table(stage(spark, docs, sf_dir), root, name))
    return docs
