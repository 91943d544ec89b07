"""Exact duplicates by progressive refinement.

Texts are equal if they are identical once white space is deleted. One scan
counts the texts of each length and prefix hash. Only texts that share both with
another one are read to the end and hashed as a whole, in a second scan. Which
lengths and prefixes are shared is told by a bitmap of fixed size: a false alarm
costs one hash, never a wrong result, and no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm.texts import WHITE_SPACE, unused_name
from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore

PREFIX_CHARS = 64
BITMAP_BITS = 1 << 27  # 16 MB


def without_space(text: str) -> Column:
    """The text without white space; a null text is an empty one."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE.decode(), "")


def _shared(docs: DataFrame, slot: Column) -> DataFrame:
    """``block, bits``: a bitmap of the slots that several texts share."""
    crowded = docs.select(slot.alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return crowded.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def duplicate_groups(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for each row, and the columns ``carried``.

    Of equal texts the one with most characters stays, then the one of least
    doc_id (null ids last). One row of each group is kept, even if rows repeat
    or have no id. All texts without any letter, null ones included, are equal.
    """
    store = IterationStore(docs.sparkSession, "exact_duplicates")
    text = without_space("text")
    prefix = F.xxhash64(F.length(text), F.substring(text, 1, PREFIX_CHARS))
    slot = F.pmod(prefix, F.lit(BITMAP_BITS)) + 1
    shared = store.save(_shared(docs, slot))
    byte = "conv(hex(substring(bits, bitmap_bit_position(slot) div 8 + 1, 1)), 16, 10)"
    hit = F.expr(f"coalesce(getbit(cast({byte} AS int), cast(bitmap_bit_position(slot) % 8 AS int)), 0) = 1")
    rows = store.save(
        docs.select("doc_id", *carried, "text", slot.alias("slot"))
        .withColumn("block", F.bitmap_bucket_number("slot"))
        .join(F.broadcast(shared), "block", "left")
        .select(
            "doc_id",
            *carried,
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
            F.when(hit, F.unhex(F.sha2(text, 256))).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    alone = rows.where("digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), *carried
    )
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row").alias("at")))
    groups = store.save(rows.where("digest IS NOT NULL").groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")))
    found = join_groups(rows.where("digest IS NOT NULL"), groups, "digest", "group_size")
    return alone.union(
        found.select("doc_id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.at")).alias("kept"), *carried)
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns; rows of one id stay together."""
    kept, gone = unused_name(docs, "kept"), unused_name(docs, "gone")
    ids = duplicate_groups(docs).groupBy(F.col("doc_id").alias(gone)).agg(F.max("kept").alias(kept)).where(~F.col(kept))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[gone]), "left_anti")
