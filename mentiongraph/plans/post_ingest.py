"""The post job: dump lines to id-encoded mention facts.

Steps, all on Spark:

1. Decode every line once (strict JSON checks in the JVM); write the
   rejected lines with a reason to the quarantine table.
2. Extract mentions from valid records and persist them as the one input
   of the three following steps (written once, read three times).
3. Get-or-create user ids for mention authors and community ids for all
   sources and targets (one id space); write both dictionaries, each as
   the previous dictionary plus the new entries.
4. Encode the mentions through the written dictionaries; write the facts.
5. Report dictionary names longer than the 32-character limit instead of
   failing the run.

Every output is committed through Spark's commit protocol; a rerun over the
same store reuses the committed facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators.dictionaries import (
    encode_mentions,
    mention_authors,
    mention_communities,
    upsert_dictionary,
)
from mentiongraph.operators.posts import explode_mentions
from mentiongraph.schemas import MAX_COMMUNITY_NAME
from mentiongraph.sources.dumps import decode_records, read_post_dumps
from mentiongraph.sources.tables import is_committed, read_table, write_table


@dataclass
class IngestResult:
    facts: DataFrame
    users: DataFrame
    communities: DataFrame
    rejected: DataFrame
    long_names: DataFrame
    store: str


def long_dictionary_names(users: DataFrame, communities: DataFrame, limit: int = MAX_COMMUNITY_NAME) -> DataFrame:
    """Dictionary entries whose name exceeds ``limit`` characters."""
    return (
        users.where(F.length("name") > limit)
        .select(F.lit("users").alias("dictionary"), "name", "id")
        .unionByName(
            communities.where(F.length("name") > limit).select(
                F.lit("communities").alias("dictionary"), "name", "id"
            )
        )
    )


def ingest_post_dumps(
    spark: SparkSession,
    lines: DataFrame,
    user_ids: DataFrame,
    community_ids: DataFrame,
    store: str,
) -> IngestResult:
    """Run (or reuse) the post job over ``lines`` and return its tables."""
    facts_path = f"{store}/post_refs"
    if not is_committed(spark, facts_path):
        decoded = decode_records(read_post_dumps(lines))
        write_table(
            decoded.where(~F.col("blank") & ~F.col("valid")).select(
                "path", "line_no", "value", "reason"
            ),
            store,
            "quarantine",
        )
        valid = decoded.where(F.col("valid"))
        write_table(explode_mentions(valid), store, "mentions")
        mentions = read_table(spark, store, "mentions")

        users, _ = upsert_dictionary(
            spark, user_ids.select("name", "id"), mention_authors(mentions), f"{store}/staging/users"
        )
        write_table(users, store, "users")
        communities, _ = upsert_dictionary(
            spark,
            community_ids.select("name", "id"),
            mention_communities(mentions),
            f"{store}/staging/communities",
        )
        write_table(communities, store, "communities")

        users = read_table(spark, store, "users")
        communities = read_table(spark, store, "communities")
        write_table(long_dictionary_names(users, communities), store, "long_names")
        write_table(encode_mentions(mentions, users, communities), facts_path)
    return IngestResult(
        facts=read_table(spark, facts_path),
        users=read_table(spark, store, "users"),
        communities=read_table(spark, store, "communities"),
        rejected=read_table(spark, store, "quarantine"),
        long_names=read_table(spark, store, "long_names"),
        store=store,
    )
