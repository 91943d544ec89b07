"""Data-quality audits of the stored tables.

The table definitions forbid null keys, repeated keys and over-long names.
Parquet enforces none of that, so ``constraint_violations`` reports every
breach as rows instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.functions.mentions import has_invalid_tail
from mentiongraph.schemas import MAX_COMMUNITY_NAME, MAX_PAGE_NAME


def _key_value(keys: list[str]) -> F.Column:
    # Null key parts become empty strings so the joined key stays visible.
    return F.concat_ws("\t", *[F.coalesce(F.col(k), F.lit("")) for k in keys])


def table_violations(
    df: DataFrame, table: str, keys: list[str], limits: dict[str, int]
) -> DataFrame:
    """``table_name, rule, key_value, n`` rows for one table.

    One pass tags each row with its breaches; one grouped count per
    (rule, key) follows. Duplicate detection is a grouped count with map-side
    partial aggregation, so a key repeated a million times stays one row per
    task before the exchange.
    """
    parts = [f"_key{i}" for i in range(len(keys))]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    too_long = F.lit(False)
    for c, limit in limits.items():
        too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
    tagged = df.select(
        *[F.col(k).alias(part) for k, part in zip(keys, parts)], null_key.alias("_null"), too_long.alias("_long")
    )
    # Grouped by the key's own columns: different keys may join to one text.
    counts = tagged.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_null").alias("_nulls"),
        F.count_if("_long").alias("_longs"),
    )
    rules = F.array(
        F.when(F.col("_nulls") > 0, F.struct(F.lit("null_key").alias("rule"), F.col("_nulls").alias("n"))),
        F.when(F.col("_rows") > 1, F.struct(F.lit("duplicate_key").alias("rule"), F.col("_rows").alias("n"))),
        F.when(F.col("_longs") > 0, F.struct(F.lit("too_long").alias("rule"), F.col("_longs").alias("n"))),
    )
    return (
        counts.select(_key_value(parts).alias("key_value"), F.explode(rules).alias("v"))
        .where(F.col("v").isNotNull())
        .select(
            F.lit(table).alias("table_name"),
            F.col("v.rule").alias("rule"),
            "key_value",
            F.col("v.n").cast("bigint").alias("n"),
        )
    )


def constraint_violations(
    communities: DataFrame, pages: DataFrame, users: DataFrame, community_ids: DataFrame
) -> DataFrame:
    """Breaches across the four stored tables."""
    return (
        table_violations(communities, "communities", ["name"], {"name": MAX_COMMUNITY_NAME})
        .unionByName(
            table_violations(
                pages,
                "pages",
                ["subreddit", "name"],
                {"subreddit": MAX_COMMUNITY_NAME, "name": MAX_PAGE_NAME},
            )
        )
        .unionByName(table_violations(users, "users", ["name"], {"name": MAX_COMMUNITY_NAME}))
        .unionByName(
            table_violations(community_ids, "community_ids", ["name"], {"name": MAX_COMMUNITY_NAME})
        )
    )


def invalid_names(dictionary: DataFrame) -> DataFrame:
    """Names with a character outside the mention alphabet after the prefix."""
    return dictionary.where(has_invalid_tail("name")).select("name")


def longest_names(dictionary: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` longest names (characters), ties by name."""
    return (
        dictionary.select("name", F.length("name").alias("length"))
        .orderBy(F.col("length").desc(), F.col("name").asc())
        .limit(k)
    )
