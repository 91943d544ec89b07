"""Graph reports over the communities, pages and refs tables.

Scalar reports are single grouped aggregates. Top-k reports end in
``orderBy(desc(metric), key).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps only its own k best rows, so no
full sort or single-task gather of the table happens. Ties go to the key in
ascending binary order so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.functions.predicates import is_graph_node, is_missing, is_valid
from mentiongraph.operators.wiki import refs_by_target, self_refs, without_self_refs


def _n() -> F.Column:
    return F.count(F.lit(1)).cast("bigint").alias("n")


def _total() -> F.Column:
    return F.sum("total").cast("bigint").alias("total")


def count_communities(communities: DataFrame) -> DataFrame:
    return communities.agg(_n())


def count_valid(communities: DataFrame) -> DataFrame:
    return communities.agg(F.count("nsfw").cast("bigint").alias("n"))


def count_connected(communities: DataFrame) -> DataFrame:
    return communities.agg(F.count_if(is_graph_node()).cast("bigint").alias("n"))


def count_pages(pages: DataFrame) -> DataFrame:
    return pages.agg(_n())


def ref_totals(refs: DataFrame) -> DataFrame:
    """Edge rows and summed mentions; ``total`` is null on empty input."""
    return refs.agg(_n(), _total())


def valid_ref_totals(refs: DataFrame, communities: DataFrame) -> DataFrame:
    return ref_totals(refs_by_target(refs, communities, is_valid()))


def self_ref_totals(refs: DataFrame) -> DataFrame:
    return ref_totals(self_refs(refs))


def _top(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k)


def top_out_degree(refs: DataFrame, k: int = 10, include_self: bool = True) -> DataFrame:
    """Distinct targets per source. Self-loops count unless ``include_self``
    is false."""
    src = refs if include_self else without_self_refs(refs)
    deg = src.groupBy("subreddit_from").agg(
        F.count_distinct("subreddit_to").cast("bigint").alias("n")
    )
    return _top(deg, "n", "subreddit_from", k)


def top_out_weight(refs: DataFrame, k: int = 10) -> DataFrame:
    """Sources by summed mentions without self-loops; both the row count and
    the sum are returned, ordered by the sum."""
    agg = without_self_refs(refs).groupBy("subreddit_from").agg(_n(), _total())
    return _top(agg, "total", "subreddit_from", k)


def top_in_weight(refs: DataFrame, k: int = 10) -> DataFrame:
    agg = without_self_refs(refs).groupBy("subreddit_to").agg(_total())
    return _top(agg, "total", "subreddit_to", k)


def top_in_degree(refs: DataFrame, k: int = 10, include_self: bool = True) -> DataFrame:
    """Distinct sources per target. Self-loops count unless ``include_self`` is false."""
    deg = (refs if include_self else without_self_refs(refs)).groupBy("subreddit_to").agg(
        F.count_distinct("subreddit_from").cast("bigint").alias("n")
    )
    return _top(deg, "n", "subreddit_to", k)


def top_missing_targets(refs: DataFrame, communities: DataFrame, k: int = 10) -> DataFrame:
    """Registered but unresolved targets by summed mentions."""
    agg = refs_by_target(refs, communities, is_missing()).groupBy("subreddit_to").agg(_total())
    return _top(agg, "total", "subreddit_to", k)


def top_page_counts(pages: DataFrame, k: int = 10) -> DataFrame:
    return _top(pages.groupBy("subreddit").agg(_n()), "n", "subreddit", k)


def top_page_names(pages: DataFrame, k: int = 10) -> DataFrame:
    return _top(pages.groupBy("name").agg(_n()), "n", "name", k)


def community_status(communities: DataFrame) -> DataFrame:
    return communities.select(
        "name",
        is_valid().alias("valid"),
        is_missing().alias("missing"),
        F.coalesce(is_graph_node(), F.lit(False)).alias("graph_node"),
    )


def negative_subscribers(communities: DataFrame) -> DataFrame:
    return communities.where(F.col("subscribers") < 0).select("name", "subscribers")


def last_reached(communities: DataFrame) -> DataFrame:
    """Communities registered in the last round present.

    The largest round is a one-row aggregate; the semi join against it keeps
    the rows of that round.
    """
    last = communities.agg(F.max("round").alias("round"))
    return communities.join(last, "round", "left_semi").select("name", "round")


def unresolved_with_round(communities: DataFrame) -> DataFrame:
    return communities.where(is_missing()).select("name", "round")


def nsfw_mention_matrix(refs: DataFrame, communities: DataFrame) -> DataFrame:
    """Mention flow between adult and non-adult communities (self-loops out)."""
    valid = communities.where(is_valid()).select("name", "nsfw")
    src = valid.select(F.col("name").alias("subreddit_from"), F.col("nsfw").alias("source_nsfw"))
    dst = valid.select(F.col("name").alias("subreddit_to"), F.col("nsfw").alias("target_nsfw"))
    return (
        without_self_refs(refs)
        .join(src, "subreddit_from")
        .join(dst, "subreddit_to")
        .groupBy("source_nsfw", "target_nsfw")
        .agg(_n(), _total())
    )


def reciprocal_refs(refs: DataFrame) -> DataFrame:
    """Unordered pairs whose pages mention each other, with both directions'
    summed totals."""
    directed = without_self_refs(refs).groupBy("subreddit_from", "subreddit_to").agg(_total())
    fwd = directed.where(F.col("subreddit_from") < F.col("subreddit_to")).select(
        F.col("subreddit_from").alias("a"), F.col("subreddit_to").alias("b"), F.col("total").alias("a_to_b")
    )
    back = directed.where(F.col("subreddit_from") > F.col("subreddit_to")).select(
        F.col("subreddit_to").alias("a"), F.col("subreddit_from").alias("b"), F.col("total").alias("b_to_a")
    )
    return fwd.join(back, ["a", "b"], "inner")


def community_profile(communities: DataFrame, pages: DataFrame, refs: DataFrame) -> DataFrame:
    """One row per community: status, size, page count and wiki degrees."""
    no_self = without_self_refs(refs)
    out = no_self.groupBy(F.col("subreddit_from").alias("name")).agg(
        F.sum("total").cast("bigint").alias("out_total"),
        F.count_distinct("subreddit_to").cast("bigint").alias("out_degree"),
    )
    inc = no_self.groupBy(F.col("subreddit_to").alias("name")).agg(
        F.sum("total").cast("bigint").alias("in_total"),
        F.count_distinct("subreddit_from").cast("bigint").alias("in_degree"),
    )
    npages = pages.groupBy(F.col("subreddit").alias("name")).agg(_n().alias("pages"))
    joined = communities.join(npages, "name", "left").join(out, "name", "left").join(inc, "name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "name",
        "nsfw",
        "subscribers",
        "round",
        "disconnected",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("pages", "out_total", "out_degree", "in_total", "in_degree")
        ],
    )


SUMMARY_METRICS = (
    "communities",
    "valid",
    "connected",
    "pages",
    "ref_rows",
    "ref_mentions",
    "valid_ref_rows",
    "valid_ref_mentions",
    "self_ref_rows",
    "self_ref_mentions",
)


def insight_summary(communities: DataFrame, pages: DataFrame, refs: DataFrame) -> DataFrame:
    """The ten scalar reports as ``metric, value`` rows.

    Three aggregates (one per table, each a single pass) are unpivoted into
    rows; the valid-target figures use a semi join of refs with the valid
    names, whose size is that of the communities table.
    """
    c = communities.agg(
        F.count(F.lit(1)).cast("bigint").alias("communities"),
        F.count("nsfw").cast("bigint").alias("valid"),
        F.count_if(is_graph_node()).cast("bigint").alias("connected"),
    )
    p = pages.agg(F.count(F.lit(1)).cast("bigint").alias("pages"))
    valid_names = communities.where(is_valid()).select(F.col("name").alias("subreddit_to"))
    tagged = refs.join(
        valid_names.withColumn("_valid", F.lit(True)), "subreddit_to", "left"
    )
    r = tagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("ref_rows"),
        F.sum("total").cast("bigint").alias("ref_mentions"),
        F.count_if(F.col("_valid").isNotNull()).cast("bigint").alias("valid_ref_rows"),
        F.sum(F.when(F.col("_valid").isNotNull(), F.col("total"))).cast("bigint").alias("valid_ref_mentions"),
        F.count_if(F.col("subreddit_from") == F.col("subreddit_to")).cast("bigint").alias("self_ref_rows"),
        F.sum(F.when(F.col("subreddit_from") == F.col("subreddit_to"), F.col("total")))
        .cast("bigint")
        .alias("self_ref_mentions"),
    )
    rows = [
        c.select(F.stack(F.lit(3), *[x for m in ("communities", "valid", "connected") for x in (F.lit(m), F.col(m))])),
        p.select(F.lit("pages").alias("metric"), F.col("pages").alias("value")),
        r.select(
            F.stack(
                F.lit(6),
                *[
                    x
                    for m in (
                        "ref_rows",
                        "ref_mentions",
                        "valid_ref_rows",
                        "valid_ref_mentions",
                        "self_ref_rows",
                        "self_ref_mentions",
                    )
                    for x in (F.lit(m), F.col(m))
                ],
            )
        ),
    ]
    out = rows[0].toDF("metric", "value")
    for df in rows[1:]:
        out = out.union(df.toDF("metric", "value"))
    return out
