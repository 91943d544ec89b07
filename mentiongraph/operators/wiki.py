"""Wiki graph operators: resolve communities, collect pages, count references,
find the frontier and flag disconnected communities.

Names are matched against the snapshots on their lower-cased form (lookups
ignore case) but stored in the registered spelling. Reference targets are
lower-cased; sources keep their case, so a community ``Foo`` mentioning
``r/Foo`` points at ``foo``, which is a different name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.functions.mentions import fold_case, normalize_target, wiki_targets
from mentiongraph.functions.predicates import is_self_ref
from mentiongraph.sources.snapshots import STYLESHEET


def resolve_communities(names: DataFrame, meta_latest: DataFrame) -> DataFrame:
    """Set ``nsfw`` and ``subscribers`` for names whose lower-cased form has
    metadata; unresolved names keep their previous values.

    ``names`` holds ``name, nsfw, subscribers, disconnected``; extra columns
    pass through. The snapshot is unique per key, so this is a left equi-join
    that never multiplies rows. Both sides grow with the graph and every round
    joins them, so neither is gathered on the driver for a broadcast.
    """
    meta = meta_latest.select(
        F.col("key").alias("_key"),
        F.col("over18").alias("_over18"),
        F.col("subscribers").alias("_subscribers"),
    )
    joined = names.join(meta.hint("merge"), fold_case(names["name"]) == meta["_key"], "left")
    found = F.col("_key").isNotNull()
    cols = []
    for c in names.columns:
        if c == "nsfw":
            cols.append(F.when(found, F.col("_over18")).otherwise(F.col("nsfw")).alias("nsfw"))
        elif c == "subscribers":
            cols.append(
                F.when(found, F.col("_subscribers")).otherwise(F.col("subscribers")).alias("subscribers")
            )
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def unresolved_communities(names: DataFrame, meta_latest: DataFrame) -> DataFrame:
    """Registered names without metadata under their lower-cased form."""
    keys = meta_latest.select(F.col("key"))
    return names.join(keys.hint("merge"), fold_case(names["name"]) == keys["key"], "left_anti")


def collect_pages(names: DataFrame, meta_latest: DataFrame, pages_latest: DataFrame) -> DataFrame:
    """Pages of the names that resolve, stored under the registered spelling.

    The stylesheet page is skipped by exact name. Each spelling of a name that
    differs only in case gets its own copy. Pages join on the owner key, so a
    community owning thousands of pages is split across tasks by AQE's skew
    handling rather than held in one partition.
    """
    keys = meta_latest.select(F.col("key").alias("_key"))
    resolved = names.select(F.col("name").alias("_registered")).join(
        keys.hint("merge"), fold_case(F.col("_registered")) == F.col("_key"), "inner"
    )
    pages = pages_latest.where(F.col("name") != STYLESHEET).select(
        "owner", F.col("name").alias("_page"), "content"
    )
    return resolved.join(pages, resolved["_key"] == pages["owner"], "inner").select(
        F.col("_registered").alias("subreddit"),
        F.col("_page").alias("name"),
        F.col("content"),
    )


def wiki_mentions(pages: DataFrame, lookaround: bool = False) -> DataFrame:
    """One row per mention occurrence: ``subreddit_from, name, target``.

    The regex sits directly inside ``explode`` so the plan evaluates it once.
    """
    return pages.select(
        F.col("subreddit").alias("subreddit_from"),
        F.col("name"),
        F.explode(wiki_targets("content", lookaround)).alias("_raw"),
    ).select("subreddit_from", "name", normalize_target("_raw").alias("target"))


def build_wiki_refs(pages: DataFrame, lookaround: bool = False) -> DataFrame:
    """Count mentions per source, page and lower-cased target.

    The grouped count is partially aggregated on the map side, so the shuffle
    carries at most one row per key per task.
    """
    return (
        wiki_mentions(pages, lookaround)
        .groupBy("subreddit_from", "name", F.col("target").alias("subreddit_to"))
        .agg(F.count(F.lit(1)).alias("total"))
    )


def frontier(refs: DataFrame, communities: DataFrame) -> DataFrame:
    """Distinct targets equal (case-sensitively) to no registered name."""
    targets = refs.select(F.col("subreddit_to").alias("name")).distinct()
    return targets.join(communities.select("name").hint("merge"), "name", "left_anti")


def register_communities(communities: DataFrame, names: DataFrame) -> DataFrame:
    """Add new names with null attributes before lookup."""
    new = names.select(
        "name",
        F.lit(None).cast("boolean").alias("nsfw"),
        F.lit(None).cast("int").alias("subscribers"),
        F.lit(None).cast("boolean").alias("disconnected"),
    )
    return communities.unionByName(new, allowMissingColumns=True)


def ref_endpoints(refs: DataFrame) -> DataFrame:
    """Distinct names at either end of an edge between different communities."""
    return (
        refs.where(~is_self_ref())
        .select(F.explode(F.array("subreddit_from", "subreddit_to")).alias("name"))
        .distinct()
    )


def flag_disconnected(communities: DataFrame, refs: DataFrame) -> DataFrame:
    """``disconnected`` = no edge to or from another community.

    A degree test, not a component search: edges to unresolved or unregistered
    targets still count. Every row gets true or false.
    """
    ends = ref_endpoints(refs).select(F.col("name").alias("_end"))
    joined = communities.join(ends.hint("merge"), communities["name"] == ends["_end"], "left")
    return joined.select(
        *[
            F.col("_end").isNull().alias("disconnected") if c == "disconnected" else F.col(c)
            for c in communities.columns
        ]
    )


def self_refs(refs: DataFrame) -> DataFrame:
    return refs.where(is_self_ref())


def without_self_refs(refs: DataFrame) -> DataFrame:
    return refs.where(~is_self_ref())


def refs_with_target_status(refs: DataFrame, communities: DataFrame) -> DataFrame:
    """Attach ``target_status``: valid, missing or unregistered."""
    status = communities.select(
        F.col("name").alias("_target"),
        F.when(F.col("nsfw").isNotNull(), F.lit("valid")).otherwise(F.lit("missing")).alias("_status"),
    )
    joined = refs.join(status, refs["subreddit_to"] == status["_target"], "left")
    return joined.select(
        *refs.columns,
        F.coalesce(F.col("_status"), F.lit("unregistered")).alias("target_status"),
    )


def refs_by_target(refs: DataFrame, communities: DataFrame, predicate) -> DataFrame:
    """Refs whose target is a registered community satisfying ``predicate``.

    A semi join: names are unique, so it equals the inner join without
    widening rows.
    """
    keep = communities.where(predicate).select(F.col("name").alias("subreddit_to"))
    return refs.join(keep, "subreddit_to", "left_semi")


def refresh_communities(old: DataFrame, meta_latest: DataFrame) -> DataFrame:
    """Upsert newer metadata into an existing communities table.

    Names that resolve in ``meta_latest`` take its ``nsfw`` and
    ``subscribers``; the rest keep their previous, possibly null, values. No
    name is added or removed and other columns are unchanged.
    """
    return resolve_communities(old, meta_latest)
