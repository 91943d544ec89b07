"""Refreshing stored graph tables from newer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators.wiki import build_wiki_refs, collect_pages, flag_disconnected, refresh_communities, unresolved_communities
from mentiongraph.plans.discovery import COMMUNITY_COLUMNS
from mentiongraph.sources.snapshots import latest_community_meta, latest_wiki_pages
from mentiongraph.sources.tables import is_committed, read_table, write_table


def refresh_community_table(spark: SparkSession, communities: DataFrame, meta: DataFrame, out: str) -> DataFrame:
    """Write ``communities`` with ``nsfw`` and ``subscribers`` refreshed from
    ``meta`` as a new table version at ``out`` and return it.

    Names whose lower-cased form resolves in the current state of ``meta``
    take its values; the rest keep theirs. Names, rounds and disconnected
    flags are unchanged. The old version is left untouched, so readers of it
    are never disturbed and the refresh can be rolled back.
    """
    if not is_committed(spark, out):
        refreshed = refresh_communities(communities, latest_community_meta(meta))
        write_table(refreshed.select(*COMMUNITY_COLUMNS), out)
    return read_table(spark, out)


def refresh_graph(
    spark: SparkSession, communities: DataFrame, pages: DataFrame, meta: DataFrame, wiki_pages: DataFrame, out: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write communities, pages and refs as new versions below ``out``; return them.

    Every name is looked up again. If it resolves, its attributes and all its
    pages are replaced, so pages that are gone vanish; otherwise both stay. Refs
    are counted anew. No name comes or goes, and the old tables stay as they are,
    so readers switch when they like. A second refresh by the same snapshots
    changes nothing.
    """
    if not is_committed(spark, f"{out}/communities"):
        meta, wiki_pages = latest_community_meta(meta), latest_wiki_pages(wiki_pages)
        unknown = unresolved_communities(communities.select("name"), meta).withColumnRenamed("name", "subreddit")
        kept = pages.join(unknown, "subreddit", "left_semi").select("subreddit", "name", "content")
        write_table(collect_pages(communities.select("name"), meta, wiki_pages).union(kept), out, "pages")
        write_table(build_wiki_refs(read_table(spark, out, "pages")), out, "refs")
        flagged = flag_disconnected(refresh_communities(communities, meta), read_table(spark, out, "refs"))
        # Written last: it marks the version as complete.
        write_table(flagged.select(*COMMUNITY_COLUMNS), out, "communities")
    return tuple(read_table(spark, out, name) for name in ("communities", "pages", "refs"))


def compare_refs(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_total`` and ``new_total`` of each reference in either table; 0 where absent."""
    key = ["subreddit_from", "name", "subreddit_to"]
    both = old.withColumnRenamed("total", "old_total").join(new.withColumnRenamed("total", "new_total"), key, "full_outer")
    return both.select(*key, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_total", "new_total")))
