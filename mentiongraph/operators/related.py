"""Communities that wiki pages mention together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore

BLOCK = 1000  # mentions of a page that meet all others of it in one task


def related_communities(refs: DataFrame, meta_latest: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``name, related, rank, together, similarity``: the ``k`` likest of each community.

    ``together`` counts the pages that mention both, ``similarity`` divides it by
    the pages that mention either. Only communities with metadata count. ``refs``
    has a row for each page and target.

    A page with n mentions makes n * n / 2 pairs. It is cut into blocks that each
    meet the whole page, so a list of all communities is the work of many tasks.
    Spark keeps the best ``k`` within each task before it shuffles them.
    """
    store = IterationStore(refs.sparkSession, "related")
    known = refs.join(meta_latest.select(F.col("key").alias("subreddit_to")), "subreddit_to", "left_semi")
    # Both names are part of the page's key; they are too long to move with each pair.
    page = F.unhex(F.md5(F.to_json(F.struct("subreddit_from", "name"))))
    mentions = store.save(known.select(page.alias("page"), F.col("subreddit_to").alias("name")))
    sizes = store.save(mentions.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = store.save(join_groups(mentions, sizes, "page", "n").withColumn("blocks", F.ceil(F.col("n") / block).cast("int")))
    one = rows.select("page", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int").alias("block"), "name")
    all_ = rows.select("page", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("name").alias("related"))
    pairs = one.join(all_, ["page", "block"]).where("name < related").groupBy("name", "related").agg(F.count(F.lit(1)).alias("together"))
    pages = store.save(mentions.groupBy("name").agg(F.count(F.lit(1)).alias("pages")))
    pairs = pairs.join(pages, "name").join(pages.select(F.col("name").alias("related"), F.col("pages").alias("others")), "related")
    pairs = store.save(pairs.select("name", "related", "together", (F.col("pages") + F.col("others") - F.col("together")).alias("either")))
    both = pairs.union(pairs.select("related", "name", "together", "either"))
    # Whole numbers tell different shares apart as long as pages number below 10 ** 9.
    share = F.expr("CAST(together AS DECIMAL(19, 0)) * 1000000000000000000BD DIV either")
    order = Window.partitionBy("name").orderBy(F.desc("share"), "related")
    ranked = both.withColumn("share", share).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("name", "related", "rank", "together", (F.col("together") / F.col("either")).alias("similarity"))
