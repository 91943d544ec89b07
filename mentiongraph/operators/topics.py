"""What the communities of a cluster write about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.sources.tables import GraphStore


def cluster_topics(clusters: DataFrame, pages: DataFrame, described: DataFrame, k: int = 10) -> DataFrame:
    """``cluster, word, rank, nodes, score``: the ``k`` words most typical of each described cluster.

    ``clusters``: ``id, cluster`` for all nodes. ``described``: the few clusters
    wanted. A word is a run of three letters or more, in any case; ``nodes`` of
    the cluster use it in their pages. ``score`` is ``nodes / (1 + expected)``,
    where the words of all nodes let one expect so many; only scores above 1
    count. Nodes without any word are left out of all counts.
    """
    store = GraphStore(pages.sparkSession, "topics")
    words = F.transform(F.regexp_extract_all("content", F.lit(r"\p{L}{3,}"), F.lit(0)), F.lower)
    # Texts end here: only a node and its words are shuffled.
    used = pages.select(F.col("subreddit").alias("id"), F.explode(F.array_distinct(words)).alias("word")).distinct()
    used = store.save(used.join(clusters.select("id", "cluster"), "id"))
    members = store.save(used.select("cluster", "id").distinct().groupBy("cluster").agg(F.count(F.lit(1)).alias("members")))
    counts = store.save(used.groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("nodes")))
    everywhere = counts.groupBy("word").agg(F.sum("nodes").alias("everywhere"))
    few = F.broadcast(members.join(F.broadcast(described.select("cluster")), "cluster", "left_semi"))
    expected = F.col("members") * (F.col("everywhere") / members.agg(F.sum("members")).scalar())
    rows = counts.join(few, "cluster").join(everywhere, "word").withColumn("score", F.col("nodes") / (F.lit(1.0) + expected))
    order = Window.partitionBy("cluster").orderBy(F.desc("score"), "word")
    ranked = rows.where("score > 1").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("cluster", "word", "rank", "nodes", "score")
