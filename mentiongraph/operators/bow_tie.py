"""How directed links hold a graph together: a core, what leads into it, what it leads to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore, read_table

ALONG, AGAINST, EITHER = 0, 1, 2


def _arcs(links: DataFrame, *ways: int) -> DataFrame:
    """``way, id, to``: each link as it is followed along, against or in either direction."""
    along, against = (F.col("source").alias("id"), F.col("target").alias("to")), (F.col("target").alias("id"), F.col("source").alias("to"))
    steps = {ALONG: [along], AGAINST: [against], EITHER: [along, against]}
    return links.select(F.inline(F.array(*[F.struct(F.lit(way).alias("way"), *step) for way in ways for step in steps[way]])))


def strong_components(links: DataFrame) -> DataFrame:
    """``id, root`` for nodes of ``links`` (``source, target``): equal roots reach each other.

    Nodes in no cycle may be missing. In each round every node learns the first
    node, in an order drawn anew, that reaches it and the first that it reaches.
    If both are one node, it shares that node's component. Components never span
    links between nodes that learned different things, so these links go. As the
    order is random, a few rounds suffice; each follows paths to their end.
    """
    spark = links.sparkSession
    store, turn = IterationStore(spark, "strong_components"), 0
    links = store.save(links.where("source != target").select("source", "target").distinct())
    store.save(spark.createDataFrame([], "id string, root string"), "found/turn=0")
    while not links.isEmpty():
        turn += 1
        arcs = store.save(_arcs(links, ALONG, AGAINST))
        place = F.struct(F.xxhash64("id", F.lit(turn)).alias("draw"), F.col("id").alias("root"))
        first = store.save(arcs.select("way", "id").distinct().select("way", "id", place.alias("first"), F.lit(True).alias("new")))
        ends = arcs.select("way", F.col("to").alias("id")).distinct().join(first, ["way", "id"], "left_anti")
        first = store.save(first.unionByName(ends.select("way", "id", place.alias("first"), F.lit(True).alias("new"))))
        while not first.where("new").isEmpty():
            told = arcs.join(first.where("new"), ["way", "id"]).groupBy("way", F.col("to").alias("id")).agg(F.min("first").alias("told"))
            better = F.coalesce(F.col("told") < F.col("first"), F.lit(False))
            first = store.save(
                first.join(told, ["way", "id"], "left").select("way", "id", F.when(better, F.col("told")).otherwise(F.col("first")).alias("first"), better.alias("new"))
            )
        learned = first.groupBy("id").agg(
            *[F.min(F.when(F.col("way") == way, F.col("first.root"))).alias(name) for way, name in ((ALONG, "above"), (AGAINST, "below"))]
        )
        learned = store.save(learned)
        store.save(learned.where("above = below").select("id", F.col("above").alias("root")), f"found/turn={turn}")
        open_nodes = learned.where("above != below")
        links = store.save(
            links.join(open_nodes.withColumnRenamed("id", "source"), "source")
            .join(open_nodes.withColumnRenamed("id", "target"), ["target", "above", "below"])
            .select("source", "target")
        )
    return read_table(spark, store.root, "found").select("id", "root")


def _reached(links: DataFrame, start: DataFrame) -> DataFrame:
    """``id, way`` for all that the nodes ``start`` reach along, against or in either direction of links.

    Arcs to nodes that were reached are dropped, so less is read in each round.
    """
    store = IterationStore(links.sparkSession, "reached")
    arcs = store.save(_arcs(links, ALONG, AGAINST, EITHER))
    last = store.save(start.select("id", F.explode(F.array(*map(F.lit, (ALONG, AGAINST, EITHER)))).alias("way")), "found/turn=0")
    turn = 0
    while not last.isEmpty():
        turn += 1
        arcs = store.save(arcs.join(last.withColumnRenamed("id", "to"), ["way", "to"], "left_anti"))
        last = store.save(arcs.join(last, ["way", "id"]).select(F.col("to").alias("id"), "way").distinct(), f"found/turn={turn}")
    return read_table(links.sparkSession, store.root, "found").select("id", "way")


def bow_tie(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component, size, role`` for each node.

    Nodes that reach each other share a component, named for its smallest id.
    The largest is the ``core`` (ties: smallest name). Others lead ``in`` to it,
    are led ``out`` to, hang at its ``side``, or lie ``apart``.
    ``links``: ``source, target``; links to or from other nodes are ignored.
    """
    store = IterationStore(links.sparkSession, "bow_tie")
    for end in ("source", "target"):
        links = links.join(nodes.select(F.col("id").alias(end)), end, "left_semi")
    links = store.save(links.where("source != target").select("source", "target").distinct())
    roots = nodes.select("id").join(strong_components(links), "id", "left")
    roots = store.save(roots.select("id", F.coalesce("root", "id").alias("root")))
    groups = store.save(roots.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")))
    members = store.save(join_groups(roots, groups, "root", "size").select("id", "component", "size"))
    core = groups.orderBy(F.col("size").desc(), "component").limit(1).select("component")
    inside = store.save(members.join(F.broadcast(core), "component", "left_semi").select("id"))
    # The core comes first, and what joins it in one direction is also joined in either.
    ways = _reached(links, inside).groupBy("id").agg(F.min("way").alias("way"))
    ways = ways.join(inside.withColumn("core", F.lit(True)), "id", "left")
    role = F.when(F.col("core"), "core").when(F.col("way") == ALONG, "out").when(F.col("way") == AGAINST, "in")
    role = role.when(F.col("way") == EITHER, "side").otherwise("apart")
    return members.join(ways, "id", "left").select("id", "component", "size", role.alias("role"))
