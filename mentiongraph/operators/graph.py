"""Graph export and graph algorithms over the community graph.

Nodes are valid, connected communities; exported edges are refs whose target
is a node. The algorithms work on the undirected graph with summed weights
and no self-loops (``undirected_weights``).

Iterative algorithms keep one small row per node as state and join it with
the edge table each round. Components and label propagation write their
state every round as a Parquet table under the session's checkpoint
directory and read it back, so plans stay one scan deep
(``DataFrame.checkpoint`` keeps the origin plan for statistics, and in plans
that read the state several times planning time then grows with the round
count). PageRank checkpoints its state instead, which measured faster for its
many short rounds. Either way a lost executor recomputes at most one round. Only scalars (a change count, a dangling mass)
reach the driver, to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentiongraph.functions.predicates import is_graph_node
from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore, read_table


def graph_nodes(communities: DataFrame) -> DataFrame:
    """Valid, connected communities: ``id, size, subscribers, nsfw``."""
    return communities.where(is_graph_node()).select(
        F.col("name").alias("id"),
        F.col("subscribers").alias("size"),
        F.col("subscribers"),
        F.col("nsfw"),
    )


def graph_edges(refs: DataFrame, communities: DataFrame) -> DataFrame:
    """Refs whose target is a graph node: ``source, target, weight``.

    The source is never checked; parallel edges from different pages and
    self-loops stay.
    """
    nodes = communities.where(is_graph_node()).select(F.col("name").alias("subreddit_to"))
    return refs.join(nodes.hint("merge"), "subreddit_to", "left_semi").select(
        F.col("subreddit_from").alias("source"),
        F.col("subreddit_to").alias("target"),
        F.col("total").alias("weight"),
    )


def isolated_graph_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that no exported edge touches."""
    ends = edges.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    return nodes.join(ends, "id", "left_anti").select("id", "subscribers", "nsfw")


def undirected_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One edge per unordered pair of distinct nodes: ``a < b, weight``.

    Edges are summed before the joins with the nodes, which then shuffle one row
    for each pair.
    """
    ids = nodes.select("id").hint("merge")
    pairs = (
        edges.where(F.col("source") != F.col("target"))
        .groupBy(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )
    for end in ("a", "b"):
        pairs = pairs.join(ids.withColumnRenamed("id", end), end, "left_semi")
    return pairs.select("a", "b", "weight")


def _both_directions(pairs: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` rows for each undirected pair, both ways."""
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )


def label_propagation(
    nodes: DataFrame, pairs: DataFrame, rounds: int = 10
) -> DataFrame:
    """Synchronous weighted label propagation: ``id, cluster``.

    Every node starts with its own id. Each round every node with neighbours
    takes the label with the largest summed edge weight among its
    neighbours' current labels, ties to the smallest label; isolated nodes
    keep their id. Integer weights make the comparison exact.
    """
    store = IterationStore(pairs.sparkSession, "label_propagation")
    adj = store.save(_both_directions(pairs))
    labels = store.save(nodes.select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        scores = (
            adj.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy("src", "nl")
            .agg(F.sum("weight").alias("score"))
        )
        # Largest score first, then smallest label: minimum of (-score, label).
        best = scores.groupBy(F.col("src").alias("id")).agg(
            F.min(F.struct((-F.col("score")).alias("s"), F.col("nl").alias("l"))).alias("m")
        )
        labels = store.save(
            labels.join(best, "id", "left").select("id", F.coalesce(F.col("m.l"), F.col("label")).alias("label"))
        )
    return labels.select("id", F.col("label").alias("cluster"))


def _lower_ends(edges: DataFrame) -> DataFrame:
    """``(hi, lo)`` for each pair of different nodes, once."""
    return edges.where(F.col("hi") != F.col("lo")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def component_labels(pairs: DataFrame) -> DataFrame:
    """``id, component`` for each node ``a`` or ``b`` that isn't the smallest of its component.

    Each round hangs nodes closer to the smallest id they know of: first every
    node's larger neighbours move to its smallest neighbour, then its smaller
    ones do. Paths contract, so a chain takes a number of rounds that grows with
    the logarithm of its length, and there are never more edges than nodes and
    first edges together. In the end each edge leads to the smallest id.
    """
    store = IterationStore(pairs.sparkSession, "components")
    edges = store.save(_lower_ends(pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))))
    before = None
    while (now := _digest(edges)) != before:
        before = now
        # The smallest node that a node or its neighbours are.
        least = edges.select(F.inline(F.array(F.struct(F.col("hi").alias("lo"), F.col("lo").alias("to")), F.struct(F.col("lo"), F.col("lo").alias("to")))))
        least = least.groupBy("lo").agg(F.min("to").alias("to"))
        edges = store.save(_lower_ends(edges.join(least, "lo").select("hi", F.col("to").alias("lo"))))
        least = edges.groupBy("hi").agg(F.min("lo").alias("to"))
        moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
        edges = store.save(_lower_ends(moved.union(least.select("hi", F.col("to").alias("lo")))))
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, component, size``: component = smallest id reachable.

    See :func:`component_labels`. A component may hold most nodes.
    """
    store = IterationStore(pairs.sparkSession, "components")
    labels = nodes.select("id").join(component_labels(pairs), "id", "left")
    labels = store.save(labels.select("id", F.coalesce("component", "id").alias("component")))
    sizes = store.save(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return join_groups(labels, sizes, "component", "size").select("id", "component", "size")


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling redistribution.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N)`` with ``D`` the
    rank of nodes without out-edges. Power iteration until the largest
    relative change is below ``tol``; the error then lies within a small
    multiple of ``tol``.
    """
    ids = nodes.select("id")
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("rank"))
    w = (
        edges.where(F.col("source") != F.col("target"))
        .join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
        .join(ids.withColumnRenamed("id", "target"), "target", "left_semi")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("w"))
    )
    out = w.groupBy("source").agg(F.sum("w").alias("out"))
    # Many short rounds: checkpointing measured faster than written tables.
    trans = w.join(out, "source").select("source", "target", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    state = (
        ids.join(out.select(F.col("source").alias("id"), F.lit(False).alias("_has_out")), "id", "left")
        .select("id", F.col("_has_out").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = state.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    while True:
        contrib = (
            trans.join(state.select(F.col("id").alias("source"), "rank"), "source")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = (
            state.join(contrib, "id", "left")
            .select(
                "id",
                "dangling",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
                ).alias("rank"),
                F.col("rank").alias("_old"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
        ).first()
        state = new.select("id", "dangling", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    return state.select("id", "rank")


def modularity(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """``modularity, clusters`` of a partition of the weighted graph.

    ``sum_c in(c)/W - (deg(c)/(2W))^2``; null when ``W`` is 0.
    """
    lab = clusters.select("id", "cluster")
    la = lab.select(F.col("id").alias("a"), F.col("cluster").alias("ca"))
    lb = lab.select(F.col("id").alias("b"), F.col("cluster").alias("cb"))
    tagged = pairs.join(la, "a").join(lb, "b")
    total = pairs.agg(F.sum("weight").cast("double")).scalar()
    inside = tagged.where(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("cluster")).agg(
        F.sum("weight").cast("double").alias("in_w")
    )
    deg = (
        tagged.select(F.explode(F.array(F.col("ca"), F.col("cb"))).alias("cluster"), "weight")
        .groupBy("cluster")
        .agg(F.sum("weight").cast("double").alias("deg"))
    )
    per = deg.join(inside, "cluster", "left").select(
        (F.coalesce(F.col("in_w"), F.lit(0.0)) / total - F.pow(F.col("deg") / (F.lit(2.0) * total), 2)).alias("q")
    )
    q = per.agg(F.sum("q")).scalar()
    n_clusters = lab.agg(F.count_distinct("cluster").cast("bigint")).scalar()
    # A global aggregate always yields exactly one row.
    return pairs.agg(F.sum("weight").alias("_w")).select(
        F.when(F.col("_w") > 0, F.coalesce(q, F.lit(0.0))).alias("modularity"),
        n_clusters.alias("clusters"),
    )


def cluster_shares(clusters: DataFrame, k: int = 50) -> DataFrame:
    """Largest clusters as a percentage of all nodes, to two decimals.

    Shares are computed before limiting; the node total is a scalar
    subquery. Decimal arithmetic rounds half up exactly.
    """
    total = clusters.agg(F.count(F.lit(1))).scalar()
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    pct = F.round(
        (F.col("n").cast("decimal(20,0)") * F.lit(100)).cast("decimal(38,12)") / total.cast("decimal(20,0)"),
        2,
    ).cast("double")
    return (
        sizes.select("cluster", "n", pct.alias("pct"))
        .orderBy(F.col("n").desc(), F.col("cluster").asc())
        .limit(k)
    )


def describe_clusters(clusters: DataFrame, nodes: DataFrame, k: int = 50, members: int = 5) -> DataFrame:
    """The largest clusters with their share and their largest members' names.

    ``cluster, n, pct, description``. Members rank by subscribers (null last),
    then id. Spark ranks within each task before it shuffles, so of a huge
    cluster only a few rows per task meet.
    """
    top = cluster_shares(clusters, k)
    order = Window.partitionBy("cluster").orderBy(F.col("subscribers").desc_nulls_last(), "id")
    rows = clusters.join(F.broadcast(top.select("cluster")), "cluster", "left_semi").join(nodes.select("id", "subscribers").hint("merge"), "id")
    rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= members)
    names = rows.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", "id"))).alias("best"))
    return top.join(names, "cluster").select("cluster", "n", "pct", F.concat_ws(", ", "best.id").alias("description"))


def link_distances(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, distance, via``: links from the most mentioned node to each other one.

    ``edges``: ``source, target, weight``. ``via`` is the smallest node one step
    nearer that links to ``id``; both are null where no way leads. Each round
    follows the links of the nodes last reached and drops all links to nodes
    reached by now, so links are read less and less.
    """
    store = IterationStore(edges.sparkSession, "link_distances")
    links = store.save(edges.where("source != target"))
    weight = links.groupBy(F.col("target").alias("id")).agg(F.sum("weight").alias("weight"))
    start = nodes.select("id").join(weight, "id", "left").orderBy(F.coalesce("weight", F.lit(0)).desc(), "id").limit(1)
    last = store.save(start.select("id", F.lit(None).cast("string").alias("via")), "reached/distance=0")
    distance = 0
    while not last.isEmpty():
        links = store.save(links.join(last, links["target"] == last["id"], "left_anti"))
        distance += 1
        step = links.join(last.select(F.col("id").alias("source")), "source").groupBy(F.col("target").alias("id")).agg(F.min("source").alias("via"))
        last = store.save(step, f"reached/distance={distance}")
    reached = read_table(edges.sparkSession, store.root, "reached").select("id", F.col("distance").cast("int").alias("distance"), "via")
    return nodes.select("id").join(reached, "id", "left")
