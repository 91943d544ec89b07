"""Wiki graph jobs over an input folder.

Each function takes ``(spark, source_dir)``, reads the raw tables
``seed_lines``, ``community_meta`` and ``wiki_pages`` from that folder and
returns a DataFrame. The discovery job writes its tables to a store folder
below the session's checkpoint directory, keyed by the inputs; the reports
read those stored tables, as a team would run reports against the tables a
nightly build left behind. Running a report first runs (or resumes) the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators import graph as G
from mentiongraph.operators import reports as R
from mentiongraph.operators import wiki as W
from mentiongraph.plans.discovery import (
    DiscoveryResult,
    discover_communities as run_discovery,
    round_stats,
    stage_seeds,
)
from mentiongraph.sources.snapshots import drop_pages
from mentiongraph.sources.snapshots import latest_community_meta as reduce_meta
from mentiongraph.sources.snapshots import latest_wiki_pages as reduce_pages
from mentiongraph.sources.tables import (
    default_store,
    is_committed,
    path_exists,
    read_input,
    read_table,
    write_csv,
    write_table,
)

WIKI_INPUTS = ("seed_lines", "community_meta", "wiki_pages")
ROUNDS = 3


def wiki_store(spark: SparkSession, source_dir: str, rounds: int = ROUNDS) -> str:
    return default_store(spark, source_dir, "wiki", WIKI_INPUTS, rounds=rounds)


def wiki_graph(spark: SparkSession, source_dir: str, rounds: int = ROUNDS) -> DiscoveryResult:
    """Run or resume discovery over the inputs in ``source_dir``."""
    return run_discovery(
        spark,
        read_input(spark, source_dir, "seed_lines"),
        read_input(spark, source_dir, "community_meta"),
        read_input(spark, source_dir, "wiki_pages"),
        wiki_store(spark, source_dir, rounds),
        rounds=rounds,
    )


# Inputs and snapshots ---------------------------------------------------------


def load_seed_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated seeds, stored with empty attributes."""
    return stage_seeds(spark, read_input(spark, source_dir, "seed_lines"), wiki_store(spark, source_dir))


def latest_community_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return reduce_meta(read_input(spark, source_dir, "community_meta"))


def latest_wiki_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return reduce_pages(read_input(spark, source_dir, "wiki_pages"))


# Crawl rounds -------------------------------------------------------------------


def _round(spark: SparkSession, source_dir: str, r: int, table: str, schema_of: DataFrame) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    path = f"{res.store}/round_{r}/{table}"
    if path_exists(spark, path):
        return read_table(spark, path)
    return schema_of.limit(0)


def crawl_all_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round 1: every seed resolved; its pages and unresolved list are written."""
    res = wiki_graph(spark, source_dir)
    return res.round_table(spark, 1, "communities")


def compute_wiki_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """References over the pages collected in round 1."""
    res = wiki_graph(spark, source_dir)
    return res.round_table(spark, 1, "refs")


def flag_disconnected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-1 communities flagged against round-1 references."""
    res = wiki_graph(spark, source_dir)
    path = f"{res.store}/after_round_1/communities"
    if not is_committed(spark, path):
        flagged = W.flag_disconnected(
            res.round_table(spark, 1, "communities"), res.round_table(spark, 1, "refs")
        )
        write_table(flagged, path)
    return read_table(spark, path)


def crawl_frontier_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round 2: the names registered from round 1's frontier, resolved."""
    res = wiki_graph(spark, source_dir)
    empty = res.round_table(spark, 1, "communities")
    return _round(spark, source_dir, 2, "communities", empty)


def discover_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return wiki_graph(spark, source_dir).communities


def discovery_round_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return round_stats(spark, wiki_graph(spark, source_dir))


# References ------------------------------------------------------------------


def wiki_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.wiki_mentions(wiki_graph(spark, source_dir).pages)


def build_wiki_refs_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """References over every current page of the snapshot, crawled or not."""
    pages = drop_pages(reduce_pages(read_input(spark, source_dir, "wiki_pages")))
    return W.build_wiki_refs(pages.select("subreddit", "name", "content"))


def build_wiki_refs_lookaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.build_wiki_refs(wiki_graph(spark, source_dir).pages, lookaround=True)


def self_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    refs = wiki_graph(spark, source_dir).refs
    return refs.select("*", (F.col("subreddit_from") == F.col("subreddit_to")).alias("is_self"))


def refs_by_target_status(spark: SparkSession, source_dir: str) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    return W.refs_with_target_status(res.refs, res.communities)


# Community reports --------------------------------------------------------------


def unresolved_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.unresolved_with_round(wiki_graph(spark, source_dir).communities)


def community_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.community_status(wiki_graph(spark, source_dir).communities)


def last_reached(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.last_reached(wiki_graph(spark, source_dir).communities)


def negative_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.negative_subscribers(wiki_graph(spark, source_dir).communities)


def count_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.count_communities(wiki_graph(spark, source_dir).communities)


def count_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.count_valid(wiki_graph(spark, source_dir).communities)


def count_connected(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.count_connected(wiki_graph(spark, source_dir).communities)


def count_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.count_pages(wiki_graph(spark, source_dir).pages)


def ref_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.ref_totals(wiki_graph(spark, source_dir).refs)


def valid_ref_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    return R.valid_ref_totals(res.refs, res.communities)


def self_ref_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.self_ref_totals(wiki_graph(spark, source_dir).refs)


def top_out_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_out_degree(wiki_graph(spark, source_dir).refs)


def top_out_degree_excluding_self(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_out_degree(wiki_graph(spark, source_dir).refs, include_self=False)


def top_out_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_out_weight(wiki_graph(spark, source_dir).refs)


def top_in_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_in_weight(wiki_graph(spark, source_dir).refs)


def top_in_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_in_degree(wiki_graph(spark, source_dir).refs)


def top_missing_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    return R.top_missing_targets(res.refs, res.communities)


def top_page_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_page_counts(wiki_graph(spark, source_dir).pages)


def top_page_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_page_names(wiki_graph(spark, source_dir).pages)


def nsfw_mention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    return R.nsfw_mention_matrix(res.refs, res.communities)


def reciprocal_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.reciprocal_refs(wiki_graph(spark, source_dir).refs)


def community_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    res = wiki_graph(spark, source_dir)
    return R.community_profile(res.communities, res.pages, res.refs)


def approx_out_degree_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from mentiongraph.operators.approx import out_degree_quantiles

    return out_degree_quantiles(wiki_graph(spark, source_dir).refs)


PUBLISHED_REPORTS = {
    "count_communities": lambda c, p, r: R.count_communities(c),
    "count_valid": lambda c, p, r: R.count_valid(c),
    "count_connected": lambda c, p, r: R.count_connected(c),
    "count_pages": lambda c, p, r: R.count_pages(p),
    "ref_totals": lambda c, p, r: R.ref_totals(r),
    "valid_ref_totals": lambda c, p, r: R.valid_ref_totals(r, c),
    "self_ref_totals": lambda c, p, r: R.self_ref_totals(r),
    "top_out_degree": lambda c, p, r: R.top_out_degree(r),
    "top_out_weight": lambda c, p, r: R.top_out_weight(r),
    "top_in_weight": lambda c, p, r: R.top_in_weight(r),
    "top_in_degree": lambda c, p, r: R.top_in_degree(r),
    "top_missing_targets": lambda c, p, r: R.top_missing_targets(r, c),
    "top_page_counts": lambda c, p, r: R.top_page_counts(p),
    "top_page_names": lambda c, p, r: R.top_page_names(p),
}


def insight_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten scalar reports as rows; every published report is also
    written as its own table under ``<store>/reports``."""
    res = wiki_graph(spark, source_dir)
    reports = f"{res.store}/final_{res.rounds_run}/reports"
    for name, build in PUBLISHED_REPORTS.items():
        if not is_committed(spark, f"{reports}/{name}"):
            write_table(build(res.communities, res.pages, res.refs).coalesce(1), reports, name)
    return R.insight_summary(res.communities, res.pages, res.refs)


# Graph export and algorithms -------------------------------------------------


def _graph(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, str]:
    res = wiki_graph(spark, source_dir)
    return G.graph_nodes(res.communities), G.graph_edges(res.refs, res.communities), res.store


def export_graph_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graph nodes, also written as a CSV file with a header."""
    nodes, _, store = _graph(spark, source_dir)
    write_csv(nodes, f"{store}/export/nodes_csv")
    return nodes


def export_graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graph edges, also written as a CSV file with a header."""
    _, edges, store = _graph(spark, source_dir)
    write_csv(edges, f"{store}/export/edges_csv")
    return edges


def isolated_graph_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, edges, _ = _graph(spark, source_dir)
    return G.isolated_graph_nodes(nodes, edges)


def undirected_graph_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, edges, _ = _graph(spark, source_dir)
    return G.undirected_weights(nodes, edges)


def _pairs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Graph nodes and their undirected weighted pairs, pairs stored once."""
    nodes, edges, store = _graph(spark, source_dir)
    path = f"{store}/clusters/pairs"
    if not is_committed(spark, path):
        write_table(G.undirected_weights(nodes, edges), path)
    return nodes.select("id"), read_table(spark, path), store


def label_propagation_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, pairs, store = _pairs(spark, source_dir)
    path = f"{store}/clusters/label_propagation"
    if not is_committed(spark, path):
        write_table(G.label_propagation(nodes, pairs, rounds=10), path)
    return read_table(spark, path)


def cluster_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.cluster_shares(label_propagation_clusters(spark, source_dir), k=50)


def cluster_modularity(spark: SparkSession, source_dir: str) -> DataFrame:
    _, pairs, _ = _pairs(spark, source_dir)
    return G.modularity(pairs, label_propagation_clusters(spark, source_dir))


def connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, pairs, store = _pairs(spark, source_dir)
    path = f"{store}/clusters/components"
    if not is_committed(spark, path):
        write_table(G.connected_components(nodes, pairs), path)
    return read_table(spark, path)


def pagerank_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    nodes, edges, store = _graph(spark, source_dir)
    path = f"{store}/clusters/pagerank"
    if not is_committed(spark, path):
        write_table(G.pagerank(spark, nodes, edges), path)
    return read_table(spark, path)


def detect_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from mentiongraph.operators.louvain import louvain

    nodes, pairs, store = _pairs(spark, source_dir)
    path = f"{store}/clusters/louvain"
    if not is_committed(spark, path):
        write_table(louvain(nodes, pairs), path)
    return read_table(spark, path)


def louvain_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of the graph in levels, equal from run to run."""
    from mentiongraph.operators.louvain import louvain_levels as levels

    nodes, pairs, store = _pairs(spark, source_dir)
    path = f"{store}/clusters/levels"
    if not is_committed(spark, path):
        write_table(levels(nodes, pairs), path)
    return read_table(spark, path)


def describe_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest clusters of the last level, told by their largest members."""
    levels = louvain_levels(spark, source_dir)
    last = levels.where(F.col("level") == levels.agg(F.max("level")).scalar())
    return G.describe_clusters(last.select("id", "cluster"), _graph(spark, source_dir)[0])


def cluster_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words typical of the wikis of each of the largest clusters."""
    from mentiongraph.operators.topics import cluster_topics as topics

    levels = louvain_levels(spark, source_dir)
    last = levels.where(F.col("level") == levels.agg(F.max("level")).scalar())
    return topics(last, wiki_graph(spark, source_dir).pages, G.cluster_shares(last, k=50))


def correct_missing_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing communities that links to missing ones probably meant."""
    from mentiongraph.operators.corrections import correct_missing_targets as correct

    return correct(build_wiki_refs_snapshot(spark, source_dir), latest_community_meta(spark, source_dir))


def related_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten communities that pages most typically mention along with each one."""
    from mentiongraph.operators.related import related_communities as related

    return related(build_wiki_refs_snapshot(spark, source_dir), latest_community_meta(spark, source_dir))


# The graph with one node per community, however its seed is spelled ---------------


def _caseless(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (``id``) and edges (``source, target, weight``)."""
    res = run_discovery(
        spark,
        *(read_input(spark, source_dir, name) for name in WIKI_INPUTS),
        default_store(spark, source_dir, "wiki_caseless", WIKI_INPUTS, rounds=ROUNDS),
        rounds=ROUNDS,
        caseless=True,
    )
    edges = G.graph_edges(res.refs, res.communities).groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    return G.graph_nodes(res.communities).select("id"), edges


def caseless_wiki_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted links between communities whose names ignore case."""
    return _caseless(spark, source_dir)[1]


def link_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many links lead from the most mentioned community to each other one."""
    return G.link_distances(*_caseless(spark, source_dir))


def link_bow_tie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The core of communities that reach each other by links, and how the others hang on it."""
    from mentiongraph.operators.bow_tie import bow_tie

    return bow_tie(*_caseless(spark, source_dir))
