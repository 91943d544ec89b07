"""Post graph jobs over an input folder.

Each function takes ``(spark, source_dir)`` and reads ``dump_lines`` (and,
where needed, ``user_ids``, ``community_ids`` or ``community_meta``) from
that folder. Mention reports derive the mention facts from the dump lines
in one narrow pass (decode, extract, explode) and aggregate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.operators import approx as A
from mentiongraph.operators import dictionaries as D
from mentiongraph.operators import posts as P
from mentiongraph.operators import trends as T
from mentiongraph.operators.graph import connected_components
from mentiongraph.operators.quality import constraint_violations as audit
from mentiongraph.operators.quality import invalid_names, longest_names
from mentiongraph.plans.post_ingest import IngestResult
from mentiongraph.plans.post_ingest import ingest_post_dumps as run_ingest
from mentiongraph.sources import dumps as S
from mentiongraph.sources.snapshots import latest_community_meta
from mentiongraph.sources.tables import default_store, is_committed, read_input, read_table, write_csv, write_table

POST_INPUTS = ("dump_lines", "user_ids", "community_ids")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "dump_lines")


def _mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.explode_mentions(S.normalize_posts(_lines(spark, source_dir)))


def post_ingest(spark: SparkSession, source_dir: str) -> IngestResult:
    """Run or reuse the post job over the inputs in ``source_dir``."""
    return run_ingest(
        spark,
        _lines(spark, source_dir),
        read_input(spark, source_dir, "user_ids"),
        read_input(spark, source_dir, "community_ids"),
        default_store(spark, source_dir, "posts", POST_INPUTS),
    )


# Decoding --------------------------------------------------------------------


def read_post_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.read_post_dumps(_lines(spark, source_dir))


def parse_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.parse_comments(_lines(spark, source_dir))


def parse_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.parse_submissions(_lines(spark, source_dir))


def rejected_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.rejected_records(_lines(spark, source_dir))


def normalize_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.normalize_posts(_lines(spark, source_dir))


def qualify_subreddit_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.qualify_subreddit_names(S.normalize_posts(_lines(spark, source_dir)))


def posts_with_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.posts_with_mentions(S.normalize_posts(_lines(spark, source_dir)))


def explode_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mentions(spark, source_dir)


# Dictionaries and facts -----------------------------------------------------------


def upsert_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return post_ingest(spark, source_dir).users


def upsert_community_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return post_ingest(spark, source_dir).communities


def new_dictionary_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.new_dictionary_entries(
        _mentions(spark, source_dir),
        read_input(spark, source_dir, "user_ids"),
        read_input(spark, source_dir, "community_ids"),
    )


def encode_known_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.encode_mentions(
        _mentions(spark, source_dir),
        read_input(spark, source_dir, "user_ids"),
        read_input(spark, source_dir, "community_ids"),
    )


def ingest_post_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return post_ingest(spark, source_dir).facts


def decode_post_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    res = post_ingest(spark, source_dir)
    return D.decode_post_refs(res.facts, res.users, res.communities)


def longest_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_names(post_ingest(spark, source_dir).users, k=1)


def invalid_community_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_names(post_ingest(spark, source_dir).communities)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from mentiongraph.plans.wiki_graph import wiki_graph

    wiki = wiki_graph(spark, source_dir)
    posts = post_ingest(spark, source_dir)
    return audit(
        communities=wiki.communities,
        pages=wiki.pages,
        users=posts.users,
        community_ids=posts.communities,
    )


# Mention reports ---------------------------------------------------------------


def post_mention_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.post_mention_edges(_mentions(spark, source_dir))


def monthly_target_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.monthly_target_mentions(_mentions(spark, source_dir))


def top_post_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.top_post_targets(_mentions(spark, source_dir))


def top_mentioned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.top_mentioned_users(_mentions(spark, source_dir))


def author_mention_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.author_mention_activity(P.posts_with_mentions(S.normalize_posts(_lines(spark, source_dir))))


def mention_kind_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.mention_kind_split(_mentions(spark, source_dir))


def post_mentions_of_unresolved(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.post_mentions_of_unresolved(
        _mentions(spark, source_dir), read_input(spark, source_dir, "community_meta")
    )


def daily_mention_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.daily_mention_counts(_mentions(spark, source_dir))


def ingest_report_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.ingest_report_by_file(S.decode_records(S.read_post_dumps(_lines(spark, source_dir))))


def late_records_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.late_records_by_file(S.normalize_posts(_lines(spark, source_dir)))


def approx_distinct_mentioners(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_mentioners(_mentions(spark, source_dir))


def approx_heavy_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_heavy_targets(_mentions(spark, source_dir))


def wiki_post_edge_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Community links seen in wiki pages against those seen in posts."""
    from mentiongraph.plans.wiki_graph import wiki_graph

    wiki = (
        wiki_graph(spark, source_dir)
        .refs.select(F.lower("subreddit_from").alias("source"), F.col("subreddit_to").alias("target"), "total")
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.sum("total").cast("bigint").alias("wiki_total"))
    )
    post = (
        _mentions(spark, source_dir)
        .where(F.col("subreddit_from").startswith("r/") & F.col("subreddit_to").startswith("r/"))
        .select(
            F.lower(F.substring("subreddit_from", 3, 1 << 30)).alias("source"),
            F.lower(F.substring("subreddit_to", 3, 1 << 30)).alias("target"),
        )
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).cast("bigint").alias("post_mentions"))
    )
    zero = F.lit(0).cast("bigint")
    return wiki.join(post, ["source", "target"], "full_outer").select(
        "source",
        "target",
        F.coalesce("wiki_total", zero).alias("wiki_total"),
        F.coalesce("post_mentions", zero).alias("post_mentions"),
    )


def unique_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unique_posts(S.decode_records(S.read_post_dumps(_lines(spark, source_dir))))


def monthly_edge_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.monthly_edge_growth(_mentions(spark, source_dir))


def trending_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.trending_communities(_mentions(spark, source_dir))


def monthly_author_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.monthly_author_moves(S.normalize_posts(_lines(spark, source_dir)))


def _graph(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the post graph, written once as CSV with a header."""
    store = default_store(spark, source_dir, "post_graph", ("dump_lines", "community_meta"))
    if not is_committed(spark, f"{store}/edges_csv"):
        meta = latest_community_meta(read_input(spark, source_dir, "community_meta"))
        tables = dict(zip(("nodes", "edges"), P.post_graph(_mentions(spark, source_dir), meta)))
        for name, table in tables.items():
            write_table(table, store, name)
            write_csv(read_table(spark, store, name), f"{store}/{name}_csv")
    return read_table(spark, store, "nodes"), read_table(spark, store, "edges")


def export_post_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mentions between resolved communities; nodes and edges are also CSV files."""
    return _graph(spark, source_dir)[1]


def post_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The connected components of the post graph."""
    nodes, edges = _graph(spark, source_dir)
    return connected_components(nodes, edges.select(F.col("source").alias("a"), F.col("target").alias("b")))
