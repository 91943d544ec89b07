"""Post pipeline operators: mention lists, mention facts and post reports.

``explode_mentions`` gives one named fact per mention occurrence:
``is_submission, author, created_utc, subreddit_from, subreddit_to``. Facts
have no key; identical rows are legitimate and are never deduplicated.

Everything up to the facts is a narrow, per-row projection with no shuffle.
Reports aggregate with map-side partial aggregation, so hot sources
(a community holding a tenth of all lines) and hot authors (``[deleted]``,
bots) are pre-combined within each task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiongraph.functions.mentions import fold_case, post_mentions, qualify_name


def qualify_subreddit_names(posts: DataFrame) -> DataFrame:
    """Distinct raw ``subreddit`` values with their qualified source name."""
    return posts.select("subreddit").distinct().select("subreddit", qualify_name("subreddit").alias("qualified"))


def posts_with_mentions(posts: DataFrame) -> DataFrame:
    """Posts whose text mentions at least one ``r/`` or ``u/`` name."""
    return (
        posts.select(
            "path",
            "line_no",
            "is_submission",
            "author",
            "created_utc",
            qualify_name("subreddit").alias("subreddit_from"),
            post_mentions("text").alias("subreddits_to"),
        )
        .where(F.size("subreddits_to") > 0)
    )


def explode_mentions(posts: DataFrame) -> DataFrame:
    """One row per mention occurrence; self-mentions and repeats stay.

    Takes ``normalize_posts`` rows. The regex sits directly inside
    ``explode``, so the plan evaluates it once per post, and only for texts
    that hold one of the prefixes.
    """
    return posts.where(F.contains("text", F.lit("r/")) | F.contains("text", F.lit("u/"))).select(
        "is_submission",
        "author",
        "created_utc",
        qualify_name("subreddit").alias("subreddit_from"),
        F.explode(post_mentions("text")).alias("subreddit_to"),
    )


def post_mention_edges(mentions: DataFrame) -> DataFrame:
    """Weighted edges of the post graph per exact (source, target)."""
    return mentions.groupBy("subreddit_from", "subreddit_to").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.count_distinct("author").cast("bigint").alias("authors"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86400)).cast("int"))


def _utc_month(ts: str) -> F.Column:
    return F.date_format(utc_day(ts), "yyyy-MM")


def monthly_target_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions per lower-cased target and UTC month of creation."""
    return mentions.groupBy(
        F.lower("subreddit_to").alias("target"), _utc_month("created_utc").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.count_if("is_submission").cast("bigint").alias("submissions"),
    )


def top_post_targets(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Communities most mentioned by other communities (case-insensitive)."""
    rows = mentions.where(F.col("subreddit_to").startswith("r/")).select(
        F.lower("subreddit_to").alias("target"), F.lower("subreddit_from").alias("source")
    )
    agg = (
        rows.where(F.col("source") != F.col("target"))
        .groupBy("target")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("mentions"),
            F.count_distinct("source").cast("bigint").alias("sources"),
        )
    )
    return agg.orderBy(F.col("mentions").desc(), F.col("target").asc()).limit(k)


def top_mentioned_users(mentions: DataFrame, k: int = 10) -> DataFrame:
    agg = (
        mentions.where(F.col("subreddit_to").startswith("u/"))
        .groupBy("subreddit_to")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("mentions"),
            F.count_distinct("author").cast("bigint").alias("authors"),
        )
    )
    return agg.orderBy(F.col("mentions").desc(), F.col("subreddit_to").asc()).limit(k)


def author_mention_activity(posts_mentioning: DataFrame) -> DataFrame:
    """Per author: posts with mentions, mention count, distinct targets and
    sources, first and last post time.

    Takes ``posts_with_mentions`` rows; the mention rows are exploded from
    them in the same pass.
    """
    per_post = posts_mentioning.select(
        "author",
        "created_utc",
        "subreddit_from",
        F.size("subreddits_to").alias("_n"),
        "subreddits_to",
    )
    posts = per_post.groupBy("author").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum("_n").cast("bigint").alias("mentions"),
        F.count_distinct("subreddit_from").cast("bigint").alias("sources"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
    )
    targets = (
        per_post.select("author", F.explode("subreddits_to").alias("t"))
        .groupBy("author")
        .agg(F.count_distinct("t").cast("bigint").alias("targets"))
    )
    return posts.join(targets, "author").select(
        "author", "posts", "mentions", "targets", "sources", "first_utc", "last_utc"
    )


def mention_kind_split(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("subreddit_from").agg(
        F.count_if("is_submission").cast("bigint").alias("from_submissions"),
        F.count_if(~F.col("is_submission")).cast("bigint").alias("from_comments"),
        F.count_if(F.col("subreddit_to") == F.col("subreddit_from")).cast("bigint").alias("self_mentions"),
    )


def post_mentions_of_unresolved(mentions: DataFrame, meta: DataFrame) -> DataFrame:
    """Mentioned communities that no metadata row resolves (case-insensitive)."""
    keys = meta.select(F.lower("name").alias("name")).distinct()
    rows = mentions.where(F.col("subreddit_to").startswith("r/")).select(
        F.lower(F.substring("subreddit_to", 3, 1 << 30)).alias("name"), "author", "subreddit_to"
    )
    return (
        rows.join(keys, "name", "left_anti")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("mentions"),
            F.count_distinct("author").cast("bigint").alias("authors"),
            F.count_distinct("subreddit_to").cast("bigint").alias("spellings"),
        )
    )


def daily_mention_counts(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(utc_day("created_utc").alias("day"), "is_submission").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.count_distinct("author").cast("bigint").alias("authors"),
        F.count_distinct("subreddit_to").cast("bigint").alias("targets"),
    )


def ingest_report_by_file(decoded: DataFrame) -> DataFrame:
    """Per file: lines, blank, valid, rejected, posts with mentions, mentions.

    Takes ``decode_records`` rows, so every figure comes from one pass over
    the lines and one grouped aggregate.
    """
    valid = F.col("valid")
    n = F.when(valid & F.col("text").isNotNull(), F.size(post_mentions("text"))).otherwise(F.lit(0))
    return (
        decoded.select("path", "blank", valid.alias("_valid"), F.col("reason").isNotNull().alias("_rej"), n.alias("_n"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if("blank").cast("bigint").alias("blank"),
            F.count_if("_valid").cast("bigint").alias("valid"),
            F.count_if(F.col("_rej") & ~F.col("blank")).cast("bigint").alias("rejected"),
            F.count_if(F.col("_n") > 0).cast("bigint").alias("posts_with_mentions"),
            F.sum("_n").cast("bigint").alias("mentions"),
        )
    )


def late_records_by_file(posts: DataFrame) -> DataFrame:
    """Records created in a month earlier than their file's month."""
    file_month = F.regexp_extract("path", r"R[CS]_([0-9]{4}-[0-9]{2})", 1)
    # Epoch second at which the file's UTC month starts (date arithmetic only,
    # so the session time zone plays no part).
    month_start = F.unix_date(F.try_to_date(F.concat(file_month, F.lit("-01")), "yyyy-MM-dd")).cast("bigint") * 86400
    rows = posts.select(
        "path",
        month_start.alias("_start"),
        F.col("created_utc").cast("bigint").alias("_sec"),
    )
    late = F.col("_sec") < F.col("_start")
    lag_days = F.floor((F.col("_start") - F.col("_sec")) / F.lit(86400)).cast("int")
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("valid"),
        F.count_if(late).cast("bigint").alias("late"),
        F.max(F.when(late, lag_days)).alias("max_lag_days"),
    )


def unique_posts(decoded: DataFrame) -> DataFrame:
    """One copy of each valid post, with the number of its ``copies``.

    Takes ``decode_records`` rows. Copies agree in kind and ``id``; the one in the
    greatest path and line stays. Posts whose ``id`` is absent, repeated or no
    string are all kept, with a null ``id``.
    """
    record = F.from_json("value", "id VARIANT", {"allowSingleQuotes": "false"})["id"]
    once = F.size(F.filter(F.json_object_keys("value"), lambda k: k == "id")) == 1
    name = F.when(once & (F.schema_of_variant(record) == "STRING"), F.variant_get(record, "$", "string"))
    values = ("author", "created_utc", "subreddit", "text")
    posts = decoded.where("valid").select("path", "line_no", "is_submission", name.alias("id"), *values)
    last = F.max(F.struct("path", "line_no", *values)).alias("last")
    kept = posts.where("id IS NOT NULL").groupBy("is_submission", "id").agg(last, F.count(F.lit(1)).alias("copies"))
    columns = ["path", "line_no", "is_submission", "id", *values, "copies"]
    return kept.select("is_submission", "id", "last.*", "copies").select(*columns).union(
        posts.where("id IS NULL").withColumn("copies", F.lit(1).cast("bigint")).select(*columns)
    )


def monthly_edge_growth(mentions: DataFrame) -> DataFrame:
    """``month, new_edges, total_edges``: pairs of names first seen in each month.

    An edge carries its months, of which there are few, so one shuffle of the
    edges tells both the months with mentions and the first one of each edge.
    """
    edges = mentions.groupBy("subreddit_from", "subreddit_to").agg(F.collect_set(_utc_month("created_utc")).alias("months"))
    seen = edges.select(F.explode("months").alias("month"), F.array_min("months").alias("first"))
    months = seen.groupBy("month").agg(F.count_if(F.col("month") == F.col("first")).alias("new_edges"))
    return months.select("month", "new_edges", F.sum("new_edges").over(Window.orderBy("month")).alias("total_edges"))


def post_graph(mentions: DataFrame, meta_latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the graph that posts draw between communities.

    Nodes (``id, size, subscribers, nsfw``) have metadata and a mention to or from
    another name. Edges (``source, target, weight``) count mentions between nodes,
    those of a node itself included. Names are lower-case, without ``r/``.
    """
    name = lambda c: fold_case(F.substring(c, 3, 1 << 30))
    links = (
        mentions.where(F.col("subreddit_from").startswith("r/") & F.col("subreddit_to").startswith("r/"))
        .groupBy(name("subreddit_from").alias("source"), name("subreddit_to").alias("target"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    ends = links.where("source != target").select(F.explode(F.array("source", "target")).alias("key"))
    nodes = meta_latest.join(ends, "key", "left_semi").select(
        F.col("key").alias("id"), F.col("subscribers").alias("size"), "subscribers", F.col("over18").alias("nsfw")
    )
    edges = links
    for side in ("source", "target"):
        edges = edges.join(nodes.select(F.col("id").alias(side)), side, "left_semi")
    return nodes, edges.select("source", "target", "weight")
