"""Breadth-first discovery of the wiki graph.

Round 1 resolves every seed against the metadata snapshot and collects its
pages. Each later round registers the frontier (reference targets that are not
yet registered), resolves it and collects its pages. References are counted
only on the pages a round collected: targets of earlier pages were all
registered by then, so the frontier of round ``r`` is exactly the targets of
round ``r``'s pages minus every registered name. Finally the disconnected flag
is computed over all registered names and all references.

Every round writes its tables under ``<store>/round_<r>/`` (communities,
pages, refs, unresolved, then frontier last). A round whose frontier is
committed is finished; a rerun skips it, so a stopped job resumes at the first
unfinished round and a finished job is reused as is. Reading each round back
from storage also cuts the lineage, so a lost executor only recomputes the
current round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.functions.mentions import fold_case
from mentiongraph.operators.wiki import (
    build_wiki_refs,
    collect_pages,
    flag_disconnected,
    frontier,
    resolve_communities,
    unresolved_communities,
)
from mentiongraph.sources.seeds import load_seed_list
from mentiongraph.sources.snapshots import drop_pages, latest_community_meta, latest_wiki_pages
from mentiongraph.sources.tables import is_committed, read_table, write_table

# Keeps page texts smaller than the default codec does.
TEXT_CODEC = "zstd"
COMMUNITY_COLUMNS = ["name", "nsfw", "subscribers", "disconnected", "round"]


@dataclass
class DiscoveryResult:
    """The three tables of a discovery run and how many rounds ran."""

    communities: DataFrame
    pages: DataFrame
    refs: DataFrame
    rounds_run: int
    store: str

    def round_table(self, spark: SparkSession, r: int, table: str) -> DataFrame:
        return read_table(spark, f"{self.store}/round_{r}", table)


def _round_dir(store: str, r: int) -> str:
    return f"{store}/round_{r}"


def stage_snapshots(
    spark: SparkSession, meta: DataFrame, wiki_pages: DataFrame, store: str
) -> tuple[DataFrame, DataFrame]:
    """Write the current metadata and page snapshots once per store.

    Every round joins against them; materialising avoids reducing the full
    page history again in each round. Stylesheets, which no round collects, are
    left out before their texts are shuffled.
    """
    meta_path = f"{store}/snapshot/meta_latest"
    pages_path = f"{store}/snapshot/pages_latest"
    if not is_committed(spark, meta_path):
        write_table(latest_community_meta(meta), meta_path)
    if not is_committed(spark, pages_path):
        write_table(latest_wiki_pages(drop_pages(wiki_pages)), pages_path, compression=TEXT_CODEC)
    return read_table(spark, meta_path), read_table(spark, pages_path)


def stage_seeds(spark: SparkSession, seed_lines: DataFrame, store: str, min_size: int = 100, caseless: bool = False) -> DataFrame:
    """Validate and write the seed communities (all or nothing).

    With ``caseless`` names are lower-cased once they are valid, and names that
    become equal are one community.
    """
    path = f"{store}/seeds"
    if not is_committed(spark, path):
        seeds = load_seed_list(seed_lines, min_size)
        if caseless:
            seeds = seeds.withColumn("name", fold_case("name")).dropDuplicates(["name"])
        write_table(seeds, path)
    return read_table(spark, path)


def crawl_round(
    spark: SparkSession,
    store: str,
    r: int,
    names: DataFrame,
    registered_before: DataFrame | None,
    meta_latest: DataFrame,
    pages_latest: DataFrame,
) -> None:
    """Run one crawl round and write its tables.

    ``names`` are the names registered in this round; ``registered_before``
    the names of all earlier rounds (None in round 1).
    """
    out = _round_dir(store, r)
    registered = names.select(
        "name",
        F.lit(None).cast("boolean").alias("nsfw"),
        F.lit(None).cast("int").alias("subscribers"),
        F.lit(None).cast("boolean").alias("disconnected"),
    )
    write_table(resolve_communities(registered, meta_latest), out, "communities")
    communities = read_table(spark, out, "communities")
    write_table(unresolved_communities(communities.select("name"), meta_latest), out, "unresolved")
    write_table(collect_pages(communities, meta_latest, pages_latest), out, "pages", compression=TEXT_CODEC)
    write_table(build_wiki_refs(read_table(spark, out, "pages")), out, "refs")
    all_names = communities.select("name")
    if registered_before is not None:
        all_names = registered_before.select("name").unionByName(all_names)
    write_table(frontier(read_table(spark, out, "refs"), all_names), out, "frontier")


def discover_communities(
    spark: SparkSession,
    seed_lines: DataFrame,
    meta: DataFrame,
    wiki_pages: DataFrame,
    store: str,
    rounds: int = 3,
    min_size: int = 100,
    caseless: bool = False,
) -> DiscoveryResult:
    """Run (or resume) discovery and return its communities, pages and refs.

    ``communities`` has ``name, nsfw, subscribers, disconnected, round``;
    ``pages`` has ``subreddit, name, content``; ``refs`` has
    ``subreddit_from, name, subreddit_to, total``. ``caseless`` as in
    :func:`stage_seeds`: mentions are lower-case, so seeds then meet their own.
    """
    seeds = stage_seeds(spark, seed_lines, store, min_size, caseless)
    meta_latest, pages_latest = stage_snapshots(spark, meta, wiki_pages, store)

    ran = 0
    for r in range(1, rounds + 1):
        out = _round_dir(store, r)
        if not is_committed(spark, f"{out}/frontier"):
            if r == 1:
                names, before = seeds.select("name"), None
            else:
                prev = _round_dir(store, r - 1)
                names = read_table(spark, prev, "frontier")
                before = spark.read.parquet(
                    *[f"{_round_dir(store, k)}/communities" for k in range(1, r)]
                )
            crawl_round(spark, store, r, names, before, meta_latest, pages_latest)
        ran = r
        if r < rounds and read_table(spark, out, "frontier").isEmpty():
            break

    final = f"{store}/final_{ran}"
    if not is_committed(spark, f"{final}/communities"):
        refs = _union_rounds(spark, store, ran, "refs")
        communities = _union_rounds(spark, store, ran, "communities", with_round=True)
        write_table(
            flag_disconnected(communities, refs).select(*COMMUNITY_COLUMNS),
            final,
            "communities",
        )
    return DiscoveryResult(
        communities=read_table(spark, final, "communities"),
        pages=_union_rounds(spark, store, ran, "pages"),
        refs=_union_rounds(spark, store, ran, "refs"),
        rounds_run=ran,
        store=store,
    )


def _union_rounds(
    spark: SparkSession, store: str, ran: int, table: str, with_round: bool = False
) -> DataFrame:
    parts = []
    for r in range(1, ran + 1):
        df = read_table(spark, _round_dir(store, r), table)
        if with_round:
            df = df.withColumn("round", F.lit(r))
        parts.append(df)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def round_stats(spark: SparkSession, result: DiscoveryResult) -> DataFrame:
    """Per round: names registered, resolved, pages stored, next frontier size.

    The stored round tables are tagged and unioned, then one grouped sum
    produces all rows.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = []
    for r in range(1, result.rounds_run + 1):
        out = _round_dir(result.store, r)
        rnd = F.lit(r).alias("round")
        parts.append(
            read_table(spark, out, "communities").select(
                rnd,
                one.alias("registered"),
                F.col("nsfw").isNotNull().cast("bigint").alias("resolved"),
                zero.alias("pages"),
                zero.alias("frontier"),
            )
        )
        parts.append(
            read_table(spark, out, "pages").select(
                rnd, zero.alias("registered"), zero.alias("resolved"), one.alias("pages"), zero.alias("frontier")
            )
        )
        parts.append(
            read_table(spark, out, "frontier").select(
                rnd, zero.alias("registered"), zero.alias("resolved"), zero.alias("pages"), one.alias("frontier")
            )
        )
    tagged = parts[0]
    for df in parts[1:]:
        tagged = tagged.unionByName(df)
    return tagged.groupBy("round").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("registered", "resolved", "pages", "frontier")]
    )
