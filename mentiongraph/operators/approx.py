"""Approximate reports for very large mention tables.

* Distinct mentioners per target use HyperLogLog++ sketches (``rsd`` 1%) for
  targets with many mentions, so one mentioned by millions of authors costs no
  more than its sketch. A sketch takes about 13 KB, so targets with few mentions
  are cheaper to count exactly. So are those whose estimate is small, because
  HyperLogLog's small-range estimate is not exact.
* Heavy targets use a grouped count with map-side partial aggregation; the
  shuffle carries at most one row per target per task, and the threshold is
  a scalar subquery over the total.
* Out-degree quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.sources.tables import IterationStore

# Estimates below this are recounted exactly. With a 1% relative standard
# deviation an estimate of 150 or more is far above a true count below 100.
EXACT_BELOW = 150
# Targets with fewer mentions need less memory without a sketch.
SKETCH_FROM = 2000


def approx_distinct_mentioners(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``target, authors`` for every ``r/`` target (lower-cased)."""
    store = IterationStore(mentions.sparkSession, "mentioners")
    rows = mentions.where(F.col("subreddit_to").startswith("r/"))
    rows = store.save(rows.select(F.lower("subreddit_to").alias("target"), "author"))
    often = rows.groupBy("target").count().where(F.col("count") >= SKETCH_FROM).select("target")
    # At most one target for every SKETCH_FROM mentions, so both broadcasts are small.
    sketches = rows.join(F.broadcast(often), "target", "left_semi").groupBy("target")
    sketches = sketches.agg(F.approx_count_distinct("author", rsd).cast("bigint").alias("authors"))
    sketches = store.save(sketches.where(F.col("authors") >= EXACT_BELOW))
    others = rows.join(F.broadcast(sketches.select("target")), "target", "left_anti")
    return sketches.unionByName(others.groupBy("target").agg(F.count_distinct("author").alias("authors")))


def approx_heavy_targets(mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets taking at least ``share`` of all mentions: ``target, mentions``."""
    total = mentions.agg(F.count(F.lit(1))).scalar()
    counts = mentions.groupBy(F.lower("subreddit_to").alias("target")).agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions")
    )
    return counts.where(F.col("mentions") >= F.lit(share) * total)


QUANTILES = (0.5, 0.9, 0.99)


def out_degree_quantiles(refs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``q, degree`` for q in 0.5, 0.9, 0.99 (approximate) and 1.0 (exact max)."""
    deg = refs.groupBy("subreddit_from").agg(F.count_distinct("subreddit_to").alias("d"))
    row = deg.agg(
        F.percentile_approx("d", list(QUANTILES), accuracy).alias("qs"),
        F.max("d").alias("mx"),
    )
    pairs = [F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("degree")) for i, q in enumerate(QUANTILES)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("degree")))
    return (
        row.where(F.col("mx").isNotNull())
        .select(F.explode(F.array(*pairs)).alias("p"))
        .select(F.col("p.q").cast("double").alias("q"), F.col("p.degree").cast("bigint").alias("degree"))
    )
