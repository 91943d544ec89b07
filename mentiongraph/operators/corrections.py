"""Which existing community a link to a missing one probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentiongraph.sources.tables import IterationStore


def _one_less(word: Column) -> Column:
    """All strings that leave out one character of ``word``."""
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _shortened(one_from: int, two_from: int) -> Column:
    """``plain`` itself; with one or two characters less if it has at least so many."""
    plain = F.col("plain")
    one = _one_less(plain)
    two = F.array_distinct(F.flatten(F.transform(one, _one_less)))
    less = F.when(F.length(plain) >= two_from, F.concat(one, two)).when(F.length(plain) >= one_from, one)
    return F.explode(F.array_distinct(F.concat(F.array(plain), F.coalesce(less, F.array().cast("array<string>"))))).alias("short")


def correct_missing_targets(refs: DataFrame, meta_latest: DataFrame) -> DataFrame:
    """``name, mentions, suggestion, distance`` for each mentioned name without metadata.

    Names are compared without hyphens and underscores. The suggestion is the
    name the fewest characters away: at most two, and less than a quarter of the
    missing name. Ties go to the most subscribers, then to the smallest name.

    Names at most two edits apart become equal when up to two characters are
    left out of each. They meet on what is left, so none is missed and the work
    grows with the number of names, not of pairs.
    """
    store = IterationStore(refs.sparkSession, "corrections")
    totals = refs.groupBy(F.col("subreddit_to").alias("name")).agg(F.sum("total").alias("mentions"))
    plain = F.regexp_replace("name", "[-_]", "").alias("plain")
    missing = store.save(
        totals.join(meta_latest.select(F.col("key").alias("name")).hint("merge"), "name", "left_anti").select("name", "mentions", plain)
    )
    # One edit needs five characters and two need nine; the other name may lack as many.
    wrong = missing.select("name", "plain", _shortened(5, 9))
    known = meta_latest.select(F.col("key").alias("name"), "subscribers").select("name", "subscribers", plain)
    known = known.where(F.length("plain") <= missing.agg(F.max(F.length("plain"))).scalar() + 2)
    known = known.select(F.col("name").alias("key"), "subscribers", F.col("plain").alias("other"), _shortened(4, 7))
    distance = F.levenshtein("plain", "other")
    # A name has up to 200 shortened forms: far more than its file size tells, so no side is broadcast.
    near = wrong.join(known.hint("merge"), "short").withColumn("distance", distance)
    near = near.where((F.col("distance") <= 2) & (F.col("distance") * 4 < F.length("plain")))
    rank = F.struct("distance", F.col("subscribers").isNull().alias("unknown"), (-F.col("subscribers").cast("long")).alias("fewer"), "key")
    best = near.groupBy("name").agg(F.min(rank).alias("best"))
    return missing.join(best.hint("merge"), "name", "left").select("name", "mentions", F.col("best.key").alias("suggestion"), "best.distance")
