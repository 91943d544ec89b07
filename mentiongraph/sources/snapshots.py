"""Current state of the metadata and page snapshots.

Both snapshots may hold several fetches of the same community or page, and
exact repeats. Each reduces to one row per key with the latest fetch; ties go
to the greatest display spelling in binary order. The reduction is a single
grouped aggregate with map-side partial aggregation, so a community fetched
thousands of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.functions.mentions import fold_case

STYLESHEET = "config/stylesheet"


def as_utc_timestamp(c: str) -> F.Column:
    """A UTC wall-clock time (``TIMESTAMP_NTZ``, as the snapshots store it)
    as a ``TIMESTAMP`` instant, whatever the session time zone.

    The cast reads the wall clock in the session zone; ``from_utc_timestamp``
    then moves it so that the same wall clock is read in UTC.
    """
    return F.from_utc_timestamp(F.col(c).cast("timestamp"), F.current_timezone())


def latest_community_meta(meta: DataFrame) -> DataFrame:
    """One row per ``lower(name)``: ``key, name, over18, subscribers, fetched_at``.

    A name resolves when its lower-cased form is a ``key`` here.
    """
    latest = F.max(F.struct("fetched_at", "name", "over18", "subscribers")).alias("m")
    return (
        meta.groupBy(fold_case("name").alias("key"))
        .agg(latest)
        .select(
            "key",
            F.col("m.name").alias("name"),
            F.col("m.over18").alias("over18"),
            F.col("m.subscribers").cast("int").alias("subscribers"),
            as_utc_timestamp("m.fetched_at").alias("fetched_at"),
        )
    )


def latest_wiki_pages(pages: DataFrame) -> DataFrame:
    """One row per ``(lower(subreddit), name)``: ``owner, subreddit, name,
    content, fetched_at``. Stylesheets are kept here."""
    latest = F.max(F.struct("fetched_at", "subreddit", "content")).alias("m")
    return (
        pages.groupBy(fold_case("subreddit").alias("owner"), F.col("name"))
        .agg(latest)
        .select(
            "owner",
            F.col("m.subreddit").alias("subreddit"),
            "name",
            F.col("m.content").alias("content"),
            as_utc_timestamp("m.fetched_at").alias("fetched_at"),
        )
    )


def drop_pages(pages: DataFrame, names: tuple[str, ...] = (STYLESHEET,)) -> DataFrame:
    """Skip pages by exact name; other ``config/`` pages stay."""
    return pages.where(~F.col("name").isin(*names))
