"""Refreshing a stored graph, and building it without regard to case."""

from __future__ import annotations

import datetime

from mentiongraph.plans.discovery import discover_communities
from mentiongraph.plans.refresh import compare_refs, refresh_graph

META = "name string, over18 boolean, subscribers int, fetched_at timestamp_ntz"
PAGES = "subreddit string, name string, content string, fetched_at timestamp_ntz"


def _at(day):
    return datetime.datetime(2025, 7, day)


def _set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_refreshed_graph(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("Foo", False, 5, False, 1), ("bar", None, None, False, 1), ("lost", True, 7, False, 2)],
        "name string, nsfw boolean, subscribers int, disconnected boolean, round int",
    )
    pages = spark.createDataFrame([("Foo", "gone", " r/bar "), ("lost", "index", " r/bar ")], "subreddit string, name string, content string")
    meta = spark.createDataFrame([("foo", True, 6, _at(1)), ("foo", False, 9, _at(2))], META)
    newer = spark.createDataFrame([("FOO", "index", " r/x r/x", _at(1)), ("foo", "index", " r/x  r/x  r/foo ", _at(2)), ("bar", "index", " r/y ", _at(2))], PAGES)
    communities, new_pages, refs = refresh_graph(spark, stored, pages, meta, newer, f"{scratch_dir}/v1")
    assert _set(communities, *stored.columns) == {("Foo", False, 9, False, 1), ("bar", None, None, False, 1), ("lost", True, 7, False, 2)}
    assert _set(new_pages, "subreddit", "name") == {("Foo", "index"), ("lost", "index")}
    old = spark.createDataFrame([("Foo", "gone", "bar", 1), ("lost", "index", "bar", 1)], "subreddit_from string, name string, subreddit_to string, total long")
    assert _set(compare_refs(old, refs), "subreddit_from", "name", "subreddit_to", "old_total", "new_total") == {
        ("Foo", "gone", "bar", 1, 0), ("Foo", "index", "x", 0, 2), ("Foo", "index", "foo", 0, 1), ("lost", "index", "bar", 1, 1),
    }
    again = refresh_graph(spark, communities, new_pages, meta, newer, f"{scratch_dir}/v2")
    for before, after in zip((communities, new_pages, refs), again):
        assert _set(before, *before.columns) == _set(after, *before.columns)


def test_seeds_meet_mentions_in_another_case(spark, scratch_dir):
    seeds = spark.createDataFrame([(1, "Foo\t100"), (2, "foo\t200"), (3, "BAR\t100")], "line_no long, line string")
    meta = spark.createDataFrame([("Foo", False, 5, _at(1)), ("Bar", False, 5, _at(1))], META)
    pages = spark.createDataFrame([("Foo", "index", " r/foo  r/Bar ", _at(1))], PAGES)
    found = discover_communities(spark, seeds, meta, pages, scratch_dir, caseless=True)
    assert _set(found.communities, "name", "disconnected") == {("foo", False), ("bar", False)}
    assert _set(found.refs, "subreddit_from", "subreddit_to") == {("foo", "foo"), ("foo", "bar")}
