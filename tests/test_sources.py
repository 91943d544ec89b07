"""Seed lists that must fail, posts with mentions, and the longest names."""

from __future__ import annotations

import pytest

from mentiongraph.operators.posts import posts_with_mentions
from mentiongraph.operators.quality import longest_names
from mentiongraph.sources.seeds import SeedListError, load_seed_list


def _seeds(spark, lines):
    return load_seed_list(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string"))


def test_seed_list(spark):
    rows = _seeds(spark, ["a\t100", "small\t99", "small\t3", "B\t5000"]).collect()
    assert sorted(tuple(r) for r in rows) == [("B", None, None, None), ("a", None, None, None)]


@pytest.mark.parametrize(
    ("lines", "message"),
    [(["a\t100", "b"], "line 2"), (["a\t100", "b\tmany"], "line 2"), (["a\t1\t2"], "line 1"), (["a\t100", "a\t200"], "'a' is kept twice")],
)
def test_a_bad_line_or_repeated_name_fails_the_load(spark, lines, message):
    with pytest.raises(SeedListError, match=message):
        _seeds(spark, lines)


def test_posts_with_mentions(spark):
    posts = [("f", 1, False, "x", 5, "a", "r/b, u/c and r/b"), ("f", 2, False, "x", 5, "a", "none"), ("g", 1, True, "y", 6, "u_me", "r/a"), ("g", 2, True, "y", 6, "a", None)]
    frame = spark.createDataFrame(posts, "path string, line_no long, is_submission boolean, author string, created_utc int, subreddit string, text string")
    got = {(r.path, r.line_no): (r.subreddit_from, r.subreddits_to) for r in posts_with_mentions(frame).collect()}
    assert got == {("f", 1): ("r/a", ["r/b", "u/c", "r/b"]), ("g", 1): ("u/me", ["r/a"])}


def test_longest_names(spark):
    users = spark.createDataFrame([("ab", 1), ("éèê", 2), ("abc", 3), ("abcd", 4)], "name string, id long")
    assert [r.name for r in longest_names(users, k=2).collect()] == ["abcd", "abc"]
