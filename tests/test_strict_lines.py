"""A dump line is valid only if it is exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import functions as F

from mentiongraph.functions.mentions import has_invalid_tail
from mentiongraph.operators.posts import explode_mentions
from mentiongraph.sources.dumps import parse_comments, rejected_records

GOOD = '{"created_utc":1735700000,"subreddit":"a","author":"b","body":"it\'s [x] {y}"}'


def test_only_single_objects_are_valid(spark):
    # Deliberately corrupted lines, made up for the test.
    bad = [GOOD + " junk", GOOD + ",", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", GOOD + "}", GOOD.replace("it's", "its").replace('"', "'")]
    lines = [GOOD, f"  {GOOD}\t", *bad]
    df = spark.createDataFrame([("comments/RC_2025-01_000.zst", i, v) for i, v in enumerate(lines)], "path string, line_no long, value string")
    assert sorted(r.line_no for r in parse_comments(df).collect()) == [0, 1]
    rejected = rejected_records(df).collect()
    assert sorted(r.line_no for r in rejected) == list(range(2, len(lines)))
    assert all(r.reason for r in rejected)


def test_names_with_a_line_break_are_invalid(spark):
    df = spark.createDataFrame([("r/foo",), ("r/foo\n",), ("r/a b",), ("u/",)], "name string")
    assert [r[0] for r in df.select(has_invalid_tail(F.col("name"))).collect()] == [False, True, True, False]


def test_only_white_space_may_follow_a_flat_object(spark):
    flat = '{"created_utc":1735700000,"subreddit":"a","author":"b","body":"c"}'
    # Deliberately corrupted lines, made up for the test.
    bad = [flat + end for end in ("\f", "\v", "\u2028", "\u00a0", " 1", "]", "{")] + ["[" + flat, "1" + flat, flat[:-1]]
    lines = [flat, f" \t{flat} \r\n", *bad]
    df = spark.createDataFrame([("comments/RC_2025-01_000.zst", i, v) for i, v in enumerate(lines)], "path string, line_no long, value string")
    assert sorted(r.line_no for r in parse_comments(df).collect()) == [0, 1]
    assert sorted(r.line_no for r in rejected_records(df).collect()) == list(range(2, len(lines)))


def test_texts_without_a_mention_prefix_are_not_searched(spark):
    posts = spark.createDataFrame(
        [(False, "x", 1, "a", text) for text in ("plain", "r/b u/c", "R/b", None)],
        "is_submission boolean, author string, created_utc int, subreddit string, text string",
    )
    mentions = explode_mentions(posts)
    assert [r.subreddit_to for r in mentions.collect()] == ["r/b", "u/c"]
    plan = mentions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(") < plan.index("Contains(text")
