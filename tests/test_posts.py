"""Post decoding, mention extraction and post reports against plain Python."""

from __future__ import annotations

import collections
import datetime
import json

import pytest
from pyspark.sql import functions as F

from mentiongraph.operators import posts as P
from mentiongraph.sources import dumps as S
from tests import brute
from tests.conftest import data_dir

# Made-up dump lines for the test, including malformed ones.
ODD_LINES = [
    ("comments/RC_2025-01.zst", 1, '{"created_utc": 1735689600, "subreddit": "a", "author": "x", "body": "see r/b and u/c"}'),
    ("comments/RC_2025-01.zst", 2, ""),
    ("comments/RC_2025-01.zst", 3, "   "),
    ("comments/RC_2025-01.zst", 4, '{"created_utc": "1735689600", "subreddit": "a", "author": "x", "body": "r/q"}'),
    ("comments/RC_2025-01.zst", 5, '{"created_utc": 1.5, "subreddit": "a", "author": "x", "body": "r/q"}'),
    ("comments/RC_2025-01.zst", 6, '{"created_utc": 1, "subreddit": "a", "author": "x", "author": "y", "body": "r/q"}'),
    ("comments/RC_2025-01.zst", 7, '{"created_utc": 1, "subreddit": "a", "author": 5, "body": "r/q"}'),
    ("comments/RC_2025-01.zst", 8, '{"created_utc": 1, "subreddit": "a", "author": "x"}'),
    ("comments/RC_2025-01.zst", 9, '{"created_utc": 1, "subreddit": "a", "author": "x", "body": null}'),
    ("comments/RC_2025-01.zst", 10, '{"created_utc": 1, "subreddit": "a", "author": "x", "body": "cut'),
    ("comments/RC_2025-01.zst", 11, '[1, 2]'),
    ("comments/RC_2025-01.zst", 12, '{"created_utc": 99999999999, "subreddit": "a", "author": "x", "body": "r/q"}'),
    ("comments/RC_2025-01.zst", 13, '{"created_utc": 5, "subreddit": "u_me", "author": "x", "body": "r/a r/a ur/no r/toolongnameforamention123 r/ok."}'),
    ("submissions/RS_2025-01.zst", 1, '{"created_utc": 7, "subreddit": "S", "author": "z"}'),
    ("submissions/RS_2025-01.zst", 2, '{"created_utc": 8, "subreddit": "S", "author": "z", "selftext": null, "extra": [1]}'),
    ("submissions/RS_2025-01.zst", 3, '{"created_utc": 9, "subreddit": "S", "author": "z", "selftext": "hi u/Bob"}'),
    ("submissions/RS_2025-01.zst", 4, '{"created_utc": 9, "subreddit": "S", "author": "z", "selftext": 3}'),
    ("submissions/nested/RS_2025-01.zst", 1, '{"created_utc": 9, "subreddit": "S", "author": "z", "selftext": "r/n"}'),
    ("other/RS_2025-01.zst", 1, '{"created_utc": 9, "subreddit": "S", "author": "z", "selftext": "r/n"}'),
]


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def _expected_split(rows):
    valid, rejected = set(), set()
    for path, line_no, value in rows:
        if not (path.startswith("comments/") or path.startswith("submissions/")) or path.count("/") != 1:
            continue
        got = brute.decode(path, value)
        if got is None:
            continue
        (valid if got[1] is None else rejected).add((path, line_no))
    return valid, rejected


def _check_split(spark, rows):
    lines = _lines_df(spark, rows)
    valid, rejected = _expected_split(rows)
    got_valid = {(r.path, r.line_no) for r in S.normalize_posts(lines).select("path", "line_no").collect()}
    got_rejected = {(r.path, r.line_no) for r in S.rejected_records(lines).select("path", "line_no").collect()}
    assert got_valid == valid
    assert got_rejected == rejected


def test_decoding_odd_lines(spark):
    _check_split(spark, ODD_LINES)


def test_mentions_odd_lines(spark):
    got = collections.Counter(tuple(r) for r in P.explode_mentions(S.normalize_posts(_lines_df(spark, ODD_LINES))).collect())
    assert got == collections.Counter(brute.mentions(ODD_LINES))
    assert got[(False, "x", 5, "u/me", "r/a")] == 2


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump_rows(request, spark):
    folder = data_dir(request.param)
    return [tuple(r) for r in spark.read.parquet(f"{folder}/dump_lines.parquet").collect()]


def test_decoding_matches_python(spark, dump_rows):
    _check_split(spark, dump_rows)


def test_mentions_match_python(spark, dump_rows):
    got = collections.Counter(
        tuple(r) for r in P.explode_mentions(S.normalize_posts(_lines_df(spark, dump_rows))).collect()
    )
    assert got == collections.Counter(brute.mentions(dump_rows))


def test_edges_and_daily_counts(spark, dump_rows):
    facts = brute.mentions(dump_rows)
    mentions = P.explode_mentions(S.normalize_posts(_lines_df(spark, dump_rows)))

    edges = collections.defaultdict(lambda: [0, set(), None, None])
    daily = collections.defaultdict(lambda: [0, set(), set()])
    for is_sub, author, ts, src, dst in facts:
        e = edges[(src, dst)]
        e[0] += 1
        e[1].add(author)
        e[2] = ts if e[2] is None else min(e[2], ts)
        e[3] = ts if e[3] is None else max(e[3], ts)
        d = daily[(datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // 86400), is_sub)]
        d[0] += 1
        d[1].add(author)
        d[2].add(dst)
    want_edges = {(s, t, n, len(a), lo, hi) for (s, t), (n, a, lo, hi) in edges.items()}
    want_daily = {(day, k, n, len(a), len(t)) for (day, k), (n, a, t) in daily.items()}
    assert {tuple(r) for r in P.post_mention_edges(mentions).collect()} == want_edges
    assert {tuple(r) for r in P.daily_mention_counts(mentions).collect()} == want_daily


def test_day_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(86399,), (86400,), (-1,)], "created_utc int")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r[0] for r in df.select(P.utc_day("created_utc")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [datetime.date(1970, 1, 1), datetime.date(1970, 1, 2), datetime.date(1969, 12, 31)]


def test_mentions_plan_has_no_shuffle_and_no_python(spark):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    plan = P.explode_mentions(S.normalize_posts(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def _record(**fields):
    return json.dumps({"created_utc": 1, "subreddit": "a", "author": "x", "body": "t", **fields})


def test_unique_posts(spark):
    # Made-up records; ids are absent, repeated or numbers in some of them.
    rows = [
        ("comments/b", 1, _record(id="p", body="old")), ("comments/b", 9, _record(id="p", body="new")), ("comments/a", 12, _record(id="p")),
        ("submissions/z", 1, _record(id="p")), ("comments/b", 2, _record(id="P")), ("comments/b", 3, _record()), ("comments/b", 4, _record(id=5)),
        ("comments/b", 5, _record(id="q")[:-1] + ', "id": "q"}'), ("comments/b", 6, _record(id=None)), ("comments/b", 7, "{}"), ("comments/b", 8, _record(id="\u00e9")),
        ("comments/b", 10, _record(id="")), ("comments/c", 10, _record(id="")),
    ]
    got = P.unique_posts(S.decode_records(S.read_post_dumps(_lines_df(spark, rows))))
    assert {(r.path, r.line_no): (r.id, r.copies) for r in got.collect()} == {
        ("comments/b", 9): ("p", 3), ("submissions/z", 1): ("p", 1), ("comments/b", 2): ("P", 1), ("comments/b", 8): ("\u00e9", 1),
        ("comments/c", 10): ("", 2), **{("comments/b", n): (None, 1) for n in (3, 4, 5, 6)},
    }
    assert got.where("line_no = 9").first().text == "new"


MENTIONS = "is_submission boolean, author string, created_utc int, subreddit_from string, subreddit_to string"


def test_monthly_edge_growth(spark):
    day = 86_400
    rows = [(0, "r/a", "r/b"), (40 * day, "r/a", "r/b"), (40 * day, "r/a", "r/B"), (-day, "r/c", "r/c"), (65 * day, "r/a", "r/b")]
    got = P.monthly_edge_growth(spark.createDataFrame([(True, "x", *r) for r in rows], MENTIONS))
    assert sorted(map(tuple, got.collect())) == [("1969-12", 1, 1), ("1970-01", 1, 2), ("1970-02", 1, 3), ("1970-03", 0, 3)]


def test_post_graph(spark):
    links = [("r/A", "r/b"), ("r/a", "r/B"), ("r/a", "r/a"), ("r/b", "u/a"), ("r/c", "r/none"), ("r/d", "r/D"), ("u/e", "r/b"), ("r/none", "r/a")]
    meta = spark.createDataFrame([(k, False, None) for k in "abcdef"], "key string, over18 boolean, subscribers int")
    nodes, edges = P.post_graph(spark.createDataFrame([(True, "x", 0, *e) for e in links], MENTIONS), meta)
    assert sorted(r.id for r in nodes.collect()) == ["a", "b", "c"]
    assert sorted(map(tuple, edges.collect())) == [("a", "a", 1), ("a", "b", 2)]
