"""Tables that grow with the input are joined by shuffles: a broadcast gathers them on the driver."""

from __future__ import annotations

from mentiongraph.operators import approx
from mentiongraph.operators import graph as G
from mentiongraph.operators import wiki as W
from mentiongraph.operators.corrections import correct_missing_targets
from mentiongraph.plans.discovery import stage_snapshots
from mentiongraph.sources.tables import GraphStore, write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shortened_names_are_not_broadcast(spark):
    refs = spark.createDataFrame([("a", "p", "catpicture", 2)], "subreddit_from string, name string, subreddit_to string, total long")
    meta = spark.createDataFrame([("cat_pictures", 5)], "key string, subscribers int")
    fixed = correct_missing_targets(refs, meta)
    assert "Broadcast" not in _plan(fixed)
    assert [tuple(r) for r in fixed.collect()] == [("catpicture", 2, "cat_pictures", 1)]


def test_registered_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("Foo", None, None, None)], "name string, nsfw boolean, subscribers int, disconnected boolean")
    meta = spark.createDataFrame([("foo", True, 3)], "key string, over18 boolean, subscribers int")
    refs = spark.createDataFrame([("Foo", "bar")], "subreddit_from string, subreddit_to string")
    for df in (W.resolve_communities(names, meta), W.unresolved_communities(names, meta), W.frontier(refs, names), W.flag_disconnected(names, refs)):
        assert "Broadcast" not in _plan(df)
    assert [tuple(r) for r in W.resolve_communities(names, meta).collect()] == [("Foo", True, 3, None)]


def test_large_graph_state_is_not_broadcast(spark, monkeypatch):
    store = GraphStore(spark, "test")
    small = store.save(spark.range(9))
    monkeypatch.setattr(GraphStore, "SMALL_BYTES", 0)
    large = store.save(spark.range(9))
    assert "Broadcast" in _plan(small.join(spark.range(5), "id"))
    assert "Broadcast" not in _plan(large.join(store.save(spark.range(5)), "id"))


def test_only_targets_with_many_mentions_are_estimated(spark, monkeypatch):
    monkeypatch.setattr(approx, "SKETCH_FROM", 400)
    rows = [("r/Often", f"a{i}") for i in range(400)] + [("r/bot", "b")] * 500 + [("r/few", f"a{i % 200}") for i in range(399)] + [("u/x", "a")]
    mentions = spark.createDataFrame(rows, "subreddit_to string, author string")
    got = dict(map(tuple, approx.approx_distinct_mentioners(mentions).collect()))
    assert abs(got.pop("r/often") - 400) <= 20
    assert got == {"r/bot": 1, "r/few": 200}


def test_edges_are_summed_before_they_are_joined(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([("a", "b", 2), ("b", "a", 3), ("a", "a", 9), ("a", "x", 1)], "source string, target string, weight long")
    pairs = G.undirected_weights(nodes, edges)
    plan = _plan(pairs)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")  # the last step comes first
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 5)]


def test_stylesheets_are_not_staged(spark, scratch_dir):
    meta = spark.sql("SELECT 'Foo' AS name, true AS over18, 1 AS subscribers, timestamp_ntz'2025-01-01 00:00:00' AS fetched_at")
    pages = spark.sql("SELECT 'Foo' AS subreddit, explode(array('index', 'config/stylesheet', 'config/sidebar')) AS name, 'text' AS content, timestamp_ntz'2025-01-01 00:00:00' AS fetched_at")
    _, staged = stage_snapshots(spark, meta, pages, f"{scratch_dir}/store")
    assert {r.name for r in staged.collect()} == {"index", "config/sidebar"}
    assert all(name.endswith(".zstd.parquet") for name in staged.inputFiles())


def test_stored_tables_are_compressed_well(spark, scratch_dir):
    files = spark.read.parquet(write_table(spark.range(9), f"{scratch_dir}/table", compression="zstd")).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
