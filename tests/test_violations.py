"""Breaches of the stored tables' keys."""

from __future__ import annotations

from mentiongraph.operators.quality import table_violations


def test_keys_are_compared_column_by_column(spark):
    # Made-up keys for the test: tabs within a part, a null beside an empty text.
    rows = [("a\tb", "c"), ("a", "b\tc"), ("x", None), ("x", ""), ("d", "d"), ("d", "d"), ("long", "n" * 9)]
    pages = spark.createDataFrame(rows, "subreddit string, name string")
    found = table_violations(pages, "pages", ["subreddit", "name"], {"name": 8})
    assert sorted(map(tuple, found.collect())) == [
        ("pages", "duplicate_key", "d\td", 2),
        ("pages", "null_key", "x\t", 1),
        ("pages", "too_long", "long\t" + "n" * 9, 1),
    ]
