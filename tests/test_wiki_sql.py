"""Every wiki graph job against its reference SQL, run by DuckDB over the
same raw tables, on the small scale factor and on the odd tables."""

from __future__ import annotations

import collections

import duckdb
import pytest

from mentiongraph.plans import wiki_graph as W
from mentiongraph.plans.wiki_graph_sql import WIKI_REPORT_SQL
from tests.conftest import data_dir

RAW = ("seed_lines", "community_meta", "wiki_pages")


def _bag(rows):
    return collections.Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(WIKI_REPORT_SQL))
def test_matches_sql(spark, tables, name):
    folder, con = tables
    got = _bag(getattr(W, name)(spark, folder).collect())
    expected = _bag(con.execute(WIKI_REPORT_SQL[name]).fetchall())
    assert got == expected
