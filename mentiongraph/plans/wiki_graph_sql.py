"""Reference SQL for the wiki graph jobs, as an independent check.

Standard SQL (as DuckDB runs it) over the raw tables ``seed_lines``,
``community_meta`` and ``wiki_pages``. ``WIKI_GRAPH_CTES`` unrolls three
crawl rounds of discovery into common table expressions; each report
appends its final ``SELECT``. Tests compare the Spark jobs with these.
"""

from __future__ import annotations

# Discovery unrolled: seeds, current snapshots, three rounds of
# (communities, pages, refs, frontier), then the three final tables.
WIKI_GRAPH_CTES = r"""
WITH seed_parsed AS (
  SELECT string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), chr(9)) AS f
  FROM seed_lines
),
seeds AS (
  SELECT f[1] AS name FROM seed_parsed WHERE CAST(f[2] AS HUGEINT) >= 100
),
meta_latest AS (
  SELECT key, over18, subscribers FROM (
    SELECT lower(name) AS key, over18, subscribers,
           row_number() OVER (PARTITION BY lower(name) ORDER BY fetched_at DESC, name DESC) AS rn
    FROM community_meta) WHERE rn = 1
),
pages_latest AS (
  SELECT owner, name, content FROM (
    SELECT lower(subreddit) AS owner, name, content,
           row_number() OVER (PARTITION BY lower(subreddit), name ORDER BY fetched_at DESC, subreddit DESC) AS rn
    FROM wiki_pages) WHERE rn = 1
),
c1 AS (
  SELECT s.name, m.over18 AS nsfw, CAST(m.subscribers AS INTEGER) AS subscribers, 1 AS round
  FROM seeds s LEFT JOIN meta_latest m ON lower(s.name) = m.key
),
p1 AS (
  SELECT c.name AS subreddit, p.name, p.content
  FROM c1 c JOIN meta_latest m ON lower(c.name) = m.key
  JOIN pages_latest p ON p.owner = m.key WHERE p.name <> 'config/stylesheet'
),
m1 AS (
  SELECT subreddit AS subreddit_from, name,
         lower(unnest(regexp_extract_all(content, '[^-0-9A-Za-z_]r/([-0-9A-Za-z_]{1,20})[^-0-9A-Za-z_]', 1))) AS subreddit_to
  FROM p1 WHERE content IS NOT NULL
),
r1 AS (SELECT subreddit_from, name, subreddit_to, count(*) AS total FROM m1 GROUP BY ALL),
f1 AS (SELECT DISTINCT subreddit_to AS name FROM r1 WHERE subreddit_to NOT IN (SELECT name FROM c1)),
c2 AS (
  SELECT f.name, m.over18 AS nsfw, CAST(m.subscribers AS INTEGER) AS subscribers, 2 AS round
  FROM f1 f LEFT JOIN meta_latest m ON lower(f.name) = m.key
),
p2 AS (
  SELECT c.name AS subreddit, p.name, p.content
  FROM c2 c JOIN meta_latest m ON lower(c.name) = m.key
  JOIN pages_latest p ON p.owner = m.key WHERE p.name <> 'config/stylesheet'
),
m2 AS (
  SELECT subreddit AS subreddit_from, name,
         lower(unnest(regexp_extract_all(content, '[^-0-9A-Za-z_]r/([-0-9A-Za-z_]{1,20})[^-0-9A-Za-z_]', 1))) AS subreddit_to
  FROM p2 WHERE content IS NOT NULL
),
r2 AS (SELECT subreddit_from, name, subreddit_to, count(*) AS total FROM m2 GROUP BY ALL),
f2 AS (
  SELECT DISTINCT subreddit_to AS name FROM r2
  WHERE subreddit_to NOT IN (SELECT name FROM c1 UNION ALL SELECT name FROM c2)
),
c3 AS (
  SELECT f.name, m.over18 AS nsfw, CAST(m.subscribers AS INTEGER) AS subscribers, 3 AS round
  FROM f2 f LEFT JOIN meta_latest m ON lower(f.name) = m.key
),
p3 AS (
  SELECT c.name AS subreddit, p.name, p.content
  FROM c3 c JOIN meta_latest m ON lower(c.name) = m.key
  JOIN pages_latest p ON p.owner = m.key WHERE p.name <> 'config/stylesheet'
),
m3 AS (
  SELECT subreddit AS subreddit_from, name,
         lower(unnest(regexp_extract_all(content, '[^-0-9A-Za-z_]r/([-0-9A-Za-z_]{1,20})[^-0-9A-Za-z_]', 1))) AS subreddit_to
  FROM p3 WHERE content IS NOT NULL
),
r3 AS (SELECT subreddit_from, name, subreddit_to, count(*) AS total FROM m3 GROUP BY ALL),
f3 AS (
  SELECT DISTINCT subreddit_to AS name FROM r3
  WHERE subreddit_to NOT IN (SELECT name FROM c1 UNION ALL SELECT name FROM c2 UNION ALL SELECT name FROM c3)
),
refs AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3),
pages AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3),
ends AS (
  SELECT subreddit_from AS name FROM refs WHERE subreddit_from <> subreddit_to
  UNION SELECT subreddit_to FROM refs WHERE subreddit_from <> subreddit_to
),
communities AS (
  SELECT c.name, c.nsfw, c.subscribers, e.name IS NULL AS disconnected, c.round
  FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3) c
  LEFT JOIN ends e ON c.name = e.name
),
nodes AS (
  SELECT name AS id, subscribers AS size, subscribers, nsfw FROM communities
  WHERE nsfw IS NOT NULL AND NOT disconnected
),
edges AS (
  SELECT subreddit_from AS source, subreddit_to AS target, total AS weight FROM refs
  WHERE subreddit_to IN (SELECT id FROM nodes)
)
"""

_REPORTS = {
    "discover_communities": "SELECT name, nsfw, subscribers, disconnected, CAST(round AS INTEGER) AS round FROM communities",
    "crawl_all_communities": "SELECT name, nsfw, subscribers, CAST(NULL AS BOOLEAN) AS disconnected FROM c1",
    "compute_wiki_refs": "SELECT subreddit_from, name, subreddit_to, CAST(total AS BIGINT) AS total FROM r1",
    "crawl_frontier_round": "SELECT name, nsfw, subscribers, CAST(NULL AS BOOLEAN) AS disconnected FROM c2",
    "count_communities": "SELECT CAST(count(*) AS BIGINT) AS n FROM communities",
    "count_valid": "SELECT CAST(count(nsfw) AS BIGINT) AS n FROM communities",
    "count_connected": "SELECT CAST(count(*) AS BIGINT) AS n FROM communities WHERE nsfw IS NOT NULL AND NOT disconnected",
    "count_pages": "SELECT CAST(count(*) AS BIGINT) AS n FROM pages",
    "ref_totals": "SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM refs",
    "valid_ref_totals": (
        "SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM refs "
        "WHERE subreddit_to IN (SELECT name FROM communities WHERE nsfw IS NOT NULL)"
    ),
    "self_ref_totals": (
        "SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM refs "
        "WHERE subreddit_from = subreddit_to"
    ),
    "top_out_degree": (
        "SELECT subreddit_from, CAST(count(DISTINCT subreddit_to) AS BIGINT) AS n FROM refs "
        "GROUP BY 1 ORDER BY n DESC, subreddit_from LIMIT 10"
    ),
    "top_out_degree_excluding_self": (
        "SELECT subreddit_from, CAST(count(DISTINCT subreddit_to) AS BIGINT) AS n FROM refs "
        "WHERE subreddit_from <> subreddit_to GROUP BY 1 ORDER BY n DESC, subreddit_from LIMIT 10"
    ),
    "top_out_weight": (
        "SELECT subreddit_from, CAST(count(*) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total FROM refs "
        "WHERE subreddit_from <> subreddit_to GROUP BY 1 ORDER BY total DESC, subreddit_from LIMIT 10"
    ),
    "top_in_weight": (
        "SELECT subreddit_to, CAST(sum(total) AS BIGINT) AS total FROM refs "
        "WHERE subreddit_from <> subreddit_to GROUP BY 1 ORDER BY total DESC, subreddit_to LIMIT 10"
    ),
    "top_in_degree": (
        "SELECT subreddit_to, CAST(count(DISTINCT subreddit_from) AS BIGINT) AS n FROM refs "
        "GROUP BY 1 ORDER BY n DESC, subreddit_to LIMIT 10"
    ),
    "top_missing_targets": (
        "SELECT subreddit_to, CAST(sum(total) AS BIGINT) AS total FROM refs "
        "WHERE subreddit_to IN (SELECT name FROM communities WHERE nsfw IS NULL) "
        "GROUP BY 1 ORDER BY total DESC, subreddit_to LIMIT 10"
    ),
    "top_page_counts": (
        "SELECT subreddit, CAST(count(*) AS BIGINT) AS n FROM pages GROUP BY 1 ORDER BY n DESC, subreddit LIMIT 10"
    ),
    "top_page_names": (
        "SELECT name, CAST(count(*) AS BIGINT) AS n FROM pages GROUP BY 1 ORDER BY n DESC, name LIMIT 10"
    ),
    "export_graph_nodes": "SELECT * FROM nodes",
    "export_graph_edges": "SELECT source, target, CAST(weight AS BIGINT) AS weight FROM edges",
    "unresolved_communities": "SELECT name, CAST(round AS INTEGER) AS round FROM communities WHERE nsfw IS NULL",
    "negative_subscribers": "SELECT name, subscribers FROM communities WHERE subscribers < 0",
    "last_reached": (
        "SELECT name, CAST(round AS INTEGER) AS round FROM communities "
        "WHERE round = (SELECT max(round) FROM communities)"
    ),
    "undirected_graph_weights": (
        "SELECT least(source, target) AS a, greatest(source, target) AS b, CAST(sum(weight) AS BIGINT) AS weight "
        "FROM edges WHERE source <> target AND source IN (SELECT id FROM nodes) GROUP BY 1, 2"
    ),
    "isolated_graph_nodes": (
        "SELECT id, subscribers, nsfw FROM nodes WHERE id NOT IN "
        "(SELECT source FROM edges UNION SELECT target FROM edges)"
    ),
    "self_refs": (
        "SELECT subreddit_from, name, subreddit_to, CAST(total AS BIGINT) AS total, "
        "subreddit_from = subreddit_to AS is_self FROM refs"
    ),
    "refs_by_target_status": (
        "SELECT r.subreddit_from, r.name, r.subreddit_to, CAST(r.total AS BIGINT) AS total, "
        "CASE WHEN c.name IS NULL THEN 'unregistered' WHEN c.nsfw IS NOT NULL THEN 'valid' ELSE 'missing' END "
        "AS target_status FROM refs r LEFT JOIN communities c ON r.subreddit_to = c.name"
    ),
    "community_status": (
        "SELECT name, nsfw IS NOT NULL AS valid, nsfw IS NULL AS missing, "
        "coalesce(nsfw IS NOT NULL AND NOT disconnected, false) AS graph_node FROM communities"
    ),
    "nsfw_mention_matrix": (
        "SELECT s.nsfw AS source_nsfw, t.nsfw AS target_nsfw, CAST(count(*) AS BIGINT) AS n, "
        "CAST(sum(r.total) AS BIGINT) AS total FROM refs r "
        "JOIN communities s ON r.subreddit_from = s.name JOIN communities t ON r.subreddit_to = t.name "
        "WHERE r.subreddit_from <> r.subreddit_to AND s.nsfw IS NOT NULL AND t.nsfw IS NOT NULL GROUP BY 1, 2"
    ),
    "wiki_mentions": (
        "SELECT subreddit AS subreddit_from, name, "
        "lower(unnest(regexp_extract_all(content, '[^-0-9A-Za-z_]r/([-0-9A-Za-z_]{1,20})[^-0-9A-Za-z_]', 1))) "
        "AS target FROM pages WHERE content IS NOT NULL"
    ),
    "build_wiki_refs_snapshot": (
        "SELECT subreddit AS subreddit_from, name, subreddit_to, CAST(count(*) AS BIGINT) AS total FROM ("
        "SELECT subreddit, name, "
        "lower(unnest(regexp_extract_all(content, '[^-0-9A-Za-z_]r/([-0-9A-Za-z_]{1,20})[^-0-9A-Za-z_]', 1))) "
        "AS subreddit_to FROM (SELECT subreddit, name, content, row_number() OVER ("
        "PARTITION BY lower(subreddit), name ORDER BY fetched_at DESC, subreddit DESC) AS rn FROM wiki_pages) "
        "WHERE rn = 1 AND name <> 'config/stylesheet' AND content IS NOT NULL) GROUP BY ALL"
    ),
    "community_profile": (
        "SELECT c.name, c.nsfw, c.subscribers, CAST(c.round AS INTEGER) AS round, c.disconnected, "
        "CAST(coalesce(pg.n, 0) AS BIGINT) AS pages, CAST(coalesce(o.t, 0) AS BIGINT) AS out_total, "
        "CAST(coalesce(o.d, 0) AS BIGINT) AS out_degree, CAST(coalesce(i.t, 0) AS BIGINT) AS in_total, "
        "CAST(coalesce(i.d, 0) AS BIGINT) AS in_degree FROM communities c "
        "LEFT JOIN (SELECT subreddit, count(*) AS n FROM pages GROUP BY 1) pg ON pg.subreddit = c.name "
        "LEFT JOIN (SELECT subreddit_from, sum(total) AS t, count(DISTINCT subreddit_to) AS d FROM refs "
        "WHERE subreddit_from <> subreddit_to GROUP BY 1) o ON o.subreddit_from = c.name "
        "LEFT JOIN (SELECT subreddit_to, sum(total) AS t, count(DISTINCT subreddit_from) AS d FROM refs "
        "WHERE subreddit_from <> subreddit_to GROUP BY 1) i ON i.subreddit_to = c.name"
    ),
    "reciprocal_refs": (
        "SELECT x.s AS a, x.t AS b, CAST(x.w AS BIGINT) AS a_to_b, CAST(y.w AS BIGINT) AS b_to_a "
        "FROM directed x JOIN directed y ON x.s = y.t AND x.t = y.s WHERE x.s < x.t"
    ),
}


# Summed weight per ordered pair of different communities.
_DIRECTED = (
    ", directed AS (SELECT subreddit_from AS s, subreddit_to AS t, sum(total) AS w FROM refs "
    "WHERE subreddit_from <> subreddit_to GROUP BY 1, 2) "
)


def _compose(select: str) -> str:
    return WIKI_GRAPH_CTES.rstrip() + _DIRECTED + select


WIKI_REPORT_SQL = {name: _compose(select) for name, select in _REPORTS.items()}
