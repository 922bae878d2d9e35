"""DuckDB reference queries for the clustering jobs, using recursive CTEs."""

from clonoseek.plans.shared_sql import (
    CHAINS_CTE,
    ENTRIES_CTE,
    QUERIES_CTE,
    is_valid_sql,
    edit_distance_pairs_sql,
)

_GRAPH = f"""
{QUERIES_CTE}, {ENTRIES_CTE},
nodes AS (FROM (SELECT cdr3b FROM queries UNION SELECT cdr3b FROM entries) WHERE {is_valid_sql("cdr3b", 8)}),
links AS MATERIALIZED (FROM {edit_distance_pairs_sql("nodes", "cdr3b", "nodes", "cdr3b", 1)} WHERE distance = 1),
reachable(cdr3b, other) AS (
    SELECT cdr3b, cdr3b FROM nodes UNION SELECT cdr3b, r FROM reachable JOIN links ON q = other)"""

EDIT_CLUSTERS = f"""
WITH RECURSIVE {_GRAPH}
SELECT cdr3b, min(other) AS cluster_label, count(*) AS cluster_size,
       count(*) FILTER (other IN (SELECT cdr3b FROM entries)) AS known_members
FROM reachable GROUP BY cdr3b"""

NEAREST_EPITOPES = f"""
WITH RECURSIVE {_GRAPH},
longest AS MATERIALIZED (SELECT max(n) AS n FROM (SELECT count(*) AS n FROM reachable GROUP BY cdr3b)),
walks(cdr3b, hops, epitope) AS (
    SELECT cdr3b, 0, epitope FROM labelled
    UNION SELECT r, hops + 1, epitope FROM walks JOIN links ON q = cdr3b WHERE hops < (SELECT n FROM longest))
SELECT cdr3b, min(hops) AS hops, first(epitope ORDER BY hops, epitope) AS epitope
FROM nodes SEMI JOIN queries USING (cdr3b) LEFT JOIN walks USING (cdr3b) GROUP BY cdr3b"""

COLLAPSED_CLONES = f"""
WITH RECURSIVE {CHAINS_CTE},
clones AS (SELECT sample_id, cdr3b, count(*) AS cells FROM cells GROUP BY ALL),
parents AS MATERIALIZED (
    SELECT c.sample_id, c.cdr3b AS ancestor, first(p.cdr3b ORDER BY p.cells DESC, p.cdr3b) AS parent
    FROM clones c JOIN clones p ON c.sample_id = p.sample_id AND length(c.cdr3b) = length(p.cdr3b)
    WHERE p.cells >= 2 * c.cells AND levenshtein(c.cdr3b, p.cdr3b) = 1 GROUP BY ALL),
ancestors AS (
    SELECT *, cdr3b AS ancestor FROM clones
    UNION ALL SELECT sample_id, cdr3b, cells, parent FROM ancestors JOIN parents USING (sample_id, ancestor))
SELECT sample_id, cdr3b, cells, ancestor AS root_cdr3b,
       sum(cells) OVER (PARTITION BY sample_id, ancestor)::BIGINT AS root_cells
FROM ancestors ANTI JOIN parents USING (sample_id, ancestor)"""
