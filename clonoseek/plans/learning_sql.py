"""DuckDB reference queries for the background model's scores and the other models' held-out labels."""

from clonoseek.plans.shared_sql import (
    CHAINS_CTE,
    ENTRIES_CTE,
    QUERIES_CTE,
    clean,
    trim,
    is_valid_sql,
)

_TRIMERS = "unnest([('<<' || cdr3b || '>')[i:i + 2] FOR i IN range(1, length(cdr3b) + 2)]) AS xyz"
_IS_HELD_OUT = "md5(cdr3b) < '3'"

BACKGROUND_LOG_PROBABILITIES = f"""
WITH {CHAINS_CTE}, {QUERIES_CTE},
seen AS (SELECT {_TRIMERS} FROM (SELECT DISTINCT cdr3b FROM betas))
SELECT query_id, cdr3b, sum(ln((coalesce(n_xyz, 0) + 1) / (coalesce(n_xy, 0) + 21))) AS log_probability
FROM (SELECT query_id, cdr3b, {_TRIMERS} FROM queries WHERE {is_valid_sql("cdr3b")})
LEFT JOIN (SELECT xyz, count(*) AS n_xyz FROM seen GROUP BY 1) USING (xyz)
LEFT JOIN (SELECT xyz[1:2] AS xy, count(*) AS n_xy FROM seen GROUP BY 1) ON xy = xyz[1:2]
GROUP BY ALL"""

HELD_OUT_EPITOPES = f"""
WITH {ENTRIES_CTE}
SELECT cdr3b, epitope FROM labelled WHERE {_IS_HELD_OUT} GROUP BY cdr3b, epitope
QUALIFY row_number() OVER (PARTITION BY cdr3b ORDER BY count(*) DESC, epitope) = 1"""

HELD_OUT_BINDING = f"""
WITH listed AS (
    FROM (SELECT DISTINCT {clean("cdr3_tra")} AS cdr3a, {clean("cdr3_trb")} AS cdr3b, {trim("epitope")} AS label
          FROM mixtcrpred_pairs WHERE species = 'HomoSapiens')
    WHERE {is_valid_sql("cdr3a")} AND {is_valid_sql("cdr3b")} AND label <> ''),
targets AS (SELECT label FROM listed WHERE NOT {_IS_HELD_OUT} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT cdr3a, cdr3b, epitope, bool_or(label = epitope) AS binds
FROM (SELECT *, unnest((SELECT list(label) FROM targets)) AS epitope FROM listed WHERE {_IS_HELD_OUT}) GROUP BY ALL"""

HELD_OUT_ACTIVITIES = f"""
WITH cleaned AS (
    SELECT row_id, assay, peptide_activity, {clean("cdr3b")} AS cdr3b,
           {clean("index_peptide")} AS x, {clean("peptide")} AS y
    FROM batcave_scans WHERE isfinite(peptide_activity)),
measured AS (
    SELECT *, avg(peptide_activity) FILTER (x = y) OVER (PARTITION BY cdr3b, x, assay) AS native
    FROM cleaned WHERE {is_valid_sql("cdr3b")} AND {is_valid_sql("x")} AND {is_valid_sql("y")})
SELECT row_id, least(greatest(peptide_activity / native, 0), 1) AS relative_activity
FROM measured WHERE native > 0 AND length(x) = length(y) AND levenshtein(x, y) = 1 AND {_IS_HELD_OUT}"""
