"""DuckDB reference queries for the cohort jobs, including exact baselines for the approximate jobs."""

from clonoseek.plans.shared_sql import (
    CHAINS_CTE,
    ENTRIES_CTE,
    HITS_CTE,
    clean,
    similar_pairs_sql,
    trim,
    is_valid_sql,
)

PAIRED_CELLS = f"""
WITH {CHAINS_CTE}
SELECT sample_id, cell_id,
       arg_min(junction, row_id) FILTER (locus = 'TRA') AS cdr3a,
       arg_min(junction, row_id) FILTER (locus = 'TRB') AS cdr3b,
       count(DISTINCT row_id) FILTER (locus = 'TRA') AS alpha_chains,
       count(DISTINCT row_id) FILTER (locus = 'TRB') AS beta_chains,
       count(DISTINCT locus) = 2 AS is_paired
FROM chains WHERE cell_id IS NOT NULL GROUP BY ALL"""

CHAIN_VERDICTS = f"""
SELECT sample_id,
       CASE WHEN cell_id IS NULL THEN 'no_cell'
            WHEN (productive IN ('T', 't')) IS NOT TRUE THEN 'not_productive'
            WHEN {is_valid_sql(clean("junction_aa"))} IS NOT TRUE THEN 'bad_junction'
            WHEN v_call LIKE 'TRA%' THEN 'alpha' WHEN v_call LIKE 'TRB%' THEN 'beta'
            ELSE 'other_locus' END AS verdict,
       count(DISTINCT row_id) AS chains, count(*) - count(DISTINCT row_id) AS repeats
FROM airr_chains GROUP BY ALL"""

PUBLIC_CLONOTYPES = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE}
SELECT cdr3b, count(DISTINCT subject_id) AS subjects, count(DISTINCT sample_id) AS samples, count(*) AS cells,
       (SELECT count(DISTINCT epitope) FROM labelled WHERE labelled.cdr3b = c.cdr3b) AS known_epitopes
FROM cells c GROUP BY cdr3b HAVING subjects >= 2"""

QUERY_PUBLICNESS = f"""
WITH {CHAINS_CTE}, {HITS_CTE},
carried AS (
    SELECT query_id, cdr3b, (SELECT count(DISTINCT subject_id) FROM betas WHERE betas.cdr3b = queries.cdr3b) subjects
    FROM queries WHERE {is_valid_sql("cdr3b")})
SELECT *, subjects / (SELECT greatest(count(DISTINCT subject_id), 1) FROM airr_chains) AS publicness,
       CASE WHEN query_id IN (SELECT query_id FROM hits WHERE {trim("epitope")} <> '') THEN 'specific'
            WHEN subjects >= 1 THEN 'public' ELSE 'private' END AS category
FROM carried"""

PATHOGEN_PROFILE = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE},
recognised AS (SELECT q, pathogen FROM {similar_pairs_sql("cells", "cdr3b", "pathogens", "cdr3b")} JOIN pathogens ON cdr3b = r)
SELECT sample_id, pathogen, count(DISTINCT cell_id) AS cells, count(DISTINCT cdr3b) AS clonotypes,
       count(DISTINCT cell_id) / any_value(total) AS cell_share
FROM (SELECT *, count(*) OVER (PARTITION BY sample_id) AS total FROM cells) LEFT JOIN recognised ON cdr3b = q
GROUP BY ALL"""

TOP_CLONES = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE},
clones AS (
    SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY count(*) DESC, cdr3b)::INT AS clone_rank,
           cdr3b, count(*) AS cells, count(*) / sum(count(*)) OVER (PARTITION BY sample_id) AS cell_share
    FROM cells GROUP BY sample_id, cdr3b)
SELECT *, (SELECT epitope FROM labelled WHERE labelled.cdr3b = clones.cdr3b
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS epitope
FROM clones WHERE clone_rank <= 10"""

CLONES_ACROSS_VISITS = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE},
steps AS (
    SELECT subject_id, visit, count(*) AS total, lead(visit) OVER w AS next_visit, lead(count(*)) OVER w AS next_total
    FROM cells WHERE visit IS NOT NULL GROUP BY subject_id, visit
    WINDOW w AS (PARTITION BY subject_id ORDER BY visit))
SELECT s.subject_id, s.visit, next_visit, cdr3b,
       count(*) FILTER (c.visit = s.visit) AS cells_before, count(*) FILTER (c.visit = next_visit) AS cells_after,
       cells_before / total AS share_before, cells_after / next_total AS share_after
FROM steps s JOIN cells c ON c.subject_id = s.subject_id AND c.visit IN (s.visit, next_visit)
WHERE next_visit IS NOT NULL AND length(cdr3b) >= 8 AND cdr3b IN (SELECT cdr3b FROM entries)
GROUP BY 1, 2, 3, 4, total, next_total"""

_MOTIFS = "unnest(list_distinct([cdr3b[i:i + 2] FOR i IN range(4, length(cdr3b) - 4)])) AS motif"

ENRICHED_MOTIFS = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE},
background AS (SELECT DISTINCT cdr3b FROM betas WHERE length(cdr3b) >= 8),
common AS (SELECT motif, count(*) AS n FROM (SELECT {_MOTIFS} FROM background) GROUP BY ALL),
listed AS (
    SELECT *, count(*) OVER (PARTITION BY epitope) AS receptors FROM (SELECT DISTINCT epitope, cdr3b FROM labelled)),
counted AS (
    SELECT epitope, motif, count(*) AS with_motif, receptors, coalesce(n, 0) AS background_with_motif
    FROM (SELECT *, {_MOTIFS} FROM listed) LEFT JOIN common USING (motif) GROUP BY ALL)
FROM (SELECT *, (with_motif / receptors) / ((background_with_motif + 1) / (SELECT count(*) + 1 FROM background))
                AS enrichment
      FROM counted)
WHERE with_motif >= 3 AND enrichment >= 10"""

EXACT_RICHNESS = f"""
WITH {CHAINS_CTE}
SELECT 'sample' AS scope_name, sample_id AS scope_id, count(DISTINCT cdr3b) AS richness FROM betas GROUP BY 2
UNION ALL SELECT 'subject', subject_id, count(DISTINCT cdr3b) FROM betas WHERE subject_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'cohort', NULL, count(DISTINCT cdr3b) FROM betas"""

ROWS_PER_BETA = f"WITH {CHAINS_CTE} SELECT cdr3b, count(*) FROM betas GROUP BY ALL"

EXACT_SAMPLE_OVERLAP = f"""
WITH {CHAINS_CTE},
sets AS (SELECT *, count(*) OVER (PARTITION BY sample_id) AS n FROM (SELECT DISTINCT sample_id, cdr3b FROM betas))
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.cdr3b = b.cdr3b AND a.sample_id < b.sample_id GROUP BY 1, 2, a.n, b.n"""
