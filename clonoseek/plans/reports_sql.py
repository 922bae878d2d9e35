"""DuckDB reference queries for the hit reports."""

from clonoseek.plans.shared_sql import (
    ENTRIES_CTE,
    HITS_CTE,
    QUERIES_CTE,
    clean,
    similar_pairs_sql,
    trim,
    is_valid_sql,
)

HIT_SUMMARY = f"""
WITH {HITS_CTE}
SELECT repertoire_id, count(DISTINCT query_id) AS queries, count(entry_id) AS hits,
       count(DISTINCT query_cdr3b) AS sequences_hit, count(DISTINCT {trim("epitope")}) AS epitopes,
       count(DISTINCT source_db) AS sources
FROM queries LEFT JOIN hits USING (repertoire_id, query_id) GROUP BY ALL"""

HITS_BY_SOURCE = f"""
WITH {HITS_CTE}
SELECT repertoire_id, source_db, count(*) AS hits,
       row_number() OVER (PARTITION BY repertoire_id ORDER BY count(*) DESC, source_db)::INT AS source_rank
FROM hits GROUP BY repertoire_id, source_db"""

HITS_BY_ALLELE_GROUP = rf"""
WITH {HITS_CTE},
items AS (SELECT entry_id, unnest(string_split(hla, ',')) AS item FROM entries),
alleles AS (
    SELECT entry_id, regexp_extract({clean("item")}, '^(?:HLA-)?(A|B|C|DRB1)\*?(\d\d?)', ['locus', 'digits']) AS a
    FROM items),
grouped AS (
    SELECT DISTINCT entry_id, a.locus || '*' || lpad(a.digits, 2, '0') AS allele_group
    FROM alleles WHERE a.locus <> '')
SELECT repertoire_id, allele_group, count(*) AS hits, count(DISTINCT query_id) AS queries_hit
FROM hits LEFT JOIN grouped USING (entry_id) GROUP BY ALL"""

BEST_HITS = f"""
WITH {HITS_CTE}
SELECT query_id, queries.query_name, count(entry_id) OVER (PARTITION BY query_id) AS hits,
       entry_id, hits.cdr3b, score, epitope, pathogen, source_db
FROM queries LEFT JOIN hits USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, entry_id) = 1"""

RANKED_EPITOPES = f"""
WITH {HITS_CTE},
merged AS (
    SELECT query_id, {trim("epitope")} AS epitope, max(similarity) AS best_score, count(*) AS entries,
           list_sort(list(DISTINCT source_db)) AS sources
    FROM hits GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY best_score DESC, len(sources) DESC, epitope)::INT
          AS epitope_rank
FROM merged WHERE epitope <> ''"""

THRESHOLD_SWEEP = f"""
WITH {QUERIES_CTE}, {ENTRIES_CTE},
hits AS (
    SELECT query_id, entry_id, similarity FROM {similar_pairs_sql("queries", "cdr3b", "entries", "cdr3b", 0.9)}
    JOIN queries ON queries.cdr3b = q JOIN entries ON entries.cdr3b = r)
SELECT pct::INT AS threshold_pct, count(query_id) AS hits, count(DISTINCT query_id) AS queries_hit,
       count(DISTINCT entry_id) AS entries_hit
FROM range(90, 101) t(pct) LEFT JOIN hits ON similarity >= pct / 100 GROUP BY ALL"""

EXPORTED_HITS = f"""
WITH {HITS_CTE}
SELECT row_number() OVER (ORDER BY query_cdr3b, score DESC, query_id, entry_id) AS line_no,
       query_id, entry_id, nullif(query_name, '') AS query_name, query_cdr3b, cdr3b, score,
       nullif(epitope, '') AS epitope, nullif(antigen, '') AS antigen, nullif(pathogen, '') AS pathogen,
       nullif(hla, '') AS hla, nullif(source_db, '') AS source_db
FROM hits"""

VARIANT_RESPONSES = f"""
WITH {QUERIES_CTE},
cleaned AS (
    SELECT {clean("cdr3b")} AS cdr3b, {clean("index_peptide")} AS index_peptide, {clean("peptide")} AS peptide,
           assay, peptide_activity
    FROM batcave_scans WHERE isfinite(peptide_activity) AND lower(tcr_source_organism) = 'human'),
measured AS (
    SELECT *, avg(peptide_activity) FILTER (peptide = index_peptide)
              OVER (PARTITION BY cdr3b, index_peptide, assay) AS native
    FROM cleaned WHERE {is_valid_sql("cdr3b", 8)} AND {is_valid_sql("index_peptide")} AND {is_valid_sql("peptide")})
SELECT repertoire_id, cdr3b, index_peptide, peptide, avg(peptide_activity / native) AS relative_activity,
       count(*) AS measurements, queries
FROM measured JOIN (SELECT repertoire_id, cdr3b, count(*) AS queries FROM queries GROUP BY ALL) USING (cdr3b)
WHERE native > 0 AND peptide <> index_peptide GROUP BY ALL"""
