"""DuckDB reference queries for the cell-matrix jobs."""

from clonoseek.plans.shared_sql import clean, is_valid_sql

MATRIX_CTE = """
matrix_cells AS (
    SELECT row_id, barcode, donor, string_split(coalesce(cell_clono_cdr3_aa, ''), ';') AS items,
           [x[5:] FOR x IN items IF x LIKE 'TRB:_%'] AS beta_items,
           [x[5:] FOR x IN items IF x LIKE 'TRA:_%'] AS alpha_items,
           beta_items[1] AS cdr3b, alpha_items[1] AS cdr3a,
           CASE WHEN isnan(cd4) OR isnan(cd8a) THEN 'DN'
                WHEN cd4 > cd8a THEN 'CD4' WHEN cd8a > cd4 THEN 'CD8' ELSE 'DN' END AS cell_phenotype
    FROM cell_matrix),
panel AS (
    SELECT cid AS reagent_no, name[:-8] AS reagent, len(string_split(reagent, '_')) < 4 AS is_control,
           if(is_control, NULL, string_split(upper(reagent), '_')) AS pieces,
           pieces[1] AS hla, pieces[2] AS epitope, array_to_string(pieces[3:-2], '_') AS antigen,
           pieces[-1] AS pathogen
    FROM pragma_table_info('cell_matrix') WHERE ends_with(name, '_binder')),
calls AS (
    SELECT row_id, name[:-8] AS reagent, value AS binds
    FROM (UNPIVOT (SELECT row_id, COLUMNS('_binder$') FROM cell_matrix) ON COLUMNS('_binder$'))),
counts AS (
    SELECT row_id, name AS reagent, value AS molecules, true AS has_column
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, barcode, donor, cell_clono_cdr3_aa))::DOUBLE FROM cell_matrix)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))),
binders AS (
    SELECT *, if(has_column, molecules, 0) AS dextramer_count
    FROM matrix_cells JOIN calls USING (row_id) JOIN panel USING (reagent) LEFT JOIN counts USING (row_id, reagent)
    WHERE binds AND NOT is_control)"""

LABELLED_CELLS = f"""
WITH {MATRIX_CTE}
SELECT row_id, barcode, donor, coalesce(cdr3b, '') AS cdr3b, coalesce(cdr3a, '') AS cdr3a,
       len(beta_items)::INT AS beta_chains, len(alpha_items)::INT AS alpha_chains, cell_phenotype
FROM matrix_cells"""

CELL_BINDERS = f"""
WITH {MATRIX_CTE}
SELECT row_id, reagent, barcode, donor, cdr3b, hla, epitope, antigen, pathogen, dextramer_count
FROM binders WHERE cdr3b IS NOT NULL"""

CLONE_BINDERS = f"""
WITH {MATRIX_CTE}
SELECT barcode, donor, cdr3b, coalesce(cdr3a, '') AS cdr3a, epitope, hla, antigen, pathogen,
       dextramer_count, cell_phenotype
FROM binders WHERE cdr3b IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cdr3b, epitope, hla, donor ORDER BY row_id, reagent_no) = 1"""

REAGENT_SUMMARY = f"""
WITH {MATRIX_CTE}
SELECT donor, reagent, is_control, hla, epitope, antigen, pathogen, count(binds) AS called_cells,
       count(*) FILTER (binds) AS binder_cells, avg(binds::INT) AS binder_share
FROM (SELECT row_id, donor, unnest((SELECT list(reagent) FROM panel)) AS reagent FROM matrix_cells)
JOIN panel USING (reagent) LEFT JOIN calls USING (row_id, reagent) GROUP BY ALL"""

CLONE_CONCORDANCE = f"""
WITH {MATRIX_CTE},
clones AS (
    SELECT row_id, donor, {clean("cdr3b")} AS beta, count(*) OVER (PARTITION BY donor, beta) AS clone_cells
    FROM matrix_cells WHERE {is_valid_sql("beta")}),
counted AS (
    SELECT clones.donor, beta AS cdr3b, reagent, count(*) AS binder_cells, clone_cells
    FROM clones JOIN binders USING (row_id) GROUP BY ALL)
SELECT *, binder_cells / clone_cells AS concordance,
       row_number() OVER (PARTITION BY donor, cdr3b ORDER BY binder_cells DESC, reagent) = 1 AS is_dominant
FROM counted"""
