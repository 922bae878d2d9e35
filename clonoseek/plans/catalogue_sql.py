"""DuckDB reference queries for the catalogue jobs."""

from clonoseek.plans.shared_sql import (
    ENTRIES_CTE,
    clean,
    similar_pairs_sql,
    trim,
    is_valid_sql,
)
from clonoseek.plans.singlecell_sql import MATRIX_CTE

_TRIMMED_ANNOTATIONS = ", ".join(
    f"{trim(name)} AS {name}" for name in ("epitope", "antigen", "pathogen", "hla")
)


def _harmonise_sql(source_db: str, receptors: str, either_chain: bool = False) -> str:
    """Build the query that cleans, validates and deduplicates one source's receptors.

    ``receptors`` must select the beta and alpha chains, the four annotations and a sort key for deduplication.
    """
    nullable_chains_filter = f"(cdr3b IS NULL OR {is_valid_sql('cdr3b')}) AND (cdr3a IS NULL OR {is_valid_sql('cdr3a')})"
    return f"""
        SELECT * EXCLUDE (place), '{source_db}' AS source_db
        FROM (SELECT {clean("cdr3b")} AS cdr3b, {clean("cdr3a")} AS cdr3a, {_TRIMMED_ANNOTATIONS}, place
              FROM ({receptors}) t(cdr3b, cdr3a, epitope, antigen, pathogen, hla, place))
        WHERE {nullable_chains_filter if either_chain else is_valid_sql("cdr3b")}
        QUALIFY row_number() OVER (PARTITION BY cdr3b, epitope {", cdr3a" * either_chain} ORDER BY place) = 1"""


_EXPORTS = """(
    SELECT *, if(chain_1_cdr3_curated <> '', chain_1_cdr3_curated, chain_1_cdr3_calculated) AS one,
              if(chain_2_cdr3_curated <> '', chain_2_cdr3_curated, chain_2_cdr3_calculated) AS two,
           coalesce(chain_1_type, '') AS type_1, coalesce(chain_2_type, '') AS type_2
    FROM receptor_exports)"""
_EXPORT_ANNOTATIONS = "epitope_name, epitope_source_molecule, epitope_source_organism, assay_mhc_allele_names"
_VDJDB_EVIDENCE_FILTER = "species = 'HomoSapiens' AND coalesce(score, 0) >= 0"
_BATCAVE_EVIDENCE_FILTER = """lower(tcr_source_organism) = 'human' AND peptide = index_peptide
                      AND peptide_activity > 0 AND NOT isnan(peptide_activity)"""

IEDB_ROWS = _harmonise_sql(
    "IEDB",
    f"""
    SELECT two, if(type_1 = 'alpha', one, NULL), {_EXPORT_ANNOTATIONS}, [0, row_id]
    FROM {_EXPORTS} WHERE source_key = 'iedb' AND type_2 = 'beta'
    UNION ALL
    SELECT one, if(type_2 = 'alpha', two, NULL), {_EXPORT_ANNOTATIONS}, [1, row_id]
    FROM {_EXPORTS} WHERE source_key = 'iedb' AND type_2 <> 'beta' AND type_1 = 'beta'""",
)

CEDAR_ROWS = _harmonise_sql(
    "CEDAR",
    either_chain=True,
    receptors=f"""
    SELECT if(type_2 = 'beta', two, NULL), if(type_1 = 'alpha', one, NULL), {_EXPORT_ANNOTATIONS},
           [(type_2 <> 'beta')::INT, (type_1 <> 'alpha')::INT, row_id]
    FROM {_EXPORTS} WHERE source_key = 'cedar' AND (type_1 = 'alpha' OR type_2 = 'beta')""",
)

VDJDB_ROWS = _harmonise_sql(
    "VDJdb",
    either_chain=True,
    receptors=f"""
    WITH a AS (FROM vdjdb_chains WHERE {_VDJDB_EVIDENCE_FILTER} AND gene = 'TRA'),
         b AS (FROM vdjdb_chains WHERE {_VDJDB_EVIDENCE_FILTER} AND gene = 'TRB')
    SELECT b.cdr3, a.cdr3, b.epitope, b.epitope_gene, b.epitope_species, b.mhc_a, [(a.row_id IS NULL)::INT, b.row_id]
    FROM b LEFT JOIN a USING (complex_id) QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY a.row_id) = 1
    UNION ALL
    SELECT NULL, cdr3, epitope, epitope_gene, epitope_species, mhc_a, [2, row_id]
    FROM a ANTI JOIN b USING (complex_id)""",
)

MCPAS_ROWS = _harmonise_sql(
    "McPAS",
    """
    SELECT cdr3_beta_aa, cdr3_alpha_aa, coalesce(epitope_peptide, ''), coalesce(antigen_protein, ''),
           coalesce(pathology, ''), coalesce(mhc, ''), row_id
    FROM mcpas_records WHERE species = 'Human'""",
)

TENX_ROWS = _harmonise_sql(
    "10xDcode",
    f"""
    WITH {MATRIX_CTE} SELECT cdr3b, cdr3a, epitope, antigen, pathogen, hla, [row_id, reagent_no] FROM binders""",
)

MIXTCRPRED_ROWS = _harmonise_sql(
    "MixTCRpred",
    """
    SELECT cdr3_trb, cdr3_tra, epitope, epitope, '', mhc, row_id
    FROM mixtcrpred_pairs WHERE species = 'HomoSapiens' AND epitope IS NOT NULL""",
)

BATCAVE_ROWS = _harmonise_sql(
    "BATCAVE",
    f"""
    SELECT cdr3b, cdr3a, index_peptide, peptide_type, peptide_type, mhc, [(mhc_class <> 'I')::INT, row_id]
    FROM batcave_scans WHERE {_BATCAVE_EVIDENCE_FILTER}""",
)

NEOTCR_ROWS = _harmonise_sql(
    "NeoTCR",
    """
    SELECT trb_cdr3, tra_cdr3, coalesce(neoepitope, ''), coalesce(antigen, ''), coalesce(tumor, ''),
           coalesce(hla_allele, ''), row_id
    FROM neotcr_records""",
)

_ALL_ROWS = " UNION ALL ".join(
    f"({source_sql})"
    for source_sql in (
        IEDB_ROWS,
        VDJDB_ROWS,
        MCPAS_ROWS,
        TENX_ROWS,
        MIXTCRPRED_ROWS,
        BATCAVE_ROWS,
        NEOTCR_ROWS,
        CEDAR_ROWS,
    )
)

CATALOGUE = f"""
SELECT *, coalesce(length(cdr3b), 0) >= 8 AS for_beta, coalesce(length(cdr3a), 0) >= 8 AS for_alpha
FROM (SELECT * REPLACE (if({is_valid_sql("cdr3a")}, cdr3a, NULL) AS cdr3a) FROM ({_ALL_ROWS}))
WHERE for_beta OR for_alpha"""

BETA_CATALOGUE = (
    f"SELECT * EXCLUDE (for_beta, for_alpha) FROM ({CATALOGUE}) WHERE for_beta"
)

PAIRED_COMPLEXES = f"""
WITH kept AS (
    SELECT *, nullif(complex_id, 0) AS link, {clean("cdr3")} AS chain
    FROM vdjdb_chains WHERE species = 'HomoSapiens' AND score >= 1),
a AS (FROM kept WHERE gene = 'TRA'), b AS (FROM kept WHERE gene = 'TRB')
SELECT b.row_id, b.complex_id, a.row_id AS alpha_row_id, b.chain AS cdr3b, b.v AS v_beta, b.j AS j_beta,
       a.chain AS cdr3a, a.v AS v_alpha, a.j AS j_alpha, b.epitope
FROM b LEFT JOIN a USING (link) QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY a.row_id) = 1
UNION ALL
SELECT row_id, complex_id, row_id, NULL, NULL, NULL, chain, v, j, epitope FROM a ANTI JOIN b USING (link)"""

CATALOGUE_COUNTS = f"WITH catalogue AS MATERIALIZED ({CATALOGUE}) " + " UNION ALL ".join(
    f"""SELECT '{mode}' AS chain_mode, source_db, count(*) AS entries
        FROM catalogue WHERE {predicate} GROUP BY ROLLUP (source_db)"""
    for mode, predicate in (
        ("beta", "for_beta"),
        ("alpha", "for_alpha"),
        ("paired", "for_beta AND for_alpha"),
    )
)

LOAD_FUNNEL = f"""
WITH {MATRIX_CTE},
raw(source_db, raw_rows, evidence_rows) AS (
    SELECT 'IEDB', count(*), count(*) FROM receptor_exports WHERE source_key = 'iedb'
    UNION ALL SELECT 'CEDAR', count(*), count(*) FROM receptor_exports WHERE source_key = 'cedar'
    UNION ALL SELECT 'VDJdb', count(*), count(*) FILTER ({_VDJDB_EVIDENCE_FILTER}) FROM vdjdb_chains
    UNION ALL SELECT 'McPAS', count(*), count(*) FILTER (species = 'Human') FROM mcpas_records
    UNION ALL SELECT '10xDcode', count(*), (SELECT count(DISTINCT row_id) FROM binders) FROM cell_matrix
    UNION ALL SELECT 'MixTCRpred', count(*), count(*) FILTER (species = 'HomoSapiens') FROM mixtcrpred_pairs
    UNION ALL SELECT 'BATCAVE', count(*), count(*) FILTER ({_BATCAVE_EVIDENCE_FILTER}) FROM batcave_scans
    UNION ALL SELECT 'NeoTCR', count(*), count(*) FROM neotcr_records)
SELECT raw.*, count(h.source_db) AS harmonised_rows, count(*) FILTER (length(cdr3b) >= 8) AS loaded_rows
FROM raw LEFT JOIN ({_ALL_ROWS}) h ON h.source_db = raw.source_db GROUP BY ALL"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""(SELECT o.{column} FROM catalogue o
                WHERE (o.cdr3b, o.epitope) = (c.cdr3b, c.epitope) AND o.{column} <> ''
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {column}"""


MERGED_SOURCES = f"""
WITH catalogue AS MATERIALIZED ({BETA_CATALOGUE} AND epitope <> '')
SELECT *, {", ".join(map(_most_frequent_value_sql, ("cdr3a", "antigen", "pathogen", "hla")))}
FROM (SELECT cdr3b, epitope, count(*) AS entries, list_sort(list(DISTINCT source_db)) AS sources,
             count(DISTINCT cdr3a) AS alpha_chains
      FROM catalogue GROUP BY ALL) c"""

SOURCE_OVERLAP = f"""
WITH catalogue AS MATERIALIZED ({BETA_CATALOGUE}),
sizes AS (SELECT source_db, count(DISTINCT cdr3b) AS n FROM catalogue GROUP BY ALL),
common AS (
    SELECT a.source_db AS x, b.source_db AS y, cdr3b, bool_or(a.epitope = b.epitope AND a.epitope <> '') AS agree
    FROM catalogue a JOIN catalogue b USING (cdr3b) GROUP BY ALL)
SELECT a.source_db AS source_a, b.source_db AS source_b, a.n AS sequences_a, b.n AS sequences_b,
       count(cdr3b) AS shared, count(*) FILTER (agree) AS agreeing, shared / (a.n + b.n - shared) AS jaccard
FROM sizes a JOIN sizes b ON a.source_db < b.source_db LEFT JOIN common ON x = a.source_db AND y = b.source_db
GROUP BY 1, 2, 3, 4"""


def _chain_status_sql(column: str) -> str:
    return f"""CASE WHEN {is_valid_sql(column, 8)} THEN 'ok' WHEN {is_valid_sql(column)} THEN 'short'
                    WHEN {column} <> '' THEN 'invalid' ELSE 'missing' END"""


ENTRY_VALIDATION_STATUS = f"""
WITH {ENTRIES_CTE}
SELECT entry_id, if({is_valid_sql("cdr3b")}, cdr3b, NULL) AS cdr3b, if({is_valid_sql("cdr3a")}, cdr3a, NULL) AS cdr3a,
       {_TRIMMED_ANNOTATIONS}, source_db, {_chain_status_sql("cdr3b")} AS beta_status, {_chain_status_sql("cdr3a")} AS alpha_status,
       if(beta_status = 'ok', if(alpha_status = 'ok', 'paired', 'beta'), if(alpha_status = 'ok', 'alpha', 'none'))
           AS searchable_as
FROM entries"""

CROSS_REACTIVE_EPITOPES = f"""
WITH {ENTRIES_CTE},
listed AS (SELECT *, count(*) OVER (PARTITION BY epitope) AS n FROM (SELECT DISTINCT cdr3b, epitope FROM labelled))
SELECT a.epitope AS epitope_a, b.epitope AS epitope_b, count(*) AS shared, a.n AS receptors_a, b.n AS receptors_b,
       shared / (a.n + b.n - shared) AS jaccard, levenshtein(a.epitope, b.epitope)::INT AS epitope_distance
FROM listed a JOIN listed b ON a.cdr3b = b.cdr3b AND a.epitope < b.epitope GROUP BY 1, 2, 4, 5"""

CROSS_SOURCE_ACCURACY = f"""
WITH {ENTRIES_CTE},
predictions AS (
    SELECT x.entry_id, first(y.epitope ORDER BY similarity DESC, y.entry_id) AS prediction
    FROM {similar_pairs_sql("labelled", "cdr3b", "labelled", "cdr3b")}
    JOIN labelled x ON x.cdr3b = q JOIN labelled y ON y.cdr3b = r
    WHERE x.source_db <> y.source_db GROUP BY ALL)
SELECT source_db, count(*) AS entries, count(prediction) AS predicted,
       count(*) FILTER (prediction = epitope) AS correct,
       predicted / count(*) AS coverage, correct / nullif(predicted, 0) AS accuracy
FROM labelled LEFT JOIN predictions USING (entry_id) GROUP BY source_db"""
