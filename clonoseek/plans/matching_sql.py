"""DuckDB reference queries for the matching jobs."""

from clonoseek.plans.shared_sql import (
    ENTRIES_CTE,
    HITS_CTE,
    QUERIES_CTE,
    blosum_sum_sql,
    clean,
    similar_pairs_sql,
    is_valid_sql,
    edit_distance_pairs_sql,
)

_ANNOTATIONS = "epitope, antigen, pathogen, hla, source_db"


def _exact_pairs_sql(column: str) -> str:
    return f"(SELECT DISTINCT {column} q, {column} r FROM entries WHERE {is_valid_sql(column, 8)})"


def _blosum_pairs_sql(column: str) -> str:
    return similar_pairs_sql("queries", column, "entries", column)


def _edit_pairs_sql(column: str, max_edits: int = 1) -> str:
    return edit_distance_pairs_sql("queries", column, "entries", column, max_edits)


def _single_chain_hits_sql(column: str, pairs_sql: str, score_expr: str) -> str:
    return f"""
        WITH {QUERIES_CTE}, {ENTRIES_CTE}
        SELECT query_id, entry_id, query_name, q AS query_{column}, r AS {column}, {score_expr} AS score, {_ANNOTATIONS}
        FROM {pairs_sql} JOIN queries ON queries.{column} = q JOIN entries ON entries.{column} = r"""


def _paired_hits_sql(alpha_pairs_sql: str, beta_pairs_sql: str, score_expr: str) -> str:
    return f"""
        WITH {QUERIES_CTE}, {ENTRIES_CTE}, a AS MATERIALIZED {alpha_pairs_sql}, b AS MATERIALIZED {beta_pairs_sql}
        SELECT query_id, entry_id, query_name, a.q AS query_cdr3a, b.q AS query_cdr3b,
               a.r AS cdr3a, b.r AS cdr3b, {score_expr} AS score, {_ANNOTATIONS}
        FROM queries JOIN a ON a.q = queries.cdr3a JOIN b ON b.q = queries.cdr3b
        JOIN entries ON entries.cdr3a = a.r AND entries.cdr3b = b.r"""


EXACT_BETA_HITS = _single_chain_hits_sql(
    "cdr3b", _exact_pairs_sql("cdr3b"), "1::DOUBLE"
)
EXACT_ALPHA_HITS = _single_chain_hits_sql(
    "cdr3a", _exact_pairs_sql("cdr3a"), "1::DOUBLE"
)
EXACT_PAIRED_HITS = _paired_hits_sql(
    _exact_pairs_sql("cdr3a"), _exact_pairs_sql("cdr3b"), "1::DOUBLE"
)

BLOSUM_BETA_HITS = _single_chain_hits_sql(
    "cdr3b", _blosum_pairs_sql("cdr3b"), "round_even(similarity, 4)"
)
BLOSUM_ALPHA_HITS = _single_chain_hits_sql(
    "cdr3a", _blosum_pairs_sql("cdr3a"), "round_even(similarity, 4)"
)
BLOSUM_PAIRED_HITS = _paired_hits_sql(
    _blosum_pairs_sql("cdr3a"),
    _blosum_pairs_sql("cdr3b"),
    "round_even((a.similarity + b.similarity) / 2, 4)",
)

EDIT_BETA_HITS = _single_chain_hits_sql("cdr3b", _edit_pairs_sql("cdr3b"), "distance")
EDIT_ALPHA_HITS = _single_chain_hits_sql("cdr3a", _edit_pairs_sql("cdr3a"), "distance")
EDIT_PAIRED_HITS = _paired_hits_sql(
    _edit_pairs_sql("cdr3a"), _edit_pairs_sql("cdr3b"), "a.distance + b.distance"
)
TWO_EDIT_BETA_HITS = _single_chain_hits_sql(
    "cdr3b", _edit_pairs_sql("cdr3b", 2), "distance"
)

RECEPTORS_PER_REPERTOIRE = f"""
WITH {QUERIES_CTE}, {ENTRIES_CTE}
SELECT repertoire_id, entry_id, last(query_name ORDER BY query_id) AS query_name, count(*) AS queries,
       cdr3b, {_ANNOTATIONS}
FROM queries JOIN entries USING (cdr3b) WHERE {is_valid_sql("cdr3b", 8)} GROUP BY ALL"""

HITS_WITH_LAST_QUERY_NAME = f"""
WITH {HITS_CTE}
SELECT repertoire_id, query_id,
       first_value(query_name) OVER (PARTITION BY repertoire_id, query_cdr3b ORDER BY query_id DESC) AS query_name,
       query_cdr3b, cdr3b, score, entry_id, {_ANNOTATIONS}
FROM hits"""

NAMED_QUERIES = f"""
WITH {QUERIES_CTE},
named AS (
    SELECT *, coalesce(query_name, 'seq_' || row_number() OVER (PARTITION BY repertoire_id ORDER BY query_id)) AS name
    FROM queries)
SELECT repertoire_id, name AS query_name, arg_max(cdr3b, query_id) AS query_cdr3b
FROM named WHERE cdr3b NOT IN ('', 'NAN') GROUP BY ALL"""

SAME_V_GENE_HITS = f"""
WITH {HITS_CTE}
SELECT query_id, entry_id, query_cdr3b, cdr3b, split_part({clean("v_beta")}, '*', 1) AS v_gene,
       score, epitope, source_db
FROM hits WHERE v_gene <> '' AND v_gene = split_part({clean("query_v")}, '*', 1)"""

LOOSE_BETA_PAIRS = f"""
WITH {QUERIES_CTE}, {ENTRIES_CTE}
SELECT q AS query_cdr3b, r AS cdr3b, similarity FROM {similar_pairs_sql("queries", "cdr3b", "entries", "cdr3b", 0.8)}"""

PEPTIDE_SIMILARITIES = f"""
WITH pairs AS (SELECT row_id, {clean("index_peptide")} AS q, {clean("peptide")} AS r FROM batcave_scans)
SELECT row_id,
       if({is_valid_sql("q")} AND {is_valid_sql("r")} AND length(q) = length(r), {blosum_sum_sql("q", "r")}, NULL)::INT AS pair_sum,
       pair_sum / sqrt(abs({blosum_sum_sql("q", "q")} * {blosum_sum_sql("r", "r")})) AS similarity
FROM pairs"""

CURATION_DISTANCES = f"""
WITH chains AS (
    SELECT row_id, 1 AS chain_no, chain_1_cdr3_curated AS curated, chain_1_cdr3_calculated AS calculated
    FROM receptor_exports
    UNION ALL SELECT row_id, 2, chain_2_cdr3_curated, chain_2_cdr3_calculated FROM receptor_exports),
cleaned AS (
    SELECT *, {clean("curated")} AS x, {clean("calculated")} AS y,
           regexp_replace(x || y, '[ -~]', '', 'g') AS wide, 'abcdefghijklmnopqrstuvwxyz' AS narrow
    FROM chains WHERE coalesce(curated, calculated) IS NOT NULL)
SELECT row_id, chain_no, if(curated <> '', 'curated', 'calculated') AS origin, if(curated <> '', x, y) AS cdr3,
       levenshtein(translate(nullif(x, ''), wide, narrow), translate(nullif(y, ''), wide, narrow))::INT AS edit_distance
FROM cleaned"""
