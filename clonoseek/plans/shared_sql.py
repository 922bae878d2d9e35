"""DuckDB SQL fragments shared by the reference queries.

The queries define each job's expected output using all-pairs comparisons and window ranking.
They deliberately avoid the jobs' blocking and pre-aggregation so they can verify those optimisations.
"""

from __future__ import annotations

from clonoseek.functions.blosum import BLOSUM62
from clonoseek.functions.text import AMINO_ACIDS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_BLOSUM_SCORES = [BLOSUM62[a, b] for a in AMINO_ACIDS for b in AMINO_ACIDS]


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def clean(sequence: str) -> str:
    return f"upper({trim(sequence)})"


def is_valid_sql(sequence: str, min_length: int = 1) -> str:
    return f"regexp_full_match({sequence}, '[{AMINO_ACIDS}]{{{min_length},}}')"


def blosum_sum_sql(left: str, right: str) -> str:
    score_index = f"(strpos('{AMINO_ACIDS}', {left}[i]) - 1) * 20 + strpos('{AMINO_ACIDS}', {right}[i])"
    return f"list_sum([{_BLOSUM_SCORES}[{score_index}] FOR i IN range(1, length({left}) + 1)])"


def similar_pairs_sql(
    query_table: str,
    query_col: str,
    entry_table: str,
    entry_col: str,
    threshold: float = 0.97,
) -> str:
    """Build a ``(q, r, similarity)`` subquery of the distinct sequence pairs that meet the threshold."""

    def self_scores_sql(table: str, column: str) -> str:
        distinct_sql = f"(SELECT DISTINCT {column} AS s FROM {table})"
        return f"(SELECT s, {blosum_sum_sql('s', 's')} AS own FROM {distinct_sql} WHERE {is_valid_sql('s', 8)})"

    return f"""(
        WITH scored AS MATERIALIZED (
            SELECT x.s AS q, y.s AS r, {blosum_sum_sql("x.s", "y.s")} / sqrt(x.own * y.own) AS similarity
            FROM {self_scores_sql(query_table, query_col)} x JOIN {self_scores_sql(entry_table, entry_col)} y ON length(x.s) = length(y.s))
        SELECT * FROM scored WHERE similarity >= {threshold}::DOUBLE)"""


def edit_distance_pairs_sql(
    query_table: str,
    query_col: str,
    entry_table: str,
    entry_col: str,
    max_distance: int,
) -> str:
    """Build a ``(q, r, distance)`` subquery of the distinct sequence pairs within ``max_distance`` edits.

    Non-ASCII query characters are replaced with ``?`` because DuckDB's ``levenshtein`` counts bytes.
    """
    return f"""(
        SELECT q, r, levenshtein(one_byte_each, r)::INT AS distance
        FROM (SELECT DISTINCT {query_col} q, regexp_replace(q, '[^ -~]', '?', 'g') one_byte_each FROM {query_table})
        JOIN (SELECT DISTINCT {entry_col} r FROM {entry_table} WHERE {is_valid_sql(entry_col, 8)})
          ON abs(length(q) - length(r)) <= {max_distance}
        WHERE distance <= {max_distance})"""


_CLEAN_CHAINS = f"* REPLACE ({clean('cdr3a')} AS cdr3a, {clean('cdr3b')} AS cdr3b)"

QUERIES_CTE = f"queries AS (SELECT {_CLEAN_CHAINS} FROM query_rows)"

ENTRIES_CTE = f"""
entries AS (SELECT {_CLEAN_CHAINS} FROM known_receptors),
labelled AS (
    SELECT * REPLACE ({trim("epitope")} AS epitope) FROM entries
    WHERE {is_valid_sql("cdr3b", 8)} AND {trim("epitope")} <> ''),
pathogens AS (
    SELECT DISTINCT cdr3b, {trim("pathogen")} AS pathogen FROM entries
    WHERE {is_valid_sql("cdr3b", 8)} AND {trim("pathogen")} <> '')"""

HITS_CTE = f"""
{QUERIES_CTE}, {ENTRIES_CTE},
hits AS (
    SELECT x.query_id, x.repertoire_id, x.query_name, x.cdr3b AS query_cdr3b, x.v_beta AS query_v,
           similarity, round_even(similarity, 4) AS score, y.*
    FROM {similar_pairs_sql("queries", "cdr3b", "entries", "cdr3b")}
    JOIN queries x ON x.cdr3b = q JOIN entries y ON y.cdr3b = r)"""

CHAINS_CTE = f"""
chains AS (
    SELECT *, {clean("junction_aa")} AS junction, v_call[1:3] AS locus FROM airr_chains
    WHERE productive IN ('T', 't') AND {is_valid_sql("junction")} AND locus IN ('TRA', 'TRB')),
betas AS (SELECT *, junction AS cdr3b FROM chains WHERE locus = 'TRB'),
cells AS (
    SELECT * FROM betas WHERE cell_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id, cell_id ORDER BY row_id) = 1)"""
