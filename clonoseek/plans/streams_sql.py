"""DuckDB reference queries that compute the streaming jobs' final tables in a single batch."""

from clonoseek.plans.shared_sql import (
    CHAINS_CTE,
    ENTRIES_CTE,
    similar_pairs_sql,
    trim,
    is_valid_sql,
)

CHAIN_HITS = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE}
SELECT DISTINCT row_id, entry_id, sample_id, cell_id, q AS query_cdr3b, r AS cdr3b,
       round_even(similarity, 4) AS score, epitope, pathogen, source_db
FROM {similar_pairs_sql("betas", "cdr3b", "entries", "cdr3b")} JOIN betas ON betas.cdr3b = q JOIN entries ON entries.cdr3b = r"""

PAIRED_CELLS = f"""
WITH {CHAINS_CTE},
firsts AS (FROM chains QUALIFY row_number() OVER (PARTITION BY sample_id, cell_id, locus ORDER BY row_id) = 1)
SELECT sample_id, cell_id, a.junction AS cdr3a, b.junction AS cdr3b, greatest(a.sequenced_at, b.sequenced_at) paired_at
FROM firsts a JOIN firsts b USING (sample_id, cell_id) WHERE a.locus = 'TRA' AND b.locus = 'TRB'"""

DAILY_HIT_COUNTS = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE}
SELECT make_timestamp(epoch_us(sequenced_at))::DATE AS hit_date, pathogen, count(*) AS chains,
       coalesce(sum(umi_count), 0)::BIGINT AS umis
FROM (SELECT DISTINCT * FROM betas) JOIN pathogens USING (cdr3b) GROUP BY ALL"""

STANDING_ALERTS = f"""
WITH {CHAINS_CTE}, {ENTRIES_CTE},
sightings AS (SELECT sample_id, cdr3b, min(sequenced_at) AS first_seen_at FROM betas GROUP BY ALL)
SELECT sample_id, entry_id, cdr3b, epitope, source_db, first_seen_at, added_at
FROM sightings JOIN entries USING (cdr3b) WHERE length(cdr3b) >= 8 AND added_at > first_seen_at"""

UPSERTED_CATALOGUE = f"""
WITH {ENTRIES_CTE}
SELECT source_db, cdr3b, {trim("epitope")} AS epitope, entry_id, if({is_valid_sql("cdr3a")}, cdr3a, NULL) AS cdr3a,
       {trim("antigen")} AS antigen, {trim("pathogen")} AS pathogen, {trim("hla")} AS hla,
       count(*) OVER listing AS times_listed, max(added_at) OVER listing AS last_added_at
FROM entries WHERE {is_valid_sql("cdr3b")}
WINDOW listing AS (PARTITION BY source_db, cdr3b, {trim("epitope")})
QUALIFY entry_id = min(entry_id) OVER listing"""
