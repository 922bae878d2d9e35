"""DuckDB reference query for the cohort search."""

from clonoseek.plans.catalogue_sql import BETA_CATALOGUE
from clonoseek.plans.shared_sql import CHAINS_CTE, similar_pairs_sql

COHORT_HITS = f"""
WITH {CHAINS_CTE}, catalogue AS MATERIALIZED ({BETA_CATALOGUE})
SELECT sample_id, cell_id AS query_name, q AS query_cdr3b, r AS cdr3b, round_even(similarity, 4) AS score,
       epitope, antigen, pathogen, hla, source_db
FROM {similar_pairs_sql("cells", "cdr3b", "catalogue", "cdr3b")}
JOIN cells ON cells.cdr3b = q JOIN catalogue ON catalogue.cdr3b = r"""
