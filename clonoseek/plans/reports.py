"""Summaries and exports of the hits from matching ``query_rows`` against ``known_receptors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.analytics import hits
from clonoseek.analytics.mutants import variant_responses
from clonoseek.operators.search import DEFAULT_RULE, MatchRule, sort_hits
from clonoseek.plans.matching import match_known_receptors
from clonoseek.sources.csv_files import read_numbered_csv, write_csv
from clonoseek.sources.tables import read_query_rows, read_table
from clonoseek.workspace import materialise, allocate_run_folder


def _read_queries_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_query_rows(spark, data_dir), read_table(
        spark, data_dir, "known_receptors"
    )


def hit_summary(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Count queries, hits, and distinct matched sequences, epitopes and sources per repertoire."""
    return hits.summarise_hits(
        *_read_queries_and_entries(spark, data_dir), "repertoire_id", rule
    )


def hits_by_source(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Rank source databases by hit count within each repertoire."""
    return hits.hits_by_source(
        *_read_queries_and_entries(spark, data_dir), "repertoire_id", rule
    )


def hits_by_hla(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Count hits per repertoire and HLA allele group, normalising allele notation across sources."""
    return hits.hits_by_allele_group(
        *_read_queries_and_entries(spark, data_dir), "repertoire_id", rule
    )


def best_hit_per_query(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return each query with its best-matching known receptor, or nulls if it has no hits."""
    queries, entries = _read_queries_and_entries(spark, data_dir)
    named_queries = queries.select("query_id", "query_name", *rule.query_columns)
    return hits.best_hits(
        named_queries, entries, ["epitope", "pathogen", "source_db"], rule
    )


def merged_ranked_hits(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Rank each query's candidate epitopes, aggregated across all sources."""
    queries, entries = _read_queries_and_entries(spark, data_dir)
    return hits.rank_epitopes(
        queries.select("query_id", *rule.query_columns), entries, rule
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, lowest_pct: int = 90
) -> DataFrame:
    """Count beta-chain hits at each similarity threshold to help tune the threshold."""
    return hits.sweep_thresholds(
        *_read_queries_and_entries(spark, data_dir), lowest_pct
    )


def export_sorted_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: MatchRule = DEFAULT_RULE,
    single_file: bool = False,
) -> DataFrame:
    """Write all hits to ``hits`` as sorted CSV, then read them back with line numbers."""
    folder = f"{allocate_run_folder(spark, 'export_sorted_hits', output_dir)}/hits"
    # Materialise because a sort scans its input twice, first to sample the range partition bounds.
    hits_df = materialise(match_known_receptors(spark, data_dir, rule))
    write_csv(
        sort_hits(hits_df, rule, then_by=["query_id", "entry_id"]), folder, single_file
    )
    return read_numbered_csv(spark, folder, hits_df.schema)


def mutant_aware_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peptide variant's relative activity for repertoire receptors with mutational scan data."""
    scans = read_table(spark, data_dir, "batcave_scans")
    return variant_responses(read_query_rows(spark, data_dir), scans, "repertoire_id")
