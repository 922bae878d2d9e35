"""Jobs that analyse the cohort's single-cell repertoires in ``airr_chains``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.analytics import cohort, sketches
from clonoseek.operators.pairing import (
    beta_chains,
    aggregate_cell_chains,
    with_chain_verdict,
)
from clonoseek.sources.tables import read_query_rows, read_table
from clonoseek.workspace import allocate_run_folder


def _read_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airr_chains")


def _read_chains_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_chains(spark, data_dir), read_table(spark, data_dir, "known_receptors")


def pair_airr_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell with its first valid alpha and beta chains."""
    return aggregate_cell_chains(_read_chains(spark, data_dir))


def validate_airr_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows by sample and validation result, and write rejected rows to ``quarantine``."""
    classified_chains = with_chain_verdict(_read_chains(spark, data_dir))
    run_dir = allocate_run_folder(spark, "validate_airr_chains", output_dir)
    classified_chains.filter("verdict NOT IN ('alpha', 'beta')").write.parquet(
        f"{run_dir}/quarantine"
    )
    return cohort.count_verdicts(classified_chains)


def public_clonotypes(
    spark: SparkSession, data_dir: str, min_subjects: int = 2
) -> DataFrame:
    """Return beta chains shared by at least ``min_subjects`` subjects, with their known epitope counts."""
    return cohort.public_clonotypes(
        *_read_chains_and_entries(spark, data_dir), min_subjects
    )


def query_publicness(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Compute the fraction of subjects carrying each query and classify it as specific, public or private."""
    queries = read_query_rows(spark, data_dir).select("query_id", "query_cdr3b")
    return cohort.query_publicness(
        queries, *_read_chains_and_entries(spark, data_dir), threshold
    )


def sample_pathogen_profile(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Compute the fraction of each sample's cells that may recognise each pathogen, and the unmatched fraction."""
    return cohort.pathogen_profile(
        *_read_chains_and_entries(spark, data_dir), threshold
    )


def top_expanded_clones(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each sample's largest clones with their likely epitope."""
    return cohort.get_top_clones(*_read_chains_and_entries(spark, data_dir), limit)


def track_clones_across_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the abundance of clones with a known receptor between each subject's consecutive visits."""
    return cohort.track_clones(*_read_chains_and_entries(spark, data_dir))


def epitope_motif_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beta motifs enriched in each epitope's receptors, using the cohort as background."""
    return cohort.find_enriched_motifs(*_read_chains_and_entries(spark, data_dir))


def approx_repertoire_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct beta chains per sample, per subject and overall."""
    return sketches.estimate_richness(beta_chains(_read_chains(spark, data_dir)))


def approx_dominant_clonotypes(
    spark: SparkSession, data_dir: str, error: float = 0.0001
) -> DataFrame:
    """Estimate counts for the heavy hitters in the cohort's reads: highly expanded clones and contaminants."""
    return sketches.find_frequent_sequences(
        beta_chains(_read_chains(spark, data_dir)), error
    )


def approx_sample_overlap(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.09
) -> DataFrame:
    """Find sample pairs that share many beta chains, which suggests repeat visits, swaps or contamination."""
    return sketches.find_overlapping_samples(
        beta_chains(_read_chains(spark, data_dir)), min_jaccard
    )
