"""Clustering jobs on the graph of beta chains, where edges connect sequences at edit distance 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.analytics import clusters
from clonoseek.analytics.cohort import sample_clones
from clonoseek.operators.pairing import beta_chains
from clonoseek.sources.tables import read_table


def cluster_similar_receptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient and known beta chains into clusters that are likely to share a specificity."""
    queries, entries = (
        read_table(spark, data_dir, name) for name in ("query_rows", "known_receptors")
    )
    return clusters.cluster_receptors(queries, entries)


def spread_epitope_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the nearest known epitope to each patient beta chain, including those with no direct hit."""
    queries, entries = (
        read_table(spark, data_dir, name) for name in ("query_rows", "known_receptors")
    )
    return clusters.propagate_labels(queries, entries)


def specificity_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Cluster cohort and known beta chains, splitting large connected components into dense communities."""
    cohort_betas = beta_chains(read_table(spark, data_dir, "airr_chains"))
    return clusters.find_communities(
        cohort_betas,
        read_table(spark, data_dir, "known_receptors"),
        resolution=resolution,
    )


def collapse_sequencing_errors(
    spark: SparkSession, data_dir: str, min_ratio: float = 2
) -> DataFrame:
    """Correct sequencing errors per sample by assigning rare single-substitution variants to their parent clone."""
    return clusters.collapse_errors(
        sample_clones(read_table(spark, data_dir, "airr_chains")), min_ratio
    )
