"""Mutational scans: how a receptor responds to variants of its native peptide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clonoseek.operators.columns import filter_valid_sequences
from clonoseek.operators.search import filter_usable_queries
from clonoseek.operators.skew import salted_join, repartition_for_fanout


def variant_ratios(scans: DataFrame) -> DataFrame:
    """Return each finite peptide variant measurement as a ``ratio`` to the native peptide's baseline activity.

    Assays use different scales, so the baseline is the mean native activity for the same receptor,
    native peptide and assay. Scans without a positive baseline are dropped.
    """
    finite_scans = scans.filter("abs(peptide_activity) < double('infinity')")
    # Wrap the assay in a struct to make it a null-safe join key.
    measurements = filter_valid_sequences(
        finite_scans, "cdr3b", "index_peptide", "peptide"
    ).selectExpr(
        "row_id",
        "cdr3b",
        "index_peptide",
        "peptide",
        "peptide_activity",
        "struct(assay) AS assay",
    )
    scan_keys = ["cdr3b", "index_peptide", "assay"]
    baselines = (
        measurements.filter("peptide = index_peptide")
        .groupBy(*scan_keys)
        .agg(expr("avg(peptide_activity) AS level"))
        .filter("level > 0")
    )
    return salted_join(
        measurements.filter("peptide <> index_peptide"), baselines, scan_keys
    ).selectExpr(
        "row_id",
        "cdr3b",
        "index_peptide",
        "peptide",
        "peptide_activity / level AS ratio",
    )


def variant_responses(
    queries: DataFrame, scans: DataFrame, group_col: str
) -> DataFrame:
    """Return the mean relative activity per variant for each query group's betas found in human receptor scans."""
    responses = (
        variant_ratios(scans.filter("lower(tcr_source_organism) = 'human'"))
        .groupBy("cdr3b", "index_peptide", "peptide")
        .agg(expr("avg(ratio) AS relative_activity"), expr("count(*) AS measurements"))
    )
    query_counts = (
        filter_usable_queries(queries)
        .groupBy(group_col, expr("query_cdr3b AS cdr3b"))
        .agg(expr("count(*) AS queries"))
    )
    return salted_join(
        query_counts, repartition_for_fanout(responses), ["cdr3b"]
    ).select(group_col, *responses.columns, "queries")
