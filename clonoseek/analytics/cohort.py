"""Reports on a cohort's single-cell repertoires.

``chains`` is an AIRR table with one row per chain, and ``entries`` is a table of known receptors.
Cell counts are aggregated per clone before any join, so even a highly expanded clone is one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    desc,
    explode,
    expr,
    row_number,
)

from clonoseek.analytics.catalogue import majority_epitopes
from clonoseek.functions.motifs import core_motifs
from clonoseek.functions.text import MIN_SEARCH_LENGTH
from clonoseek.operators.catalogue import get_labelled_betas
from clonoseek.operators.columns import filter_valid_sequences
from clonoseek.operators.pairing import beta_chains, get_first_beta_per_cell
from clonoseek.operators.search import (
    MatchRule,
    find_matching_sequences,
    filter_searchable_entries,
)
from clonoseek.operators.skew import salted_join
from clonoseek.session import run_concurrently
from clonoseek.workspace import materialise


def count_verdicts(classified_chains: DataFrame) -> DataFrame:
    """Count distinct rows and duplicates per sample and ``verdict``."""
    return classified_chains.groupBy("sample_id", "verdict").agg(
        expr("count(DISTINCT row_id) AS chains"),
        expr("count(*) - count(DISTINCT row_id) AS repeats"),
    )


def sample_clones(chains: DataFrame) -> DataFrame:
    """Count ``cells`` per sample and beta chain."""
    return (
        get_first_beta_per_cell(chains)
        .groupBy("sample_id", "cdr3b")
        .agg(expr("count(*) AS cells"))
    )


def _with_cell_share(counts: DataFrame, clones: DataFrame) -> DataFrame:
    totals = clones.groupBy("sample_id").agg(expr("sum(cells) AS total"))
    return counts.join(totals, "sample_id").selectExpr(
        "* EXCEPT (total)", "cells / total AS cell_share"
    )


def public_clonotypes(
    chains: DataFrame, entries: DataFrame, min_subjects: int = 2
) -> DataFrame:
    """Return beta chains shared by at least ``min_subjects`` subjects, with their number of known epitopes."""
    cell_betas = get_first_beta_per_cell(chains, "subject_id")
    public_betas = (
        cell_betas.groupBy("cdr3b")
        .agg(
            expr("count(DISTINCT subject_id) AS subjects"),
            expr("count(DISTINCT sample_id) AS samples"),
            expr("count(*) AS cells"),
        )
        .filter(f"subjects >= {min_subjects}")
    )
    epitope_counts = (
        get_labelled_betas(entries)
        .groupBy("cdr3b")
        .agg(expr("count(DISTINCT epitope) AS known"))
    )
    return public_betas.join(epitope_counts, "cdr3b", "left").selectExpr(
        "* EXCEPT (known)", "coalesce(known, 0) known_epitopes"
    )


def query_publicness(
    queries: DataFrame, chains: DataFrame, entries: DataFrame, threshold: float = 0.97
) -> DataFrame:
    """Count the subjects that carry each valid query and classify it as specific, public or private."""
    valid_queries = filter_valid_sequences(queries, "query_cdr3b")
    carrier_counts = (
        beta_chains(chains.filter("subject_id IS NOT NULL"))
        .groupBy(expr("cdr3b AS query_cdr3b"))
        .agg(expr("count(DISTINCT subject_id) AS carriers"))
    )
    matches = find_matching_sequences(
        valid_queries, get_labelled_betas(entries), MatchRule("blosum", threshold)
    )
    specific_betas = matches.selectExpr("query_cdr3b", "true AS is_specific").distinct()
    cohort_size = chains.selectExpr("count(DISTINCT subject_id)").scalar()
    passthrough_cols = [name for name in queries.columns if name != "query_cdr3b"]
    return (
        salted_join(
            valid_queries,
            carrier_counts.join(specific_betas, "query_cdr3b", "full"),
            ["query_cdr3b"],
            "left",
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            *passthrough_cols,
            "query_cdr3b AS cdr3b",
            "coalesce(carriers, 0) AS subjects",
            "coalesce(try_divide(carriers, cohort_size), 0) AS publicness",
            "CASE WHEN is_specific THEN 'specific' WHEN carriers > 0 THEN 'public' ELSE 'private' END category",
        )
    )


def pathogen_profile(
    chains: DataFrame, entries: DataFrame, threshold: float = 0.97
) -> DataFrame:
    """Count cells per sample whose beta matches each pathogen's receptors. Unmatched cells have a null pathogen."""
    clones = materialise(
        sample_clones(chains).withColumnRenamed("cdr3b", "query_cdr3b")
    )
    known_betas = (
        get_labelled_betas(entries, "pathogen").select("cdr3b", "pathogen").distinct()
    )
    pathogen_matches = (
        find_matching_sequences(clones, known_betas, MatchRule("blosum", threshold))
        .join(known_betas, "cdr3b")
        .select("query_cdr3b", "pathogen")
        .distinct()
    )
    counts = (
        salted_join(clones, pathogen_matches, ["query_cdr3b"], "left")
        .groupBy("sample_id", "pathogen")
        .agg(expr("sum(cells) AS cells"), expr("count(*) AS clonotypes"))
    )
    return _with_cell_share(counts, clones)


def get_top_clones(chains: DataFrame, entries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest clones per sample, each with its most frequent epitope in ``entries``.

    Spark applies the rank limit in every task before the shuffle, which avoids a full sort of each sample.
    """
    clones = sample_clones(chains)
    rank_window = Window.partitionBy("sample_id").orderBy(desc("cells"), "cdr3b")
    top_clones = clones.withColumn("clone_rank", row_number().over(rank_window)).filter(
        f"clone_rank <= {limit}"
    )
    return salted_join(
        _with_cell_share(top_clones, clones),
        majority_epitopes(entries),
        ["cdr3b"],
        "left",
    ).select("sample_id", "clone_rank", "cdr3b", "cells", "cell_share", "epitope")


def track_clones(chains: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each known clone's cell count and share between a subject's consecutive visits."""
    clones = materialise(
        get_first_beta_per_cell(chains, "subject_id", "visit")
        .filter("subject_id IS NOT NULL AND visit IS NOT NULL")
        .groupBy("subject_id", "visit", "cdr3b")
        .agg(expr("count(*) AS cells"))
    )
    window_clause = "OVER (PARTITION BY subject_id ORDER BY visit)"
    visit_pairs = (
        clones.groupBy("subject_id", "visit")
        .agg(expr("sum(cells) AS total"))
        .selectExpr(
            "subject_id",
            "struct(visit, total) AS before",
            f"lead(struct(visit, total)) {window_clause} AS after",
        )
        .filter("after IS NOT NULL")
        .selectExpr("*", "explode(array(before.visit, after.visit)) AS visit")
    )
    known_clones = salted_join(
        clones,
        filter_searchable_entries(entries).select("cdr3b").distinct(),
        ["cdr3b"],
        "left_semi",
    )
    return (
        salted_join(known_clones, visit_pairs, ["subject_id", "visit"])
        .groupBy("subject_id", "before", "after", "cdr3b")
        .agg(
            *(
                expr(
                    f"sum(if(visit = {timepoint}.visit, cells, 0)) AS cells_{timepoint}"
                )
                for timepoint in ("before", "after")
            )
        )
        .selectExpr(
            "subject_id",
            "before.visit AS visit",
            "after.visit AS next_visit",
            "cdr3b",
            "cells_before",
            "cells_after",
            "cells_before / before.total AS share_before",
            "cells_after / after.total AS share_after",
        )
    )


def find_enriched_motifs(
    chains: DataFrame,
    entries: DataFrame,
    min_receptors: int = 3,
    min_enrichment: float = 10,
) -> DataFrame:
    """Find 3-mer motifs that are enriched in an epitope's betas relative to the cohort background."""

    def count_motifs(sequences: DataFrame, *group_cols: str) -> DataFrame:
        # Append an empty sentinel motif to every sequence to get the sequence count in the same pass.
        motifs = explode(array_append(core_motifs("cdr3b"), "")).alias("motif")
        distinct_betas = sequences.select(*group_cols, "cdr3b").distinct()
        return materialise(
            distinct_betas.select(*group_cols, motifs)
            .groupBy(*group_cols, "motif")
            .count()
        )

    background, foreground = run_concurrently(
        chains.sparkSession,
        lambda: count_motifs(beta_chains(chains, MIN_SEARCH_LENGTH)),
        lambda: count_motifs(get_labelled_betas(entries), "epitope"),
    )
    receptor_counts = foreground.filter("motif = ''").selectExpr(
        "epitope", "count AS receptors"
    )
    return (
        foreground.filter(f"motif <> '' AND count >= {min_receptors}")
        .withColumnRenamed("count", "with_motif")
        .join(receptor_counts, "epitope")
        # Safe to broadcast: there are at most 20 ** 3 motifs.
        .join(broadcast(background), "motif", "left")
        .withColumn(
            "size",
            background.filter("motif = ''")
            .selectExpr("coalesce(sum(count), 0)")
            .scalar(),
        )
        .selectExpr(
            "epitope",
            "motif",
            "with_motif",
            "receptors",
            "coalesce(count, 0) AS background_with_motif",
            "(with_motif / receptors) / ((coalesce(count, 0) + 1) / (size + 1)) AS enrichment",
        )
        .filter(col("enrichment") >= min_enrichment)
    )
