"""Jobs that match ``query_rows`` against ``known_receptors`` and score predefined sequence pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clonoseek.functions.blosum import pair_scores
from clonoseek.functions.labels import extract_gene
from clonoseek.functions.text import clean_sequence
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.harmonise import ANNOTATIONS
from clonoseek.operators.naming import assign_query_names, assign_last_query_name
from clonoseek.operators.search import (
    DEFAULT_RULE,
    MatchRule,
    format_score,
    search,
    filter_searchable_entries,
    filter_usable_queries,
)
from clonoseek.operators.similarity import blosum_pairs
from clonoseek.sources.tables import read_query_rows, read_table
from clonoseek.workspace import materialise


def _read_annotated_entries(
    spark: SparkSession, data_dir: str, rule: MatchRule
) -> DataFrame:
    entries = read_table(spark, data_dir, "known_receptors")
    return entries.selectExpr("entry_id", *rule.columns, *ANNOTATIONS, "source_db")


def match_known_receptors(
    spark: SparkSession, data_dir: str, rule: MatchRule
) -> DataFrame:
    """Return one row per query and known receptor that match under ``rule``, with the entry's annotations."""
    queries = read_query_rows(spark, data_dir).selectExpr(
        "query_id", "query_name", *rule.query_columns
    )
    hits = search(queries, _read_annotated_entries(spark, data_dir, rule), rule)
    return hits.selectExpr("query_id", "entry_id", "* EXCEPT (query_id, entry_id)")


def match_exact_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match queries to known receptors with an identical beta chain."""
    return match_known_receptors(spark, data_dir, MatchRule("exact", chain="beta"))


def match_exact_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match queries to known receptors with an identical alpha chain."""
    return match_known_receptors(spark, data_dir, MatchRule("exact", chain="alpha"))


def match_exact_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match queries to known receptors with identical alpha and beta chains."""
    return match_known_receptors(spark, data_dir, MatchRule("exact", chain="paired"))


def match_blosum_beta(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Match queries to known receptors by BLOSUM62 similarity of the beta chain."""
    return match_known_receptors(
        spark, data_dir, MatchRule("blosum", threshold, "beta")
    )


def match_blosum_alpha(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Match queries to known receptors by BLOSUM62 similarity of the alpha chain."""
    return match_known_receptors(
        spark, data_dir, MatchRule("blosum", threshold, "alpha")
    )


def match_blosum_paired(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Match queries to known receptors where each chain meets the BLOSUM62 similarity threshold."""
    return match_known_receptors(
        spark, data_dir, MatchRule("blosum", threshold, "paired")
    )


def match_edit_beta(
    spark: SparkSession, data_dir: str, max_edits: float = 1
) -> DataFrame:
    """Match queries to known receptors whose beta chain is within edit distance ``max_edits``."""
    return match_known_receptors(spark, data_dir, MatchRule("edit", max_edits, "beta"))


def match_edit_alpha(
    spark: SparkSession, data_dir: str, max_edits: float = 1
) -> DataFrame:
    """Match queries to known receptors whose alpha chain is within edit distance ``max_edits``."""
    return match_known_receptors(spark, data_dir, MatchRule("edit", max_edits, "alpha"))


def match_edit_paired(
    spark: SparkSession, data_dir: str, max_edits: float = 1
) -> DataFrame:
    """Match queries to known receptors where each chain is within edit distance ``max_edits``."""
    return match_known_receptors(
        spark, data_dir, MatchRule("edit", max_edits, "paired")
    )


def match_edit_wide(
    spark: SparkSession, data_dir: str, max_edits: float = 2
) -> DataFrame:
    """Run the beta edit distance search with a default limit of two; a fractional limit is truncated."""
    return match_edit_beta(spark, data_dir, max_edits)


def match_distinct_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one exact beta hit per repertoire and known receptor, with the last matching query's name."""
    distinct_sequences = (
        filter_usable_queries(read_query_rows(spark, data_dir))
        .groupBy("repertoire_id", "query_cdr3b")
        .agg(
            expr("max_by(query_name, query_id) AS query_name"),
            expr("count(*) AS queries"),
        )
    )
    hits = search(
        distinct_sequences,
        read_table(spark, data_dir, "known_receptors"),
        MatchRule("exact"),
    )
    return hits.selectExpr(
        "repertoire_id",
        "entry_id",
        "query_name",
        "queries",
        "cdr3b",
        *ANNOTATIONS,
        "source_db",
    )


def match_under_last_name(
    spark: SparkSession, data_dir: str, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return hits with one name per clone, taken from the repertoire's last query with the same sequence."""
    raw_queries = read_query_rows(spark, data_dir).select(
        "repertoire_id", "query_id", "query_name", *rule.query_columns
    )
    queries = materialise(
        assign_last_query_name(
            filter_usable_queries(raw_queries, rule),
            "repertoire_id",
            "query_id",
            rule.query_columns,
        )
    )
    return search(queries, _read_annotated_entries(spark, data_dir, rule), rule)


def name_repertoire_queries(
    spark: SparkSession, data_dir: str, chain: str = "beta"
) -> DataFrame:
    """Name unnamed queries by row number, then deduplicate by repertoire and name, keeping the last row."""
    chain_columns = MatchRule(chain=chain).query_columns
    return assign_query_names(
        read_query_rows(spark, data_dir), "repertoire_id", "query_id", chain_columns
    )


def match_same_v_gene(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Return BLOSUM62 beta hits that share the query's V gene, ignoring the allele."""
    v_gene = extract_gene("v_beta").alias("v_gene")
    queries = read_query_rows(spark, data_dir).select("query_id", "query_cdr3b", v_gene)
    entries = read_table(spark, data_dir, "known_receptors").select(
        "entry_id", "cdr3b", v_gene, "epitope", "source_db"
    )
    return search(
        queries, entries, MatchRule("blosum", threshold), same=["v_gene"]
    ).selectExpr(
        "query_id",
        "entry_id",
        "query_cdr3b",
        "cdr3b",
        "v_gene",
        "score",
        "epitope",
        "source_db",
    )


def approx_loose_match(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.80,
    complete_from: float = 0.88,
) -> DataFrame:
    """Find distinct beta pairs at a low similarity threshold, trading recall on the weakest matches for speed.

    There are no false positives, scores are exact, and every pair scoring at least ``complete_from`` is returned.
    """
    queries = (
        filter_usable_queries(read_query_rows(spark, data_dir))
        .select("query_cdr3b")
        .distinct()
    )
    known_betas = (
        filter_searchable_entries(read_table(spark, data_dir, "known_receptors"))
        .select("cdr3b")
        .distinct()
    )
    pairs = blosum_pairs(
        queries,
        known_betas,
        {"query_cdr3b": "cdr3b"},
        threshold,
        complete_from=complete_from,
    )
    return pairs.select("query_cdr3b", "cdr3b", format_score().alias("score"))


def score_pairs_blosum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BLOSUM62 similarity of each tested peptide in the mutational scans to its native peptide."""
    scores = pair_scores(
        clean_sequence("index_peptide"), clean_sequence("peptide")
    ).alias("scores")
    return (
        read_table(spark, data_dir, "batcave_scans")
        .select("row_id", scores)
        .select("row_id", "scores.*")
    )


def score_pairs_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported chain's search CDR3 (curated or calculated) and the edit distance between the two."""
    stack_args = ", ".join(
        f"{n}, chain_{n}_cdr3_curated, chain_{n}_cdr3_calculated" for n in (1, 2)
    )
    chains = (
        read_table(spark, data_dir, "receptor_exports")
        .selectExpr(
            "row_id", f"stack(2, {stack_args}) AS (chain_no, curated, calculated)"
        )
        .filter("curated IS NOT NULL OR calculated IS NOT NULL")
        .selectExpr("*", "if(curated <> '', 'curated', 'calculated') AS origin")
    )
    return with_computed_columns(
        chains,
        curated=clean_sequence("curated"),
        calculated=clean_sequence("calculated"),
    ).selectExpr(
        "row_id",
        "chain_no",
        "origin",
        "if(origin = 'curated', curated, calculated) AS cdr3",
        "if(curated <> '' AND calculated <> '', levenshtein(curated, calculated), NULL) AS edit_distance",
    )
