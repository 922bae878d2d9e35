"""Reports on search hits.

When an expanded clone matches a well-studied receptor, the join fans out to the product of their
row counts. These reports avoid that fan-out by pre-aggregating each side per sequence and multiplying
the counts. The inputs are the same as for :func:`clonoseek.operators.search.search`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode_outer, min_by, row_number, struct

from clonoseek.functions.labels import extract_allele_groups
from clonoseek.functions.text import trim_whitespace
from clonoseek.operators.ordering import union_all
from clonoseek.operators.search import (
    DEFAULT_RULE,
    MatchRule,
    clean_queries,
    find_matching_sequences,
    format_score,
    filter_searchable_entries,
    filter_usable_queries,
)
from clonoseek.operators.skew import salted_join, repartition_for_fanout
from clonoseek.session import run_concurrently
from clonoseek.workspace import materialise


def _materialise_counts(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    return materialise(df.groupBy(*group_cols).agg(F.expr(f"count(*) AS {count_col}")))


def _match_entries(
    usable_queries: DataFrame, entry_counts: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join each query sequence to its matching rows in ``entry_counts``, with the match ``score``."""
    return find_matching_sequences(usable_queries, entry_counts, rule).join(
        entry_counts, rule.columns
    )


def _count_and_match(
    queries: DataFrame,
    entries: DataFrame,
    rule: MatchRule,
    query_group_cols: Sequence[str],
    entry_group_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return each query sequence's ``copies`` per query group, and its matches with ``entries`` per entry group.

    Each table is read and cleaned once. Blocking and hot key detection read only the materialised counts.
    """
    query_counts, entry_counts = run_concurrently(
        queries.sparkSession,
        lambda: _materialise_counts(
            filter_usable_queries(queries, rule),
            [*query_group_cols, *rule.query_columns],
            "copies",
        ),
        lambda: _materialise_counts(
            filter_searchable_entries(entries, rule),
            [*rule.columns, *entry_group_cols],
            "entries",
        ),
    )
    return query_counts, _match_entries(query_counts, entry_counts, rule)


def _distance(rule: MatchRule, score_col: str = "score") -> str:
    """Return a SQL expression that converts the score to a distance, where lower is better."""
    return score_col if rule.method == "edit" else f"-{score_col}"


def hit_aggregates(
    rule: MatchRule = DEFAULT_RULE, weight: str = "1"
) -> dict[str, Column]:
    """Return aggregate expressions that count hits and their distinct query sequences, epitopes and sources.

    Each row counts as ``weight`` hits. In paired mode, distinct sequences are counted by beta chain.
    """
    agg_exprs = {
        "hits": f"coalesce(sum({weight}), 0)",
        "sequences_hit": f"count(DISTINCT {rule.query_columns[-1]})",
        "epitopes": "count(DISTINCT epitope)",
        "sources": "count(DISTINCT source_db)",
    }
    return {name: F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()}


def summarise_hit_rows(
    hits: DataFrame,
    groups: DataFrame,
    group_col: str,
    rule: MatchRule = DEFAULT_RULE,
    weight: str = "1",
) -> DataFrame:
    """Add the :func:`hit_aggregates` columns to ``groups``, with zeros for groups that have no hits."""
    aggregates = hit_aggregates(rule, weight)
    return groups.join(
        hits.groupBy(group_col).agg(*aggregates.values()), group_col, "left"
    ).fillna(0, list(aggregates))


def summarise_hits(
    queries: DataFrame,
    catalogue: DataFrame,
    group_col: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the number of ``queries`` and the :func:`hit_aggregates` for each query group."""
    entries = catalogue.withColumn("epitope", trim_whitespace("epitope"))
    query_counts, matches = _count_and_match(
        queries, entries, rule, [group_col], ["epitope", "source_db"]
    )
    weighted_hits = salted_join(query_counts, matches, rule.query_columns)
    groups = queries.groupBy(group_col).agg(F.expr("count(*) AS queries"))
    return summarise_hit_rows(
        weighted_hits, groups, group_col, rule, weight="copies * entries"
    )


def hits_by_source(
    queries: DataFrame,
    catalogue: DataFrame,
    group_col: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Count hits per query group and source, and rank each group's sources by descending hit count."""
    query_counts, matches = _count_and_match(
        queries, catalogue, rule, [group_col], ["source_db"]
    )
    rank_window = Window.partitionBy(group_col).orderBy(desc("hits"), "source_db")
    return (
        salted_join(query_counts, matches, rule.query_columns)
        .groupBy(group_col, "source_db")
        .agg(F.expr("sum(copies * entries) AS hits"))
        .withColumn("source_rank", row_number().over(rank_window))
    )


def hits_by_allele_group(
    queries: DataFrame,
    catalogue: DataFrame,
    group_col: str,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Count each query group's hits under every HLA allele group the entry lists, or under null if it lists none."""
    query_counts, matches = _count_and_match(
        queries, catalogue, rule, [group_col], ["hla"]
    )
    allele_matches = (
        matches.withColumn("allele_group", explode_outer(extract_allele_groups("hla")))
        .groupBy(*rule.query_columns, "allele_group")
        .agg(F.expr("sum(entries) AS entries"))
    )
    return (
        salted_join(query_counts, allele_matches, rule.query_columns)
        .groupBy(group_col, "allele_group")
        .agg(
            F.expr("sum(copies * entries) AS hits"),
            F.expr("sum(copies) AS queries_hit"),
        )
    )


def best_hits(
    queries: DataFrame,
    catalogue: DataFrame,
    detail_cols: Sequence[str],
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return every query with its number of ``hits`` and best-scoring entry, breaking ties by lowest ``entry_id``.

    The entry's chains, ``score`` and ``detail_cols`` are null for queries with no hits.
    """
    entries = filter_searchable_entries(catalogue, rule)
    first_entries = entries.groupBy(*rule.columns).agg(
        F.expr("count(*) AS entries"),
        F.expr(
            f"min_by(struct({', '.join(['entry_id', *detail_cols])}), entry_id) AS first"
        ),
    )
    hit_struct = struct(
        "first.entry_id",
        *rule.columns,
        format_score(rule).alias("score"),
        *(f"first.{name}" for name in detail_cols),
    )
    best_matches = (
        find_matching_sequences(filter_usable_queries(queries, rule), entries, rule)
        .join(first_entries, rule.columns)
        .groupBy(*rule.query_columns)
        .agg(
            F.expr("sum(entries) AS hits"),
            min_by(
                hit_struct, F.expr(f"struct({_distance(rule)}, first.entry_id)")
            ).alias("best"),
        )
    )
    passthrough_cols = [
        name for name in queries.columns if name not in rule.query_columns
    ]
    return salted_join(
        clean_queries(queries, rule), best_matches, rule.query_columns, "left"
    ).selectExpr(*passthrough_cols, "coalesce(hits, 0) AS hits", "best.*")


def rank_epitopes(
    queries: DataFrame, catalogue: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Rank each query's candidate epitopes by best score, then by number of supporting sources."""
    usable_queries = filter_usable_queries(queries, rule)
    entries = filter_searchable_entries(catalogue, rule).withColumn(
        "epitope", trim_whitespace("epitope")
    )
    # Rank the distinct epitopes once per distinct sequence, before joining back to the query rows.
    rank_window = Window.partitionBy(*rule.query_columns).orderBy(
        F.expr(_distance(rule, "best_score")), F.expr("-size(sources)"), "epitope"
    )
    ranked = (
        _match_entries(
            usable_queries,
            _materialise_counts(
                entries, [*rule.columns, "epitope", "source_db"], "entries"
            ),
            rule,
        )
        .filter("epitope <> ''")
        .groupBy(*rule.query_columns, "epitope")
        .agg(
            F.expr(f"min_by(score, {_distance(rule)}) AS best_score"),
            F.expr("sum(entries) AS entries"),
            F.expr("sort_array(collect_set(source_db)) AS sources"),
        )
        .withColumn("epitope_rank", row_number().over(rank_window))
    )
    return salted_join(
        usable_queries, repartition_for_fanout(ranked), rule.query_columns
    ).drop(*rule.query_columns)


def sweep_thresholds(
    queries: DataFrame, catalogue: DataFrame, min_pct: int = 90, chain: str = "beta"
) -> DataFrame:
    """Count hits, matched queries and matched entries at each integer similarity percentage from ``min_pct`` to 100.

    The search runs once, at the lowest threshold. A hit counts towards every threshold its score meets,
    and a query or entry counts towards every threshold its best hit meets.
    """
    if chain == "paired":
        raise ValueError(
            "A sweep needs one chain: a paired score is a mean, not what a threshold tests."
        )
    rule = MatchRule("blosum", min_pct / 100, chain)
    query_counts, entry_matches = _count_and_match(queries, catalogue, rule, [], [])
    rounded_pct = "int(score * 100 + 0.5)"
    matches = materialise(
        salted_join(query_counts, entry_matches, rule.query_columns).selectExpr(
            "*", f"{rounded_pct} - if(score >= {rounded_pct} / 100D, 0, 1) AS reached"
        )
    )

    def counts_at_max_threshold(
        sequence_cols: Sequence[str], count_col: str, measure: str
    ) -> DataFrame:
        max_thresholds = matches.groupBy(*sequence_cols, count_col).agg(
            F.expr("max(reached) AS reached")
        )
        return max_thresholds.selectExpr(
            "reached", f"'{measure}' AS measure", f"{count_col} AS amount"
        )

    measure_counts = union_all(
        [
            matches.selectExpr(
                "reached", "'hits' AS measure", "copies * entries AS amount"
            ),
            counts_at_max_threshold(rule.query_columns, "copies", "queries_hit"),
            counts_at_max_threshold(rule.columns, "entries", "entries_hit"),
            # A zero-count placeholder ensures every threshold has a row, even when nothing matches.
            queries.sparkSession.sql(
                "SELECT 100 AS reached, 'hits' AS measure, 0L AS amount"
            ),
        ]
    )
    return (
        measure_counts.groupBy("reached", "measure")
        .agg(F.expr("sum(amount) AS amount"))
        .selectExpr("*", f"explode(sequence({min_pct}, reached)) AS threshold_pct")
        .groupBy("threshold_pct")
        .agg(
            *(
                F.expr(f"sum(if(measure = '{m}', amount, 0)) {m}")
                for m in ("hits", "queries_hit", "entries_hit")
            )
        )
    )
