"""Search a table of queries against a catalogue of known receptors.

Query chains are in ``query_cdr3a`` and ``query_cdr3b``, catalogue chains in ``cdr3a`` and
``cdr3b``. Similarity is computed on deduplicated sequences and then joined back to the input rows,
so each clone is scored once regardless of its cell count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bround, col, desc, expr

from clonoseek.functions.text import MIN_SEARCH_LENGTH, clean_sequence, quoted
from clonoseek.operators.columns import (
    require_columns,
    with_computed_columns,
    filter_valid_sequences,
)
from clonoseek.operators.similarity import LOOSE_THRESHOLD, blosum_pairs, edit_pairs
from clonoseek.operators.skew import salted_join
from clonoseek.session import run_concurrently
from clonoseek.workspace import materialise

METHODS = ("blosum", "edit", "exact")
CHAIN_COLUMNS = {"beta": ("cdr3b",), "alpha": ("cdr3a",), "paired": ("cdr3a", "cdr3b")}
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a query to a catalogue entry.

    ``blosum`` requires a similarity of at least ``threshold``. ``edit`` requires a distance of at most
    ``int(threshold)``, so the default of 0.97 allows no edits. ``exact`` ignores the threshold. In
    ``paired`` mode each chain must pass independently, and the score is the mean of the similarities
    or the sum of the distances.
    """

    method: str = "blosum"
    threshold: float = 0.97
    chain: str = "beta"

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"Unknown method {self.method!r}; choose from {list(METHODS)}."
            )
        if self.chain not in CHAIN_COLUMNS:
            raise ValueError(
                f"Unknown chain mode {self.chain!r}; choose from {list(CHAIN_COLUMNS)}."
            )
        if self.method == "edit" and self.threshold < 0:
            raise ValueError("An edit limit cannot be negative.")

    @property
    def columns(self) -> list[str]:
        """The catalogue columns that are compared."""
        return list(CHAIN_COLUMNS[self.chain])

    @property
    def query_columns(self) -> list[str]:
        """The query columns that are compared."""
        return [f"query_{column}" for column in self.columns]

    @property
    def is_equality(self) -> bool:
        """Whether only identical sequences match."""
        return self.method == "exact" or (
            self.method == "edit" and int(self.threshold) == 0
        )


DEFAULT_RULE = MatchRule()


def clean_queries(queries: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Trim and upper-case the compared chain columns without dropping any queries."""
    return with_computed_columns(
        queries, **{name: clean_sequence(name) for name in rule.query_columns}
    )


def filter_usable_queries(
    queries: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Clean queries and drop those that cannot match. Only the ``edit`` method accepts unknown residues."""
    require_columns(queries, rule.query_columns, "The query table")
    if rule.method != "edit":
        return filter_valid_sequences(
            queries, *rule.query_columns, min_length=MIN_SEARCH_LENGTH
        )
    return clean_queries(queries.dropna(subset=rule.query_columns), rule)


def filter_searchable_entries(
    catalogue: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Clean the compared chains and keep entries where they are valid and meet the minimum length."""
    require_columns(catalogue, rule.columns, "The catalogue")
    return filter_valid_sequences(
        catalogue, *rule.columns, min_length=MIN_SEARCH_LENGTH
    )


def format_score(rule: MatchRule = DEFAULT_RULE) -> Column:
    """Format ``score`` for output as an integer distance or a similarity rounded to four decimals."""
    return bround("score", SCORE_DECIMALS) if rule.method == "blosum" else col("score")


def _as_self_matches(entries: DataFrame, rule: MatchRule) -> DataFrame:
    query_aliases = (f"{name} AS query_{name}" for name in rule.columns)
    return entries.selectExpr(
        "*", *query_aliases, "0 score" if rule.method == "edit" else "1D score"
    )


def _match_single_chain(
    queries: DataFrame,
    targets: DataFrame,
    column: str,
    rule: MatchRule,
    same: Sequence[str],
) -> DataFrame:
    if rule.method == "edit":
        return edit_pairs(
            queries, targets, f"query_{column}", column, int(rule.threshold), same
        )
    return blosum_pairs(
        queries, targets, {f"query_{column}": column}, rule.threshold, same
    )


def _match_both_chains(
    queries: DataFrame, entries: DataFrame, rule: MatchRule, same: Sequence[str]
) -> DataFrame:
    """Match beta chains and then alpha chains, for rules with too many blocking keys per chain to combine.

    Alpha matching also uses blocking, since a public beta can be paired with a very large number of alphas.
    """

    def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            queries.sparkSession, *(partial(materialise, df) for df in dfs)
        )

    queries, entries = materialise_all(queries, entries)
    query_keys = [*same, "query_cdr3b"]
    entry_keys = [*same, "cdr3b"]
    query_beta_counts = _count_by(queries, query_keys, "_asked")
    entry_beta_counts = _count_by(entries, entry_keys, "_known")
    beta_matches = materialise(
        _match_single_chain(query_beta_counts, entry_beta_counts, "cdr3b", rule, same)
    )
    beta_scores = beta_matches.selectExpr(
        *map(quoted, query_keys), "cdr3b", "score AS beta_score"
    )
    queries, entries = materialise_all(
        salted_join(
            queries,
            beta_scores,
            query_keys,
            row_counts=beta_matches.withColumnRenamed("_asked", "count"),
        ),
        salted_join(
            entries,
            beta_scores,
            entry_keys,
            "left_semi",
            row_counts=beta_matches.withColumnRenamed("_known", "count"),
        ),
    )
    paired_score_sql = (
        "score + beta_score" if rule.method == "edit" else "(score + beta_score) / 2"
    )
    return (
        _match_single_chain(queries, entries, "cdr3a", rule, entry_keys)
        .withColumn("score", expr(paired_score_sql))
        .drop("beta_score")
    )


def _count_by(df: DataFrame, columns: Sequence[str], count_column: str) -> DataFrame:
    return df.groupBy(*map(quoted, columns)).agg(expr(f"count(*) AS {count_column}"))


def _match_distinct(
    queries: DataFrame, entries: DataFrame, rule: MatchRule, same: Sequence[str]
) -> DataFrame:
    """Match two tables of distinct sequences, preserving their other columns."""
    if rule.is_equality:
        return _as_self_matches(entries, rule).join(
            queries, [*same, *rule.query_columns]
        )
    if rule.chain != "paired":
        return _match_single_chain(queries, entries, rule.columns[0], rule, same)
    if rule.method == "blosum" and rule.threshold >= LOOSE_THRESHOLD:
        return blosum_pairs(
            queries,
            entries,
            dict(zip(rule.query_columns, rule.columns)),
            rule.threshold,
            same,
        )
    return _match_both_chains(queries, entries, rule, same)


def find_matching_sequences(
    queries: DataFrame,
    entries: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct matches between usable queries and searchable entries, with unrounded scores.

    The result has the compared columns of both sides, the ``same`` columns and ``score``. Reports join
    their per-sequence counts to it, which avoids expanding to one row per hit.
    """
    query_sequences = queries.select(*same, *rule.query_columns)
    entry_sequences = entries.select(*same, *rule.columns)
    return _match_distinct(
        query_sequences.distinct(), entry_sequences.distinct(), rule, same
    )


def search(
    queries: DataFrame,
    catalogue: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return one row per matching query and catalogue entry, preserving duplicate input rows.

    Columns named in ``same``, such as a V gene, must also be equal. The result has the query's
    other columns, the cleaned chains of both sides, ``score``, and the entry's other columns.

    Similarity matches between distinct sequences are materialised eagerly, with per-sequence row counts.
    Evaluating the result only joins the input rows back, using those counts to salt the joins.
    """
    extra_query_columns = [
        name for name in queries.columns if name not in rule.query_columns
    ]
    extra_entry_columns = [
        name for name in catalogue.columns if name not in (*rule.columns, *same)
    ]
    output_columns = [
        *extra_query_columns,
        *rule.query_columns,
        *rule.columns,
        "score",
        *extra_entry_columns,
    ]
    duplicate_columns = sorted(
        {name for name in output_columns if output_columns.count(name) > 1}
    )
    if duplicate_columns:
        raise ValueError(
            f"The hits would have the columns {duplicate_columns} twice; rename or drop them."
        )

    queries, entries = filter_usable_queries(queries, rule), filter_searchable_entries(
        catalogue, rule
    )
    query_keys = [*same, *rule.query_columns]
    entry_keys = [*same, *rule.columns]
    if rule.is_equality:
        hits = salted_join(
            queries, _as_self_matches(entries, rule), query_keys, many_to_many=True
        )
        return hits.selectExpr(*map(quoted, output_columns))

    query_counts = _count_by(queries, query_keys, "_queries")
    entry_counts = _count_by(entries, entry_keys, "_entries")
    matches = materialise(
        _match_distinct(query_counts, entry_counts, rule, same).withColumn(
            "score", format_score(rule)
        )
    )
    scores = matches.drop("_queries", "_entries")
    matched_entries = salted_join(
        entries,
        scores,
        entry_keys,
        row_counts=matches.withColumnRenamed("_entries", "count"),
    )
    hits = salted_join(
        queries,
        matched_entries,
        query_keys,
        many_to_many=True,
        row_counts=matches.withColumnRenamed("_queries", "count"),
        lookup_counts=matches.groupBy(*map(quoted, query_keys)).agg(
            expr("sum(_entries) AS count")
        ),
    )
    return hits.selectExpr(*map(quoted, output_columns))


def sort_hits(
    hits: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    within: Sequence[str] = (),
    then_by: Sequence[str] | None = None,
    best_first: bool = False,
) -> DataFrame:
    """Sort hits by query sequence (the alpha chain in paired mode), then by score descending.

    For ``edit`` rules this puts the largest distance first, unless ``best_first`` is set. ``within``
    lists the leading sort columns. ``then_by`` breaks ties and defaults to all other columns, so the
    order is deterministic and the hits of a very large clone can span partitions.
    """
    leading_columns = [*within, rule.query_columns[0]]
    if then_by is None:
        then_by = [
            name for name in hits.columns if name not in (*leading_columns, "score")
        ]
    score_order = (
        asc("score") if best_first and rule.method == "edit" else desc("score")
    )
    return hits.orderBy(*leading_columns, score_order, *map(quoted, then_by))
