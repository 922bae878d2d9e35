"""Similarity joins between two tables of distinct sequences.

Each join adds lossless blocking keys to both sides, joins on them to generate candidate pairs, and
returns the distinct pairs whose exact score meets the threshold. Columns named in ``same`` are
additional join keys; all other columns are passed through and must have different names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, levenshtein, monotonically_increasing_id

from clonoseek.functions import blosum
from clonoseek.operators import blocking
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.skew import BucketedTable, salted_join, repartition_for_fanout
from clonoseek.session import get_shuffle_partitions
from clonoseek.workspace import materialise

# Below this similarity threshold, each sequence has many blocking keys and most candidate pairs are not identical.
LOOSE_THRESHOLD = 0.95

# An approximate search still finds every pair that differs by at most this many substitutions.
_GUARANTEED_RECALL_SUBSTITUTIONS = 3


def _generate_candidate_pairs(
    queries: DataFrame,
    targets: DataFrame,
    sequence_columns: Sequence[str],
    same: Sequence[str],
) -> DataFrame:
    candidates = salted_join(
        targets,
        queries,
        [blocking.BLOCKING_KEY, *same],
        many_to_many=True,
        distinct_by=sequence_columns,
        fineness=8,
    )
    return candidates.drop(blocking.BLOCKING_KEY)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the result distributed across all shuffle partitions.

    Duplicates come from different blocking keys, so map-side deduplication would remove few of them.
    """
    return pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), *pairs.columns
    ).distinct()


def _with_blosum_key(
    df: DataFrame, sequence_columns: Sequence[str], threshold: float, widen: bool
) -> DataFrame:
    """Add a composite blocking key over all sequence columns, and a ``_self_`` score for each column."""
    scored = keyed = with_computed_columns(
        df, **{f"_self_{name}": blosum.self_score(name) for name in sequence_columns}
    )
    for name in sequence_columns:
        keyed = blocking.with_blosum_keys(
            keyed, name, f"_self_{name}", threshold, f"_key_{name}"
        )
    keys_sql = ", ".join(f"_key_{name}" for name in sequence_columns)
    keyed = keyed.selectExpr(
        f"* EXCEPT ({keys_sql})", f"xxhash64({keys_sql}) AS {blocking.BLOCKING_KEY}"
    )
    if widen:
        return keyed.unionByName(
            blocking.with_substitution_keys(
                scored, sequence_columns[0], _GUARANTEED_RECALL_SUBSTITUTIONS
            )
        )
    return keyed


class BlosumIndex:
    """A materialised blocking index over rows with valid sequences, for candidate lookups by small query batches."""

    def __init__(self, targets: DataFrame, column: str, threshold: float) -> None:
        self._columns = targets.columns
        self._threshold = threshold
        targets_with_ids = materialise(
            targets.withColumn("_row", monotonically_increasing_id())
        )
        self._table = BucketedTable(
            _with_blosum_key(targets_with_ids, [column], threshold, widen=False),
            [blocking.BLOCKING_KEY],
        )

    def candidates(self, queries: DataFrame, column: str) -> DataFrame:
        """Return the rows that share a blocking key with a valid sequence in ``column``, a superset of its matches."""
        keyed_queries = _with_blosum_key(
            queries.select(column).distinct(), [column], self._threshold, widen=False
        )
        candidate_rows = self._table.join(
            keyed_queries.select(blocking.BLOCKING_KEY).distinct()
        )
        return candidate_rows.select("_row", *self._columns).distinct().drop("_row")


def blosum_pairs(
    queries: DataFrame,
    targets: DataFrame,
    column_mapping: Mapping[str, str],
    threshold: float,
    same: Sequence[str] = (),
    complete_from: float | None = None,
) -> DataFrame:
    """Return pairs of rows whose valid sequences have a BLOSUM similarity of at least ``threshold``.

    ``column_mapping`` maps query columns to target columns. Each pair must pass, and ``score`` is their mean.
    Blocking key counts multiply across columns, so compare one column at a time below :data:`LOOSE_THRESHOLD`.

    Recall is complete unless ``complete_from`` is given. In that case, the cheaper blocking keys of that
    stricter threshold find all pairs that reach it, plus lower-scoring pairs with many conservative
    substitutions. Exact-residue keys add the pairs with a few non-conservative substitutions.
    """
    blocking_threshold = (
        threshold if complete_from is None else max(threshold, complete_from)
    )
    is_loose = blocking_threshold < LOOSE_THRESHOLD
    query_column, target_column = next(iter(column_mapping.items()))
    if is_loose:
        queries = repartition_for_fanout(queries).withColumn(
            "_packed_query", blosum.pack_middle_letters(query_column)
        )
        targets = repartition_for_fanout(targets).withColumn(
            "_packed_target", blosum.pack_middle_letters(target_column)
        )
    candidates = _generate_candidate_pairs(
        _with_blosum_key(
            queries,
            list(column_mapping),
            blocking_threshold,
            widen=blocking_threshold > threshold,
        ),
        _with_blosum_key(
            targets,
            list(column_mapping.values()),
            blocking_threshold,
            widen=blocking_threshold > threshold,
        ),
        [*column_mapping, *column_mapping.values()],
        same,
    )
    if is_loose:
        packed_columns = ("_packed_query", "_packed_target")
        prefilter = blosum.may_reach_threshold(
            threshold,
            packed_columns,
            (f"_self_{query_column}", f"_self_{target_column}"),
        )
        candidates = candidates.filter(prefilter).drop(*packed_columns)

    scores = {
        f"_score_{q}": blosum.similarity(q, t, f"_self_{q}", f"_self_{t}")
        for q, t in column_mapping.items()
    }
    temp_columns = [
        *scores,
        *(f"_self_{name}" for name in (*column_mapping, *column_mapping.values())),
    ]
    # At loose thresholds a pair shares many keys, so deduplicate before scoring. At strict ones it shares about one.
    matches = (
        with_computed_columns(
            _deduplicate_pairs(candidates) if is_loose else candidates, **scores
        )
        .filter(" AND ".join(f"{score} >= {threshold}D" for score in scores))
        .selectExpr(
            f"* EXCEPT ({', '.join(temp_columns)})",
            f"({' + '.join(scores)}) / {len(scores)} AS score",
        )
    )
    return matches if is_loose else _deduplicate_pairs(matches)


def edit_pairs(
    queries: DataFrame,
    targets: DataFrame,
    query_column: str,
    target_column: str,
    max_edits: int,
    same: Sequence[str] = (),
    longer_by: range | None = None,
) -> DataFrame:
    """Return pairs of arbitrary strings with a Levenshtein distance (``score``) of at most ``max_edits``.

    ``longer_by`` keeps only pairs where the query's length minus the target's is in that range.
    """
    if max_edits > 1:
        queries = repartition_for_fanout(queries)
    candidates = _generate_candidate_pairs(
        blocking.with_edit_probes(queries, query_column, max_edits, longer_by),
        blocking.with_edit_keys(targets, target_column, max_edits),
        [query_column, target_column],
        same,
    )
    if longer_by is not None:
        candidates = candidates.filter(
            (length(query_column) - length(target_column)).isin(*longer_by)
        )
    # With a threshold, levenshtein exits early and returns -1 if the distance exceeds it.
    scored = with_computed_columns(
        candidates, score=levenshtein(query_column, target_column, max_edits)
    )
    return _deduplicate_pairs(scored.filter("score >= 0"))


def single_edit_edges(sequences: DataFrame, column: str) -> DataFrame:
    """Return each unordered pair ``(a, b)`` of distinct sequences with an edit distance of one."""
    pairs = edit_pairs(
        sequences.selectExpr(f"{column} AS a"),
        sequences.selectExpr(f"{column} AS b"),
        "a",
        "b",
        max_edits=1,
        longer_by=range(2),
    )
    return pairs.filter("length(a) > length(b) OR a < b").select("a", "b")
