"""Equi-joins that handle data skew by salting hot keys across many tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from clonoseek.functions.text import quoted
from clonoseek.session import get_shuffle_partitions
from clonoseek.workspace import materialise, materialise_bucketed

ROWS_PER_SLICE = 2_048
MAX_SALT_BUCKETS = 4_096

# Caps the size of the broadcast hot key table, at 16 bytes per key. Any key beyond the limit accounts
# for less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Approximate number of rows sampled per salt bucket when estimating key frequencies.
_SAMPLES_PER_SALT_BUCKET = 16


def _stable_columns(df: DataFrame) -> list[str]:
    """List columns that hash deterministically, excluding maps (unhashable) and floats (may round differently on retry)."""
    return [
        name for name, dtype in df.dtypes if not re.search("map<|double|float", dtype)
    ]


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns)) or 0})"


def _join_key_hash_sql(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes the join keys as their common types, since equal int and bigint values hash differently."""
    if all(df.schema[name].dataType == lookup_df.schema[name].dataType for name in on):
        return _hash_sql(on)
    join_keys = list(map(quoted, on))
    common_dtypes = df.select(join_keys).union(lookup_df.select(join_keys)).dtypes
    return f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in common_dtypes)})"


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, so adaptive execution does not coalesce them."""
    # Partition by a hash: with the raw columns, Spark would drop this shuffle as redundant after a distinct.
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), expr(_hash_sql(_stable_columns(df)))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
    row_counts: DataFrame | None = None,
    lookup_counts: DataFrame | None = None,
    distinct_by: Sequence[str] | None = None,
    fineness: int = 1,
    shuffled: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)``, salting the skewed join keys of ``df``.

    The rows of each hot key are split into salt buckets, and that key's ``lookup_df`` rows are replicated
    to every bucket; other keys are not replicated. Adaptive execution cannot replace this: it detects
    skew from a partition's input size, whereas joining an expanded clone to its catalogue entries has a
    small input and a very large output.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        many_to_many: Also salt the hot keys of ``lookup_df`` (inner joins only). A key that is hot
            on both sides uses the cross product of their salt buckets.
        row_counts: Precomputed row ``count`` per key of ``df``; rare keys may be omitted.
            Without it, ``df`` is evaluated twice and must be deterministic.
        lookup_counts: Like ``row_counts``, for ``lookup_df`` in a many-to-many join.
        distinct_by: Columns that distinguish rows with the same key. If set, key counts are estimated from a sample.
        fineness: Divisor for the salt bucket size, for joins where each row has many matches.
        shuffled: Never broadcast either side, regardless of Spark's size estimates.
    """
    if how != "inner" and (
        many_to_many or how not in ("left", "left_semi", "left_anti")
    ):
        raise ValueError(
            f"This join cannot be {how!r}: copies of a row would count as unmatched."
        )
    key_hash = _join_key_hash_sql(df, lookup_df, on)
    rows_per_bucket = max(ROWS_PER_SLICE // fineness, 1)

    def build_row_hash_sql(side_df: DataFrame) -> str:
        return _hash_sql(
            [
                name
                for name in _stable_columns(side_df)
                if name not in on and name in (distinct_by or [name])
            ]
        )

    def estimate_salt_buckets(
        salt_column: str, side_df: DataFrame, key_counts: DataFrame | None
    ) -> tuple[DataFrame, Column]:
        """Return one side's key size data and the aggregate that converts it to a salt bucket count per key."""
        size_sql = "1"
        agg_func = "sum"
        bucket_size = rows_per_bucket
        if key_counts is not None:
            side_df = key_counts.filter(f"count > {bucket_size}")
            size_sql = "count"
            agg_func = "max"
        elif distinct_by:
            # Sample by content hash so both sides see the same estimate, even after a task retry.
            bucket_size = min(_SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
            side_df = side_df.filter(
                f"abs(double({build_row_hash_sql(side_df)})) <= {2.0**63 * bucket_size / rows_per_bucket}"
            )
        bucket_count = expr(
            f"{agg_func}({salt_column}) / {bucket_size} AS {salt_column}"
        )
        return (
            side_df.selectExpr(
                f"{key_hash} AS _hot_key", f"{size_sql} AS {salt_column}"
            ),
            bucket_count,
        )

    key_sizes, *bucket_counts = estimate_salt_buckets("_row_slice", df, row_counts)
    if many_to_many:
        lookup_key_sizes, lookup_bucket_count = estimate_salt_buckets(
            "_lookup_slice", lookup_df, lookup_counts
        )
        key_sizes = key_sizes.unionByName(lookup_key_sizes, allowMissingColumns=True)
        bucket_counts = [*bucket_counts, lookup_bucket_count]
    hot_keys = _HotKeys(key_sizes.groupBy("_hot_key").agg(*bucket_counts), key_hash)
    df = hot_keys.slice(df, _row_slice=build_row_hash_sql(df))
    lookup_df = hot_keys.slice(lookup_df, _lookup_slice=build_row_hash_sql(lookup_df))
    if many_to_many or shuffled:
        # A broadcast join would leave the salt buckets, and therefore the output, in a small input's few partitions.
        df = df.hint("merge")
    return df.join(lookup_df, [*on, *hot_keys.axes], how).drop(*hot_keys.axes)


class BucketedTable:
    """A table materialised once, bucketed by join key with hot keys salted, so later joins do not shuffle it."""

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        df, self._on = materialise(df), [*on, "_slice"]
        bucket_counts = df.groupBy(expr(f"{_hash_sql(on)} AS _hot_key")).agg(
            expr(f"count(*) / {ROWS_PER_SLICE} AS _slice")
        )
        self._hot = _HotKeys(
            materialise(bucket_counts.filter("_slice > 1")), _hash_sql(on)
        )
        self._keys = {
            name: col(quoted(name)).cast(df.schema[name].dataType) for name in on
        }
        salted_df = self._hot.slice(df, _slice=_hash_sql(_stable_columns(df)))
        self._rows = materialise_bucketed(
            salted_df, self._on, get_shuffle_partitions(df.sparkSession)
        )

    def join(self, probe_df: DataFrame) -> DataFrame:
        """Inner join the table with ``probe_df``, which should have few rows per key."""
        return self._rows.join(
            self._hot.slice(probe_df.withColumns(self._keys)), self._on
        ).drop("_slice")


class _HotKeys:
    """A broadcast table of hot join keys, shared by both sides of the join.

    ``bucket_counts`` has ``_hot_key`` followed by one column per salt column, containing the number
    of salt buckets that the key needs.
    """

    def __init__(self, bucket_counts: DataFrame, key_hash: str) -> None:
        self.key_hash = key_hash
        self.axes = bucket_counts.columns[1:]
        max_buckets = expr(f"greatest(1, {', '.join(self.axes)})")
        capped_counts = (
            f"int(least(ceil(greatest(1, {salt_column})), {MAX_SALT_BUCKETS})) AS {salt_column}_count"
            for salt_column in self.axes
        )
        self.table = broadcast(
            bucket_counts.filter(max_buckets > 1)
            .orderBy(max_buckets.desc(), "_hot_key")
            .limit(MAX_HOT_KEYS)
            .selectExpr("_hot_key", *capped_counts)
        )

    def slice(self, df: DataFrame, **row_hashes: str) -> DataFrame:
        """Assign each row one bucket for each salt column in ``row_hashes``, and replicate it to all buckets of the others.

        The salt includes the input partition ID to spread out identical rows. Unlike a row number, it
        is stable when a task retry reads the rows in a different order.
        """

        def build_salt_sql(salt_column: str) -> str:
            if salt_column not in row_hashes:
                return f"explode(sequence(0, coalesce({salt_column}_count, 1) - 1)) AS {salt_column}"
            salt_hash_sql = (
                f"shiftright({row_hashes[salt_column]}, 1) + spark_partition_id()"
            )
            return f"coalesce(int(pmod({salt_hash_sql}, {salt_column}_count)), 0) AS {salt_column}"

        joined_df = df.join(self.table, expr(f"{self.key_hash} = _hot_key"), "left")
        return joined_df.selectExpr(
            f"* EXCEPT ({', '.join(self.table.columns)})",
            *map(build_salt_sql, self.axes),
        )
