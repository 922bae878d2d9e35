"""Order-dependent transformations that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct

from clonoseek.functions.text import quoted
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row by ``order``; null is treated as a regular key value.

    Unlike ``dropDuplicates``, this controls which row is kept. Unlike a window, partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    value_cols_sql = ", ".join(
        quoted(name) for name in df.columns if name not in key_cols
    )
    first_row = min_by(expr(f"struct({value_cols_sql})"), struct(*order)).alias(
        "_first"
    )
    return df.groupBy(*key_cols).agg(first_row).selectExpr(*key_cols, "_first.*")


def add_row_numbers_by_block(
    df: DataFrame, group_cols: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by ``block_col`` and then by position within the block.

    Each block, such as a file split, must be contiguous within one partition, and each group must be
    contiguous within its block. Rows are materialised with a monotonically increasing id, so a retry
    or cluster resize cannot reorder them. The window processes only one row per group and block, and
    the join key includes the block, which avoids skew.
    """
    materialised = materialise(
        df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_offset = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    offsets = (
        materialised.groupBy(*group_cols, block_col)
        .agg(expr("count(*) AS _rows"), expr("min(_serial) AS _start"))
        .select(
            struct(*group_cols, block_col).alias("_part"),
            "_start",
            row_offset.alias("_before"),
        )
    )
    return (
        materialised.join(offsets, struct(*group_cols, block_col) == col("_part"))
        .withColumn(output_col, expr("_before + _serial - _start + 1"))
        .drop("_part", "_start", "_before", "_serial", block_col)
    )


def max_over_intervals(intervals: DataFrame, max_point: int) -> DataFrame:
    """Return ``(point, value)`` with the maximum ``value`` of the intervals covering each point up to ``max_point``.

    Intervals are half-open, ``[start, stop)``, and a null ``stop`` is unbounded. Each is decomposed
    into aligned power-of-two blocks, and a point joins only to the block containing it at each
    level. The cost is O(n log n) in the number of rows, regardless of interval length.
    """
    levels_sql = f"explode(sequence(0, {max_point.bit_length()})) AS level"
    blocks = (
        intervals.selectExpr(
            "value", "start", f"coalesce(stop, {max_point + 1}L) AS stop", levels_sql
        )
        .selectExpr(
            "value",
            "level",
            "-shiftright(-start, level) AS first",
            "shiftright(stop, level) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr("value", "level", "explode(array(first, last)) AS block")
        .groupBy("level", "block")
        .agg(expr("max(value) AS value"))
    )
    points = intervals.sparkSession.range(max_point + 1).selectExpr(
        "id AS point", levels_sql
    )
    joined = salted_join(
        points.selectExpr("*", "shiftright(point, level) AS block"),
        blocks,
        ["level", "block"],
    )
    return joined.groupBy("point").agg(expr("max(value) AS value"))


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """``row_number()`` over ``groups`` by ``order``, with large groups cut into sorted ranges."""
    sorted_df = df.orderBy(*group_cols, *order).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    return add_row_numbers_by_block(sorted_df, group_cols, "_range", output_col)
