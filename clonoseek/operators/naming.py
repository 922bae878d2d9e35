"""Assign query names to numbered input records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from clonoseek.functions.text import clean_sequence
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.ordering import add_row_numbers
from clonoseek.operators.skew import salted_join

# SQL expression for the default name of an unnamed record.
DEFAULT_NAME = "concat('seq_', record_no)"


def holds_sequence(column: str) -> str:
    """Build a SQL predicate that is true unless the cleaned value is null, empty or the ``NAN`` placeholder."""
    return f"coalesce({column} NOT IN ('', 'NAN'), false)"


def assign_query_names(
    df: DataFrame, table_col: str, order: str, chain_cols: Sequence[str]
) -> DataFrame:
    """Return one query per ``table_col`` and ``query_name``, with the cleaned ``chain_cols`` of its last row.

    Unnamed rows default to ``seq_N``, where N is the row number within the table. Rows missing a chain
    are dropped after numbering, so generated names still match the input row positions.
    """
    numbered = add_row_numbers(
        df.select(table_col, order, "query_name", *chain_cols),
        [table_col],
        [order],
        "record_no",
    )
    return (
        with_computed_columns(
            numbered, **{name: clean_sequence(name) for name in chain_cols}
        )
        .filter(" AND ".join(map(holds_sequence, chain_cols)))
        .groupBy(table_col, expr(f"coalesce(query_name, {DEFAULT_NAME}) AS query_name"))
        .agg(*(max_by(name, "record_no").alias(name) for name in chain_cols))
    )


def assign_last_query_name(
    queries: DataFrame, table_col: str, order: str, chain_cols: Sequence[str]
) -> DataFrame:
    """Assign the last query's name to all queries with the same ``table_col`` and cleaned ``chain_cols``."""
    latest_names = queries.groupBy(table_col, *chain_cols).agg(
        max_by("query_name", order).alias("query_name")
    )
    return salted_join(
        queries.drop("query_name"), latest_names, [table_col, *chain_cols]
    ).select(*queries.columns)
