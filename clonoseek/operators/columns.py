"""Helpers for adding and validating DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from clonoseek.functions.text import valid_or_null


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``ValueError`` if a required column is missing."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{description} lacks the columns {missing_cols}; it has {actual_cols}."
        )
    return df


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, in order, evaluating each exactly once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which would parse a file or clean a sequence several times. Filters on generator output are not
    pushed down, so each expression is wrapped in a single-element ``explode``.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def filter_valid_sequences(
    df: DataFrame, *sequence_cols: str, min_length: int = 1
) -> DataFrame:
    """Clean the given sequence columns and keep the rows where all of them are valid."""
    for name in sequence_cols:
        df = with_computed_columns(
            df, **{name: valid_or_null(name, min_length)}
        ).filter(f"{name} IS NOT NULL")
    return df
