"""Validation rules and filters that determine which harmonised receptors are searchable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, when

from clonoseek.functions.text import (
    MIN_SEARCH_LENGTH,
    clean_sequence,
    is_valid,
    trim_whitespace,
    valid_or_null,
)
from clonoseek.operators.columns import with_computed_columns, filter_valid_sequences
from clonoseek.operators.harmonise import (
    ANNOTATIONS,
    CATALOGUE_COLUMNS,
    SOURCES,
    validate_source_keys,
)

MODE_FILTERS = {
    "beta": "for_beta",
    "alpha": "for_alpha",
    "paired": "for_beta AND for_alpha",
}


def null_invalid_alpha(receptors: DataFrame) -> DataFrame:
    """Set invalid alpha chains to null, keeping the rows available for beta searches."""
    return receptors.withColumn("cdr3a", valid_or_null("cdr3a"))


def add_searchable_flags(harmonised: DataFrame) -> DataFrame:
    """Build the catalogue by adding ``for_beta`` and ``for_alpha`` and keeping rows where either is true."""
    return (
        null_invalid_alpha(harmonised)
        .selectExpr(
            "*",
            f"coalesce(length(cdr3b) >= {MIN_SEARCH_LENGTH}, false) AS for_beta",
            f"coalesce(length(cdr3a) >= {MIN_SEARCH_LENGTH}, false) AS for_alpha",
        )
        .filter("for_beta OR for_alpha")
    )


def filter_by_chain_mode(catalogue: DataFrame, chain_mode: str) -> DataFrame:
    """Return the catalogue rows searchable in the given mode: ``beta``, ``alpha`` or ``paired``."""
    return catalogue.filter(MODE_FILTERS[chain_mode]).selectExpr(*CATALOGUE_COLUMNS)


def filter_by_sources(catalogue: DataFrame, source_keys: Iterable[str]) -> DataFrame:
    """Return the catalogue rows from the given sources."""
    source_labels = [SOURCES[key].label for key in validate_source_keys(source_keys)]
    return catalogue.filter(col("source_db").isin(source_labels))


def clean_entries(entries: DataFrame) -> DataFrame:
    """Clean both chains and trim the annotations of a DataFrame with the catalogue schema."""
    return with_computed_columns(
        entries, cdr3b=clean_sequence("cdr3b"), cdr3a=clean_sequence("cdr3a")
    ).withColumns({name: trim_whitespace(name) for name in ANNOTATIONS})


def _chain_status(chain_col: str) -> Column:
    return (
        when(expr(f"coalesce({chain_col}, '') = ''"), "missing")
        .when(~is_valid(chain_col), "invalid")
        .when(length(chain_col) < MIN_SEARCH_LENGTH, "short")
        .otherwise("ok")
    )


def add_validation_status(entries: DataFrame) -> DataFrame:
    """Clean entries and add ``beta_status``, ``alpha_status`` and ``searchable_as`` without dropping rows."""
    return (
        clean_entries(entries)
        .withColumns(
            {
                "beta_status": _chain_status("cdr3b"),
                "alpha_status": _chain_status("cdr3a"),
            }
        )
        .withColumns({name: valid_or_null(name) for name in ("cdr3b", "cdr3a")})
        .selectExpr(
            "*",
            """CASE WHEN beta_status = 'ok' AND alpha_status = 'ok' THEN 'paired'
                    WHEN beta_status = 'ok' THEN 'beta'
                    WHEN alpha_status = 'ok' THEN 'alpha'
                    ELSE 'none' END AS searchable_as""",
        )
    )


def get_labelled_betas(entries: DataFrame, label_col: str = "epitope") -> DataFrame:
    """Return entries with a searchable beta chain and a non-blank ``label_col``, with both columns cleaned."""
    labelled = with_computed_columns(
        entries, **{label_col: trim_whitespace(label_col)}
    ).filter(f"{label_col} <> ''")
    return filter_valid_sequences(labelled, "cdr3b", min_length=MIN_SEARCH_LENGTH)
