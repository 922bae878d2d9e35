"""Pair alpha and beta chains into receptors from tables with one chain per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from clonoseek.functions.text import valid_or_null
from clonoseek.operators.columns import (
    require_columns,
    with_computed_columns,
    filter_valid_sequences,
)
from clonoseek.operators.skew import salted_join

AIRR_COLUMNS = ("cell_id", "v_call", "junction_aa", "productive")
CELL_KEYS = ("sample_id", "cell_id")
ALPHA, BETA = "TRA", "TRB"

# Values that mark a chain as productive. Override them for sources that use e.g. TRUE.
PRODUCTIVE_VALUES = ("T", "t")


def filter_productive_chains(
    chains: DataFrame,
    loci: Sequence[str] = (ALPHA, BETA),
    productive: Sequence[str] = PRODUCTIVE_VALUES,
    min_length: int = 1,
) -> DataFrame:
    """Filter to productive AIRR rows of the given loci with a valid, cleaned junction, and add ``locus``."""
    require_columns(chains, AIRR_COLUMNS, "The AIRR table")
    locus_filter = " OR ".join(f"startswith(v_call, '{locus}')" for locus in loci)
    productive_chains = chains.filter(col("productive").isin(*productive)).filter(
        locus_filter
    )
    return filter_valid_sequences(
        productive_chains, "junction_aa", min_length=min_length
    ).selectExpr("*", "substr(v_call, 1, 3) AS locus")


def beta_chains(chains: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the productive beta rows, with the cleaned junction renamed to ``cdr3b``."""
    betas = filter_productive_chains(chains, [BETA], min_length=min_length)
    return betas.withColumnRenamed("junction_aa", "cdr3b")


def with_chain_verdict(
    chains: DataFrame, productive: Sequence[str] = PRODUCTIVE_VALUES
) -> DataFrame:
    """Add ``verdict``: ``alpha`` or ``beta`` for a usable row, otherwise the first rejection reason."""
    verdict = (
        when(isnull("cell_id"), "no_cell")
        .when(~col("productive").isin(*productive).eqNullSafe(True), "not_productive")
        .when(valid_or_null("junction_aa").isNull(), "bad_junction")
        .when(col("v_call").startswith(ALPHA), "alpha")
        .when(col("v_call").startswith(BETA), "beta")
        .otherwise("other_locus")
    )
    return with_computed_columns(
        require_columns(chains, AIRR_COLUMNS, "The AIRR table"), verdict=verdict
    )


def _first_value_for_locus(value_sql: str, locus: str) -> Column:
    """Build an aggregate that takes ``value_sql`` from the row with the lowest ``row_id`` for ``locus``."""
    return expr(f"min_by({value_sql}, if(locus = '{locus}', row_id, NULL))")


def aggregate_cell_chains(
    chains: DataFrame, productive: Sequence[str] = PRODUCTIVE_VALUES
) -> DataFrame:
    """Return one row per cell with its first alpha chain, first beta chain and chain counts."""
    distinct_chains = (
        filter_productive_chains(
            chains.filter("cell_id IS NOT NULL"), productive=productive
        )
        .select(*CELL_KEYS, "row_id", "locus", "junction_aa")
        .distinct()
    )
    return (
        distinct_chains.groupBy(*CELL_KEYS)
        .agg(
            _first_value_for_locus("junction_aa", ALPHA).alias("cdr3a"),
            _first_value_for_locus("junction_aa", BETA).alias("cdr3b"),
            expr(f"count_if(locus = '{ALPHA}') AS alpha_chains"),
            expr(f"count_if(locus = '{BETA}') AS beta_chains"),
        )
        .selectExpr("*", "alpha_chains > 0 AND beta_chains > 0 AS is_paired")
    )


def paired_cells(chains: DataFrame, value_sql: str = "junction_aa") -> DataFrame:
    """Return cells with both chains, with ``value_sql`` of each chain's first row as ``alpha`` and ``beta``.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    return (
        filter_productive_chains(chains.filter("cell_id IS NOT NULL"))
        .groupBy(*CELL_KEYS)
        .agg(
            _first_value_for_locus(value_sql, ALPHA).alias("alpha"),
            _first_value_for_locus(value_sql, BETA).alias("beta"),
        )
        .filter("alpha IS NOT NULL AND beta IS NOT NULL")
    )


def get_first_beta_per_cell(chains: DataFrame, *details: str) -> DataFrame:
    """Return ``cdr3b`` and the ``details`` columns from the first beta row of each cell that has one."""
    first_beta = expr(
        f"min_by(struct({', '.join(['cdr3b', *details])}), row_id) AS first"
    )
    betas = beta_chains(
        require_columns(chains, [*CELL_KEYS, "row_id"], "The AIRR table")
    )
    return (
        betas.filter("cell_id IS NOT NULL")
        .groupBy(*CELL_KEYS)
        .agg(first_beta)
        .select(*CELL_KEYS, "first.*")
    )


def pair_by_complex(
    chains: DataFrame,
    details: Sequence[str] = ("cdr3",),
    scope: Sequence[str] = (),
    unpaired_ids: Sequence[object] = (),
) -> DataFrame:
    """Pair each beta row with the first alpha row that has the same ``complex_id``.

    Keeps every beta row, and every alpha row whose complex has no beta. Adds the nullable structs
    ``beta`` and ``alpha``, which contain the chain's ``row_id`` and ``details`` columns.
    Null ids and ``unpaired_ids`` are never paired. The ``scope`` columns are additional join keys.
    """
    chain_struct_sql = f"struct({', '.join(['row_id', *details])})"
    alpha_beta_chains = chains.filter(f"gene IN ('{ALPHA}', '{BETA}')")
    pairable_chains = alpha_beta_chains.filter("complex_id IS NOT NULL")
    if unpaired_ids:
        pairable_chains = pairable_chains.filter(~col("complex_id").isin(*unpaired_ids))
    paired_complexes = (
        pairable_chains.groupBy(*scope, "complex_id")
        .agg(
            expr(
                f"min_by({chain_struct_sql}, if(gene = '{ALPHA}', row_id, NULL)) AS _partner"
            ),
            expr(f"bool_or(gene = '{BETA}') AS _has_beta"),
        )
        .filter("_has_beta AND _partner IS NOT NULL")
    )
    return (
        salted_join(alpha_beta_chains, paired_complexes, [*scope, "complex_id"], "left")
        .filter(f"gene = '{BETA}' OR _partner IS NULL")
        .selectExpr(
            "* EXCEPT (_partner, _has_beta)",
            f"if(gene = '{BETA}', {chain_struct_sql}, NULL) AS beta",
            f"if(gene = '{BETA}', _partner, {chain_struct_sql}) AS alpha",
        )
    )
