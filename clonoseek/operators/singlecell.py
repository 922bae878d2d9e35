"""Unpivot wide single-cell binding matrices into long-format binder tables.

A matrix has one row per cell. Each reagent has a count column ``LABEL`` and a binder call column
``LABEL_binder``. The label encodes the reagent's target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lower,
    row_number,
    try_divide,
    upper,
    when,
)

from clonoseek.functions import labels
from clonoseek.functions.delimited import field_at
from clonoseek.functions.labels import BINDER_SUFFIX, REAGENT_PIECES
from clonoseek.functions.literals import constant
from clonoseek.functions.text import quoted, to_number
from clonoseek.operators.columns import filter_valid_sequences
from clonoseek.operators.ordering import keep_first
from clonoseek.operators.pairing import ALPHA, BETA

PACKED_CHAINS = "cell_clono_cdr3_aa"
LONG_COLUMNS = (
    "barcode",
    "donor",
    "cdr3b",
    "cdr3a",
    "epitope",
    "hla",
    "antigen",
    "pathogen",
    "dextramer_count",
    "cell_phenotype",
)


def get_reagent_labels(matrix: DataFrame, controls: bool = False) -> list[str]:
    """Extract the reagent labels from the matrix's column names, in column order."""
    all_labels = [
        name.removesuffix(BINDER_SUFFIX)
        for name in matrix.columns
        if name.endswith(BINDER_SUFFIX)
    ]
    return [
        label
        for label in all_labels
        if controls or len(label.split("_")) >= REAGENT_PIECES
    ]


def _binder_calls_sql(reagents: Sequence[str]) -> str:
    return f"cast(array({', '.join(quoted(label + BINDER_SUFFIX) for label in reagents)}) AS array<boolean>)"


def _reagent_label(reagents: Sequence[str]) -> Column:
    return get(constant(list(reagents), "array<string>"), "reagent_no")


def _count(columns: Sequence[str], name: str) -> str:
    return (
        f"double({quoted(name)})" if name.lower() in map(str.lower, columns) else "0D"
    )


def _phenotype(matrix: DataFrame) -> Column:
    return labels.cell_phenotype(
        *(expr(_count(matrix.columns, name)) for name in ("cd4", "cd8a"))
    )


def _chain_columns() -> dict[str, Column]:
    return {
        "cdr3b": labels.first_packed_chain(PACKED_CHAINS, BETA),
        "cdr3a": labels.first_packed_chain(PACKED_CHAINS, ALPHA),
    }


def binds_any_reagent(matrix: DataFrame) -> Column:
    """Build a predicate for cells with a positive binder call for any non-control reagent."""
    return expr(
        f"coalesce(array_contains({_binder_calls_sql(get_reagent_labels(matrix))}, true), false)"
    )


def label_cells(matrix: DataFrame) -> DataFrame:
    """Return each cell's first alpha and beta chains (uncleaned), chain counts and phenotype."""
    return matrix.select(
        "row_id",
        "barcode",
        "donor",
        *(chain.alias(name) for name, chain in _chain_columns().items()),
        labels.count_packed_chains(PACKED_CHAINS, BETA).alias("beta_chains"),
        labels.count_packed_chains(PACKED_CHAINS, ALPHA).alias("alpha_chains"),
        _phenotype(matrix).alias("cell_phenotype"),
    )


def unpivot_matrix_binders(matrix: DataFrame) -> DataFrame:
    """Unpivot cells with a beta chain to one row per cell and bound reagent; null calls count as non-binding."""
    reagents = get_reagent_labels(matrix)
    columns = matrix.columns
    counts_sql = ", ".join(_count(columns, label) for label in reagents)
    cells = matrix.select(
        *(
            name
            for name in ("row_id", "barcode", "donor", PACKED_CHAINS)
            if name in columns
        ),
        _phenotype(matrix).alias("cell_phenotype"),
        expr(f"{_binder_calls_sql(reagents)} AS _calls"),
        expr(f"cast(array({counts_sql}) AS array<double>) AS _counts"),
    )
    return (
        cells.selectExpr("*", "posexplode_outer(_calls) AS (reagent_no, _binds)")
        .filter("_binds")
        .withColumns({**_chain_columns(), "reagent": _reagent_label(reagents)})
        .filter("cdr3b <> ''")
        .withColumns(labels.parse_reagent_label(upper("reagent")))
        .selectExpr(
            f"* EXCEPT (_calls, _counts, _binds, {PACKED_CHAINS})",
            "_counts[reagent_no] AS dextramer_count",
        )
    )


def unpivot_file_binders(parsed_files: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Unpivot parsed files that each have their own reagent panel, like :func:`unpivot_matrix_binders`.

    The panel is derived once per file from its header. A binder call is positive if it is ``true`` or
    a non-zero number. Label case is preserved.
    """
    label_sql = f"left(name, length(name) - {len(BINDER_SUFFIX)})"
    panel_sql = f"""
        filter(
            transform(header, (name, i) -> named_struct(
                'reagent', if(endswith(name, '{BINDER_SUFFIX}'), {label_sql}, ''),
                'reagent_no', i + 1)),
            column -> size(split(column.reagent, '_')) >= {REAGENT_PIECES})
    """
    indexed_panel_sql = f"""
        transform({panel_sql}, column -> named_struct(
            'reagent', column.reagent,
            'reagent_no', column.reagent_no,
            '_count_at', int(array_position(header, column.reagent))))
    """
    cell_columns = ("barcode", "donor", PACKED_CHAINS, "CD4", "CD8a")

    def parse_numeric_field(position_column: str) -> Column:
        return when(col(position_column) == 0, 0.0).otherwise(
            to_number(field_at(position_column))
        )

    raw_call = expr("get(fields, reagent_no - 1)")
    boolean_call = when(
        lower(raw_call).isin("true", "false"), lower(raw_call) == "true"
    )
    positive_calls = (
        parsed_files.selectExpr(
            *scope,
            "records",
            "records_before",
            f"{indexed_panel_sql} AS _panel",
            *(
                f"int(array_position(header, '{name}')) AS _{name}_at"
                for name in cell_columns
            ),
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (row_id, fields)"
        )
        .selectExpr("* EXCEPT (_panel)", "inline_outer(_panel)")
        .filter(boolean_call.otherwise(to_number(raw_call) != 0))
    )
    return (
        positive_calls.select(
            *scope,
            expr("records_before + row_id AS row_id"),
            "reagent_no",
            "reagent",
            *(
                field_at(f"_{name}_at").alias(name)
                for name in ("barcode", "donor", PACKED_CHAINS)
            ),
            parse_numeric_field("_count_at").alias("dextramer_count"),
            labels.cell_phenotype(
                parse_numeric_field("_CD4_at"), parse_numeric_field("_CD8a_at")
            ).alias("cell_phenotype"),
        )
        .withColumns({**_chain_columns(), **labels.parse_reagent_label("reagent")})
        .filter("cdr3b <> ''")
        .drop(PACKED_CHAINS)
    )


def deduplicate_clones(
    binders: DataFrame, order: Sequence[str] = ("row_id", "reagent_no")
) -> DataFrame:
    """Keep the first cell per clone, epitope, allele and donor, returning the long-format and ``order`` columns."""
    long_binders = binders.select(*LONG_COLUMNS, *order)
    return keep_first(long_binders, ["cdr3b", "epitope", "hla", "donor"], order).select(
        long_binders.columns
    )


def summarise_reagents(matrix: DataFrame) -> DataFrame:
    """Return the target and the fraction of called cells that bind, per donor and reagent (including controls)."""
    reagents = get_reagent_labels(matrix, controls=True)
    target_columns = labels.parse_reagent_label(
        expr("if(is_control, NULL, upper(reagent))")
    )
    return (
        matrix.selectExpr("donor", f"{_binder_calls_sql(reagents)} AS calls")
        .selectExpr("donor", "posexplode(calls) AS (reagent_no, binds)")
        .groupBy("donor", "reagent_no")
        .agg(
            expr("count(binds) AS called_cells"),
            expr("count_if(binds) AS binder_cells"),
        )
        .withColumn("reagent", _reagent_label(reagents))
        .withColumn("is_control", labels.is_control("reagent"))
        .withColumns(
            {
                **target_columns,
                "binder_share": try_divide("binder_cells", "called_cells"),
            }
        )
        .select(
            "donor",
            "reagent",
            "is_control",
            *target_columns,
            "called_cells",
            "binder_cells",
            "binder_share",
        )
    )


def clone_concordance(matrix: DataFrame) -> DataFrame:
    """Compute the fraction of each clone's cells with a positive call, for each reagent the clone binds."""
    reagents = get_reagent_labels(matrix)
    # Append an always-true sentinel call to count the clone's cells in the same pass.
    sentinel_index = len(reagents)
    cells = matrix.select(
        "donor",
        _chain_columns()["cdr3b"].alias("cdr3b"),
        expr(f"{_binder_calls_sql(reagents)} || array(true) AS calls"),
    )
    binder_counts = (
        filter_valid_sequences(cells, "cdr3b")
        .selectExpr("donor", "cdr3b", "posexplode_outer(calls) AS (reagent_no, binds)")
        .filter("binds")
        .groupBy("donor", "cdr3b", "reagent_no")
        .agg(expr("count(*) AS binder_cells"))
    )
    # Window partitions stay small: after aggregation, a clone has at most one row per reagent.
    clone_window = Window.partitionBy("donor", "cdr3b")
    is_dominant = (
        row_number().over(clone_window.orderBy(desc("binder_cells"), "reagent")) == 1
    )
    return (
        binder_counts.withColumns(
            {
                "clone_cells": F.max("binder_cells").over(clone_window),
                "reagent": _reagent_label(reagents),
            }
        )
        .filter(f"reagent_no <> {sentinel_index}")
        .selectExpr("donor", "cdr3b", "reagent", "binder_cells", "clone_cells")
        .withColumns(
            {
                "concordance": expr("binder_cells / clone_cells"),
                "is_dominant": is_dominant,
            }
        )
    )
