"""Jobs that process the wide single-cell binding matrix, ``cell_matrix``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.operators import singlecell
from clonoseek.sources.csv_files import write_sorted_csv
from clonoseek.sources.tables import read_table
from clonoseek.workspace import allocate_run_folder


def label_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell's chains and label the cell as CD4, CD8 or double negative."""
    return singlecell.label_cells(read_table(spark, data_dir, "cell_matrix"))


def unpivot_binders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrix to one row per cell and bound reagent, for cells with a beta chain."""
    return singlecell.unpivot_matrix_binders(
        read_table(spark, data_dir, "cell_matrix")
    ).selectExpr(
        "row_id",
        "reagent",
        "barcode",
        "donor",
        "cdr3b",
        "hla",
        "epitope",
        "antigen",
        "pathogen",
        "dextramer_count",
    )


def reshape_cell_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each donor's clones and their targets in long format, and write them to ``binders`` as CSV."""
    binders = singlecell.unpivot_matrix_binders(
        read_table(spark, data_dir, "cell_matrix")
    )
    folder = allocate_run_folder(spark, "reshape_cell_matrix", output_dir)
    return write_sorted_csv(
        singlecell.deduplicate_clones(binders),
        singlecell.LONG_COLUMNS,
        f"{folder}/binders",
    )


def reagent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reagent panel from the column names and compute each reagent's binding rate per donor."""
    return singlecell.summarise_reagents(read_table(spark, data_dir, "cell_matrix"))


def clone_binding_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of a clone's cells sharing each binder call; a low value indicates a spurious call."""
    return singlecell.clone_concordance(read_table(spark, data_dir, "cell_matrix"))
