"""Jobs that ingest the downloaded database files in ``source_files``.

When ``input_dir`` is set, a job reads ``input_dir/SOURCE_KEY/FILE_NAME`` instead. Files that yield
no rows are listed with the reason in a CSV report under ``unreadable`` in the output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clonoseek.analytics.catalogue import diff_releases
from clonoseek.operators.catalogue import add_searchable_flags
from clonoseek.operators.harmonise import ALL_SOURCES, validate_source_keys
from clonoseek.operators.singlecell import (
    LONG_COLUMNS,
    deduplicate_clones,
    unpivot_file_binders,
)
from clonoseek.plans.singlecell import reshape_cell_matrix
from clonoseek.session import run_concurrently
from clonoseek.sources.csv_files import write_csv, write_sorted_csv
from clonoseek.sources.database_files import (
    FILE_KEYS,
    LONG_BINDERS,
    harmonise_files,
    deduplicate_across_files,
    parse_database_files,
    parse_delimited_files,
    parse_workbook_files,
)
from clonoseek.sources.deliveries import FileCatalogue, FileStore, get_last_two_releases
from clonoseek.sources.folders import (
    read_database_files,
    read_current_files,
    read_deliveries,
)
from clonoseek.sources.parsing import explode_fields, unreadable
from clonoseek.sources.releases import filter_to_active_release
from clonoseek.workspace import materialise, resolve_output_folder, allocate_run_folder

# Beta chain column to use when a custom file has none of the recognised column names.
FALLBACK_BETA = "beta_aa"


def _materialise_and_report_errors(
    tables: DataFrame, run_dir: str, *partition_by: str
) -> DataFrame:
    """Materialise the tables so each file is parsed only once, and write a report of unreadable files."""
    parsed_files = materialise(tables, *partition_by)
    write_csv(unreadable(parsed_files, FILE_KEYS), f"{run_dir}/unreadable")
    return parsed_files


def harmonise_and_report(
    files: DataFrame, source_key: str, run_dir: str, fallback_beta: str | None = None
) -> DataFrame:
    """Harmonise one source's files into catalogue rows tagged with ``file_name``, and report unreadable files."""
    parsed_files = _materialise_and_report_errors(
        parse_database_files(files, [source_key], fallback_beta), run_dir
    )
    return harmonise_files(parsed_files, [source_key], scope=["file_name"])


def read_delimited_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Return one row per field of the current CSV and TSV files, with its record number and column."""
    tables = parse_delimited_files(read_current_files(spark, data_dir, input_dir))
    return explode_fields(
        _materialise_and_report_errors(
            tables, allocate_run_folder(spark, "read_delimited_files", output_dir)
        ),
        FILE_KEYS,
    )


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Return one row per cell of each current XLSX file's data sheet, with its record number and column."""
    tables = parse_workbook_files(read_current_files(spark, data_dir, input_dir))
    return explode_fields(
        _materialise_and_report_errors(
            tables, allocate_run_folder(spark, "read_workbooks", output_dir)
        ),
        FILE_KEYS,
    )


def harmonise_vdjdb_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Harmonise each VDJdb release (full or slim layout, plain or zipped) into catalogue rows."""
    files = read_current_files(spark, data_dir, input_dir, "vdjdb")
    return harmonise_and_report(
        files, "vdjdb", allocate_run_folder(spark, "harmonise_vdjdb_files", output_dir)
    )


def harmonise_custom_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    fallback_beta: str | None = FALLBACK_BETA,
) -> DataFrame:
    """Harmonise user-supplied database files into catalogue rows, resolving columns by their common aliases."""
    run_dir = allocate_run_folder(spark, "harmonise_custom_files", output_dir)
    files = read_current_files(spark, data_dir, input_dir, "custom")
    return harmonise_and_report(files, "custom", run_dir, fallback_beta)


def build_file_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    sources: Sequence[str] = ALL_SOURCES,
    vdjdb_release: str | None = None,
) -> DataFrame:
    """Build the searchable catalogue directly from the public sources' raw files.

    Only one VDJdb file is used. In order of preference, it is ``vdjdb_release``, the last full release
    by name, or the last slim release. 10x files may be wide matrices or long-format binder tables.
    If a receptor appears in several files of a source, the first file by name takes precedence.
    """
    source_keys = validate_source_keys(sources)
    files = read_current_files(spark, data_dir, input_dir, *source_keys)
    source_keys += [LONG_BINDERS] if "tenx" in source_keys else []
    run_dir = allocate_run_folder(spark, "build_file_catalogue", output_dir)
    parsed_files = _materialise_and_report_errors(
        parse_database_files(files, source_keys), run_dir, "source_key"
    )
    parsed_files = (
        filter_to_active_release(parsed_files, vdjdb_release)
        if "vdjdb" in source_keys
        else parsed_files
    )
    return add_searchable_flags(
        deduplicate_across_files(harmonise_files(parsed_files, source_keys))
    )


def reshape_donor_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Unpivot the donors' wide CSV matrices, each with its own reagent panel, into a long-format binder table.

    Also writes the table as CSV under ``binders`` and the per-file counts under ``binders_per_file``.
    """
    run_dir = allocate_run_folder(spark, "reshape_donor_files", output_dir)
    tables = _materialise_and_report_errors(
        parse_delimited_files(read_current_files(spark, data_dir, input_dir, "tenx")),
        run_dir,
    )
    binders = unpivot_file_binders(tables, ["file_name"])
    counts_per_file = (
        binders.unionByName(
            tables.filter("problem IS NULL").select("file_name"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(expr("count(reagent) AS binder_rows"))
    )
    clones = deduplicate_clones(binders, order=["file_name", "row_id", "reagent_no"])
    written_binders, _ = run_concurrently(
        spark,
        lambda: write_sorted_csv(clones, LONG_COLUMNS, f"{run_dir}/binders"),
        lambda: write_csv(counts_per_file, f"{run_dir}/binders_per_file"),
    )
    return written_binders


def harmonise_long_binders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    long_files: Sequence[str] | None = None,
) -> DataFrame:
    """Harmonise long-format binder CSVs into 10x catalogue rows, deduplicating in file path order.

    ``long_files`` lists existing CSVs to load. If none are given, the binding matrix and the donor files
    are reshaped, written under ``cell_matrix`` and ``donor_files``, and read back in that order.
    """
    run_dir = allocate_run_folder(spark, "harmonise_long_binders", output_dir)
    if not long_files:
        run_concurrently(
            spark,
            lambda: reshape_cell_matrix(spark, data_dir, f"{run_dir}/cell_matrix"),
            lambda: reshape_donor_files(spark, data_dir, f"{run_dir}/donor_files"),
        )
        long_files = [
            f"{run_dir}/cell_matrix/binders",
            f"{run_dir}/donor_files/binders",
        ]
    return deduplicate_across_files(
        harmonise_and_report(
            read_database_files(spark, long_files, LONG_BINDERS), LONG_BINDERS, run_dir
        )
    )


def refresh_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Store new and changed files, and return the log with each delivery's status.

    Rerun with the same ``output_dir`` to apply later deliveries incrementally.
    """
    store = FileStore(
        spark, resolve_output_folder(spark, "refresh_source_files", output_dir)
    )
    store.refresh(read_deliveries(spark, data_dir, input_dir))
    return store.log()


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    fallback_beta: str | None = FALLBACK_BETA,
) -> DataFrame:
    """Sync the stored catalogue with the delivered files and return the persisted entries.

    Rerunning with the same ``output_dir``, even after an interruption, reprocesses only changed files.
    """
    catalogue = FileCatalogue(
        spark, resolve_output_folder(spark, "refresh_catalogue", output_dir)
    )
    catalogue.refresh(read_deliveries(spark, data_dir, input_dir), fallback_beta)
    return catalogue.entries()


def catalogue_release_diff(
    spark: SparkSession, data_dir: str, fallback_beta: str | None = FALLBACK_BETA
) -> DataFrame:
    """Return the entries added, removed or reannotated in the latest version of each custom database file."""
    releases = get_last_two_releases(
        read_deliveries(spark, data_dir).filter("source_key = 'custom'")
    )
    parsed_files = parse_database_files(releases, ["custom"], fallback_beta)
    return diff_releases(
        harmonise_files(parsed_files, ["custom"], scope=["file_name", "is_new"])
    )
