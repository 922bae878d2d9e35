"""Read and validate the search requests in ``uploads``.

When ``input_dir`` is set, a job reads the files in that folder as uploads instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clonoseek.sources import uploads as readers
from clonoseek.sources.csv_files import write_csv
from clonoseek.sources.folders import read_uploads
from clonoseek.workspace import materialise, allocate_run_folder


def detect_upload_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's format (FASTA, plain list, AIRR or generic table) and delimiter."""
    return readers.with_format(read_uploads(spark, data_dir)).select(
        "upload_id", "file_format", "delimiter"
    )


def read_fasta(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Parse all FASTA uploads into named sequences."""
    return readers.read_fasta(read_uploads(spark, data_dir, input_dir))


def read_sequence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pasted lists with one sequence per line into numbered sequences."""
    return readers.read_sequence_lists(read_uploads(spark, data_dir))


def resolve_query_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each generic table's chain and name columns and report whether the required ones exist."""
    return readers.resolve_columns(read_uploads(spark, data_dir))


def _report_problems(uploads: DataFrame, file_format: str, folder: str) -> None:
    write_csv(
        readers.find_invalid_tables(uploads).filter(f"file_format = '{file_format}'"),
        f"{folder}/problems",
    )


def read_query_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read named queries from all CSV and TSV uploads. Invalid tables are listed in ``problems``."""
    uploads = read_uploads(spark, data_dir)
    _report_problems(
        uploads, "tabular", allocate_run_folder(spark, "read_query_tables", output_dir)
    )
    return readers.read_query_tables(uploads)


def read_airr_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read one query per cell from all AIRR files. Invalid files are listed in ``problems``."""
    uploads = read_uploads(spark, data_dir)
    _report_problems(
        uploads, "airr", allocate_run_folder(spark, "read_airr_files", output_dir)
    )
    return readers.read_airr_files(uploads)


def pair_fasta_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair alpha and beta FASTA records by name. Uploads with no pairs are listed in ``no_common_names``."""
    uploads = read_uploads(spark, data_dir)
    folder = allocate_run_folder(spark, "pair_fasta_by_name", output_dir)
    write_csv(
        readers.build_pairing_report(uploads).filter("paired_names = 0"),
        f"{folder}/no_common_names",
    )
    return readers.pair_fasta_by_name(uploads)


def pairing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paired names and each side's skipped names for every upload with two FASTA inputs."""
    return readers.build_pairing_report(read_uploads(spark, data_dir))


def read_queries(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None = None,
    chain: str = "beta",
    alpha_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read named queries from all uploads, in any supported format.

    For files in ``input_dir``, ``chain`` sets the chain mode, ``alpha_dir`` contains alpha FASTA files with
    matching names, and ``columns`` can specify a table's ``seq_col``, ``alpha_col`` and ``name_col``.
    """
    return readers.read_queries(
        read_uploads(
            spark, data_dir, input_dir, chain, alpha_path=alpha_dir, **columns or {}
        )
    )


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each upload's query count or rejection reason. Rejections are also written to ``quarantine``."""
    uploads = read_uploads(spark, data_dir)
    quarantine_path = (
        f"{allocate_run_folder(spark, 'validate_uploads', output_dir)}/quarantine"
    )
    accepted = materialise(readers.count_queries(readers.read_queries(uploads)))
    rejected = readers.find_rejected_uploads(uploads, accepted)
    rejected.write.parquet(quarantine_path)
    return readers.union_rejected_uploads(
        accepted, spark.read.schema(rejected.schema).parquet(quarantine_path)
    )
