"""Declared schemas and readers for the jobs' Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.operators.columns import require_columns
from clonoseek.workspace import resolve_hadoop_path

SCHEMAS = {
    "airr_chains": """
        row_id bigint, sample_id bigint, subject_id bigint, visit int, cell_id string,
        v_call string, j_call string, junction_aa string, productive string, umi_count int,
        sequenced_at timestamp""",
    "query_rows": """
        query_id bigint, repertoire_id bigint, query_name string, cdr3b string, cdr3a string,
        v_beta string, clone_size int""",
    "uploads": """
        upload_id bigint, file_name string, chain_mode string, seq_col string, alpha_col string,
        name_col string, body string, alpha_body string, uploaded_at timestamp""",
    "known_receptors": """
        entry_id bigint, source_db string, cdr3b string, cdr3a string, v_beta string,
        epitope string, antigen string, pathogen string, hla string, added_at timestamp""",
    "receptor_exports": """
        row_id bigint, source_key string, receptor_type string,
        chain_1_type string, chain_1_cdr3_curated string, chain_1_cdr3_calculated string,
        chain_2_type string, chain_2_cdr3_curated string, chain_2_cdr3_calculated string,
        epitope_name string, epitope_source_molecule string, epitope_source_organism string,
        assay_mhc_allele_names string""",
    "vdjdb_chains": """
        row_id bigint, complex_id bigint, gene string, cdr3 string, v string, j string,
        species string, mhc_a string, epitope string, epitope_gene string, epitope_species string,
        score int""",
    "mcpas_records": """
        row_id bigint, cdr3_alpha_aa string, cdr3_beta_aa string, species string, pathology string,
        antigen_protein string, epitope_peptide string, mhc string, trbv string, trbj string""",
    "mixtcrpred_pairs": """
        row_id bigint, epitope string, cdr3_tra string, cdr3_trb string, trav string, traj string,
        trbv string, trbj string, mhc string, species string""",
    "batcave_scans": """
        row_id bigint, mhc_class string, tcr string, cdr3a string, cdr3b string, assay string,
        tcr_source_organism string, index_peptide string, mhc string, peptide_type string,
        peptide string, peptide_activity double""",
    "neotcr_records": """
        row_id bigint, tra_cdr3 string, trb_cdr3 string, neoepitope string, antigen string,
        tumor string, hla_allele string""",
    "source_files": """
        delivery_id bigint, source_key string, file_name string, fetched_at timestamp,
        payload binary""",
}

_validated_signatures: dict[str, tuple[int, int] | None] = {}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _get_file_signature(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the modification time and size of a file or directory, or None if no single such time is available."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(hadoop_path)
    signature = statuses[0].getModificationTime(), statuses[0].getLen()
    return signature if len(statuses) == 1 and signature[0] else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or its stored schema if none is declared (e.g. the cell matrix).

    A missing declared column raises an error, since Spark would otherwise read it as all nulls.
    """
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    # Reading the stored schema triggers a Spark job, so only revalidate when the table may have changed.
    signature = _get_file_signature(spark, path)
    if signature is None or _validated_signatures.get(path) != signature:
        require_columns(spark.read.parquet(path), df.columns, f"The table {name}")
        _validated_signatures[path] = signature
    return df


def read_query_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted repertoires, renaming the chain columns to the names that searches expect."""
    df = read_table(spark, data_dir, "query_rows")
    return df.withColumnsRenamed({"cdr3a": "query_cdr3a", "cdr3b": "query_cdr3b"})


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Existing files must contain the declared columns."""
    if (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .inputFiles()
    ):
        read_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source treats a plain path as a directory. A glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
