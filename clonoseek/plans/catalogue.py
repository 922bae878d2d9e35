"""Harmonise the source tables, build and store the catalogue, and report on its quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clonoseek.analytics import catalogue as reports
from clonoseek.functions.text import clean_sequence
from clonoseek.operators.catalogue import filter_by_chain_mode, add_validation_status
from clonoseek.operators.harmonise import (
    ALL_SOURCES,
    CATALOGUE_COLUMNS,
    harmonise,
    vdjdb_source,
)
from clonoseek.operators.pairing import pair_by_complex
from clonoseek.sources.catalogues import (
    StoredCatalogue,
    harmonise_sources,
    load_catalogue,
    read_source,
)
from clonoseek.sources.tables import read_table
from clonoseek.workspace import resolve_output_folder, allocate_run_folder


def harmonise_iedb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise IEDB receptors with a valid beta in either chain slot, deduplicated by beta and epitope."""
    return harmonise_sources(spark, data_dir, ["iedb"])


def harmonise_cedar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise CEDAR's paired, beta-only and alpha-only receptors, deduplicated by chain pair and epitope."""
    return harmonise_sources(spark, data_dir, ["cedar"])


def harmonise_vdjdb(
    spark: SparkSession,
    data_dir: str,
    min_score: int = 0,
    unpaired_ids: Sequence[int] = (),
) -> DataFrame:
    """Harmonise VDJdb's human chains, paired by complex and deduplicated by chain pair and epitope."""
    return harmonise(
        [(vdjdb_source(min_score, unpaired_ids), read_source(spark, data_dir, "vdjdb"))]
    )


def harmonise_mcpas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise McPAS's human receptors, deduplicated by beta and epitope, mapping pathology to pathogen."""
    return harmonise_sources(spark, data_dir, ["mcpas"])


def harmonise_tenx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise the cell matrix's binder calls, deduplicated by beta and epitope across all cells and donors."""
    return harmonise_sources(spark, data_dir, ["tenx"])


def harmonise_mixtcrpred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise MixTCRpred's human receptors that have an epitope, deduplicated by beta and epitope."""
    return harmonise_sources(spark, data_dir, ["mixtcrpred"])


def harmonise_batcave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise BATCAVE's human receptors that respond to their native peptide, deduplicated by beta and epitope."""
    return harmonise_sources(spark, data_dir, ["batcave"])


def harmonise_neotcr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise NeoTCR's receptors, deduplicated by beta and neoepitope, mapping tumour to pathogen."""
    return harmonise_sources(spark, data_dir, ["neotcr"])


def build_catalogue(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = ALL_SOURCES
) -> DataFrame:
    """Combine the selected sources into one table, flagging whether each row is searchable by beta and by alpha."""
    return load_catalogue(spark, data_dir, sources)


def store_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chain: str = "beta",
) -> DataFrame:
    """Write the catalogue of all sources, overwriting any existing one, and read it back."""
    stored_catalogue = StoredCatalogue(
        spark, resolve_output_folder(spark, "store_catalogue", output_dir), chain
    )
    stored_catalogue.replace(load_catalogue(spark, data_dir))
    return stored_catalogue.read()


def pair_chains_by_complex(
    spark: SparkSession, data_dir: str, min_score: int = 1
) -> DataFrame:
    """Return VDJdb's human receptors that meet ``min_score``, with V and J genes. Placeholder complex 0 is never paired."""
    confident_chains = read_source(spark, data_dir, "vdjdb").filter(
        vdjdb_source(min_score).evidence
    )
    return (
        pair_by_complex(confident_chains, details=["cdr3", "v", "j"], unpaired_ids=[0])
        .withColumns(
            {
                "cdr3b": clean_sequence("beta.cdr3"),
                "cdr3a": clean_sequence("alpha.cdr3"),
            }
        )
        .selectExpr(
            "row_id",
            "complex_id",
            "alpha.row_id AS alpha_row_id",
            "cdr3b",
            "beta.v AS v_beta",
            "beta.j AS j_beta",
            "cdr3a",
            "alpha.v AS v_alpha",
            "alpha.j AS j_alpha",
            "epitope",
        )
    )


def catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue entries per chain mode, by source and in total."""
    return reports.count_entries(load_catalogue(spark, data_dir))


def source_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stages at which each source's rows are dropped between the raw export and the searchable catalogue."""
    raw_sources = {
        source: read_source(spark, data_dir, source) for source in ALL_SOURCES
    }
    return reports.load_funnel(raw_sources, harmonise_sources(spark, data_dir))


def merge_catalogue_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources into one record per beta chain and epitope, listing the supporting sources."""
    return reports.merge_sources(
        filter_by_chain_mode(load_catalogue(spark, data_dir), "beta")
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of shared beta chains and the epitope agreement for each pair of sources."""
    return reports.overlap_sources(
        filter_by_chain_mode(load_catalogue(spark, data_dir), "beta")
    )


def validate_known_receptors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the laboratories' entries and validate each chain.

    Writes usable entries to the ``table=searchable`` partition and the rest to ``table=quarantine`` in one pass.
    """
    output_path = (
        f"{allocate_run_folder(spark, 'validate_known_receptors', output_dir)}/entries"
    )
    validated_entries = add_validation_status(
        read_table(spark, data_dir, "known_receptors").select(
            "entry_id", *CATALOGUE_COLUMNS
        )
    )
    routed_entries = validated_entries.selectExpr(
        "*", "if(searchable_as = 'none', 'quarantine', 'searchable') AS table"
    )
    routed_entries.write.parquet(output_path, partitionBy="table")
    return spark.read.schema(routed_entries.schema).parquet(output_path).drop("table")


def cross_reactive_epitopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of epitopes reported for the same beta chains, which make search hits ambiguous."""
    return reports.cross_reactive_epitopes(
        read_table(spark, data_dir, "known_receptors")
    )


def cross_source_validation(
    spark: SparkSession, data_dir: str, threshold: float = 0.97
) -> DataFrame:
    """Evaluate how well each laboratory's epitopes are predicted by the other laboratories' entries."""
    return reports.validate_across_sources(
        read_table(spark, data_dir, "known_receptors"), threshold
    )
