"""Build the catalogue from the raw source tables and persist it for reuse across searches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clonoseek.operators.catalogue import (
    MODE_FILTERS,
    filter_by_chain_mode,
    filter_by_sources,
    add_searchable_flags,
)
from clonoseek.operators.harmonise import (
    ALL_SOURCES,
    CATALOGUE_COLUMNS,
    SOURCES,
    validate_source_keys,
    harmonise,
)
from clonoseek.operators.singlecell import unpivot_matrix_binders
from clonoseek.sources.tables import read_table
from clonoseek.sources.versions import VersionStore

SOURCE_TABLES = {
    "iedb": "receptor_exports",
    "vdjdb": "vdjdb_chains",
    "mcpas": "mcpas_records",
    "tenx": "cell_matrix",
    "mixtcrpred": "mixtcrpred_pairs",
    "batcave": "batcave_scans",
    "neotcr": "neotcr_records",
    "cedar": "receptor_exports",
}


def read_source(spark: SparkSession, data_dir: str, source_key: str) -> DataFrame:
    """Read the raw exported rows of one source."""
    table = SOURCE_TABLES[source_key]
    raw_df = read_table(spark, data_dir, table)
    return (
        raw_df.filter(f"source_key = '{source_key}'")
        if table == "receptor_exports"
        else raw_df
    )


def harmonise_sources(
    spark: SparkSession, data_dir: str, source_keys: Sequence[str] = ALL_SOURCES
) -> DataFrame:
    """Harmonise the selected sources without reading the tables of any other source."""
    inputs = []
    for key in validate_source_keys(source_keys):
        raw_df = read_source(spark, data_dir, key)
        inputs.append(
            (SOURCES[key], unpivot_matrix_binders(raw_df) if key == "tenx" else raw_df)
        )
    if not inputs:
        raise ValueError("Choose at least one source.")
    return harmonise(inputs)


def load_catalogue(
    spark: SparkSession, data_dir: str, source_keys: Sequence[str] = ALL_SOURCES
) -> DataFrame:
    """Build the catalogue for the selected sources, with the ``for_beta`` and ``for_alpha`` flags."""
    return add_searchable_flags(harmonise_sources(spark, data_dir, source_keys))


class StoredCatalogue:
    """Parquet-backed catalogue for one chain mode, partitioned by source for partition pruning."""

    def __init__(self, spark: SparkSession, root: str, chain: str = "beta") -> None:
        self.chain = chain
        self.versions = VersionStore(spark, f"{root}/{chain}")

    def exists(self) -> bool:
        """Return whether a committed catalogue exists. Interrupted writes are ignored."""
        return self.versions.next_number() > 0

    def origin(self) -> str | None:
        """Return the stored catalogue's provenance, if it was passed to :meth:`replace`."""
        return (
            self.versions.note(self.versions.next_number() - 1)
            if self.exists()
            else None
        )

    def replace(self, catalogue_df: DataFrame, origin: str | None = None) -> None:
        """Write a new catalogue version. Readers see the previous one until the commit completes."""
        entries_df = filter_by_chain_mode(catalogue_df, self.chain)
        self.versions.commit(
            self.versions.next_number(), {"entries": entries_df}, ["source_db"], origin
        )

    @classmethod
    def replace_source(
        cls, spark: SparkSession, root: str, source_key: str, harmonised_df: DataFrame
    ) -> None:
        """Overwrite one source's rows in every chain mode, preserving the other sources."""
        other_keys = [key for key in ALL_SOURCES if key != source_key]
        for store in (cls(spark, root, chain) for chain in MODE_FILTERS):
            df = harmonised_df.select(*CATALOGUE_COLUMNS)
            store.replace(
                add_searchable_flags(
                    df.unionByName(store.read(other_keys)) if store.exists() else df
                )
            )

    def read(self, source_keys: Sequence[str] = ALL_SOURCES) -> DataFrame:
        """Read the stored rows of the selected sources."""
        if not self.exists():
            raise FileNotFoundError(f"No catalogue is stored in {self.versions.root}.")
        schema = ", ".join(f"{name} string" for name in CATALOGUE_COLUMNS)
        return filter_by_sources(
            self.versions.read_newest("entries", schema), source_keys
        )

    def read_or_build(
        self,
        build_fn: Callable[[], DataFrame],
        source_keys: Sequence[str] = ALL_SOURCES,
    ) -> DataFrame:
        """Like :meth:`read`, but first store the full result of ``build_fn()`` if no catalogue exists."""
        validate_source_keys(source_keys)
        if not self.exists():
            self.replace(build_fn())
        return self.read(source_keys)
