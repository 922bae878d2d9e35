"""Jobs that track changes across releases of the public databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from clonoseek.analytics.catalogue import entry_changes
from clonoseek.operators.harmonise import CATALOGUE_COLUMNS
from clonoseek.operators.search import MatchRule, search
from clonoseek.plans.files import FALLBACK_BETA
from clonoseek.sources.catalogues import StoredCatalogue
from clonoseek.sources.csv_files import write_csv
from clonoseek.sources.database_files import FILE_KEYS
from clonoseek.sources.deliveries import FileCatalogue
from clonoseek.sources.folders import read_deliveries
from clonoseek.sources.releases import ReleaseHistory
from clonoseek.sources.tables import read_query_rows
from clonoseek.workspace import materialise, resolve_output_folder, allocate_run_folder


def search_refreshed_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    since: str | None = "2025-03-01T00:00:00Z",
    rebuild: bool = False,
    method: str = "blosum",
    threshold: float = 0.97,
) -> DataFrame:
    """Refresh the stored catalogue and report which hits were added, withdrawn, re-annotated or kept.

    The catalogue is stored in ``output_dir/catalogue``. If ``since`` is set, deliveries fetched before it
    are ingested first. That snapshot is compared with the catalogue after ingesting all deliveries, so
    subsequent runs report changes since the previous run. ``rebuild`` also reprocesses unchanged files.
    Current hits are written to ``hits``, and files that produce no rows are listed in ``unreadable``.

    An entry has the same hits in both snapshots, so their rows are combined and searched only once.
    """
    root = resolve_output_folder(spark, "search_refreshed_catalogue", output_dir)
    catalogue = FileCatalogue(spark, f"{root}/catalogue")
    deliveries = read_deliveries(spark, data_dir, input_dir)
    if since:
        catalogue.refresh(
            deliveries.filter(col("fetched_at") < to_timestamp(lit(since))),
            FALLBACK_BETA,
        )
    old_entries = catalogue.entries()
    catalogue.refresh(deliveries, FALLBACK_BETA, rebuild)
    changes = materialise(
        entry_changes(
            old_entries, catalogue.entries(), [*FILE_KEYS, "cdr3b", "cdr3a", "epitope"]
        )
    )

    queries = read_query_rows(spark, data_dir).select(
        "query_id", "query_name", "query_cdr3b"
    )
    hits = search(queries, changes, MatchRule(method, threshold)).select(
        *queries.columns,
        *FILE_KEYS,
        *CATALOGUE_COLUMNS[:2],
        "score",
        *CATALOGUE_COLUMNS[2:],
        "status",
    )
    folder = allocate_run_folder(spark, "search_refreshed_catalogue", root)
    write_csv(hits.filter("status <> 'withdrawn'"), f"{folder}/hits")
    write_csv(catalogue.unreadable_files(), f"{folder}/unreadable")
    return hits


def select_vdjdb_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """Return the entries of every VDJdb release that has been active, with its effective delivery range.

    The active release is the last full release by name, falling back to the last slim one with a warning.
    The current release replaces the VDJdb rows of the stored catalogue in ``catalogue_dir``, which defaults
    to ``output_dir/catalogue``. Files that are not valid releases are listed in ``unreadable``.
    """
    root = resolve_output_folder(spark, "select_vdjdb_release", output_dir)
    history = ReleaseHistory(read_deliveries(spark, data_dir, input_dir))
    entries = materialise(history.entries())
    write_csv(
        history.unreadable_files(),
        f"{allocate_run_folder(spark, 'select_vdjdb_release', root)}/unreadable",
    )
    current_entries = entries.filter("until_delivery IS NULL")
    StoredCatalogue.replace_source(
        spark, catalogue_dir or f"{root}/catalogue", "vdjdb", current_entries
    )
    history.warn_unless_full()
    return entries
