"""End-to-end search jobs that read user input and raw sources and write CSV.

Each job writes to ``hits`` in the output folder, including a header even when there are no hits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clonoseek.analytics.hits import summarise_hit_rows
from clonoseek.operators.catalogue import filter_by_chain_mode, add_searchable_flags
from clonoseek.operators.harmonise import ALL_SOURCES, ANNOTATIONS, validate_source_keys
from clonoseek.operators.naming import assign_query_names
from clonoseek.operators.ordering import union_all
from clonoseek.operators.pairing import get_first_beta_per_cell
from clonoseek.operators.search import MatchRule, search, sort_hits
from clonoseek.plans.files import FALLBACK_BETA, harmonise_and_report
from clonoseek.session import run_concurrently
from clonoseek.sources.catalogues import (
    StoredCatalogue,
    harmonise_sources,
    load_catalogue,
)
from clonoseek.sources.csv_files import write_csv
from clonoseek.sources.folders import (
    read_database_files,
    read_current_files,
    read_uploads,
)
from clonoseek.sources.large_files import RejectedInputError, read_query_file
from clonoseek.sources.listing import list_files
from clonoseek.sources.tables import read_query_rows, read_table
from clonoseek.sources.uploads import (
    HAS_ALL_CHAINS,
    name_count_aggregates,
    read_queries,
    find_rejected_uploads,
    unpaired_names,
)
from clonoseek.workspace import materialise, resolve_output_folder, allocate_run_folder


def select_entry_columns(catalogue: DataFrame, rule: MatchRule) -> DataFrame:
    """Select the catalogue columns included in a hit: the compared chains, annotations and source."""
    return catalogue.selectExpr(*rule.columns, *ANNOTATIONS, "source_db")


def _materialise_entries(catalogue: DataFrame, rule: MatchRule) -> DataFrame:
    return materialise(
        select_entry_columns(filter_by_chain_mode(catalogue, rule.chain), rule)
    )


def _materialise_search_inputs(
    spark: SparkSession,
    rule: MatchRule,
    queries: Callable[[], DataFrame],
    catalogue: Callable[[], DataFrame],
) -> list[DataFrame]:
    """Materialise both inputs concurrently to avoid recomputation, since a search reads each twice."""
    return run_concurrently(
        spark,
        lambda: materialise(queries()),
        lambda: _materialise_entries(catalogue(), rule),
    )


def _search_uploads(
    queries: DataFrame, entries: DataFrame, rule: MatchRule, folder: str
) -> DataFrame:
    hits = materialise(
        search(
            queries.select("upload_id", "query_name", *rule.query_columns),
            entries,
            rule,
        )
    )
    write_csv(sort_hits(hits, rule, within=["upload_id"]), f"{folder}/hits")
    return hits


def search_uploads(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None = None,
    output_dir: str | None = None,
    sources: Sequence[str] = ALL_SOURCES,
    method: str = "blosum",
    threshold: float = 0.97,
    chain: str = "beta",
    alpha_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Search the uploads for one chain mode, or the files in ``input_dir``, against the selected sources.

    Each upload's hits are written sorted by query sequence, then score descending. Uploads without queries
    are written to ``rejected`` with the reason. In paired mode, names found in only one of the two FASTA
    files are written to ``unpaired_names``. With ``input_dir``, ``alpha_dir`` contains alpha FASTA files
    with matching names, and ``columns`` can specify a table's ``seq_col``, ``alpha_col`` and ``name_col``.
    """
    rule = MatchRule(method, threshold, chain)
    source_keys = validate_source_keys(sources)
    folder = allocate_run_folder(spark, f"search_uploads_{chain}", output_dir)
    uploads = read_uploads(
        spark, data_dir, input_dir, chain, alpha_path=alpha_dir, **columns or {}
    )
    uploads = uploads.filter(col("chain_mode") == chain)
    queries, entries = _materialise_search_inputs(
        spark,
        rule,
        lambda: read_queries(uploads),
        lambda: load_catalogue(spark, data_dir, source_keys),
    )

    def write_rejection_reports() -> None:
        write_csv(find_rejected_uploads(uploads, queries), f"{folder}/rejected")
        if chain == "paired":
            write_csv(unpaired_names(uploads), f"{folder}/unpaired_names")

    hits, _ = run_concurrently(
        spark,
        lambda: _search_uploads(queries, entries, rule, folder),
        write_rejection_reports,
    )
    return hits


def search_uploads_beta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search uploaded beta chains against all sources by BLOSUM62 similarity (the default search)."""
    return search_uploads(spark, data_dir, output_dir=output_dir)


def search_uploads_alpha(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search uploaded alpha chains against all sources by exact match, including alpha-only records."""
    return search_uploads(
        spark, data_dir, output_dir=output_dir, method="exact", chain="alpha"
    )


def search_uploads_paired(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search uploaded chain pairs against all sources; both chains must meet the BLOSUM62 threshold."""
    return search_uploads(spark, data_dir, output_dir=output_dir, chain="paired")


def _read_input(
    spark: SparkSession,
    input_dir: str,
    name: str,
    options: Mapping[str, str],
    chain: str,
) -> DataFrame:
    """Return an input's queries, including unpaired ones, or a single row with its rejection ``status``."""
    paths = {
        key: f"{input_dir}/{options[key]}"
        for key in ("path", "alpha_path")
        if key in options
    }
    columns = "chain_mode", "query_name", "query_cdr3a", "query_cdr3b"
    try:
        df, status = (
            read_query_file(
                spark, chain=chain, keep_unpaired=True, **{**options, **paths}
            ),
            None,
        )
    except RejectedInputError as error:
        df, status = (
            spark.range(1).selectExpr(
                *(f"string(NULL) AS {column}" for column in columns)
            ),
            error.status,
        )
    return df.select(
        lit(name).alias("input_name"),
        *columns,
        lit(status).cast("string").alias("status"),
    )


def search_query_files(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None = None,
    inputs: Mapping[str, Mapping[str, str]] | None = None,
    output_dir: str | None = None,
    sources: Sequence[str] = ALL_SOURCES,
    method: str = "blosum",
    threshold: float = 0.97,
    chain: str = "beta",
) -> DataFrame:
    """Search a few files of any size in ``input_dir`` and return the hit count for each query name.

    ``inputs`` maps each input name to its ``path`` relative to the folder and, optionally, its
    ``alpha_path``, ``seq_col``, ``alpha_col`` and ``name_col``; by default each file is an input.
    ``hits`` is null for names found in only one of two FASTA files. ``inputs`` in the output folder
    reports each input's status, query count and skipped names per FASTA file.
    """
    rule = MatchRule(method, threshold, chain)
    source_keys = validate_source_keys(sources)
    if input_dir and not inputs:
        inputs = {
            file.file_name: {"path": file.file_name}
            for file in list_files(spark, input_dir).collect()
        }
    if not (input_dir and inputs):
        raise ValueError("Give an input_dir that holds the query files.")
    folder = allocate_run_folder(spark, "search_query_files", output_dir)
    readers = [
        partial(_read_input, spark, input_dir, name, options, chain)
        for name, options in inputs.items()
    ]
    # Each reader materialises its own output, so the union does not need to be materialised again.
    entries, *input_dfs = run_concurrently(
        spark,
        lambda: _materialise_entries(
            load_catalogue(spark, data_dir, source_keys), rule
        ),
        *readers,
    )
    queries = union_all(input_dfs)

    status_sql = f"coalesce(max(status), if(bool_or({HAS_ALL_CHAINS}), 'ok', 'no_common_names')) AS status"
    write_csv(
        queries.groupBy("input_name").agg(expr(status_sql), *name_count_aggregates()),
        f"{folder}/inputs",
    )
    query_keys = ["input_name", "query_name"]
    hits = materialise(
        search(queries.select(*query_keys, *rule.query_columns), entries, rule)
    )
    write_csv(sort_hits(hits, rule, within=["input_name"]), f"{folder}/hits")
    return (
        queries.filter("status IS NULL")
        .join(hits.groupBy(query_keys).count(), query_keys, "left")
        .selectExpr(
            *query_keys,
            "query_cdr3a",
            "query_cdr3b",
            f"if({HAS_ALL_CHAINS}, zeroifnull(count), NULL) AS hits",
        )
    )


def search_airr_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = ALL_SOURCES,
    method: str = "blosum",
    threshold: float = 0.97,
) -> DataFrame:
    """Search the beta chain of every cell in the cohort. A clone's hits are repeated for each of its cells."""
    rule = MatchRule(method, threshold)
    source_keys = validate_source_keys(sources)
    cells = get_first_beta_per_cell(read_table(spark, data_dir, "airr_chains"))
    queries, entries = _materialise_search_inputs(
        spark,
        rule,
        lambda: cells.selectExpr(
            "sample_id", "cell_id AS query_name", "cdr3b AS query_cdr3b"
        ),
        lambda: load_catalogue(spark, data_dir, source_keys),
    )
    hits = search(queries, entries, rule)
    write_csv(
        hits, f"{allocate_run_folder(spark, 'search_airr_cohort', output_dir)}/hits"
    )
    return hits


def search_with_custom_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = ("iedb", "vdjdb", "mcpas"),
    custom_files: Sequence[str] | None = None,
    fallback_beta: str | None = FALLBACK_BETA,
    method: str = "edit",
    threshold: float = 1,
    chain: str = "beta",
) -> DataFrame:
    """Search the tabular repertoires against the selected public sources and custom database files.

    ``custom_files`` is a list of paths and defaults to the delivered custom files. Files that are
    unreadable or have no beta column are listed in ``unreadable``.
    """
    rule = MatchRule(method, threshold, chain)
    source_keys = validate_source_keys(sources)
    folder = allocate_run_folder(spark, "search_with_custom_sources", output_dir)

    def build_catalogue() -> DataFrame:
        if custom_files:
            files = read_database_files(spark, custom_files, "custom")
        else:
            files = read_current_files(spark, data_dir, None, "custom")
        df = harmonise_and_report(files, "custom", folder, fallback_beta).drop(
            "file_name"
        )
        return add_searchable_flags(
            df.unionByName(harmonise_sources(spark, data_dir, source_keys))
            if source_keys
            else df
        )

    query_rows = read_query_rows(spark, data_dir)
    queries, entries = _materialise_search_inputs(
        spark,
        rule,
        lambda: assign_query_names(
            query_rows, "repertoire_id", "query_id", rule.query_columns
        ),
        build_catalogue,
    )
    hits = search(queries, entries, rule)
    write_csv(hits, f"{folder}/hits")
    return hits


def search_stored_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalogue_dir: str | None = None,
    sources: Sequence[str] = ("iedb", "vdjdb", "mcpas"),
    method: str = "blosum",
    threshold: float = 0.97,
) -> DataFrame:
    """Search pasted beta chains against the stored catalogue and return summary counts per upload.

    If ``catalogue_dir`` has no catalogue, one is first built from all sources and stored there; otherwise
    the raw sources are not read. Hit counts per upload and source are written to ``hits_by_source``.
    """
    rule = MatchRule(method, threshold)
    source_keys = validate_source_keys(sources)
    root = resolve_output_folder(spark, "search_stored_catalogue", output_dir)
    folder = allocate_run_folder(spark, "search_stored_catalogue", root)
    stored_catalogue = StoredCatalogue(spark, catalogue_dir or f"{root}/catalogue")
    pasted_uploads = read_uploads(spark, data_dir).filter(
        "file_name IS NULL AND chain_mode = 'beta'"
    )
    queries, catalogue = run_concurrently(
        spark,
        lambda: materialise(read_queries(pasted_uploads)),
        lambda: stored_catalogue.read_or_build(
            lambda: load_catalogue(spark, data_dir), source_keys
        ),
    )
    hits = _search_uploads(queries, select_entry_columns(catalogue, rule), rule, folder)
    source_counts = hits.groupBy("upload_id", "source_db").agg(expr("count(*) AS hits"))
    write_csv(source_counts, f"{folder}/hits_by_source")
    query_counts = (
        queries.unionByName(
            pasted_uploads.select("upload_id"), allowMissingColumns=True
        )
        .groupBy("upload_id")
        .agg(expr("count(query_name) AS queries"))
    )
    return summarise_hit_rows(hits, query_counts, "upload_id", rule)
