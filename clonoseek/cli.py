"""Command-line interface to search a query file, run a job or list the available jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from clonoseek import plans
from clonoseek.analytics.hits import hit_aggregates
from clonoseek.operators.catalogue import filter_by_chain_mode, add_searchable_flags
from clonoseek.operators.harmonise import ALL_SOURCES
from clonoseek.operators.ordering import union_all
from clonoseek.operators.search import (
    CHAIN_COLUMNS,
    DEFAULT_RULE,
    METHODS,
    MatchRule,
    search,
    sort_hits,
)
from clonoseek.plans.files import build_file_catalogue, harmonise_and_report
from clonoseek.plans.searches import select_entry_columns
from clonoseek.session import build_session
from clonoseek.sources.catalogues import StoredCatalogue, load_catalogue
from clonoseek.sources.csv_files import write_csv
from clonoseek.sources.folders import read_database_files, get_folder_fingerprint
from clonoseek.sources.large_files import read_query_file
from clonoseek.sources.uploads import name_count_aggregates
from clonoseek.workspace import materialise, allocate_run_folder, temporary_scratch


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in :mod:`clonoseek.plans` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _load_catalogue(
    spark: SparkSession, options: argparse.Namespace, run_dir: str
) -> DataFrame:
    def build(source_keys: Sequence[str]) -> DataFrame:
        if options.source_dir:
            return build_file_catalogue(
                spark,
                "",
                f"{run_dir}/sources",
                options.source_dir,
                source_keys,
                options.vdjdb_release,
            )
        if options.data_dir:
            return load_catalogue(spark, options.data_dir, source_keys)
        raise ValueError(
            "There is nothing to search: give --source-dir, --data-dir or --custom."
        )

    catalogues = []
    if options.catalogue_dir:
        stored_catalogue = StoredCatalogue(spark, options.catalogue_dir, options.chain)
        fingerprint = (
            options.source_dir
            and f"{get_folder_fingerprint(spark, options.source_dir)} {options.vdjdb_release}"
        )
        if (
            options.rebuild
            or not stored_catalogue.exists()
            or fingerprint not in (None, stored_catalogue.origin())
        ):
            stored_catalogue.replace(build(ALL_SOURCES), fingerprint)
        catalogues.append(stored_catalogue.read(options.sources))
    elif options.source_dir or options.data_dir or not options.custom:
        catalogues.append(filter_by_chain_mode(build(options.sources), options.chain))
    if options.custom:
        files = read_database_files(spark, options.custom, "custom")
        custom_entries = harmonise_and_report(
            files, "custom", f"{run_dir}/custom", options.custom_beta_col
        )
        catalogues.append(
            filter_by_chain_mode(add_searchable_flags(custom_entries), options.chain)
        )
    return union_all(catalogues)


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    rule = MatchRule(options.method, options.threshold, options.chain)
    run_dir = allocate_run_folder(spark, "search", options.output)
    reader_args = (
        options.alpha_input,
        options.seq_col,
        options.alpha_col,
        options.name_col,
        options.list,
    )
    queries = read_query_file(
        spark, options.input, rule.chain, *reader_args, keep_unpaired=True
    )
    query_count, beta_only, alpha_only = queries.agg(*name_count_aggregates()).first()
    if beta_only or alpha_only:
        print(
            f"Skipped names: {beta_only} only in {options.input}, {alpha_only} only in {options.alpha_input}"
        )
    if not query_count:
        raise ValueError(
            f"{options.input} and {options.alpha_input} have no name in common."
        )
    entries = materialise(
        select_entry_columns(_load_catalogue(spark, options, run_dir), rule)
    )
    hits = materialise(
        search(queries.select("query_name", *rule.query_columns), entries, rule)
    )
    write_csv(
        sort_hits(hits, rule, best_first=options.best_first),
        f"{run_dir}/hits",
        options.single_file,
    )
    hits_per_source = (
        hits.groupBy("source_db")
        .agg(expr("count(*) AS hits"))
        .orderBy(desc("hits"), "source_db")
    )
    write_csv(hits_per_source, f"{run_dir}/hits_by_source")
    summary = hits.agg(*hit_aggregates(rule).values()).first()
    print(f"{query_count} queries gave {summary.hits} hits in {run_dir}/hits")
    print(
        f"Sequences with a hit: {summary.sequences_hit}; epitopes: {summary.epitopes}; sources: {summary.sources}"
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    job_kwargs = dict(options.set)
    unknown_args = job_kwargs.keys() - inspect.signature(job).parameters
    if unknown_args:
        raise ValueError(f"{options.job} has no arguments {sorted(unknown_args)}.")
    result = job(spark, options.data_dir, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clonoseek", description="Find known T-cell receptors that resemble yours."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=None)

    run_parser = subparsers.add_parser("run", help="run a job over a folder of tables")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of Parquet tables")
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument",
    )

    search_parser = subparsers.add_parser(
        "search", help="search one query file and write the hits as CSV"
    )
    search_parser.set_defaults(command=_search)
    search_parser.add_argument(
        "input", help="a FASTA, AIRR, CSV or TSV file of any size"
    )
    search_parser.add_argument(
        "output", help="the folder that gets the hits and reports"
    )
    search_parser.add_argument(
        "--chain", choices=CHAIN_COLUMNS, default=DEFAULT_RULE.chain
    )
    search_parser.add_argument("--method", choices=METHODS, default=DEFAULT_RULE.method)
    search_parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="least similarity, or most edits",
    )
    search_parser.add_argument(
        "--alpha-input", help="the alpha FASTA file of a paired search"
    )
    search_parser.add_argument(
        "--list",
        action="store_true",
        help="the input has one sequence per line and no header",
    )
    for option, role in (
        ("--seq-col", "beta"),
        ("--alpha-col", "alpha"),
        ("--name-col", "name"),
    ):
        search_parser.add_argument(
            option, help=f"the table's {role} column, if it has no usual name"
        )
    search_parser.add_argument(
        "--source-dir", help="database files as downloaded, in SOURCE_DIR/SOURCE/FILE"
    )
    search_parser.add_argument("--data-dir", help="the databases as Parquet tables")
    search_parser.add_argument(
        "--catalogue-dir",
        help="a stored catalogue, built if it is absent or SOURCE_DIR has changed",
    )
    search_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="build the stored catalogue again in any case",
    )
    search_parser.add_argument(
        "--vdjdb-release",
        help="the VDJdb file to use; by default the last full release by name",
    )
    search_parser.add_argument(
        "--sources", nargs="+", choices=ALL_SOURCES, default=ALL_SOURCES
    )
    search_parser.add_argument(
        "--custom", nargs="+", help="your own database files, CSV or TSV"
    )
    search_parser.add_argument(
        "--custom-beta-col", help="their beta column, where none has a usual name"
    )
    search_parser.add_argument(
        "--best-first", action="store_true", help="list the closest edit hits first"
    )
    search_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file; for small results",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, job in find_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            options.command(spark, options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"clonoseek: {error}\n")
