"""Parse database files with source-specific formats and headers into catalogue rows.

The input has one row per file: ``source_key``, ``file_name`` and the bytes in ``payload``.
If it also has a ``location`` column, plain text is read from that path instead, in parallel splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, substring_index, when

from clonoseek.functions.delimited import (
    COMMA,
    TAB,
    field_at,
    position_by_alias,
    position_of,
)
from clonoseek.functions.text import file_stem, to_number
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.harmonise import (
    ANNOTATIONS,
    CATALOGUE_COLUMNS,
    CUSTOM,
    SOURCES,
    TENX_LONG,
    harmonise,
)
from clonoseek.operators.ordering import keep_first, union_all
from clonoseek.operators.singlecell import PACKED_CHAINS, unpivot_file_binders
from clonoseek.sources import archives, parsing, split_tables
from clonoseek.workspace import materialise

FILE_KEYS = ("source_key", "file_name")
DELIVERED_SOURCES = (*SOURCES, "custom")
# When this source key is requested, long-format "tenx" files are reassigned to it.
LONG_BINDERS = "tenx_long"
FILE_SOURCES = {**SOURCES, "custom": CUSTOM, LONG_BINDERS: TENX_LONG}

# Data sheet for each source; unlisted sources use the first sheet.
SHEET_NAMES = {"cedar": "Sheet1", "neotcr": "All"}

# Headers of the full and slim VDJdb formats, ordered to match the source's raw columns.
VDJDB_FULL_COLUMNS = (
    "complex.id",
    "Gene",
    "CDR3",
    "Species",
    "Score",
    "Epitope",
    "Epitope gene",
    "Epitope species",
    "MHC A",
)
VDJDB_SLIM_COLUMNS = (
    "complex.id",
    "gene",
    "cdr3",
    "species",
    "vdjdb.score",
    "antigen.epitope",
    "antigen.gene",
    "antigen.species",
    "mhc.a",
)
IS_FULL_RELEASE = "array_contains(header, 'CDR3') AND array_contains(header, 'Gene')"

# Accepted column aliases for custom databases, in priority order.
CUSTOM_ALIASES = {
    "cdr3b": ("cdr3b", "cdr3_beta", "cdr3_b", "junction_aa", "cdr3", "sequence", "seq"),
    "cdr3a": (
        "cdr3a",
        "cdr3_alpha",
        "cdr3_a",
        "junction_aa_alpha",
        "TRA_CDR3",
        "cdr3_TRA",
    ),
    "epitope": ("epitope", "peptide", "antigen_peptide"),
    "antigen": ("antigen", "antigen_gene", "gene", "antigen_protein"),
    "pathogen": (
        "pathogen",
        "organism",
        "species",
        "pathogen_species",
        "source_organism",
    ),
    "hla": ("HLA", "mhc", "allele", "hla_allele"),
}

_IS_TEXT = "lower(right(file_name, 4)) IN ('.csv', '.tsv', '.txt')"
_IS_CSV = "lower(right(file_name, 4)) = '.csv'"
_IS_ZIP = "lower(right(file_name, 4)) = '.zip'"
_IS_WORKBOOK = "lower(right(file_name, 5)) = '.xlsx'"
_IS_LONG_TABLE = f"""
    source_key = 'tenx' AND array_contains(header, 'cdr3b') AND NOT array_contains(header, '{PACKED_CHAINS}')
"""


def _parse_text_files(files_df: DataFrame, is_comma_separated: str) -> DataFrame:
    separator = when(expr(is_comma_separated), COMMA).otherwise(TAB)
    is_latin_1 = expr("source_key = 'mcpas'")
    if "location" not in files_df.columns:
        return parsing.parse_bytes(files_df, separator, is_latin_1)
    metadata_df = files_df.drop("payload").withColumns(
        {"separator": separator, "is_latin_1": is_latin_1}
    )
    return split_tables.parse_files(materialise(metadata_df)).drop("location")


def parse_delimited_files(files_df: DataFrame) -> DataFrame:
    """Parse the ``.csv``, ``.tsv`` and ``.txt`` files, decoding McPAS as Latin-1 and the rest as UTF-8."""
    return _parse_text_files(files_df.filter(_IS_TEXT), _IS_CSV)


def parse_workbook_files(files_df: DataFrame) -> DataFrame:
    """Parse the data sheet of each ``.xlsx`` file."""
    when_clauses = " ".join(
        f"WHEN '{key}' THEN '{sheet}'" for key, sheet in SHEET_NAMES.items()
    )
    return parsing.parse_workbook(
        files_df.filter(_IS_WORKBOOK), expr(f"CASE source_key {when_clauses} END")
    )


def _parse_by_source(files_df: DataFrame, source_keys: Sequence[str]) -> DataFrame:
    """Parse VDJdb as optionally zipped TSV, custom files as text, and other sources as text or XLSX."""
    is_vdjdb = "source_key = 'vdjdb'"
    is_plain_text = f"if({is_vdjdb}, NOT {_IS_ZIP}, {_IS_TEXT})"
    is_workbook = f"(source_key NOT IN ('vdjdb', 'custom') AND {_IS_WORKBOOK})"
    is_comma_separated = f"{_IS_CSV} AND NOT {is_vdjdb}"

    parsed_dfs = [_parse_text_files(files_df.filter(is_plain_text), is_comma_separated)]
    files_df = files_df.drop("location")
    if "vdjdb" in source_keys:
        zipped_df = files_df.filter(f"{is_vdjdb} AND {_IS_ZIP}")
        extracted_df = zipped_df.withColumn(
            "payload", archives.extract_first_member("payload", (".txt", ".tsv"))
        )
        parsed_dfs.append(_parse_text_files(extracted_df, is_comma_separated))
    if set(source_keys) - {"vdjdb", "custom"}:
        parsed_dfs.append(parse_workbook_files(files_df.filter(is_workbook)))
    unsupported_df = files_df.filter(
        f"NOT ({is_vdjdb} OR {_IS_TEXT} OR {is_workbook})"
    ).selectExpr("* EXCEPT (payload)", "'unknown_format' AS problem")
    return union_all(parsed_dfs).unionByName(unsupported_df, allowMissingColumns=True)


def _required_columns(source_key: str) -> Sequence[str]:
    """Return the raw columns required in a source's files."""
    if source_key == "tenx":
        return [PACKED_CHAINS]
    if source_key == "custom":
        return list(CUSTOM_ALIASES)
    return [name for name in FILE_SOURCES[source_key].columns if name != "mhc_class"]


def _column_positions(source_key: str, fallback_beta: str | None) -> Column:
    def exact_positions_sql(names: Sequence[str]) -> str:
        quoted_names = ", ".join(f"'{name}'" for name in names)
        return f"transform(array({quoted_names}), name -> int(array_position(header, name)))"

    if source_key == "custom":
        beta_position, *other_positions = (
            position_by_alias("header", aliases) for aliases in CUSTOM_ALIASES.values()
        )
        if fallback_beta is not None:
            beta_position = when(beta_position > 0, beta_position).otherwise(
                position_of("header", lit(fallback_beta))
            )
        return array(beta_position, *other_positions)
    if source_key == "vdjdb":
        return expr(
            f"if({IS_FULL_RELEASE}, {exact_positions_sql(VDJDB_FULL_COLUMNS)}, {exact_positions_sql(VDJDB_SLIM_COLUMNS)})"
        )
    return expr(exact_positions_sql(_required_columns(source_key)))


def parse_database_files(
    files_df: DataFrame,
    source_keys: Sequence[str] = DELIVERED_SOURCES,
    fallback_beta: str | None = None,
) -> DataFrame:
    """Parse the files of the given sources and resolve their column positions into ``positions``.

    A file missing a required column gets the problem ``missing_column``. ``fallback_beta`` names
    the beta column to use for custom files in which no alias matches.
    """
    snake_case_header = """
        if(source_key IN ('vdjdb', 'custom'), header,
           transform(header, name -> regexp_replace(lower(name), '[^a-z0-9]+', '_')))
    """
    positions = coalesce(
        *(
            when(col("source_key") == key, _column_positions(key, fallback_beta))
            for key in source_keys
        )
    )
    has_missing_column = (
        "if(source_key = 'custom', positions[0], array_min(positions)) = 0"
    )
    parsed_df = _parse_by_source(
        files_df.filter(col("source_key").isin(*source_keys)), source_keys
    )
    parsed_df = with_computed_columns(parsed_df, header=expr(snake_case_header))
    if LONG_BINDERS in source_keys:
        parsed_df = parsed_df.withColumn(
            "source_key", expr(f"if({_IS_LONG_TABLE}, '{LONG_BINDERS}', source_key)")
        )
    return with_computed_columns(parsed_df, positions=positions).withColumn(
        "problem",
        expr(f"coalesce(problem, if({has_missing_column}, 'missing_column', NULL))"),
    )


def _extract_raw_rows(
    parsed_df: DataFrame, source_key: str, scope: Sequence[str]
) -> DataFrame:
    """Extract the records of one source's parsed files using its raw column names and types."""
    readable_df = parsed_df.filter(f"source_key = '{source_key}' AND problem IS NULL")
    if source_key == "tenx":
        return unpivot_file_binders(readable_df, scope)

    positions = {
        name: f"positions[{i}]" for i, name in enumerate(_required_columns(source_key))
    }
    column_exprs = {name: field_at(position) for name, position in positions.items()}
    if source_key == "vdjdb":
        column_exprs["score"] = to_number(column_exprs["score"]).try_cast("bigint")
    elif source_key == "batcave":
        column_exprs["peptide_activity"] = to_number(column_exprs["peptide_activity"])
        # Each file contains a single MHC class, so only record order matters.
        column_exprs["mhc_class"] = lit("I")
    elif source_key == "custom":
        for name in ANNOTATIONS:
            column_exprs[name] = when(expr(f"{positions[name]} = 0"), "").otherwise(
                column_exprs[name]
            )
        column_exprs["source_db"] = file_stem(substring_index("file_name", "/", -1))
    records_df = parsing.explode_records(
        readable_df, [*scope, "positions"]
    ).withColumnRenamed("record_no", "row_id")
    return records_df.withColumns(column_exprs).drop("positions", "fields")


def harmonise_files(
    parsed_df: DataFrame,
    source_keys: Sequence[str] = DELIVERED_SOURCES,
    scope: Sequence[str] = FILE_KEYS,
) -> DataFrame:
    """Harmonise each parsed file independently into catalogue rows. The ``scope`` columns identify a file."""
    return harmonise(
        [
            (FILE_SOURCES[key], _extract_raw_rows(parsed_df, key, scope))
            for key in source_keys
        ],
        scope,
    )


def deduplicate_across_files(harmonised_df: DataFrame) -> DataFrame:
    """Deduplicate rows across each source's files, keeping the row from the first file by name."""
    either_chain_labels = [
        source.label for source in SOURCES.values() if source.either_chain
    ]
    keyed_df = harmonised_df.withColumn(
        "_alpha", when(col("source_db").isin(either_chain_labels), col("cdr3a"))
    )
    return keep_first(
        keyed_df, ["cdr3b", "epitope", "_alpha", "source_db"], ["file_name"]
    ).select(*CATALOGUE_COLUMNS)
