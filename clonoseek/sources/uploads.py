"""Read users' search requests: FASTA, plain lists, generic tables and AIRR files.

An upload is one row containing the user's raw text. The readers split the text into records with
built-in functions, and a single aggregation then deduplicates names and pairs chains for every
format. An unreadable upload produces no queries and does not affect other uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from clonoseek.functions import delimited, fasta
from clonoseek.functions.delimited import field_at, position_by_alias, position_of
from clonoseek.functions.text import clean_sequence, file_suffix, is_valid
from clonoseek.operators.columns import with_computed_columns
from clonoseek.operators.naming import DEFAULT_NAME, holds_sequence
from clonoseek.operators.pairing import AIRR_COLUMNS, ALPHA, BETA, PRODUCTIVE_VALUES
from clonoseek.sources.parsing import explode_records, parse_text

# File suffixes that determine the format, and the header columns that identify an AIRR table.
FASTA_SUFFIXES = (".fasta", ".fa", ".faa", ".fas")
TAB_SUFFIXES = (".tsv", ".txt")
TABLE_SUFFIXES = (*TAB_SUFFIXES, ".csv")
AIRR_MARKERS = ("junction_aa", "v_call", "productive")

# Accepted column names for a query table, in priority order.
BETA_ALIASES = (
    "cdr3b",
    "cdr3_beta",
    "cdr3_b",
    "junction_aa",
    "cdr3",
    "CDR3",
    "sequence",
    "TRB_CDR3",
)
ALPHA_ALIASES = (
    "cdr3a",
    "cdr3_alpha",
    "cdr3_a",
    "TRA_CDR3",
    "cdr3_TRA",
    "junction_aa_alpha",
)
NAME_ALIASES = ("name", "id", "cell_id", "barcode", "clone_id", "sample_id")

# SQL predicates on an upload.
NEEDS_ALPHA = "chain_mode IN ('alpha', 'paired')"
NEEDS_BETA = "chain_mode IN ('beta', 'paired')"
HAS_KNOWN_MODE = "chain_mode IN ('beta', 'alpha', 'paired')"
IS_FASTA_PAIR = "(chain_mode = 'paired' AND alpha_body IS NOT NULL)"

# SQL predicate on a query.
HAS_ALL_CHAINS = (
    "(chain_mode <> 'paired' OR (query_cdr3a IS NOT NULL AND query_cdr3b IS NOT NULL))"
)

_REQUEST_COLUMNS = ("upload_id", "chain_mode")
_SLOTS = "inline(array(struct('body', body), struct('alpha_body', alpha_body AS body))) AS (slot, text)"

# Columns that hold the positions of a table's fields.
POSITION_COLUMNS = ("beta_at", "alpha_at", "name_at", "airr_at")


def with_format(uploads: DataFrame) -> DataFrame:
    """Add ``file_format`` (fasta, list, airr or tabular) and ``delimiter`` (tab, comma or null)."""
    text = "coalesce(body, '')"
    header_fields = rf"split(regexp_extract({text}, '^[^\r\n]*', 0), '\t')"
    file_format = f"""
        CASE WHEN file_name IS NULL THEN if(contains({text}, '>'), 'fasta', 'list')
             WHEN _suffix IN {FASTA_SUFFIXES} THEN 'fasta'
             WHEN _suffix IN {TABLE_SUFFIXES}
                 THEN if(size(array_except(array{AIRR_MARKERS}, {header_fields})) = 0, 'airr', 'tabular')
             ELSE if(startswith({text}, '>'), 'fasta', 'tabular') END
    """
    delimiter = f"""
        CASE file_format WHEN 'airr' THEN 'tab'
                         WHEN 'tabular' THEN if(_suffix IN {TAB_SUFFIXES}, 'tab', 'comma') END
    """
    with_suffix = uploads.withColumn("_suffix", file_suffix("file_name"))
    return with_computed_columns(with_suffix, file_format=expr(file_format)).selectExpr(
        "* EXCEPT (_suffix)", f"{delimiter} AS delimiter"
    )


def _fasta_name(record: Column | str) -> Column:
    return coalesce(fasta.record_name(record), expr(DEFAULT_NAME))


def _parse_fasta_records(uploads: DataFrame) -> DataFrame:
    """Parse ``body`` and ``alpha_body`` into one row per FASTA record; ``slot`` is the source column name."""
    return (
        uploads.selectExpr(*_REQUEST_COLUMNS, _SLOTS)
        .select(*_REQUEST_COLUMNS, "slot", posexplode(fasta.split_records("text")))
        .selectExpr(
            *_REQUEST_COLUMNS, "slot", "bigint(pos) + 1 AS record_no", "col AS record"
        )
        .withColumns(
            {
                "query_name": _fasta_name("record"),
                "query_sequence": fasta.record_sequence("record"),
            }
        )
    )


def read_fasta(uploads: DataFrame) -> DataFrame:
    """Return one row per FASTA text and name. Duplicate names keep the last sequence and first record number."""
    fasta_uploads = with_format(uploads).filter(
        "file_format = 'fasta' OR alpha_body IS NOT NULL"
    )
    return (
        _parse_fasta_records(fasta_uploads)
        .groupBy("upload_id", "slot", "query_name")
        .agg(
            expr("max_by(query_sequence, record_no) AS query_sequence"),
            expr("min(record_no) AS record_no"),
        )
    )


def _extract_non_blank_lines(text_column: str) -> Column:
    return regexp_extract_all(text_column, lit(r"(?U)\S[^\r\n]*+"), 0)


def read_sequence_lists(uploads: DataFrame) -> DataFrame:
    """Return one numbered query per non-blank line of pasted, non-FASTA text."""
    return (
        with_format(uploads.filter("file_name IS NULL"))
        .filter("file_format = 'list'")
        .select("upload_id", posexplode(_extract_non_blank_lines("body")))
        .select(
            "upload_id",
            expr("bigint(pos) + 1 AS record_no"),
            clean_sequence("col").alias("query_sequence"),
        )
        .selectExpr(
            "upload_id", "record_no", f"{DEFAULT_NAME} AS query_name", "query_sequence"
        )
    )


def with_column_positions(uploads_with_format: DataFrame) -> DataFrame:
    """Add the header ``columns``, field positions and a ``usable`` flag to tabular and AIRR uploads.

    A user-specified column name must match exactly and has no fallback; if none is given, aliases are tried.
    Other formats get empty ``columns`` and a null ``usable``.
    """

    def find_position(explicit_name_sql: str, aliases: tuple[str, ...]) -> Column:
        explicit_name = expr(explicit_name_sql)
        return when(
            explicit_name.isNull(), position_by_alias("columns", aliases)
        ).otherwise(position_of("columns", explicit_name))

    first_line = expr(
        r"regexp_extract(coalesce(nvl2(delimiter, body, NULL), ''), '[^\r\n]+', 0)"
    )
    is_usable = f"""
        if(file_format = 'airr', array_min(airr_at) > 0,
           {HAS_KNOWN_MODE} AND (beta_at > 0 OR NOT {NEEDS_BETA})
           AND (alpha_at > 0 OR NOT {NEEDS_ALPHA}) AND (name_at > 0 OR name_col IS NULL))
    """
    tables = uploads_with_format.selectExpr(
        "*", r"if(delimiter = 'tab', '\t', ',') AS separator"
    )
    return with_computed_columns(
        tables,
        columns=when(first_line == "", array()).otherwise(
            delimited.split_fields(first_line, col("separator"))
        ),
        beta_at=find_position("seq_col", BETA_ALIASES),
        alpha_at=find_position(
            "coalesce(alpha_col, if(chain_mode = 'alpha', seq_col, NULL))",
            ALPHA_ALIASES,
        ),
        name_at=find_position("name_col", NAME_ALIASES),
        airr_at=expr(
            f"transform(array{AIRR_COLUMNS}, name -> int(array_position(columns, name)))"
        ),
    ).selectExpr("*", f"nvl2(delimiter, {is_usable}, NULL) AS usable")


def resolve_columns(uploads: DataFrame) -> DataFrame:
    """Return each generic table's beta, alpha and name columns, as spelled in its header."""
    with_positions = with_column_positions(
        with_format(uploads).filter("file_format = 'tabular'")
    )
    name_exprs = (
        f"get(columns, {role}_at - 1) AS {role}_column"
        for role in ("beta", "alpha", "name")
    )
    return with_positions.selectExpr("upload_id", *name_exprs, "usable")


def _parse_tables(uploads_with_format: DataFrame) -> DataFrame:
    """Parse tabular and AIRR uploads. Other formats pass through with no records and a null ``problem``."""
    with_positions = with_column_positions(uploads_with_format).selectExpr(
        "*", "nvl2(delimiter, body, NULL) AS _table"
    )
    parsed = parse_text(with_positions, "_table", "separator").drop("_table")
    return parsed.withColumn("problem", expr("nvl2(delimiter, problem, NULL)"))


def _parse_upload_records(uploads_with_format: DataFrame) -> DataFrame:
    """Parse uploads of any format into records for :func:`to_chain_candidates`, in a single scan."""
    texts = uploads_with_format.selectExpr("*", _SLOTS).filter(
        "slot = 'body' OR (file_format = 'fasta' AND text IS NOT NULL)"
    )
    records = (
        when(
            col("file_format") == "fasta",
            transform(fasta.split_records("text"), lambda record: array(record)),
        )
        .when(
            col("file_format") == "list",
            transform(_extract_non_blank_lines("text"), lambda line: array(line)),
        )
        .when(col("usable"), col("records"))
    )
    return explode_records(
        _parse_tables(texts).withColumn("records", records),
        [*_REQUEST_COLUMNS, "file_format", "slot", *POSITION_COLUMNS],
    )


def to_chain_candidates(records: DataFrame) -> DataFrame:
    """Convert records to candidate chains for each query name; per chain, the highest ``weight`` takes precedence.

    Records need the request columns, ``file_format``, ``slot``, ``record_no``, :data:`POSITION_COLUMNS` and
    ``fields`` (a single field for FASTA and lists). For FASTA and lists, the last record per name takes
    precedence, even if it is empty. Tables use the last record with all required chains, and AIRR uses
    each cell's first productive chain per locus.
    """
    record = expr("fields[0]")
    default_name = expr(DEFAULT_NAME)
    cell_id, v_call, junction, productive = (
        field_at(f"airr_at[{i}]") for i in range(len(AIRR_COLUMNS))
    )

    def select_by_format(**values: Column) -> Column:
        return coalesce(
            *(when(col("file_format") == name, value) for name, value in values.items())
        )

    extracted = with_computed_columns(
        records,
        _first=select_by_format(
            fasta=fasta.record_sequence(record),
            list=record,
            tabular=field_at("beta_at"),
            airr=junction,
        ),
        _second=select_by_format(tabular=field_at("alpha_at")),
        sequence=clean_sequence("_first"),
        table_alpha=clean_sequence("_second"),
        locus=select_by_format(
            airr=when(
                productive.isin(*PRODUCTIVE_VALUES) & is_valid("sequence"),
                v_call.substr(1, 3),
            )
        ),
    )
    alpha_sql = f"""
        CASE file_format WHEN 'tabular' THEN table_alpha
                         WHEN 'airr' THEN if(locus = '{ALPHA}', sequence, NULL)
                         ELSE if((slot = 'alpha_body') = (chain_mode = 'paired'), sequence, NULL) END
    """
    beta_sql = (
        f"if(if(file_format = 'airr', locus = '{BETA}', slot = 'body'), sequence, NULL)"
    )
    is_complete = f"""
        ({holds_sequence("table_alpha")} OR NOT {NEEDS_ALPHA}) AND ({holds_sequence("sequence")} OR NOT {NEEDS_BETA})
    """
    query_name = select_by_format(
        fasta=_fasta_name(record),
        list=default_name,
        tabular=coalesce(field_at("name_at"), default_name),
        airr=cell_id,
    )
    return (
        with_computed_columns(
            extracted.filter(f"file_format <> 'tabular' OR {is_complete}"),
            query_name=query_name,
        )
        .filter("query_name IS NOT NULL")
        .selectExpr(
            *_REQUEST_COLUMNS,
            "query_name",
            f"if({NEEDS_ALPHA}, {alpha_sql}, NULL) AS query_cdr3a",
            f"if({NEEDS_BETA}, {beta_sql}, NULL) AS query_cdr3b",
            "record_no",
            "if(file_format = 'airr', -record_no, record_no) AS weight",
        )
    )


def resolve_chain_candidates(
    candidates: DataFrame, keep_unpaired: bool = False
) -> DataFrame:
    """Merge candidates into one query per upload and name, keeping the first ``record_no``.

    A query must have all chains required by its mode. With ``keep_unpaired``, one chain is enough.
    """
    chain_aggregates = (
        expr(f"max_by({chain}, if({chain} IS NULL, NULL, weight)) AS {chain}")
        for chain in ("query_cdr3a", "query_cdr3b")
    )
    return (
        candidates.filter("query_cdr3a IS NOT NULL OR query_cdr3b IS NOT NULL")
        .groupBy(*_REQUEST_COLUMNS, "query_name")
        .agg(*chain_aggregates, expr("min(record_no) AS record_no"))
        .filter("true" if keep_unpaired else HAS_ALL_CHAINS)
    )


def _queries(uploads_with_format: DataFrame) -> DataFrame:
    return resolve_chain_candidates(
        to_chain_candidates(_parse_upload_records(uploads_with_format))
    )


def read_query_tables(uploads: DataFrame) -> DataFrame:
    """Read queries from generic CSV and TSV tables."""
    return _queries(with_format(uploads).filter("file_format = 'tabular'")).drop(
        "chain_mode"
    )


def read_airr_files(uploads: DataFrame) -> DataFrame:
    """Read one query per cell from each AIRR file."""
    return _queries(with_format(uploads).filter("file_format = 'airr'")).drop(
        "chain_mode", "record_no"
    )


def read_queries(uploads: DataFrame) -> DataFrame:
    """Read named queries from uploads of any format and chain mode."""
    # Treat both files of a paired upload as FASTA, regardless of the format detected for the first.
    pair_overrides = {"file_format": "'fasta'", "delimiter": "NULL"}
    format_columns = {
        name: expr(f"if({IS_FASTA_PAIR}, {value}, {name})")
        for name, value in pair_overrides.items()
    }
    return _queries(with_format(uploads).withColumns(format_columns)).drop("record_no")


def pair_fasta_by_name(uploads: DataFrame) -> DataFrame:
    """Read paired queries from requests with separate beta and alpha FASTA texts."""
    return read_queries(uploads.filter(IS_FASTA_PAIR)).drop("chain_mode")


def _flag_name_presence(records: DataFrame) -> DataFrame:
    """Compute ``in_beta`` and ``in_alpha`` flags per upload and name from two-file FASTA records."""
    return records.groupBy("upload_id", "query_name").agg(
        expr("bool_or(slot = 'body') AS in_beta"),
        expr("bool_or(slot = 'alpha_body') AS in_alpha"),
    )


def unpaired_names(uploads: DataFrame) -> DataFrame:
    """Return the names that appear in only one of a request's two FASTA texts."""
    return _flag_name_presence(
        _parse_fasta_records(uploads.filter(IS_FASTA_PAIR))
    ).filter("in_beta <> in_alpha")


def build_pairing_report(uploads: DataFrame) -> DataFrame:
    """Count paired, beta-only and alpha-only names for each two-file request."""
    requests = uploads.filter(IS_FASTA_PAIR)
    names = _flag_name_presence(_parse_fasta_records(requests))
    return (
        names.unionByName(requests.select("upload_id"), allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            expr("count_if(in_beta AND in_alpha) AS paired_names"),
            expr("count_if(NOT in_alpha) AS beta_only"),
            expr("count_if(NOT in_beta) AS alpha_only"),
        )
    )


def find_invalid_tables(uploads: DataFrame) -> DataFrame:
    """Return tabular and AIRR uploads that are unreadable or lack a required column, each with its ``problem``."""
    return (
        _parse_tables(with_format(uploads))
        .filter("problem IS NOT NULL OR NOT usable")
        .selectExpr(
            "upload_id",
            "file_name",
            "file_format",
            "coalesce(problem, 'missing_column') problem",
        )
    )


def find_rejected_uploads(uploads: DataFrame, queries: DataFrame) -> DataFrame:
    """Return uploads that have no rows in ``queries``, with the rejection reason as ``status``."""
    rejected = uploads.join(
        queries.select("upload_id").distinct(), "upload_id", "left_anti"
    )
    reason = f"""
        CASE WHEN NOT {HAS_KNOWN_MODE} THEN 'bad_mode'
             WHEN {IS_FASTA_PAIR} THEN 'no_common_names'
             WHEN chain_mode = 'paired' AND delimiter IS NULL THEN 'needs_alpha_file'
             WHEN problem IS NOT NULL THEN 'unreadable'
             WHEN NOT usable THEN 'missing_column'
             ELSE 'no_sequences' END
    """
    return _parse_tables(with_format(rejected)).selectExpr(
        "upload_id", "file_name", "chain_mode", f"{reason} AS status"
    )


def count_queries(queries: DataFrame) -> DataFrame:
    """Count each upload's ``queries`` and its ``invalid_queries``, which cannot match in a scored search."""
    is_invalid = ~(is_valid("query_cdr3a") & is_valid("query_cdr3b"))
    return queries.groupBy("upload_id").agg(
        expr("count(*) AS queries"), count_if(is_invalid).alias("invalid_queries")
    )


def name_count_aggregates() -> list[Column]:
    """Return aggregates that count a file's ``queries`` and the names skipped as ``beta_only`` or ``alpha_only``."""
    return [
        expr(f"count_if({HAS_ALL_CHAINS}) AS queries"),
        expr(f"count_if(NOT {HAS_ALL_CHAINS} AND query_cdr3a IS NULL) AS beta_only"),
        expr(f"count_if(NOT {HAS_ALL_CHAINS} AND query_cdr3b IS NULL) AS alpha_only"),
    ]


def union_rejected_uploads(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the counts of accepted uploads (status ``ok``) with rejected uploads, whose counts are zero."""
    count_columns = [name for name in accepted.columns if name != "upload_id"]
    return accepted.selectExpr(
        "upload_id", "'ok' AS status", *count_columns
    ).unionByName(
        rejected.selectExpr(
            "upload_id", "status", *(f"0L AS {name}" for name in count_columns)
        )
    )
