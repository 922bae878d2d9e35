"""Read a single query file of any size in parallel.

Spark splits the file, and record numbers are offset by the record counts of the preceding splits.
The queries and rejection reasons match those that :mod:`clonoseek.sources.uploads` produces
for the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, regexp_replace

from clonoseek.functions import fasta
from clonoseek.functions.text import clean_sequence
from clonoseek.operators.ordering import add_row_numbers_by_block
from clonoseek.sources import listing, split_tables, uploads
from clonoseek.sources.parsing import explode_records
from clonoseek.workspace import materialise_and_count


class RejectedInputError(ValueError):
    """Raised when a query file yields no queries. ``status`` is the reason code, as for a rejected upload."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(message)
        self.status = status


def _list_single_file(spark: SparkSession, path: str) -> DataFrame:
    try:
        file_df = listing.list_files(spark, path)
    except FileNotFoundError as exc:
        raise RejectedInputError("missing_file", str(exc)) from None
    if len(file_df.take(2)) != 1:
        raise RejectedInputError(
            "missing_file", f"{path} is not one file; read a folder as uploads instead."
        )
    return file_df


def _scan_text(file_df: DataFrame, line_separator: str | None = None) -> DataFrame:
    reader = file_df.sparkSession.read.format("text")
    return listing.scan_files(
        reader.option("lineSep", line_separator) if line_separator else reader, file_df
    ).drop("location")


def _add_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add ``record_no`` in file order, using byte offsets because task IDs do not follow that order."""
    return add_row_numbers_by_block(records_df, [], "split", "record_no")


def _read_first_line(lines_df: DataFrame) -> str:
    return "".join(line.value for line in lines_df.take(1))


def _as_single_field_records(
    records_df: DataFrame, field: str, file_format: str, slot: str
) -> DataFrame:
    default_positions = {
        "beta_at": lit(0),
        "alpha_at": lit(0),
        "name_at": lit(0),
        "airr_at": lit([0] * 4),
    }
    record_columns = {
        "fields": array(field),
        "file_format": lit(file_format),
        "slot": lit(slot),
    }
    return records_df.withColumns(record_columns | default_positions)


def _scan_fasta(file_df: DataFrame, slot: str = "body") -> DataFrame:
    """Read a FASTA file as one row per record."""
    # The line separator strips ">" from each header. Restore it and split again to find indented headers.
    chunks_df = _scan_text(file_df, "\n>")
    records_df = _add_record_numbers(
        chunks_df.select(
            "split", explode(fasta.split_records(expr("'>' || value"))).alias("record")
        )
    )
    if _read_first_line(_scan_text(file_df)).lstrip().startswith(">"):
        records_df = records_df.withColumn(
            "record",
            expr("substr(record, if(record_no = 1, instr(record, '>'), 0) + 1)"),
        )
    else:
        records_df = records_df.filter("record_no > 1").withColumn(
            "record_no", expr("record_no - 1")
        )
    return _as_single_field_records(records_df, "record", "fasta", slot)


def _scan_sequence_list(file_df: DataFrame) -> DataFrame:
    """Read each non-blank line of a file as a record."""
    return _as_single_field_records(
        _add_record_numbers(_scan_text(file_df).filter(clean_sequence("value") != "")),
        "value",
        "list",
        "body",
    )


def _scan_table(file_df: DataFrame, path: str, layout: Row) -> DataFrame:
    """Read each data record of a delimited file with its ``fields``, ``record_no`` and column positions."""
    dialect = {"separator": lit(layout.separator), "is_latin_1": lit(False)}
    parsed_df = split_tables.parse_files(file_df.withColumns(dialect))
    if error_row := parsed_df.select("problem").dropna().first():
        raise RejectedInputError(
            "unreadable", f"{path} is unreadable: {error_row.problem}."
        )
    if not layout.usable:
        raise RejectedInputError(
            "missing_column", f"{path} lacks a column; it has {layout['columns']}."
        )
    layout_columns = {
        name: lit(layout[name]) for name in ("file_format", *uploads.POSITION_COLUMNS)
    }
    return explode_records(parsed_df, []).withColumns(
        {**layout_columns, "slot": lit("body")}
    )


def _detect_layout(file_df: DataFrame, options: dict[str, str | None]) -> Row:
    """Detect the file format from the first line and, for tables, the columns from the first non-empty line."""
    lines_df = _scan_text(file_df)
    sample_text = _read_first_line(lines_df) or "\n" + _read_first_line(
        lines_df.filter("value <> ''")
    )
    column_exprs = {
        name: lit(value).cast("string")
        for name, value in {**options, "body": sample_text}.items()
    }
    column_exprs["file_name"] = regexp_replace("file_name", r"\.gz$", "")
    return uploads.with_column_positions(
        uploads.with_format(file_df.withColumns(column_exprs))
    ).first()


def read_query_file(
    spark: SparkSession,
    path: str,
    chain: str = "beta",
    alpha_path: str | None = None,
    seq_col: str | None = None,
    alpha_col: str | None = None,
    name_col: str | None = None,
    is_list: bool = False,
    keep_unpaired: bool = False,
) -> DataFrame:
    """Read and materialise named queries from a FASTA, AIRR or tabular file, or a plain list if ``is_list``.

    In paired mode, ``alpha_path`` is a FASTA file whose records are matched by name to those in ``path``.
    With ``keep_unpaired``, names found in only one file are also kept, with null for the other chain.
    Raises :class:`RejectedInputError` if the result has neither queries nor unpaired rows.
    """
    file_df = _list_single_file(spark, path)
    request_columns = {"upload_id": lit(path), "chain_mode": lit(chain)}
    is_fasta_pair = chain == "paired" and alpha_path is not None
    column_options = {"seq_col": seq_col, "alpha_col": alpha_col, "name_col": name_col}
    layout = (
        None
        if is_fasta_pair or is_list
        else _detect_layout(file_df, {"chain_mode": chain, **column_options})
    )

    if is_fasta_pair:
        records_df = _scan_fasta(file_df).unionByName(
            _scan_fasta(_list_single_file(spark, alpha_path), "alpha_body")
        )
    elif is_list or layout.file_format == "fasta":
        if chain == "paired":
            raise RejectedInputError(
                "needs_alpha_file",
                f"{path} holds one chain; pairing needs an alpha FASTA file.",
            )
        records_df = _scan_sequence_list(file_df) if is_list else _scan_fasta(file_df)
    else:
        records_df = _scan_table(file_df, path, layout)

    candidates_df = uploads.to_chain_candidates(records_df.withColumns(request_columns))
    resolved_df = uploads.resolve_chain_candidates(
        candidates_df, keep_unpaired and is_fasta_pair
    )
    queries_df, query_count = materialise_and_count(resolved_df, compression="zstd")
    if not query_count:
        raise RejectedInputError(
            "no_common_names" if is_fasta_pair else "no_sequences",
            f"{path} gives no {chain} queries.",
        )
    return queries_df
