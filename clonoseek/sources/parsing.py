"""Parse files stored one per row into tables.

Every format adds the same four columns: ``header``, the array of column names; ``records``, an
array of field arrays; ``records_before``, the record offset, which is 0 unless the file was split
across rows; and ``problem``, which is null unless the file is unreadable, in which case
``records`` is null. A malformed file therefore never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, decode, expr, isnull, transform, when

from clonoseek.functions import delimited
from clonoseek.operators.columns import with_computed_columns
from clonoseek.sources import archives


def _split_header_and_records(files_df: DataFrame, problem: Column) -> DataFrame:
    header_problem = expr(
        "if(coalesce(array_size(get(_grid, 0)), 0) = 0, 'no_header', NULL)"
    )
    return with_computed_columns(
        files_df, problem=coalesce(problem, header_problem)
    ).selectExpr(
        "* EXCEPT (_grid)",
        "get(_grid, 0) AS header",
        "if(problem IS NULL, slice(_grid, 2, size(_grid)), NULL) AS records",
        "0L AS records_before",
    )


def parse_text(
    files_df: DataFrame,
    text_col: str,
    separator_col: str,
    problem_if_null: str = "no_header",
) -> DataFrame:
    """Parse the CSV or TSV in ``text_col`` using the delimiter in ``separator_col``."""
    separator = col(separator_col)
    grid_df = with_computed_columns(
        files_df,
        _lines=delimited.split_records(col(text_col), separator),
        _grid=transform("_lines", lambda line: delimited.split_fields(line, separator)),
    )
    has_extra_fields = expr("exists(_grid, record -> size(record) > size(_grid[0]))")
    problem = (
        when(isnull("_lines"), problem_if_null)
        .when(
            delimited.has_unclosed_quote(expr("try_element_at(_lines, -1)"), separator),
            "unclosed_quote",
        )
        .when(has_extra_fields, "record_too_long")
    )
    return _split_header_and_records(grid_df, problem).drop("_lines")


def strip_bom_sql(content_col: str) -> str:
    """Return SQL that strips the UTF-8 byte order mark, which spreadsheets add, from a binary column."""
    return f"substr({content_col}, if(startswith({content_col}, x'EFBBBF'), 4, 1))"


def parse_bytes(
    files_df: DataFrame, separator: Column, is_latin_1: Column
) -> DataFrame:
    """Decode the ``payload`` column as UTF-8, or as Latin-1 where ``is_latin_1``, and parse it."""
    text = when(is_latin_1, decode("payload", "ISO-8859-1")).otherwise(
        expr(f"try_validate_utf8(string({strip_bom_sql('payload')}))")
    )
    decoded_df = files_df.withColumns({"_text": text, "_separator": separator})
    return parse_text(decoded_df, "_text", "_separator", "undecodable").drop(
        "_text", "_separator", "payload"
    )


def parse_workbook(files_df: DataFrame, sheet_name: Column) -> DataFrame:
    """Parse the named sheet of the XLSX in the ``payload`` column, or the first sheet if the name is null."""
    sheets_df = with_computed_columns(
        files_df, _sheet=archives.read_sheet_grid("payload", sheet_name)
    )
    grid_df = sheets_df.selectExpr("* EXCEPT (payload)", "_sheet.grid AS _grid")
    return _split_header_and_records(grid_df, col("_sheet.problem")).drop("_sheet")


def explode_records(parsed_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per data record, with ``keep_columns``, ``fields`` and a 1-based ``record_no``."""
    return (
        parsed_df.selectExpr(
            *keep_columns,
            "records_before",
            "posexplode_outer(records) AS (record_no, fields)",
        )
        .filter("fields IS NOT NULL")
        .selectExpr(
            "* EXCEPT (records_before, record_no)",
            "records_before + record_no + 1 AS record_no",
        )
    )


def explode_fields(parsed_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode to long format: one row per record and header column, with null for missing values."""
    return (
        explode_records(parsed_df, [*keep_columns, "header"])
        .selectExpr("*", "posexplode_outer(header) AS (_at, column_name)")
        .withColumn("field_value", delimited.value_or_null("get(fields, _at)"))
        .selectExpr(
            *keep_columns,
            "record_no",
            "_at + 1 AS column_no",
            "column_name",
            "field_value",
        )
    )


def unreadable(parsed_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the files that could not be parsed, each with its ``problem``."""
    return parsed_df.filter("problem IS NOT NULL").selectExpr(*keep_columns, "problem")
