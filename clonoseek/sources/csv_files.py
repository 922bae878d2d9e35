"""Read and write spreadsheet-compatible CSV that can be round-tripped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clonoseek.operators.ordering import add_row_numbers_by_block
from clonoseek.workspace import materialise

# RFC 4180 quoting. Nulls and empty strings are both written as empty fields, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, single_file: bool = False) -> None:
    """Write CSV files, each with a header, to a new directory. Fail if the directory exists.

    Reading the files in name order preserves the order of a sorted DataFrame. An empty DataFrame
    produces one header-only file. ``single_file`` coalesces to one partition; use it for small results.
    """
    (df.coalesce(1) if single_file else df).write.options(**CSV_OPTIONS).csv(output_dir)


def write_sorted_csv(
    df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Write ``columns`` as CSV, sorted by the remaining columns, and return the written columns."""
    materialised_df = materialise(df)
    write_csv(
        materialised_df.orderBy(materialised_df.drop(*columns).columns).select(
            *columns
        ),
        output_dir,
    )
    return materialised_df.select(*columns)


def read_csv(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`. Empty fields are read as null."""
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(input_dir)
    )


def read_numbered_csv(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Like :func:`read_csv`, but add ``line_no``, the 1-based row number across all files."""
    df = read_csv(spark, input_dir, schema).selectExpr(
        "*", "_metadata.file_name AS _file"
    )
    numbered_df = add_row_numbers_by_block(df, [], "_file", "line_no")
    return numbered_df.selectExpr("line_no", "* EXCEPT (line_no)")
