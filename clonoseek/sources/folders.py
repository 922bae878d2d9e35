"""Load files from a directory into the input tables that the readers expect.

A path may be a file, a directory or a glob, and each file becomes one row. An upload is parsed from
that row, which suits many moderately sized files; use :mod:`clonoseek.sources.large_files` for a single
large one. Database files also keep their ``location`` so that their text can be read in splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clonoseek.sources.deliveries import get_current_files
from clonoseek.sources.listing import list_files, with_content
from clonoseek.sources.parsing import strip_bom_sql
from clonoseek.sources.tables import read_table

_FILE_FINGERPRINT = "xxhash64(path, modified_at, size_bytes)"


def _read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return with_content(list_files(spark, paths))


def uploads_from_files(
    spark: SparkSession,
    path: str,
    chain: str = "beta",
    alpha_path: str | None = None,
    seq_col: str | None = None,
    alpha_col: str | None = None,
    name_col: str | None = None,
) -> DataFrame:
    """Create one search request per file, using the file's path as its ``upload_id``.

    For paired requests, ``alpha_path`` contains the alpha FASTA files, joined to the beta files on file name.
    """
    text = expr(f"make_valid_utf8(string({strip_bom_sql('content')}))")
    options = {
        "chain_mode": chain,
        "seq_col": seq_col,
        "alpha_col": alpha_col,
        "name_col": name_col,
    }
    uploads_df = _read_files(spark, path).select(
        col("path").alias("upload_id"),
        "file_name",
        *(lit(value).cast("string").alias(name) for name, value in options.items()),
        text.alias("body"),
    )
    if alpha_path is None:
        return uploads_df.selectExpr("*", "string(NULL) AS alpha_body")
    return uploads_df.join(
        _read_files(spark, alpha_path).select("file_name", text.alias("alpha_body")),
        "file_name",
        "left",
    )


def read_database_files(
    spark: SparkSession, paths: str | Sequence[str], source_key: str
) -> DataFrame:
    """Read one source's files. They may span directories, so ``file_name`` is the full path."""
    files_df = _read_files(spark, paths).withColumn("source_key", lit(source_key))
    return files_df.selectExpr(
        "source_key", "path AS file_name", "content AS payload", "location"
    )


def deliveries_from_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``input_dir/SOURCE_KEY/FILE_NAME`` files as deliveries, using modification time as ``fetched_at``."""
    return _read_files(spark, f"{input_dir}/*/*").selectExpr(
        f"{_FILE_FINGERPRINT} AS delivery_id",
        "element_at(split(path, '/'), -2) AS source_key",
        "file_name",
        "modified_at AS fetched_at",
        "content AS payload",
        "location",
    )


def get_folder_fingerprint(spark: SparkSession, input_dir: str) -> int:
    """Return a hash that changes when any ``input_dir/SOURCE_KEY/FILE_NAME`` is added, removed or modified."""
    return (
        list_files(spark, f"{input_dir}/*/*")
        .selectExpr(f"zeroifnull(bit_xor({_FILE_FINGERPRINT}))")
        .first()[0]
    )


def read_uploads(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None = None,
    chain: str = "beta",
    **file_options: str | None,
) -> DataFrame:
    """Read the ``uploads`` table, or the files in ``input_dir`` via :func:`uploads_from_files` if it is set."""
    if input_dir:
        return uploads_from_files(spark, input_dir, chain, **file_options)
    return read_table(spark, data_dir, "uploads")


def read_deliveries(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Read the ``source_files`` table, or the files in ``input_dir/SOURCE_KEY`` if ``input_dir`` is set."""
    return (
        deliveries_from_folder(spark, input_dir)
        if input_dir
        else read_table(spark, data_dir, "source_files")
    )


def read_current_files(
    spark: SparkSession, data_dir: str, input_dir: str | None = None, *source_keys: str
) -> DataFrame:
    """Read the current content of the delivered files, optionally filtered by source."""
    deliveries_df = read_deliveries(spark, data_dir, input_dir)
    deliveries_df = (
        deliveries_df.filter(col("source_key").isin(*source_keys))
        if source_keys
        else deliveries_df
    )
    # A directory has only one version of each file, so no deduplication is needed.
    return (
        deliveries_df.drop("delivery_id", "fetched_at")
        if input_dir
        else get_current_files(deliveries_df)
    )
