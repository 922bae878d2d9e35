"""List input files, including those that Spark's readers silently skip.

Spark returns no rows for empty files and ignores files whose names start with an underscore.
Listing the file system directly includes both. Dotfiles and ``_SUCCESS`` markers are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from clonoseek.workspace import resolve_hadoop_path, new_scratch_path

# ``location`` is a path Spark can read: the file itself, or a copy without a leading underscore.
_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "location": pa.string(),
    }
)


def _iter_file_statuses(spark: SparkSession, pattern: str) -> Iterator:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    is_literal = file_system.exists(hadoop_path)
    matches = (
        [file_system.getFileStatus(hadoop_path)]
        if is_literal
        else file_system.globStatus(hadoop_path)
    )
    if not matches:
        raise FileNotFoundError(f"Nothing is at {pattern}.")
    for match in matches:
        statuses = (
            [match] if match.isFile() else file_system.listStatus(match.getPath())
        )
        yield from (status for status in statuses if status.isFile())


def _copy_to_visible_path(spark: SparkSession, path: str, name: str) -> str:
    file_system, target_path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark)}/copy{name}"
    )
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, path),
        file_system,
        target_path,
        False,
        spark._jsc.hadoopConfiguration(),
    )
    return file_system.makeQualified(target_path).toString()


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per file in ``paths`` (files, directories or globs). Raise if a path matches nothing."""
    files_by_path = {}
    for pattern in [paths] if isinstance(paths, str) else paths:
        for status in _iter_file_statuses(spark, pattern):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if (
                not name.startswith(".")
                and name != "_SUCCESS"
                and path not in files_by_path
            ):
                location = (
                    _copy_to_visible_path(spark, path, name)
                    if name.startswith("_")
                    else path
                )
                files_by_path[path] = (
                    path,
                    name,
                    status.getLen(),
                    1000 * status.getModificationTime(),
                    location,
                )
    rows = [dict(zip(_SCHEMA.names, values)) for values in files_by_path.values()]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def scan_files(reader: DataFrameReader, files_df: DataFrame) -> DataFrame:
    """Load the listed files with ``reader``, adding each row's ``location`` and the ``split`` it starts in."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.location)
        for row in files_df.select("location").collect()
    ]
    # Scans return encoded URIs, so decode them to match the plain paths in the listing.
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    location = regexp_replace(decoded_path, "^([^:]+):///", "$1:/").alias("location")
    return reader.load(escaped_paths).select(
        "*", location, expr("_metadata.file_block_start AS split")
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each listed file's bytes as ``content``. They are read only if that column is used."""
    contents_df = scan_files(
        files_df.sparkSession.read.format("binaryFile"),
        files_df.filter("size_bytes > 0"),
    )
    # The listing was built on the driver, like Spark's own, so it fits in memory and can be broadcast.
    non_empty_df = contents_df.select("location", "content").join(
        broadcast(files_df), "location"
    )
    return non_empty_df.unionByName(
        files_df.filter("size_bytes = 0").selectExpr("*", "X'' AS content")
    )
