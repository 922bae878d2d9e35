"""Scratch and output folders on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, truncate the lineage of iterative jobs, and give the optimiser accurate size statistics.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import NamedTuple

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

_RUN_FOLDER = f"clonoseek-{uuid.uuid4().hex}"
_scratch_name = ContextVar("scratch_name", default="scratch")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may be unset only in local mode, which falls back to Spark's temporary folder under
    ``spark.local.dir``. Spark deletes that folder when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*])?", sc.master):
        return f"file:{SparkFiles.getRootDirectory()}"
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")


def resolve_output_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Return a job's persistent output folder: ``chosen`` if given, or a new path under the shared folder."""
    folder = (
        chosen or f"{shared_folder(spark)}/{_RUN_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", job, folder)
    return folder


def allocate_run_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Allocate a run's output folder: :func:`resolve_output_folder`, or ``run-2``, ``run-3``, ... inside it.

    Each run reserves its number with a marker file, so a job can be rerun in the same folder,
    even after an interruption, without overwriting earlier output.
    """
    root = resolve_output_folder(spark, job, chosen)
    if not chosen:
        return root
    file_system, markers_path = resolve_hadoop_path(spark, f"{root}/_runs")
    run_number = (
        len(file_system.listStatus(markers_path)) + 1
        if file_system.exists(markers_path)
        else 1
    )
    while not file_system.createNewFile(
        resolve_hadoop_path(spark, f"{root}/_runs/{run_number}")[1]
    ):
        run_number += 1
    if run_number > 1:
        log.warning(
            "%s has run in %s before; this run writes to run-%d there",
            job,
            root,
            run_number,
        )
    return root if run_number == 1 else f"{root}/run-{run_number}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _scratch_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{_scratch_name.get()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


def write_scratch(frame: DataFrame, *partition_by: str, **options: str) -> str:
    """Write ``frame`` to a new scratch table and return its path."""
    path = new_scratch_path(frame.sparkSession)
    # Most sequences are distinct, so Parquet would build dictionaries only to fall back to plain encoding.
    writer = frame.write.option("parquet.enable.dictionary", False).options(**options)
    writer.parquet(path, partitionBy=partition_by or None)
    return path


def materialise(frame: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Write ``frame`` to a scratch table with the given Parquet ``options`` and read it back."""
    return frame.sparkSession.read.schema(frame.schema).parquet(
        write_scratch(frame, *partition_by, **options)
    )


@contextmanager
def short_lived(frame: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialise ``frame`` in a temporary scratch table that is deleted when the context exits."""
    path = write_scratch(frame, **options)
    try:
        yield frame.sparkSession.read.schema(frame.schema).parquet(path)
    finally:
        file_system, table_path = resolve_hadoop_path(frame.sparkSession, path)
        file_system.delete(table_path, True)


class ScratchPartition(NamedTuple):
    """One partition of a scratch table, with a callback that deletes its files."""

    rows: DataFrame
    remove: Callable[[], bool]


@contextmanager
def short_lived_piles(
    frame: DataFrame, pile: Column, count: int, **options: str
) -> Iterator[list[ScratchPartition]]:
    """Like :func:`short_lived`, with ``count`` individually deletable partitions, indexed from 0 by ``pile``."""
    spark = frame.sparkSession
    path = write_scratch(frame.withColumn("pile", pile), "pile", **options)
    file_system, table_path = resolve_hadoop_path(spark, path)
    try:
        partitions = []
        for partition_id in range(count):
            _, partition_path = resolve_hadoop_path(
                spark, f"{path}/pile={partition_id}"
            )
            # Spark does not create a folder for an empty partition.
            file_system.mkdirs(partition_path)
            partition_df = spark.read.schema(frame.schema).parquet(
                partition_path.toString()
            )
            partitions.append(
                ScratchPartition(
                    partition_df, partial(file_system.delete, partition_path, True)
                )
            )
        yield partitions
    finally:
        file_system.delete(table_path, True)


def materialise_and_count(
    frame: DataFrame, condition: str = "true", **options: str
) -> tuple[DataFrame, int]:
    """Materialise ``frame`` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        frame.observe(observation, expr(f"count_if({condition}) AS matching")),
        **options,
    )
    return materialised_df, observation.get["matching"]


def materialise_bucketed(
    frame: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Materialise ``frame`` bucketed by ``keys``, so that later joins on those keys avoid shuffling it."""
    spark = frame.sparkSession
    table_name = f"clonoseek_{uuid.uuid4().hex}"
    writer = frame.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    # Bucketing requires a catalogue table. After it is dropped, the scan keeps the bucket spec and the files remain.
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the context and delete it on exit.

    DataFrames materialised inside the context cannot be used after it exits.
    """
    token = _scratch_name.set(f"scratch-{uuid.uuid4().hex}")
    file_system, folder = resolve_hadoop_path(spark, _scratch_folder(spark))
    try:
        yield
    finally:
        _scratch_name.reset(token)
        file_system.delete(folder, True)


def materialise_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by ``build``, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with temporary_scratch(spark):
        frame = build()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
