"""A directory of numbered, immutable versions, each a set of Parquet tables.

Each version is written to its own directory and becomes visible only once its commit marker exists.
Readers therefore never see a partial write, an interrupted job can safely be rerun, and nothing is
ever overwritten or deleted. A single writer is assumed. Versions are numbered from 0 without gaps
and looked up by name, which avoids directory listings that slow down as versions accumulate. The layout is::

    ROOT/committed/000000000007                 commit marker, which names the data directory
    ROOT/000000000007-3fa9c1d07b52/TABLE/       Parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clonoseek.workspace import resolve_hadoop_path


class VersionStore:
    """Versioned tables under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._count = 0
        self._markers: dict[int, dict] = {}

    def _marker_path(self, version: int):
        return resolve_hadoop_path(self.spark, f"{self.root}/committed/{version:012d}")

    def _marker(self, version: int) -> dict:
        if version not in self._markers:
            file_system, marker_path = self._marker_path(version)
            with closing(file_system.open(marker_path)) as stream:
                self._markers[version] = json.loads(stream.readAllBytes())
        return self._markers[version]

    def next_number(self) -> int:
        """Find the next version number by exponential search. Return 0 if the store is empty."""
        step = 1
        while step:
            file_system, marker_path = self._marker_path(self._count + step - 1)
            if file_system.exists(marker_path):
                self._count, step = self._count + step, 2 * step
            else:
                step //= 2
        return self._count

    def note(self, version: int) -> str | None:
        """Return a version's commit note."""
        return self._marker(version)["note"]

    def commit(
        self,
        version: int,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        note: str | None = None,
    ) -> None:
        """Write the tables, then atomically commit them as ``version``."""
        if version != self.next_number():
            raise ValueError(
                f"The next version of {self.root} is {self.next_number()}, not {version}."
            )
        dir_name = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        for table, df in tables.items():
            df.write.partitionBy(*partition_by).parquet(
                f"{self.root}/{dir_name}/{table}"
            )
        file_system, temp_marker_path = resolve_hadoop_path(
            self.spark, f"{self.root}/committed/_{dir_name}"
        )
        with closing(file_system.create(temp_marker_path, False)) as stream:
            stream.writeBytes(json.dumps({"folder": dir_name, "note": note}))
        if not file_system.rename(temp_marker_path, self._marker_path(version)[1]):
            raise OSError(f"Version {version} of {self.root} could not be committed.")

    def read(
        self,
        table: str,
        schema: StructType | str,
        versions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read a table from the given versions (default: all). Return an empty DataFrame if there are none."""
        versions = range(self.next_number()) if versions is None else versions
        paths = [
            f"{self.root}/{self._marker(version)['folder']}/{table}"
            for version in versions
        ]
        if not paths:
            return self.spark.read.schema(schema).parquet().limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_newest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table from the latest version. Return an empty DataFrame if there is none."""
        return self.read(table, schema, range(self.next_number())[-1:])
