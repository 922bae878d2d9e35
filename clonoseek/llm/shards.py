"""Shuffle utilities for tables with about one row per corpus token.

Stored as Spark rows, n-grams take many times the space of their source text. Each task therefore packs
the rows for a shard into one block of compressed columns (the ``parcel`` column), and Spark shuffles
the blocks. A table can hold several record types, identified by ``part``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clonoseek.llm.texts import CHUNK_BYTES, splitmix64, offsets
from clonoseek.operators.ordering import union_all
from clonoseek.session import default_settings
from clonoseek.workspace import ScratchPartition

# Target rows per shard. A task also buffers about this many rows before emitting them.
ROWS_PER_SHARD = 2**20

_MAX_PASSES = 4
# Offset added to encode an integer, so that -1 is encodable and code 0 can mark out-of-range values.
_ZERO_CODE = 2

BLOCK_SCHEMA = "shard bigint, part bigint, size bigint, parcel binary"
BLOCK_ARROW_TYPE = pa.struct(
    {"shard": pa.int64(), "part": pa.int64(), "size": pa.int64(), "parcel": pa.binary()}
)

# Parquet's defaults are tuned for small rows: they would buffer 100 of our blocks per page and recompress them.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.column.statistics.enabled": "false",
}

# Equal-length column arrays, keyed by column name.
Rows = dict[str, np.ndarray]


def keys_of(rows: Rows, names: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of the named integer columns for each row."""
    keys = splitmix64(rows[names[0]])
    for name in names[1:]:
        keys = splitmix64(keys + rows[name])
    return keys


def take_rows(rows: Rows, indexer: np.ndarray | slice) -> Rows:
    """Select rows by index array, slice or boolean mask."""
    return {name: column[indexer] for name, column in rows.items()}


def concat_rows(batches: Sequence[Rows]) -> Rows:
    """Concatenate batches, emptying the inputs column by column so that at most one column is in memory twice."""
    names = list(batches[0]) if batches else []
    return {
        name: np.concatenate([batch.pop(name) for batch in batches]) for name in names
    }


def rebatch_rows(batches: Iterable[Rows], min_rows: int) -> Iterator[Rows]:
    """Merge batches so that each has at least ``min_rows`` rows, except possibly the last."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(next(iter(batch.values())))
        if num_rows >= min_rows:
            buffer, num_rows = [concat_rows(buffer)], 0
            yield buffer.pop()
    if num_rows:
        yield concat_rows(buffer)


def _byte_planes(codes: np.ndarray) -> np.ndarray:
    """Return a view of 64-bit integers as byte planes, least significant first."""
    return codes.view(np.uint8).reshape(-1, 8).T[:: 1 if np.little_endian else -1]


def _serialise_rows(rows: Rows) -> bytes:
    """Serialise each column as small integer codes, compressed per byte plane, plus an array of literal values.

    The literals are the dictionary of a float column, or the few out-of-range values of an integer column.
    """
    columns = []
    codec = pa.Codec("zstd", compression_level=3)
    for name, column in rows.items():
        if column.dtype.kind == "f":
            codes, values = pd.factorize(
                column.astype(np.float64, copy=False).view(np.int64), size_hint=2**10
            )
        else:
            codes = np.add(column, _ZERO_CODE, dtype=np.int64)
            out_of_range = (codes <= 0) | (codes >= 2**32)
            values, codes[out_of_range] = (
                column[out_of_range].astype(np.int64, copy=False),
                0,
            )
        planes = _byte_planes(codes)[: (int(codes.max()).bit_length() + 7) // 8]
        compressed = [
            codec.compress(np.ascontiguousarray(array), asbytes=True)
            for array in (values, *planes)
        ]
        columns.append(
            (name, column.dtype.kind, len(codes), values.nbytes, *compressed)
        )
    return pickle.dumps(columns)


def to_block_batches(
    shard_rows: Iterable[tuple[int, Rows]], part: int
) -> Iterator[pa.RecordBatch]:
    """Serialise each ``(shard, rows)`` pair to a :data:`BLOCK_SCHEMA` record, in batches of about ``CHUNK_BYTES``."""
    blocks, num_bytes = [], 0
    for shard, rows in shard_rows:
        blocks.append(
            {
                "shard": shard,
                "part": part,
                "size": len(next(iter(rows.values()))),
                "parcel": _serialise_rows(rows),
            }
        )
        num_bytes += len(blocks[-1]["parcel"])
        if num_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(blocks)
            blocks, num_bytes = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def partition_into_blocks(
    rows: Rows, key_cols: Sequence[str], shards: int, part: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition ``rows`` by ``key_cols`` into :data:`BLOCK_SCHEMA` records."""
    shard_ids = (keys_of(rows, key_cols) % shards).astype(np.min_scalar_type(shards))
    bounds = offsets(np.bincount(shard_ids))
    dest_indices = np.empty(len(shard_ids), np.intp)
    dest_indices[np.argsort(shard_ids, kind="stable")] = np.arange(len(shard_ids))
    # Scattering a column in one pass is much faster than gathering each shard's rows by random access.
    grouped = {name: np.empty_like(column) for name, column in rows.items()}
    for name, column in rows.items():
        grouped[name][dest_indices] = column
    nonempty = np.flatnonzero(np.diff(bounds)).tolist()
    return to_block_batches(
        (
            (shard, take_rows(grouped, slice(*bounds[shard : shard + 2])))
            for shard in nonempty
        ),
        part,
    )


def opened(parcel: pa.BinaryScalar) -> Rows:
    """Deserialise one block into rows."""
    rows, codec = {}, pa.Codec("zstd")
    for name, kind, num_rows, value_bytes, compressed_values, *planes in pickle.loads(
        parcel.as_buffer()
    ):
        codes = np.zeros(num_rows, np.int64)
        values = codec.decompress(compressed_values, value_bytes, asbytes=True)
        for target, plane in zip(_byte_planes(codes), planes):
            target[:] = np.frombuffer(
                codec.decompress(plane, num_rows, asbytes=True), np.uint8
            )
        if kind == "f":
            rows[name] = np.frombuffer(values, np.float64).take(codes)
        else:
            rows[name] = codes - _ZERO_CODE
            rows[name][codes == 0] = np.frombuffer(values, np.int64)
    return rows


def iter_shard_blocks(shard: pa.Table, part: int) -> Iterator[Rows]:
    """Iterate over a shard's rows for ``part``, one block at a time."""
    return map(opened, shard["parcel"].filter(pc.equal(shard["part"], part)))


def read_shard_rows(shard: pa.Table, part: int) -> Rows:
    """Return all of a shard's rows for ``part``, or an empty dict if there are none."""
    return concat_rows(list(iter_shard_blocks(shard, part)))


def map_shards(
    table: DataFrame, kernel: Callable[[pa.Table], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``kernel`` to each complete shard and return the blocks it produces."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(pa.Table.from_batches(batches))

    return table.groupBy("shard").applyInArrow(apply_kernel, BLOCK_SCHEMA)


def pass_count(spark: SparkSession, shards: int) -> int:
    """Return the number of jobs to split the shards across, to avoid shuffling a whole table at once."""
    return min(max(shards // spark.sparkContext.defaultParallelism, 1), _MAX_PASSES)


def consume_partitions(*tables: Sequence[ScratchPartition]) -> Iterator[DataFrame]:
    """Yield the union of the tables' corresponding scratch partitions, deleting each group before the next."""
    for partitions in zip(*tables):
        yield union_all([partition.rows for partition in partitions])
        for partition in partitions:
            partition.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a job ends, without waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
