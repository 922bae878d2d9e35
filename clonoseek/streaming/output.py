"""Exactly-once Parquet output for streams, as append-only or upsert tables.

All tables of a micro-batch are committed together, using the batch ID as the version number.
Spark replays any batch it has not recorded as complete; the write is skipped if that version already exists.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clonoseek.operators.ordering import keep_first
from clonoseek.session import default_settings, get_shuffle_partitions
from clonoseek.sources.versions import VersionStore
from clonoseek.workspace import temporary_scratch, write_scratch

# Upsert tables are written as a full snapshot when the batch ID is a multiple of this, and as deltas
# otherwise. Append-only tables are compacted once this many versions accumulate in one size tier, so each
# row is rewritten only a logarithmic number of times. Both limit the number of versions a reader must open.
SNAPSHOT_INTERVAL = 32

# Use RocksDB because state that is never evicted can outgrow the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# These settings are applied to the shared session during startup, so streams must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTable:
    """An output table of a stream. Rows are upserted on ``key`` if it is set, and appended otherwise."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


BatchTransform = Callable[[DataFrame], Mapping[StreamTable, DataFrame]]


def _live_append_versions(num_batches: int) -> Iterator[int]:
    """Yield the non-overlapping versions that make up an append-only table after ``num_batches`` batches."""
    tier_size = 1
    while num_batches:
        while num_batches % (tier_size * SNAPSHOT_INTERVAL) == 0:
            tier_size *= SNAPSHOT_INTERVAL
        yield num_batches - 1
        num_batches -= tier_size


class StreamOutput:
    """The checkpoint and output tables of a streaming job, stored in one shared folder.

    By default :meth:`run` processes the available data and returns. With a trigger ``interval``,
    such as ``"1 minute"``, it keeps running.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"
        self.versions = VersionStore(spark, f"{folder}/tables")
        self.trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def run(
        self,
        stream_df: DataFrame,
        transform: BatchTransform,
        output_mode: str = "append",
    ) -> None:
        """Apply ``transform`` to each micro-batch and commit the rows it returns for each table."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self.versions.next_number():
                # Already committed, but stateful operators only save a batch's state when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_scratch(self.spark):
                tables = {
                    table.name: self._stored(table, df, batch_id)
                    for table, df in transform(batch_df).items()
                }
                self.versions.commit(batch_id, tables)

        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        # A streaming query copies the session settings when it starts.
        with _START_LOCK, default_settings(
            self.spark, {**_STATE_SETTINGS, **shuffle_settings}
        ):
            query = writer.trigger(**self.trigger).foreachBatch(commit_batch).start()
        query.awaitTermination()

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch so that a transform can reuse it without recomputation.

        The result is bound to the job's session, since adaptive query execution is disabled in the stream's.
        """
        return self.spark.read.schema(batch_df.schema).parquet(write_scratch(batch_df))

    def _stored(self, table: StreamTable, df: DataFrame, batch_id: int) -> DataFrame:
        if not table.key:
            to_compact = sorted(
                set(_live_append_versions(batch_id)).difference(
                    _live_append_versions(batch_id + 1)
                )
            )
            if not to_compact:
                return df
            return (
                self.versions.read(table.name, table.schema, to_compact)
                .unionByName(df)
                .hint("rebalance")
            )
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            combined_df = df.selectExpr("*", "0 AS _age").unionByName(
                self.read(table).selectExpr("*", "1 AS _age")
            )
            df = keep_first(combined_df, table.key, ["_age"]).drop("_age")
        return df.selectExpr("*", f"{batch_id}L AS _batch")

    def read(self, table: StreamTable) -> DataFrame:
        """Read a table as of the last committed batch."""
        num_batches = self.versions.next_number()
        if not table.key:
            return self.versions.read(
                table.name, table.schema, _live_append_versions(num_batches)
            )
        live_versions = range(
            max(num_batches - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL,
            num_batches,
        )
        df = self.versions.read(
            table.name, f"{table.schema}, _batch bigint", live_versions
        )
        columns = df.columns[:-1]
        if len(live_versions) > 1:
            df = keep_first(df, table.key, [-col("_batch")])
        return df.selectExpr(*columns)
