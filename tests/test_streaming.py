"""Tests that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clonoseek.plans import streams, streams_sql
from clonoseek.sources.tables import stream_table
from clonoseek.sources.versions import VersionStore
from clonoseek.streaming.chains import pair_cells
from clonoseek.streaming.entries import REJECTED_ENTRIES
from clonoseek.streaming.output import StreamOutput, StreamTable
from tests import brute_force as slow
from tests.helpers import assert_matches_sql, assert_rows, read_table_rows

SQL_BY_JOB = {
    streams.stream_match_chains: streams_sql.CHAIN_HITS,
    streams.stream_pair_cells: streams_sql.PAIRED_CELLS,
    streams.stream_daily_hit_counts: streams_sql.DAILY_HIT_COUNTS,
    streams.stream_standing_queries: streams_sql.STANDING_ALERTS,
    streams.stream_catalogue_upsert: streams_sql.UPSERTED_CATALOGUE,
}
JOBS_WITH_STATIC_ENTRIES = (
    streams.stream_match_chains,
    streams.stream_daily_hit_counts,
)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("clonoseek.streaming.output.SNAPSHOT_INTERVAL", 2)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    original_commit = VersionStore.commit

    def copy_to_landing(part):
        for table in ("airr_chains", "known_receptors"):
            is_static = table == "known_receptors" and job in JOBS_WITH_STATIC_ENTRIES
            (landing_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            for path in Path(awkward_dir, f"{table}.parquet").glob(
                f"part-{'*' if is_static else part}.parquet"
            ):
                shutil.copy(path, landing_dir / f"{table}.parquet")

    def fail_during_write(self, version, tables):
        original_commit(
            self,
            version,
            {
                **tables,
                "last": spark.sql("SELECT string(raise_error('stopped')) AS never"),
            },
        )

    def fail_after_commit(self, version, tables):
        original_commit(self, version, tables)
        raise RuntimeError("stopped")

    for part, failing_commit in ((2, fail_during_write), (0, fail_after_commit)):
        copy_to_landing(part)
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped"
        ):
            patched.setattr(VersionStore, "commit", failing_commit)
            job(spark, str(landing_dir), output_dir)
    copy_to_landing(1)
    assert_matches_sql(
        job(spark, str(landing_dir), output_dir, files_per_batch=1),
        awkward_dir,
        SQL_BY_JOB[job],
    )
    assert StreamOutput(spark, output_dir).versions.next_number() == 3


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_changes_since_last_snapshot_are_merged_on_read(spark, awkward_dir, job):
    assert_matches_sql(
        job(spark, awkward_dir, files_per_batch=2), awkward_dir, SQL_BY_JOB[job]
    )


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_STATIC_ENTRIES, streams.stream_search_uploads]
)
def test_micro_batches_do_not_rescan_static_source(
    spark, small_dir, tmp_path, monkeypatch, job
):
    for table in ("airr_chains", "uploads", "known_receptors"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    original_run = StreamOutput.run

    def run_without_entries(self, *args):
        (tmp_path / "known_receptors.parquet").write_bytes(b"")
        original_run(self, *args)

    monkeypatch.setattr(StreamOutput, "run", run_without_entries)
    assert job(spark, str(tmp_path)).count() > 0


def test_append_only_table_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clonoseek.streaming.output.SNAPSHOT_INTERVAL", 3)
    spark.range(0, 13, numPartitions=13).write.parquet(f"{tmp_path}/landing")
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    output = StreamOutput(spark, f"{tmp_path}/output")
    table = StreamTable("ids", "id bigint")
    output.run(stream_df, lambda batch_df: {table: batch_df})

    assert_rows(output.read(table), zip(range(13)))
    assert len({Path(path).parent for path in output.read(table).inputFiles()}) == len(
        [9, 3, 1]
    )


def test_entries_with_invalid_beta_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        streams.stream_catalogue_upsert(
            spark, awkward_dir, str(tmp_path), files_per_batch=1
        )
    entries = read_table_rows(awkward_dir, "known_receptors")
    expected = [
        (entry["entry_id"],)
        for entry in entries
        if not slow.is_valid_sequence(slow.clean(entry["cdr3b"]))
    ]
    assert_rows(
        StreamOutput(spark, str(tmp_path)).read(REJECTED_ENTRIES).select("entry_id"),
        expected,
    )


def test_stream_with_trigger_interval_stays_active(spark, small_dir, tmp_path):
    output = StreamOutput(spark, str(tmp_path), interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            pair_cells, stream_table(spark, small_dir, "airr_chains"), output
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
    assert_matches_sql(future.result(), small_dir, streams_sql.PAIRED_CELLS)
