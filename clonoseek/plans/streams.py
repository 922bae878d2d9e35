"""Streaming jobs that process the files currently available in a table and return the result.

``output_dir`` holds the checkpoint and output tables. Rerun a job with the same folder to resume
from its checkpoint. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clonoseek.sources.tables import read_table, stream_table
from clonoseek.streaming import chains, entries, uploads
from clonoseek.streaming.output import StreamOutput
from clonoseek.workspace import resolve_output_folder


def stream_match_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match incoming beta chains against the known receptors, appending each hit exactly once."""
    return chains.match_chains(
        stream_table(spark, data_dir, "airr_chains", files_per_batch),
        read_table(spark, data_dir, "known_receptors"),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_match_chains", output_dir)
        ),
    )


def stream_pair_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair each cell's alpha and beta chains as they arrive, regardless of the delay between them."""
    return chains.pair_cells(
        stream_table(spark, data_dir, "airr_chains", files_per_batch),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_pair_cells", output_dir)
        ),
    )


def stream_daily_hit_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of known beta chains per pathogen; late rows count towards their event date."""
    return chains.count_daily_hits(
        stream_table(spark, data_dir, "airr_chains", files_per_batch),
        read_table(spark, data_dir, "known_receptors"),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_daily_hit_counts", output_dir)
        ),
    )


def stream_standing_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when a new entry exactly matches a beta chain from an earlier sample."""
    return chains.alert_on_new_entries(
        stream_table(spark, data_dir, "airr_chains", files_per_batch),
        stream_table(spark, data_dir, "known_receptors", files_per_batch),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_standing_queries", output_dir)
        ),
    )


def stream_catalogue_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming entries into a stored catalogue keyed by source, beta chain and epitope."""
    return entries.upsert_entries(
        stream_table(spark, data_dir, "known_receptors", files_per_batch),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_catalogue_upsert", output_dir)
        ),
    )


def stream_search_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run an exact-match search for each incoming upload in its chain mode, and record the outcome once."""
    return uploads.search_uploads(
        stream_table(spark, data_dir, "uploads", files_per_batch),
        read_table(spark, data_dir, "known_receptors"),
        StreamOutput(
            spark, resolve_output_folder(spark, "stream_search_uploads", output_dir)
        ),
    )
