"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts runs of captures by URL key and time. The runs are range-partitioned on shared bounds,
and each range merges its run segments with a loser tree. Bounds use the full sort key to handle skew:
a hot URL is spread over many ranges, and its history is reconstructed across them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from clonoseek.llm.texts import to_list_array, offsets
from clonoseek.workspace import materialise, materialise_and_count

INDEX_COLUMNS = (
    "url",
    "captured_at",
    "record_id",
    "record_type",
    "refers_to",
    "payload_digest",
    "payload_bytes",
    "path",
    "offset",
    "length",
)
# Caps the number of range bounds and range summary rows. Past this limit, each range gets larger instead.
MAX_RANGES = 32_768

_SAMPLES_PER_RANGE = 16


def url_key(url: Column | str) -> Column:
    """Canonicalise a URL to the SURT-style key used by web archives, e.g. ``com,example,blog)/path?a=1&b=2``.

    The key is lowercased, with the host reversed and the query parameters sorted. The scheme, user info,
    ``www``, default ports, fragment and trailing slash are dropped. A null URL maps to an empty string.
    """
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?\z"
    host, port, path, query = (
        regexp_extract(lower(url), pattern, group) for group in range(1, 5)
    )
    sorted_query = array_join(array_sort(split(substr(query, lit(2)), "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        regexp_replace(path, r"^/|/\z", ""),
        when(sorted_query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )
    return coalesce(key, lit(""))


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs, with one comparison per tree level for each value.

    Each internal node stores the loser of its comparison, so advancing a run only updates its path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run_idx: int) -> tuple:
        for value in iterators[run_idx]:
            return False, value, run_idx
        return True, 0, run_idx

    winners = [None] * num_runs + [read_next(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, value, run_idx = winner
        yield value
        winner = read_next(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sort_key() -> Column:
    """Build a binary key that sorts in index order and is unique even for duplicate rows."""

    def to_sortable_hex(column: str) -> Column:
        # Flip the sign bit so that lexicographic order matches numeric order.
        return lpad(F.hex(expr(f"{column} ^ shiftleft(1L, 63)")), 16, "0")

    row_id = F.hex(monotonically_increasing_id())
    parts = (
        "url_key",
        to_sortable_hex("captured_at"),
        "record_id",
        "path",
        to_sortable_hex("offset"),
        row_id,
    )
    return concat_ws("\0", *(coalesce(part, lit("")) for part in parts)).cast("binary")


def _sample_range_bounds(
    keyed_df: DataFrame, count: int, num_ranges: int
) -> list[bytes]:
    stride = max(count // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = sorted(
        keyed_df.filter(xxhash64("sort_key") % stride == 0)
        .select("sort_key")
        .toArrow()[0]
        .to_pylist()
    )
    return (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )


def _partition_sorted_runs(
    keyed_df: DataFrame, range_bounds: list[bytes], rows_per_run: int
) -> DataFrame:
    """Sort runs locally and split them at ``range_bounds`` into ``(range, piece)`` rows."""

    def sort_and_split(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.concat_batches(batches).sort_by("sort_key")
        keys = run["sort_key"].to_pylist()
        split_offsets = np.array(
            [0, *(bisect_left(keys, bound) for bound in range_bounds), len(keys)]
        )
        pieces = pa.record_batch(
            {
                "range": np.arange(len(split_offsets) - 1),
                "piece": to_list_array(run.to_struct_array(), split_offsets),
            }
        )
        return pieces.filter(np.diff(split_offsets) > 0)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= rows_per_run:
                yield sort_and_split(pending)
                pending = []
        if pending:
            yield sort_and_split(pending)

    return keyed_df.mapInArrow(
        sort_runs, f"range bigint, piece array<{keyed_df.schema.simpleString()}>"
    )


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge one range's sorted runs, adding row numbers per range and per URL, and the previous row's digest."""
    entries = pa.Table.from_struct_array(pc.list_flatten(pieces["piece"]))
    keys = entries["sort_key"].to_pylist()
    bounds = offsets(pc.list_value_length(pieces["piece"]).to_numpy())
    runs = [
        zip(keys[start:stop], range(start, stop))
        for start, stop in pairwise(bounds.tolist())
    ]
    merged = entries.drop_columns("sort_key").take(
        [row for _, row in loser_tree_merge(runs)]
    )
    positions = np.arange(len(merged))
    urls = merged["url_key"]
    digests = merged["payload_digest"]
    is_new_url = np.concatenate([[True], pc.not_equal(urls[1:], urls[:-1]).to_numpy()])
    return pa.table(
        {
            **dict(zip(merged.column_names, merged.columns)),
            "range": pa.repeat(pieces["range"][0], len(merged)),
            "place": positions + 1,
            "number": positions + 1 - np.maximum.accumulate(positions * is_new_url),
            "digest_before": pa.chunked_array(
                [pa.nulls(1, digests.type), *digests[:-1].chunks]
            ),
        }
    )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's row offset and the previous range's last URL state (at most ``MAX_RANGES`` rows)."""
    last_row = expr(
        "max_by(struct(place AS size, url_key, number, payload_digest), place) AS last"
    )
    summary_df = merged_df.groupBy("range").agg(last_row).select("range", "last.*")
    global_window = Window.partitionBy(expr("range >= 0")).orderBy("range")
    cumulative_captures = F.sum("number").over(
        Window.partitionBy("url_key").orderBy("range")
    )
    return summary_df.withColumn("captures", cumulative_captures).select(
        "range",
        (F.sum("size").over(global_window) - col("size")).alias("rows_before"),
        lag(struct("url_key", "captures", "payload_digest"))
        .over(global_window)
        .alias("before"),
    )


def build_capture_histories(
    records_df: DataFrame, rows_per_task: int = 200_000
) -> DataFrame:
    """Sort the output of ``read_warc`` by URL key and time, and number each URL's captures.

    Returns the global ``position`` and per-URL ``capture_number`` (both 1-based), ``url_key``, the
    ``INDEX_COLUMNS``, and ``changed``, which is true for a URL's first capture or when the payload
    differs from its previous one. Ties are broken by record id, path and offset. Null URLs and
    timestamps sort first, duplicate rows each get their own position, and other columns are dropped.
    """
    keyed_df = records_df.select(url_key("url").alias("url_key"), *INDEX_COLUMNS)
    keyed_df = keyed_df.withColumn("captured_at", unix_micros("captured_at"))
    staged_df, count = materialise_and_count(
        keyed_df.withColumn("sort_key", _sort_key())
    )

    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(count // rows_per_task + 1, parallelism), MAX_RANGES)
    runs_df = _partition_sorted_runs(
        staged_df, _sample_range_bounds(staged_df, count, num_ranges), rows_per_task
    )
    extra_columns = (
        "bigint(NULL) range",
        "bigint(NULL) place",
        "bigint(NULL) number",
        "payload_digest digest_before",
    )
    schema_df = staged_df.drop("sort_key").selectExpr("*", *extra_columns)
    merged_df = materialise(
        runs_df.groupBy("range").applyInArrow(_merge_range, schema_df.schema)
    )

    is_same_url = "before.url_key <=> url_key"
    previous_digest = "if(place = 1, before.payload_digest, digest_before)"
    return (
        merged_df.join(broadcast(_compute_range_offsets(merged_df)), "range")
        .withColumn("captured_at", timestamp_micros("captured_at"))
        .withColumn(
            "capture_number", expr(f"number + if({is_same_url}, before.captures, 0)")
        )
        .selectExpr(
            "rows_before + place AS position",
            "url_key",
            "capture_number",
            *INDEX_COLUMNS,
            f"capture_number = 1 OR NOT payload_digest <=> {previous_digest} AS changed",
        )
    )
