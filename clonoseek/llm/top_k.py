"""Exact top-k inner product search using global score histograms.

Queries and candidates are partitioned into blocks, and each pair of blocks is scored by a matrix product.
The score matrix is never stored or shuffled. Each pass builds per-query histograms, merges them across
blocks, and narrows each query's range to the bin containing its k-th score. Once a bin covers a single
value, a final pass selects the scores above that threshold and breaks ties at it by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, forall, row_number, transform

from clonoseek.llm.texts import offsets, segment_ids
from clonoseek.workspace import materialise

_SCORE_BATCH_SIZE = 2**20
_MAX_SCORE_BITS = 61
# Inner products of up to this many bits are exact in float64, where matrix multiplication is fastest.
_EXACT_FLOAT_BITS = 53


def quantise(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _stored(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialise the valid vectors, deduplicated by id, and return them with their count and maximum L2 norm."""
    valid = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    observation = Observation()
    norm_expr = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    metrics = expr("count(*) AS vectors"), expr(
        f"zeroifnull(max({norm_expr})) AS longest"
    )
    deduped = materialise(
        valid.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .observe(observation, *metrics)
    )
    return deduped, observation.get["vectors"], observation.get["longest"]


def _to_matrix(vectors: pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    bounds = offsets(pc.list_value_length(vectors).to_numpy())
    rows = segment_ids(bounds)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[rows, np.arange(len(rows)) - bounds[rows]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_score_offsets(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with each candidate's score minus the query's ``low``. Self-matches are set to -1."""
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    candidate_matrix = _to_matrix(candidates["vector"], dim, dtype).T
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(_SCORE_BATCH_SIZE // max(len(candidates), 2**12), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        score_offsets = (
            _to_matrix(batch["vector"], dim, dtype) @ candidate_matrix
        ).astype(np.int64)
        score_offsets -= batch["low"].to_numpy()[:, None]
        score_offsets[batch["vec_id"].to_numpy()[:, None] == ids] = -1
        yield batch, score_offsets


def _build_histograms(
    queries: pa.Table, heights: np.ndarray, ids: np.ndarray, shift: int, bins: int
) -> list[np.ndarray]:
    """Return ``(query, bin, count)``, pruning bins below the one where this block alone reaches ``needed`` scores."""
    heights >>= shift
    cells = np.clip(heights, -1, bins, out=heights)
    cells += np.arange(len(queries))[:, None] * (bins + 2) + 1
    counts = np.bincount(cells.ravel(), minlength=len(queries) * (bins + 2)).reshape(
        len(queries), -1
    )[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < queries["needed"].to_numpy()[:, None])
    )
    return [
        queries["vec_id"].to_numpy()[query_idx],
        bin_idx,
        counts[query_idx, bin_idx],
    ]


def _select_top_candidates(
    queries: pa.Table, heights: np.ndarray, ids: np.ndarray
) -> list[np.ndarray]:
    """Return ``(query, candidate, score)`` for scores above the k-th score, plus the first ``needed`` ties by id."""
    query_idx, candidate_idx = np.nonzero(heights >= 0)
    margins = heights[query_idx, candidate_idx]
    ties = np.flatnonzero(margins == 0)
    tie_ranks = np.arange(len(ties)) - np.searchsorted(query_idx[ties], query_idx[ties])
    excess_ties = ties[tie_ranks >= queries["needed"].to_numpy()[query_idx[ties]]]
    columns = (
        queries["vec_id"].to_numpy()[query_idx],
        ids[candidate_idx],
        queries["low"].to_numpy()[query_idx] + margins,
    )
    return [np.delete(column, excess_ties) for column in columns]


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    bin_bits: int = 8,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs are ``(vec_id, vector)`` with integer components; other columns are ignored.
    Self-matches are excluded, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Ids are deduplicated, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. Raises ``ValueError`` if the norms are so large that a score might exceed 61 bits.

    Args:
        bin_bits: Number of score bits resolved per pass. Each histogram has ``2 ** bin_bits`` bins.
        block_rows: Approximate number of vectors a task holds from each input.
    """
    if k < 1 or not 1 <= bin_bits <= 12:
        raise ValueError("k must be positive, and bin_bits from 1 to 12.")
    queries, query_count, max_query_norm = _stored(queries)
    candidates, candidate_count, max_candidate_norm = _stored(candidates)
    score_bits = (
        int(max_query_norm * max_candidate_norm * (1 + 1e-9)) + 1
    ).bit_length()
    if score_bits > _MAX_SCORE_BITS:
        raise ValueError(
            "These vectors' inner products may overflow; quantise them with a smaller scale."
        )
    dtype = np.float64 if score_bits <= _EXACT_FLOAT_BITS else np.int64
    query_blocks = query_count // block_rows + 1
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(candidate_count // block_rows + 1, cores // query_blocks)

    def group_by_tile(
        df: DataFrame, axis: str, axis_blocks: int, other_axis: str, other_blocks: int
    ):
        exprs = (
            f"int(pmod(xxhash64(vec_id), {axis_blocks})) {axis}",
            f"explode(sequence(0, {other_blocks - 1})) {other_axis}",
        )
        tiled = df.selectExpr("*", *exprs).selectExpr(
            "*", f"bigint(row) * {candidate_blocks} + column AS tile"
        )
        # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        return tiled.repartition(
            min(2 * axis_blocks * other_blocks, 8 * cores), "tile"
        ).groupBy("tile")

    def score_all_tiles(ranges: DataFrame, reducer: Callable, *names: str) -> DataFrame:
        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            parts = [[np.zeros(0, np.int64)] * len(names)]
            if len(query_block) and len(candidate_block):
                candidate_block = candidate_block.sort_by("vec_id")
                ids = candidate_block["vec_id"].to_numpy()
                parts += [
                    reducer(batch, score_offsets, ids)
                    for batch, score_offsets in _iter_score_offsets(
                        query_block, candidate_block, dtype
                    )
                ]
            return pa.table(list(map(np.concatenate, zip(*parts))), list(names))

        query_tiles = group_by_tile(
            ranges, "row", query_blocks, "column", candidate_blocks
        )
        candidate_tiles = group_by_tile(
            candidates, "column", candidate_blocks, "row", query_blocks
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            score_tile, ", ".join(f"{name} bigint" for name in names)
        )

    # Invariant: a query's k-th score has descending rank `needed` within [low, low + 2 ** remaining_bits).
    ranges, remaining_bits = (
        queries.selectExpr("*", f"{-(2**score_bits)}L AS low", f"{k}L AS needed"),
        score_bits + 1,
    )
    bin_window = Window.partitionBy("vec_id").orderBy(desc("bin"))
    while remaining_bits:
        shift = max(remaining_bits - bin_bits, 0)
        histogram_reducer = partial(
            _build_histograms, shift=shift, bins=2 ** (remaining_bits - shift)
        )
        threshold_bins = (
            score_all_tiles(ranges, histogram_reducer, "vec_id", "bin", "n")
            .repartition("vec_id")
            .groupBy("vec_id", "bin")
            .agg(expr("sum(n) AS n"))
            .withColumn("above", F.sum("n").over(bin_window) - col("n"))
            .join(ranges.select("vec_id", "needed"), "vec_id")
            .filter("above < needed")
            .groupBy("vec_id")
            .agg(expr("min(bin) AS bin"), expr("max(above) AS above"))
        )
        range_exprs = (
            "vec_id",
            "vector",
            f"low + shiftleft(bin, {shift}) AS low",
            "needed - above AS needed",
        )
        ranges, remaining_bits = (
            materialise(ranges.join(threshold_bins, "vec_id").selectExpr(*range_exprs)),
            shift,
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_candidates = score_all_tiles(
        ranges, _select_top_candidates, "query_id", "vec_id", "score"
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
