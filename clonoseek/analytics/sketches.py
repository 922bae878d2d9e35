"""Approximate cohort statistics from mergeable sketches.

Each statistic expects rows with a cleaned ``cdr3b``. Tasks shuffle bounded-size sketches instead of
the raw sequences, nearly all of which are distinct.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, hll_sketch_agg, lit

from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 128

_NUM_SAMPLE_BINS = 512
_NUM_BANDS = 1024
# Only samples with at most this many betas can reach a Jaccard index of 0.15 with a single shared beta.
_SMALL_SAMPLE_THRESHOLD = 6


def estimate_richness(betas: DataFrame) -> DataFrame:
    """Estimate the number of distinct betas per sample, per subject and for the whole cohort."""
    sketches = betas.groupBy("sample_id", "subject_id").agg(
        hll_sketch_agg("cdr3b", _REGISTER_BITS).alias("sketch")
    )
    richness = expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS richness")
    richness_by_scope = (
        sketches.selectExpr(
            "sketch",
            "stack(2, 'sample', sample_id, 'subject', subject_id) (scope_name, scope_id)",
        )
        .filter("scope_id IS NOT NULL")
        .groupBy("scope_name", "scope_id")
        .agg(richness)
    )
    return richness_by_scope.union(
        sketches.agg(richness).selectExpr("'cohort'", "NULL", "coalesce(richness, 0)")
    )


def find_frequent_sequences(betas: DataFrame, epsilon: float = 0.0001) -> DataFrame:
    """Find heavy hitters: all betas with a relative frequency of at least ``2 * epsilon``, and none below ``epsilon``.

    A frequent-items sketch of ``m`` items has a count error below ``3 / m`` of the total rows. It is sized
    to keep that error below ``epsilon / 2``, and the cutoff is the midpoint of the two frequency bounds.
    """
    max_items_tracked = math.ceil(6 / epsilon)
    top_k = math.ceil(1 / epsilon)
    return (
        betas.selectExpr(
            "cdr3b", f"pmod(spark_partition_id(), {_NUM_MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(cdr3b, {max_items_tracked}) AS sketch"),
            expr("count(*) AS rows"),
        )
        # Combining zero sketches raises an error. Group by a constant so that empty input produces no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) (cdr3b, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= 1.5 * {epsilon}D * total_rows")
    )


def _band_keys(hashes_col: str) -> Column:
    """Compute distinct LSH keys for a set of hashes, from its two smallest members under each band's permutation."""
    multipliers = (
        np.random.default_rng(0).integers(0, 2**63, _NUM_BANDS, dtype=np.uint64) * 2 + 1
    )
    small_sample_threshold = _SMALL_SAMPLE_THRESHOLD

    def compute_keys(hashes: np.ndarray) -> np.ndarray:
        if len(hashes) == 1:
            return hashes
        first, second = np.sort(
            hashes[np.argpartition(multipliers[:, None] * hashes, 1)[:, :2]]
        ).T
        pair_keys = np.unique(first * multipliers[0] + second)
        return (
            np.concatenate([hashes, pair_keys])
            if len(hashes) <= small_sample_threshold
            else pair_keys
        )

    @arrow_udf("array<bigint>")
    def band_keys(hash_sets: pa.Array) -> pa.Array:
        keys = [
            compute_keys(hashes.values.to_numpy().view(np.uint64)).view(np.int64)
            for hashes in hash_sets
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return band_keys(hashes_col)


def generate_candidate_pairs(beta_hashes: DataFrame) -> DataFrame:
    """Generate candidate pairs of overlapping samples from ``(sample_id, hash)`` rows of their betas.

    Each sample is reduced to the minimum hash in each of a fixed number of bins, and MinHash banding
    over those values generates the candidates. Each band combines two different betas, so a single
    ubiquitous beta only pairs very small samples. Recall exceeds 99% at a Jaccard index of 0.15.
    """
    bands = materialise(
        beta_hashes.groupBy("sample_id", expr(f"pmod(hash, {_NUM_SAMPLE_BINS})"))
        .agg(expr("min(hash) AS hash"))
        .groupBy("sample_id")
        .agg(expr("collect_list(hash) AS hashes"))
        .select("sample_id", explode(_band_keys("hashes")).alias("band"))
    )
    return (
        salted_join(
            bands.toDF("sample_a", "band"),
            bands.toDF("sample_b", "band"),
            ["band"],
            fineness=8,
        )
        .filter("sample_a < sample_b")
        .select("sample_a", "sample_b")
        .distinct()
    )


def find_overlapping_samples(betas: DataFrame, min_jaccard: float = 0.09) -> DataFrame:
    """Find pairs of samples with overlapping sets of betas and estimate their Jaccard index.

    Candidate pairs are scored with Theta sketches, which are exact for small samples.
    """
    beta_hashes = materialise(betas.selectExpr("sample_id", "xxhash64(cdr3b) AS hash"))
    candidate_pairs = generate_candidate_pairs(beta_hashes)
    sketches = beta_hashes.groupBy("sample_id").agg(expr("theta_sketch_agg(hash)"))
    intersection_size, union_size = (
        f"theta_sketch_estimate(theta_{op}(a, b))" for op in ("intersection", "union")
    )
    return (
        candidate_pairs.join(sketches.toDF("sample_a", "a"), "sample_a")
        .join(sketches.toDF("sample_b", "b"), "sample_b")
        .selectExpr(
            "sample_a",
            "sample_b",
            f"least({intersection_size} / {union_size}, 1) AS jaccard",
        )
        .filter(col("jaccard") >= min_jaccard)
    )
