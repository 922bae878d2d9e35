"""Check that approximate jobs match the exact results within their stated error bounds."""

import pytest

from clonoseek.analytics import sketches
from clonoseek.plans import cohort, cohort_sql, matching, matching_sql
from tests.helpers import run_sql


def group_by_key(rows):
    value_by_key = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(value_by_key) == len(rows)
    return value_by_key


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_loose_match_has_no_false_positives_and_high_recall(spark, folder):
    exact = group_by_key(run_sql(folder, matching_sql.LOOSE_BETA_PAIRS)[1])
    actual = group_by_key(matching.approx_loose_match(spark, folder).collect())
    assert all(score == round(exact[pair], 4) for pair, score in actual.items())
    missed_scores = [
        similarity for pair, similarity in exact.items() if pair not in actual
    ]
    assert max(missed_scores, default=0) < 0.85 and len(missed_scores) <= 0.05 * sum(
        value < 0.97 for value in exact.values()
    )


def test_richness_estimate_is_within_tolerance(spark, folder):
    exact = group_by_key(run_sql(folder, cohort_sql.EXACT_RICHNESS)[1])
    assert group_by_key(
        cohort.approx_repertoire_richness(spark, folder).collect()
    ) == pytest.approx(exact, rel=0.03, abs=1)


def assert_heavy_hitters(actual, exact_counts, total_rows, epsilon):
    estimates = {row.cdr3b: row.estimated_rows for row in actual}
    assert len(estimates) == len(actual) and all(
        row.total_rows == total_rows for row in actual
    )
    assert {
        beta
        for beta, count in exact_counts.items()
        if count >= 2 * epsilon * total_rows
    } <= estimates.keys()
    for beta, estimate in estimates.items():
        assert (
            exact_counts[beta]
            >= epsilon * total_rows
            >= abs(estimate - exact_counts[beta])
        )


def test_dominant_clonotype_counts_are_within_tolerance(spark, folder):
    exact = dict(run_sql(folder, cohort_sql.ROWS_PER_BETA)[1])
    assert_heavy_hitters(
        cohort.approx_dominant_clonotypes(spark, folder).collect(),
        exact,
        sum(exact.values()),
        0.0001,
    )


def test_finds_frequent_sequences_when_sketch_capacity_is_exceeded(spark):
    betas_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "string(if(id % 4 = 0, -int(sqrt(id)) - 1, id)) cdr3b"
    )
    exact = dict(betas_df.groupBy("cdr3b").count().filter("count > 1").collect())
    assert_heavy_hitters(
        sketches.find_frequent_sequences(betas_df, 0.0003).collect(),
        exact,
        400_000,
        0.0003,
    )


def test_sample_overlap_estimate_is_within_tolerance(spark, folder):
    exact = group_by_key(run_sql(folder, cohort_sql.EXACT_SAMPLE_OVERLAP)[1])
    estimates = group_by_key(cohort.approx_sample_overlap(spark, folder).collect())
    assert {
        pair for pair, overlap in exact.items() if overlap >= 0.15
    } <= estimates.keys()
    assert all(
        exact[pair] >= 0.03 and abs(estimate - exact[pair]) <= 0.03
        for pair, estimate in estimates.items()
    )


@pytest.mark.parametrize("size", [8, 23_000])
def test_detects_overlap_near_threshold_for_small_and_large_samples(spark, size):
    step = int(size * 0.85 / 1.15)
    betas_df = spark.range(30 * size).selectExpr(
        f"id div {size} AS sample_id", f"string(sample_id * {step} + id % {size}) cdr3b"
    )
    expected = {
        (sample, sample + 1): (size - step) / (size + step) for sample in range(29)
    }
    assert group_by_key(
        sketches.find_overlapping_samples(betas_df).collect()
    ) == pytest.approx(expected, abs=0.03)


def test_single_shared_beta_yields_candidate_pairs_only_for_small_samples(spark):
    large_samples_df = spark.range(300 * 50).selectExpr(
        "id div 50 AS sample_id", "xxhash64(if(id % 50 = 0, 0L, id)) AS hash"
    )
    small_samples_df = spark.range(6).selectExpr(
        "-1 - id div 3", "xxhash64(if(id % 3 = 0, 0L, -id))"
    )
    assert sketches.generate_candidate_pairs(
        large_samples_df.union(small_samples_df)
    ).collect() == [(-2, -1)]
