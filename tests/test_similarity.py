"""Tests that blocking preserves full recall at every threshold and that search options behave as documented."""

import random
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clonoseek import MatchRule, search, sort_hits
from clonoseek.functions.blosum import (
    BLOSUM62,
    pair_scores,
    self_score,
    substitution_loss,
)
from clonoseek.functions.text import AMINO_ACIDS
from clonoseek.operators import blocking
from clonoseek.operators.similarity import blosum_pairs, edit_pairs
from tests import brute_force as slow
from tests.helpers import assert_rows


def column(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def generate_sequence_families(seed, lengths, indels):
    """Generate variants of random base sequences, each with zero or more mostly conservative mutations."""
    rng, sequences = random.Random(seed), set()
    for length in lengths:
        base_sequence = rng.choices(AMINO_ACIDS, k=length)
        for _ in range(12):
            residues = list(base_sequence)
            for _ in range(rng.randrange(5 if indels else 2 + length // 4)):
                pos = rng.randrange(len(residues) + 1)
                old = "".join(residues[pos : pos + 1]) or "A"
                (new,) = rng.choices(
                    AMINO_ACIDS,
                    [3.0 ** BLOSUM62[old, a] * (a != old) for a in AMINO_ACIDS],
                )
                residues[pos : pos + 1] = (
                    rng.choice([[], [new], [new, old]])
                    if indels
                    else [new][: len(residues) - pos]
                )
            sequences.add("".join(residues))
    return sorted(sequences)


@pytest.mark.parametrize(
    "threshold", [-0.2, 0.0, 0.5, 0.8, 0.85, 0.9, 0.95, 0.97, 1.0, 1.1]
)
def test_blosum_join_matches_brute_force(spark, threshold):
    sequences = generate_sequence_families(
        1, [1, 2, 5, *range(8, 31), 60, 125], indels=False
    )
    scored_pairs = [
        (q, r, slow.similarity(q, r))
        for q, r in product(sequences, repeat=2)
        if len(q) == len(r)
    ]
    pairs_df = blosum_pairs(
        column(spark, "q", sequences),
        column(spark, "r", sequences),
        {"q": "r"},
        threshold,
    )
    assert_rows(
        pairs_df.select("q", "r", "score"),
        [pair for pair in scored_pairs if pair[2] >= threshold],
    )


def test_approximate_join_returns_guaranteed_pairs_without_false_positives(spark):
    sequences = generate_sequence_families(6, [*range(8, 31)] * 3, indels=False)
    true_pairs = {
        (q, r)
        for q, r in product(sequences, repeat=2)
        if (slow.similarity(q, r) or 0) >= 0.7
    }
    guaranteed_pairs = {
        (q, r)
        for q, r in true_pairs
        if slow.similarity(q, r) >= 0.88 or sum(a != b for a, b in zip(q, r)) <= 3
    }
    join_inputs = column(spark, "q", sequences), column(spark, "r", sequences)
    actual_pairs = (
        blosum_pairs(*join_inputs, {"q": "r"}, 0.7, complete_from=0.88)
        .select("q", "r")
        .collect()
    )
    assert guaranteed_pairs <= set(map(tuple, actual_pairs)) <= true_pairs


@pytest.fixture(scope="module")
def distances():
    edge_cases = [
        "",
        "CAS\N{CYRILLIC CAPITAL LETTER ES}LGF",
        "CASCLGF",
        "CA\N{GRINNING FACE}CLGF",
        "AAAAAAAA",
        "AAAAAAAAAAA",
    ]
    sequences = sorted(
        {
            *generate_sequence_families(
                2, [1, 3, 6, 8, 9, 12, 15, 16, 19, 40], indels=True
            ),
            *edge_cases,
        }
    )
    pairs = [
        (q, r) for q, r in product(sequences, repeat=2) if abs(len(q) - len(r)) <= 5
    ]
    return sequences, [(q, r, slow.edit_distance(q, r)) for q, r in pairs]


@pytest.mark.parametrize("limit", range(6))
def test_edit_join_matches_brute_force(spark, distances, limit):
    sequences, scored_pairs = distances
    pairs_df = edit_pairs(
        column(spark, "q", sequences), column(spark, "r", sequences), "q", "r", limit
    )
    assert_rows(
        pairs_df.select("q", "r", "score"),
        [pair for pair in scored_pairs if pair[2] <= limit],
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.sets(st.text("AG", max_size=11), min_size=40, max_size=80), st.integers(1, 3))
def test_edit_join_on_repetitive_strings(spark, sequences, limit):
    scored_pairs = [
        (q, r, slow.edit_distance(q, r)) for q, r in product(sequences, repeat=2)
    ]
    pairs_df = edit_pairs(
        column(spark, "q", sequences), column(spark, "r", sequences), "q", "r", limit
    )
    assert_rows(
        pairs_df.select("q", "r", "score"),
        [pair for pair in scored_pairs if pair[2] <= limit],
    )


def test_blosum_matrix_satisfies_blocking_key_invariants():
    family = blocking.letter_families()
    for a, b in product(AMINO_ACIDS, repeat=2):
        assert 0 <= substitution_loss(a, b) <= 3 * substitution_loss(b, a)
        assert family[a] == family[b] or substitution_loss(a, b) >= blocking.FAMILY_LOSS


def test_shared_germline_ends_do_not_skew_blocking_keys(spark):
    rng = random.Random(3)
    chains_df = column(
        spark,
        "s",
        {f"CASS{''.join(rng.choices(AMINO_ACIDS, k=8))}EQYF" for _ in range(5000)},
    )
    chains_df = chains_df.withColumn("own", self_score("s"))
    for keyed_df in (
        blocking.with_edit_keys(chains_df, "s", 2),
        blocking.with_blosum_keys(chains_df, "s", "own", 0.9),
    ):
        assert (
            keyed_df.groupBy(blocking.BLOCKING_KEY)
            .count()
            .selectExpr("max(count)")
            .first()[0]
            < 40
        )


def test_pair_scores_match_hand_computed_values(spark):
    expected = [
        ("CASSLVSPSEQFF", "CASSLISPSEQFF", 65, 65 / 66),
        ("CASSLAPGATNEKLFF", "CASSMAPGATNEKLFF", 81, 81 / (83 * 84) ** 0.5),
        ("CASSLAPGATNEKLFF", "CASSWAPGATNEKLFF", 77, 77 / (83 * 90) ** 0.5),
        ("W", "D", -4, -4 / 66**0.5),
        *(
            (q, "CAF", None, None)
            for q in (None, "", "CA", "CXF", "C\N{CYRILLIC CAPITAL LETTER ES}")
        ),
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "q string, r string"
    ).coalesce(2)
    assert_rows(
        pairs_df.withColumn("s", pair_scores("q", "r")).select("q", "r", "s.*"),
        expected,
    )


@pytest.mark.parametrize(
    ("rule", "scores"),
    [
        (MatchRule("exact", 5), [1.0]),
        (MatchRule("blosum", 0.97), [1.0, 0.9701]),
        # The threshold applies before rounding: the second similarity is 0.970077, reported as 0.9701.
        (MatchRule("blosum", 0.9701), [1.0]),
        (MatchRule("edit", 0.97), [0]),
        (MatchRule("edit", 1.9), [1, 0]),
        (MatchRule("edit", 2), [2, 1, 0]),
    ],
)
def test_thresholds_and_sort_order(spark, rule, scores):
    queries_df = column(spark, "query_cdr3b", [" casslapgatneklff\t", None, ""])
    catalogue_df = column(
        spark,
        "cdr3b",
        [
            "CASSLAPGATNEKLFF",
            "CASSMAPGATNEKLFF",
            "CASSALPGATNEKLFF",
            "CASSXAPGATNEKLFF",
            "",
        ],
    )
    hits_df = search(queries_df, catalogue_df, rule)
    assert [hit.score for hit in sort_hits(hits_df, rule).collect()] == scores
    assert sort_hits(hits_df, rule, best_first=True).first().cdr3b == "CASSLAPGATNEKLFF"


def test_paired_mode_applies_threshold_to_each_chain(spark):
    beta = "CASSLVSPSEQFF"
    queries_df = spark.createDataFrame(
        [("CAVIDYKLSF", beta)], "query_cdr3a string, query_cdr3b string"
    )
    entries = [("CAVVDYKLSF", "CASSLISPSEQFF"), ("CAIVDYKLSF", beta), (None, beta)]
    catalogue_df = spark.createDataFrame(entries, "cdr3a string, cdr3b string")
    for method, threshold, expected in (
        ("blosum", 0.97, [("CAVVDYKLSF", 0.983)]),
        ("blosum", 0.9, [("CAVVDYKLSF", 0.983), ("CAIVDYKLSF", 0.9811)]),
        ("edit", 1, [("CAVVDYKLSF", 2)]),
        ("edit", 2, [("CAVVDYKLSF", 2), ("CAIVDYKLSF", 2)]),
    ):
        hits_df = search(
            queries_df, catalogue_df, MatchRule(method, threshold, "paired")
        )
        assert_rows(hits_df.select("cdr3a", "score"), expected)


@pytest.mark.parametrize(
    "options",
    [{"method": "hamming"}, {"chain": "gamma"}, {"method": "edit", "threshold": -1}],
)
def test_invalid_match_rules_are_rejected(options):
    with pytest.raises(ValueError):
        MatchRule(**options)


def test_duplicate_and_missing_columns_are_rejected(spark):
    queries_df = spark.createDataFrame([], "id int, query_cdr3b string")
    with pytest.raises(ValueError, match="twice"):
        search(queries_df, spark.createDataFrame([], "id int, cdr3b string"))
    with pytest.raises(ValueError, match="lacks the columns"):
        search(queries_df, spark.createDataFrame([], "cdr3a string"))
