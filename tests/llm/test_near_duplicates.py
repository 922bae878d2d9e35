"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from clonoseek.llm import near_duplicates, queries_sql
from clonoseek.llm.minhash import CirculantMinHash, shingle_sets
from clonoseek.llm.near_duplicates import find_near_duplicates
from clonoseek.llm.queries import document_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql


def brute_force_groups(texts):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def apply_random_edits(text, rng, n_edits, vocab_size):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(3)] = [
            f"new{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


def test_signature_uses_two_permutations_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    first, second = shingle_sets(
        [
            make_numbered_words("w", 0, 1504).encode(),
            make_numbered_words("w", 500, 2004).encode(),
        ],
        5,
    )
    initial_perm, circulant_perm = minhash.permutations
    indices = initial_perm[first % len(initial_perm)]
    assert minhash.signature(first).tolist() == [
        np.roll(circulant_perm, -k)[indices].min() for k in range(240)
    ]
    assert np.mean(
        minhash.signature(first) == minhash.signature(second)
    ) == pytest.approx(0.5, abs=0.1)


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    assert_rows(
        document_duplicates(spark, sample_dir),
        run_sql(sample_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_borderline_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, at_scale
):
    rng = random.Random(2)
    variants = [
        apply_random_edits(
            generate_prose(vocab_size, 110), rng, rng.randint(2, 4), vocab_size
        )
        for vocab_size in (2, 10**6)
        for _ in range(150)
    ]
    chain = [make_numbered_words("c", 9 * step, 9 * step + 84) for step in range(25)]
    threshold_cases = [
        make_numbered_words("a", 0, 7),
        make_numbered_words("a", 0, 8),
        make_numbered_words("b", 0, 78),
        make_numbered_words("b", 0, 104),
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts = [
        *variants,
        *chain,
        *threshold_cases,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        f"{EDGE_CASE_TEXTS[-1]} more",
        *[generate_prose(5, 30)] * 40,
    ]
    rng.shuffle(texts)
    expected = brute_force_groups(texts)

    docs_df = documents(
        spark,
        [*texts, (3, texts[3]), (None, "one two")],
        size="'mine'",
        kept="0",
        node="1",
    )
    result_df = find_near_duplicates(docs_df, keep=["size", "kept"])
    assert_rows(
        result_df,
        [
            (n, "mine", *result)
            for n, *result in [*expected, expected[3], (None, 1, None, True)]
        ],
    )


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    rng = random.Random(4)
    variants = [
        apply_random_edits(generate_prose(1, 200), rng, 2, 10**6) for _ in range(1_500)
    ]
    unrelated = [
        f"{generate_prose(2, 100)} {make_numbered_words(f'own{n}_', 0, rng.randint(18, 40))}"
        for n in range(1_500)
    ]
    assert (
        find_near_duplicates(documents(spark, variants + unrelated))
        .filter("kept")
        .count()
        == 1 + 1_500
    )
    assert sum(pair_counts) < 10 * 3_000


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
