"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import operator
import random

import pytest

from clonoseek.llm import queries_sql
from clonoseek.llm.queries import nearest_embeddings
from clonoseek.llm.top_k import quantise, top_k_inner_products
from tests.helpers import assert_rows
from tests.llm.corpus import run_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = sorted(
            (-sum(map(operator.mul, vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        )


def test_sample_embeddings_match_sql_reference(spark, sample_dir):
    assert_rows(
        nearest_embeddings(spark, sample_dir),
        run_sql(sample_dir, "embeddings", queries_sql.NEAREST_EMBEDDINGS),
    )


def test_ties_and_edge_case_rows_match_brute_force_across_blocks(spark):
    rng = random.Random(3)
    vectors = {
        n: [2, 2, 1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)]
        for n in range(-20, 280)
    }
    vectors |= {300: [0, 0, 0], 310: [], 320: [3], 330: [1, 1, 1, 3]}
    rows = [
        *vectors.items(),
        (0, [2, 2, 1]),
        (0, [3, 3, 3]),
        (None, [3, 3, 3]),
        (340, None),
        (350, [3, None, 3]),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS low"
    )
    result_df = top_k_inner_products(
        df.filter("vec_id % 10 = 0"), df, k=25, bin_bits=3, block_rows=20
    )
    assert_rows(
        result_df, brute_force_top_k(vectors, [n for n in vectors if n % 10 == 0], 25)
    )


def test_scores_beyond_double_precision_with_fewer_than_k_candidates(spark):
    vectors = {n: [2**29 + 1, n, -(2**28)] for n in range(5)}
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    assert_rows(
        top_k_inner_products(df, df, bin_bits=12),
        brute_force_top_k(vectors, vectors, 20),
    )
    with pytest.raises(ValueError, match="overflow"):
        top_k_inner_products(df, df.selectExpr("vec_id", f"array({2**40}) AS vector"))


def test_quantise_floors_values_and_drops_invalid_vectors(spark):
    rows = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []]
    assert_rows(
        quantise(
            spark.createDataFrame(enumerate(rows), "vec_id int, embedding array<float>")
        ),
        [(0, (32, -1)), (5, ())],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_no_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert top_k_inner_products(df, df).collect() == []
