"""Tests for modified Kneser-Ney against its recursive definition, and for the quality filter against labelled data."""

import functools
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clonoseek.llm import kneser_ney, lookups, quality, shards
from clonoseek.llm.kneser_ney import compute_perplexities, train_kneser_ney
from clonoseek.llm.quality import evaluate_quality
from clonoseek.llm.queries import trusted_documents
from clonoseek.llm.sampling import draw, text_hash
from clonoseek.sources.tables import read_table
from tests.helpers import assert_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def trigrams(text):
    words = ["<s>", "<s>", *re.findall(r"\w+|[^\w\s]+", text or ""), "</s>"]
    return list(zip(words, words[1:], words[2:]))


def build_reference_model(counts, min_count):
    """Return a function computing P(last word | context) for n-grams of the same order as ``counts``."""
    is_unigram = len(next(iter(counts))) == 1
    lower_order_model = (
        (lambda _: 1 / (len(counts) + 1))
        if is_unigram
        else build_reference_model(Counter(ngram[1:] for ngram in counts), 1)
    )
    count_of_counts = Counter(counts.values())
    successor_counts = defaultdict(list)
    for ngram, n in counts.items():
        successor_counts[ngram[:-1]].append(n)

    def discount(n):
        k = min(n, 3)
        return (
            n
            if n < min_count
            else k
            - (k + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[k + 1]
            / count_of_counts[k]
        )

    @functools.cache
    def get_context_totals(context):
        return sum(successor_counts[context]), sum(
            map(discount, successor_counts[context])
        )

    def probability(ngram):
        (total, discounted_mass), lower_order_prob = get_context_totals(
            ngram[:-1]
        ), lower_order_model(ngram[1:])
        return (
            (
                counts[ngram]
                - discount(counts[ngram])
                + discounted_mass * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize(
    ("options", "min_count"),
    [({}, 1), ({"min_longest_count": 2}, 2)],
    ids=["whole", "pruned"],
)
def test_perplexities_when_most_ngrams_are_joined(
    spark, small_dir, at_scale, monkeypatch, options, min_count
):
    monkeypatch.setattr(lookups, "MAX_FREQUENT_KEYS", 100)
    texts = [
        row["text"].replace("_", " ") for row in read_table_rows(small_dir, "documents")
    ]
    train_texts = [*sorted(set(texts[:60])), None, ""]
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    probability = build_reference_model(counts, min_count)
    vocabulary = {ngram[-1] for ngram in counts} | {"unknown"}
    assert sum(
        probability(("of", "the", word)) for word in vocabulary
    ) == pytest.approx(1)

    rows = [
        *enumerate([*texts[55:70], *EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[-2:]]),
        (None, "the of"),
        (None, "the of"),
    ]
    result_df = compute_perplexities(
        documents(spark, rows, grams="5"),
        train_kneser_ney(documents(spark, train_texts), **options),
        keep=["grams"],
    )
    log_probs = [
        [math.log(probability(ngram)) for ngram in trigrams(text)] for _, text in rows
    ]
    assert_rows(
        result_df,
        [
            (row[0], 5, len(log_p), math.exp(-sum(log_p) / len(log_p)))
            for row, log_p in zip(rows, log_probs)
        ],
    )


def test_keeps_unseen_high_quality_documents_and_rejects_low_quality(spark, sample_dir):
    edge_case_df = documents(
        spark, [(None, None), (-1, " "), *[(-2, "Ta ri po.")] * 2], lang="string(NULL)"
    )
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .select(edge_case_df.columns)
        .union(edge_case_df)
    )
    docs_df = docs_df.selectExpr("*", "1 kept", "2 language")
    trusted_df = trusted_documents(spark, sample_dir).filter("doc_id % 3 > 0")
    rows = evaluate_quality(
        docs_df, trusted_df.union(trusted_df), keep=["lang", "kept", "language"]
    ).collect()

    assert rows[0].__fields__ == [
        "doc_id",
        "lang",
        "language",
        "n_tokens",
        "perplexity",
        "max_perplexity",
        "kept",
    ]
    edge_case_counts = Counter((row.doc_id, row.kept) for row in rows if not row.lang)
    assert edge_case_counts == {(None, False): 1, (-1, False): 1, (-2, True): 2}
    kept_by_id = {row.doc_id: row.kept for row in rows}
    unseen_labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if label["doc_id"] % 3 == 0 or not label["quality"]
    ]
    low_quality_kept, high_quality_kept = (
        [
            kept_by_id[label["doc_id"]]
            for label in unseen_labels
            if label["quality"] == value
        ]
        for value in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.97 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.25 * len(low_quality_kept)
    thresholds = {
        (row.lang, round(math.log(row.max_perplexity) - 6 / math.sqrt(row.n_tokens), 6))
        for row in rows
    }
    assert len(thresholds) == len({threshold for _, threshold in thresholds}) == 5


def test_empty_tables(spark):
    empty_df = documents(spark, [], lang="'aa'")
    assert evaluate_quality(empty_df, empty_df).collect() == []
    result_df = evaluate_quality(
        documents(spark, [generate_prose(1, 9), "?!", None], lang="'aa'"), empty_df
    )
    assert_rows(result_df.select("doc_id", "kept"), [(0, True), (1, True), (2, False)])


def test_trains_on_all_trusted_texts_except_held_out(spark, monkeypatch):
    # Synthetic texts, padded with spaces to 24 MB in total. Each appears twice, and a fifth are untrusted.
    docs_df = spark.range(600).selectExpr(
        "id doc_id", "'w' || (id % 300) || repeat(' ', 80000) text", "'aa' lang"
    )
    trusted_df = docs_df.filter("doc_id % 5 > 0")
    train_dfs = []
    monkeypatch.setattr(
        quality,
        "train_kneser_ney",
        lambda df, order: train_dfs.append(df) or train_kneser_ney(df, order),
    )
    assert evaluate_quality(docs_df, trusted_df).count() == 600
    expected_df = (
        trusted_df.select("text", text_hash())
        .filter(draw("split") < 0.75)
        .selectExpr("trim(text)")
        .distinct()
    )
    assert_rows(train_dfs[0].selectExpr("trim(text)"), expected_df.collect())
    assert expected_df.count() > 160


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_do_not_depend_on_sharding_or_batching(spark, monkeypatch, order):
    train_df = documents(spark, [generate_prose(seed, 300) for seed in range(5)])
    docs_df = documents(
        spark,
        [
            *(generate_prose(seed, 200) for seed in range(3, 9)),
            *["ka lo " * 900] * 6,
            "zz",
            None,
        ],
    )
    expected = compute_perplexities(
        docs_df, train_kneser_ney(train_df, order)
    ).collect()
    monkeypatch.setattr(lookups, "MAX_FREQUENT_KEYS", 5)
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(kneser_ney, "MIN_BYTES_PER_TURN", 25_000)
    assert_rows(
        compute_perplexities(docs_df, train_kneser_ney(train_df, order)), expected
    )


def test_perplexities_do_not_depend_on_pass_count(spark, monkeypatch):
    docs_df = documents(spark, [generate_prose(seed, 200) for seed in range(4)])
    expected = compute_perplexities(
        docs_df, train_kneser_ney(docs_df.filter("doc_id < 3"))
    ).collect()
    monkeypatch.setattr(shards, "pass_count", lambda *_: 3)
    model = train_kneser_ney(docs_df.filter("doc_id < 3"))
    assert_rows(compute_perplexities(docs_df, model), expected)
    assert {
        row["count"] for row in model.table.groupBy("shard", "part").count().collect()
    } == {1}


def test_aggregating_ngram_counts_from_many_tasks_uses_bounded_memory():
    n_rows, n_tasks = 50_000, 160
    rows = {"w2": np.arange(n_rows)} | {
        name: np.ones(n_rows, np.int64) for name in ("w1", "w0", "n")
    }
    shard_table = pa.Table.from_batches(
        list(shards.partition_into_blocks(rows, ["w1", "w0"], 1, 3)) * n_tasks
    )
    tracemalloc.start()
    try:
        counts_table = pa.Table.from_batches(
            kneser_ney._count_levels(shard_table, 3, 1)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shards.read_shard_rows(counts_table, 3)["n"].tolist() == [n_tasks] * n_rows
    assert shards.read_shard_rows(counts_table, 2)["n"].tolist() == [n_rows]
    assert peak_bytes < 2**27


def test_blocks_are_emitted_in_small_batches():
    rows = {"word": np.random.default_rng(0).integers(2**62, size=2**20)}
    batches = list(shards.partition_into_blocks(rows, ["word"], 64, 0))
    assert max(batch.nbytes for batch in batches) < 2**21
    np.testing.assert_equal(
        np.sort(shards.read_shard_rows(pa.Table.from_batches(batches), 0)["word"]),
        np.sort(rows["word"]),
    )


@pytest.mark.parametrize(
    "column",
    [[-3, -2, -1], [2**32 - 3, 2**32 - 2], [2**40] * 3, [0.5], [np.nan, -0.0, 0.0]],
)
def test_block_encoding_round_trips_boundary_values(column):
    rows = {"word": np.zeros(len(column), np.int64), "value": np.array(column)}
    (batch,) = shards.partition_into_blocks(rows, ["word"], 1, 0)
    np.testing.assert_equal(shards.opened(batch["parcel"][0]), rows)


def test_block_encoding_round_trips_small_and_large_integers():
    rows = {
        "word": np.array([0, -1, 7, 2**31, -(2**63), 2**63 - 1]),
        "weight": np.linspace(0, 1, 6),
    }
    (batch,) = shards.partition_into_blocks(rows, ["word"], 1, 0)
    np.testing.assert_equal(shards.opened(batch["parcel"][0]), rows)
