"""Tests for sharded PPM and the word unigram baseline against sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from clonoseek.llm import lookups
from clonoseek.llm.ppm import score_documents, train_ppm_model
from clonoseek.llm.queries import document_code_lengths
from tests.helpers import assert_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def grams(text, order):
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def tokenise(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_probability(trie, ngram):
    escape_prob, excluded = 1.0, set()
    for start in range(len(ngram)):
        symbol_counts = {
            byte: n for byte, n in trie[ngram[start:-1]].items() if byte not in excluded
        }
        if ngram[-1] in symbol_counts:
            return (
                escape_prob
                * (symbol_counts[ngram[-1]] - 0.5)
                / sum(symbol_counts.values())
            )
        escape_prob *= (
            len(symbol_counts) / 2 / sum(symbol_counts.values()) if symbol_counts else 1
        )
        excluded |= symbol_counts.keys()
    return escape_prob / (256 - len(excluded))


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for ngram, n in grams(text, order).items():
            for start in range(order + 1):
                trie[ngram[start:-1]][ngram[-1]] += n
    return trie


def reference_scores(train_texts, texts, order):
    trie = build_trie(train_texts, order)
    word_counts = Counter(token for text in train_texts for token in tokenise(text))
    total = word_counts.total()
    for text in texts:
        counts = [word_counts[token] for token in tokenise(text)]
        baseline_score = sum(
            math.log10((n + 1) / (total + len(word_counts) + 1)) for n in counts
        )
        score = sum(
            n * math.log10(reference_probability(trie, ngram))
            for ngram, n in grams(text, order).items()
        )
        bits_per_byte = -score * math.log2(10) / grams(text, order).total()
        yield len(counts), sum(
            map(bool, counts)
        ), total, baseline_score, score, bits_per_byte


@pytest.mark.parametrize("context", [b"kal", b"\xff\xff\xff", b"zzk", b"zzz"])
def test_reference_probabilities_sum_to_one(context):
    trie = build_trie([generate_prose(1, 200)], 3)
    assert sum(
        reference_probability(trie, context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)


def test_edge_case_rows_match_reference_when_most_keys_are_joined(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_FREQUENT_KEYS", 200)
    train_texts = [generate_prose(n, 100) for n in range(20)] * 2 + EDGE_CASE_TEXTS[:5]
    rows = [
        *enumerate([generate_prose(50, 80), "KALO qzx", *EDGE_CASE_TEXTS]),
        (None, "mi ne"),
        (None, "mi ne"),
    ]
    model = train_ppm_model(documents(spark, train_texts, key="1"), order=3)
    result_df = score_documents(
        documents(spark, rows, row="'mine'", score="0"), model, keep=["row", "score"]
    )
    expected = reference_scores(train_texts, [text for _, text in rows], 3)
    assert_rows(
        result_df,
        [(doc_id, "mine", *scores) for (doc_id, _), scores in zip(rows, expected)],
    )


def test_sample_corpus_matches_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    expected = reference_scores(
        [row["text"] for row, held_out in zip(rows, held_out_mask) if not held_out],
        [row["text"] for row in rows],
        4,
    )
    assert_rows(
        document_code_lengths(spark, small_dir),
        [
            (row["doc_id"], held_out, *scores)
            for row, held_out, scores in zip(rows, held_out_mask, expected)
        ],
    )


def test_empty_tables(spark):
    empty_model = train_ppm_model(documents(spark, []))
    assert score_documents(documents(spark, []), empty_model).collect() == []
    assert_rows(
        score_documents(documents(spark, ["ab"]), empty_model),
        [(0, 2, 0, 0, 0.0, -3 * math.log10(256), 8.0)],
    )
