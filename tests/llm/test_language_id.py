"""Tests for character-level Kneser-Ney models: agreement with the textbook formula and held-out accuracy."""

import math
import re
import zlib
from collections import Counter

import pytest

from clonoseek.llm.language_id import identify_languages, train_language_models
from clonoseek.llm.queries import document_languages
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

OTHER_SYLLABLES = ("sch", "ung", "ei", "ber", "zu", "ach", "ke", "it")


def trigrams(text):
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(ngram, counts):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n_singletons, n_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    mass = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return mass / sum(successor_counts) if successor_counts else lower_order_prob


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    train_text = generate_prose(1, 300)
    texts = [generate_prose(2, 30), "Kalo, QXZ ñ!"]
    models = train_language_models(documents(spark, [train_text], lang="'aa'"), order=3)
    counts = Counter(trigrams(train_text))
    for row in identify_languages(documents(spark, texts), models).collect():
        bits = [
            -math.log2(reference_probability(ngram, counts))
            for ngram in trigrams(row.text)
        ]
        assert row.cross_entropy == pytest.approx(sum(bits) / len(bits))


def test_accepts_known_languages_and_rejects_unknown_or_edge_case_texts(spark):
    train_texts = [
        generate_prose(n, 80, OTHER_SYLLABLES) if n % 2 else generate_prose(n, 80)
        for n in range(200)
    ] + EDGE_CASE_TEXTS[:4]
    lang_expr = "CASE WHEN doc_id % 50 = 7 THEN NULL WHEN doc_id % 2 = 0 THEN 'aa' ELSE 'bb' END"
    models = train_language_models(documents(spark, train_texts, lang=lang_expr))
    known_language_rows = [
        (0, generate_prose(900, 40).upper()),
        (1, generate_prose(901, 9, OTHER_SYLLABLES)),
        *[(None, generate_prose(902, 200_000))] * 2,
    ]
    texts = [
        *known_language_rows,
        *EDGE_CASE_TEXTS,
        "совсем другой язык и другие буквы",
    ]
    result_df = identify_languages(
        documents(spark, texts, SCORE="'mine'", note="7"), models
    )

    assert result_df.columns == [
        "doc_id",
        "text",
        "score",
        "note",
        "lang_pred",
        "cross_entropy",
        "rejected",
    ]
    rows = result_df.collect()
    assert [(row.lang_pred, row.rejected) for row in rows[:4]] == [
        (lang, False) for lang in ("aa", "bb", "aa", "aa")
    ]
    assert [(row.lang_pred, row.score, row.cross_entropy) for row in rows[4:9]] == [
        ("und", 0, None)
    ] * 5
    assert all(row.rejected for row in rows[4:]) and all(
        row.lang_pred in ("aa", "bb") for row in rows[9:]
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [], lang="'aa'")
    models = train_language_models(empty_df)
    assert identify_languages(empty_df, models).collect() == []
    assert (
        identify_languages(documents(spark, ["kalo"]), models).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)
