"""Tests for token hashing, size-bounded sampling and Bloom filters."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clonoseek.llm.lookups import build_bloom_filter
from clonoseek.llm.sampling import sample_per_class
from clonoseek.llm.texts import (
    Characters,
    chunk_ranges,
    tokenize_words,
    tokenize_on_whitespace,
)
from tests.llm.corpus import documents, generate_prose


@given(st.lists(st.text("aAbé\0 \t\n\x1c\xa0", max_size=12), min_size=1))
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    tokens = tokenize_on_whitespace([text.encode() for text in texts])
    words = [word for doc_words in expected for word in doc_words]
    assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


def test_thue_morse_words_avoid_polynomial_hash_collision():
    parities = [i.bit_count() % 2 for i in range(2**12)]
    first, second = tokenize_on_whitespace(
        [bytes(97 + (bit ^ flip) for bit in parities) for flip in (0, 1)]
    ).hashes
    assert first != second


def test_tokenize_words_ignores_case_and_splits_ideographs():
    characters = Characters(["Été, ÉTÉ! 漢字".encode(), b"\xff"])
    words = tokenize_words(characters)
    assert [
        characters.text[start:end] for start, end in zip(words.starts, words.ends)
    ] == ["Été", "ÉTÉ", "漢", "字"]
    assert words.hashes[0] == words.hashes[1] and words.bounds.tolist() == [0, 4, 4]


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_every_row_once(sizes):
    ranges = list(chunk_ranges(np.array(sizes), 16))
    assert [row for start, stop in ranges for row in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        start < stop and sum(sizes[start + 1 : stop]) <= 16 for start, stop in ranges
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).selectExpr("xxhash64(id)")
    hits = build_bloom_filter(hashes_df.limit(20_000), 20_000).may_hold(
        hashes_df.toArrow()[0].to_numpy()
    )
    assert hits[:20_000].all() and hits[20_000:].mean() < 0.01


def test_sample_is_bounded_per_class_and_deduplicated(spark):
    texts = [generate_prose(seed, 20) for seed in range(2_000)] + ["again"] * 1_000
    docs_df = documents(spark, texts, kind="if(doc_id < 1990, 'large', 'small')")
    sample = sample_per_class(docs_df, "kind", 30_000).collect()
    assert 20_000 < sum(len(row.text) for row in sample if row.kind == "large") < 40_000
    assert sorted(row.text for row in sample if row.kind == "small") == sorted(
        {*texts[1990:]}
    )
