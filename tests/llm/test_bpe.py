"""Tests for the streaming BPE encoder and decoder against the tokenizers library and a whole-word BPE reference."""

import functools
import hashlib
import os
import random
from io import BytesIO
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clonoseek.llm import bpe
from clonoseek.llm.bpe import (
    BpeVocabulary,
    Decoder,
    Encoder,
    Transducer,
    decode_tokens,
    encode_texts,
    compute_lookahead,
)
from clonoseek.llm.queries import document_tokens
from tests.helpers import assert_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|START",
    "'s",
    "'LL",
    "!'",
    " ",
    "\n",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "½",
    "\x1c",
    "\x85",
    "the",
]


@functools.cache
def load(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    vocabulary = BpeVocabulary.from_file(path)
    return (
        vocabulary,
        Encoder(vocabulary),
        Decoder(vocabulary, vocabulary.has_decoder),
        Tokenizer.from_file(path),
    )


def reference_round_trip(name, text):
    tokenizer = load(name)[-1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(name, text):
    _, encoder, decoder, _ = load(name)
    ids = np.frombuffer(b"".join(encoder.encode(text)), np.int32)
    assert (ids.tolist(), decoder.decode(ids)) == reference_round_trip(name, text)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
@pytest.mark.parametrize("highest", [0x2FF, 0x10FFFF])
@settings(deadline=None, max_examples=300)
@given(st.data())
def test_arbitrary_text_matches_reference(name, highest, data):
    text_strategy = st.text(
        st.characters(max_codepoint=highest, codec="utf-8"), max_size=6
    )
    assert_matches_reference(
        name,
        "".join(
            data.draw(st.lists(text_strategy | st.sampled_from(EDGE_CASE_FRAGMENTS)))
        ),
    )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_latin_characters_and_words_longer_than_window_match_reference(name):
    assert_matches_reference(
        name, "".join(f"a{char}b !{char}1'{char} " for char in map(chr, range(0x300)))
    )
    for word in (
        generate_prose(1, 4_000).replace(" ", "").replace(".", ""),
        "a" * 9_001,
        "!" * 7_003,
        "\U0001f602" * 3_001,
    ):
        assert_matches_reference(name, word)
    assert_matches_reference(name, "word  \n\n " * 20_000)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_batch_round_trip_matches_reference_across_chunk_boundaries(name, monkeypatch):
    monkeypatch.setattr(bpe, "_CHUNK_BYTES", 50)
    monkeypatch.setattr(bpe, "_BLOCK_SIZE", 20)
    texts = [
        "",
        *EDGE_CASE_FRAGMENTS,
        generate_prose(2, 90),
        "",
        "\0 \0\0",
        "<|endoftext|>".join(EDGE_CASE_FRAGMENTS),
        "",
    ]
    _, encoder, decoder, _ = load(name)
    ids = encoder.encode_all(pa.array(texts, pa.binary()))
    assert list(zip(ids.to_pylist(), decoder.decode_all(ids).to_pylist())) == [
        reference_round_trip(name, text) for text in texts
    ]


def reference_bpe_merge(word, ranks):
    tokens = [*word[:-1], word[-1] + "$"]
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None)
@given(st.integers())
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b", "c", "a$", "b$"], []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if "$" not in left and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    tokens = sorted(
        {
            *tokens,
            *(char + suffix for char in ByteLevel.alphabet() for suffix in ("", "$")),
        }
    )
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    vocabulary = BpeVocabulary(
        token_to_id, {}, ranks, "$", compute_lookahead(merges, "$"), "", False, False
    )
    subwords = [
        "a",
        "b",
        "c",
        *(left + right.removesuffix("$") for left, right in merges),
    ]
    words = ["".join(rng.choices(subwords, k=rng.randint(1, 150))) for _ in range(3)]
    steps = Transducer(vocabulary).transduce([BytesIO(word.encode()) for word in words])
    word_indices, token_ids = map(np.concatenate, zip(*steps))
    for i, word in enumerate(words):
        assert [
            tokens[token_id] for token_id in token_ids[word_indices == i]
        ] == reference_bpe_merge(word, ranks)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        compute_lookahead([("ab", "c"), ("a", "b")])


class InfiniteWordStream:
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return bytes(
            b"ab"[offset % 2]
            for offset in range(self.bytes_read - size, self.bytes_read)
        )


def test_infinite_word_emits_tokens_with_bounded_lookahead():
    (vocabulary, *_, tokenizer), stream, bytes_emitted = (
        load(WORD_ENDS),
        InfiniteWordStream(),
        0,
    )
    for _, ids in islice(Transducer(vocabulary).transduce([stream]), 20):
        bytes_emitted += sum(len(tokenizer.id_to_token(token_id)) for token_id in ids)
        assert stream.bytes_read - bytes_emitted <= 2 * vocabulary.lookahead
    assert bytes_emitted > 10_000


def test_streaming_decoder_buffers_incomplete_utf8_sequences():
    decoder = load(BYTES)[2]
    ids = reference_round_trip(BYTES, "a\U0001f9ec")[0]
    assert list(decoder.stream([token_id] for token_id in ids)) == [
        "a",
        *[""] * (len(ids) - 2),
        "\U0001f9ec",
        "",
    ]
    assert decoder.decode(np.array(ids[:-1])) == "a\N{REPLACEMENT CHARACTER}"


def test_edge_case_rows_round_trip(spark):
    vocabulary = load(BYTES)[0]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    decoded_df = decode_tokens(
        encode_texts(documents(spark, rows, token_ids="1", decoded="2"), vocabulary),
        vocabulary,
    )
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    rows = [
        ([None, *reference_round_trip(WORD_ENDS, "Grüße,  World")[0], 10**6],),
        (None,),
        ([],),
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"),
        load(WORD_ENDS)[0],
        readable=True,
    )
    assert [row.decoded for row in decoded_df.collect()] == ["grüße , world", "", ""]


def test_sample_corpus_matches_reference(spark, small_dir):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids, decoded = reference_round_trip(WORD_ENDS, row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(document_tokens(spark, small_dir), expected)
