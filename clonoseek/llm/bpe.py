"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Later input can change how the start of a word is merged, but only within a distance determined by the
merge list (Berglund and van der Merwe, 2023). The encoder computes that lookahead, buffers one
window per word, and emits each token once no further input can change it.

Vocabularies are byte-level BPE files from the ``tokenizers`` library. Text is normalised and
pre-tokenized using the file's configuration, so Unicode handling matches that library exactly.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from clonoseek.llm.texts import (
    to_list_array,
    limit_arrow_batch_size,
    offsets,
    segment_ids,
    release_memory,
    to_utf8,
    with_fields,
)

# A word never spans a non-space character and the space after it, so text can safely be split there.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
_BLOCK_SIZE = 2**16
# Words are deduplicated within a chunk of this size, so each distinct word is encoded only once.
_CHUNK_BYTES = 2**22

# Typical preprocessing for tokenizers with an end-of-word suffix: lowercase, drop whitespace, split by this regex.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_RULES = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Code points below the combining marks are already NFC-normalised and consistent across Unicode versions.
_LATIN_CHARS = "".join(map(chr, range(0x300)))
_NON_LATIN_PATTERN = re.compile(rf"[^\x00-{_LATIN_CHARS[-1]}]")


def compute_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int:
    """Return the number of bytes that must follow a token before no further input can change it.

    The last token before unread input is unstable if it is the left side of a merge. That makes the
    preceding token unstable too, but only through a later merge whose right side starts with the unstable
    token. The lookahead is the longest such chain, plus the last byte, which may turn out to end the word.
    """
    last_rank_by_token = {
        left + right: rank for rank, (left, right) in enumerate(merges)
    }
    if any(
        last_rank_by_token.get(part, -1) >= rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError(
            "A merge uses a token that a later merge makes, so no lookahead need suffice."
        )
    lookahead_by_prefix: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + lookahead_by_prefix.get(left, 0)
        for length in range(1, len(right.removesuffix(word_end)) + 1):
            lookahead_by_prefix[right[:length]] = max(
                chain_length, lookahead_by_prefix.get(right[:length], 0)
            )
    return max(lookahead_by_prefix.values(), default=0) + 1


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 bytes keep their code points; the rest start at 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _latin_word_pattern() -> re.Pattern:
    """Compile ``_WORD_PATTERN`` for Latin text, where ``re`` is several times faster than the pre-tokenizer."""
    pattern = _WORD_PATTERN.replace(r"\s", r"\t-\r \x85\xa0")
    for category in "LN":
        chars = "".join(
            char
            for char in _LATIN_CHARS.lower()
            if unicodedata.category(char)[0] == category
        )
        pattern = pattern.replace(rf"\p{{{category}}}", chars)
    return re.compile(pattern)


@dataclass(frozen=True)
class BpeVocabulary:
    """Token ids and merge ranks from a tokenizer file. ``text_rules`` holds the rest of its JSON config."""

    ids: dict[str, int]
    special_ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    word_end: str
    lookahead: int
    text_rules: str
    has_word_rules: bool
    has_decoder: bool

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        """Load a tokenizer file on the driver; executors do not need access to it."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        pre_tokenizer = json.dumps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or any(options)
            or '"ByteLevel", "add_prefix_space": false' not in pre_tokenizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        word_end = model.get("end_of_word_suffix") or ""
        steps = (config["normalizer"] or {}).get("normalizers", []) + config[
            "pre_tokenizer"
        ].get("pretokenizers", [])
        return cls(
            ids=model["vocab"],
            special_ids={token["content"]: token["id"] for token in added_tokens},
            ranks={pair: rank for rank, pair in enumerate(merges)},
            word_end=word_end,
            lookahead=compute_lookahead(merges, word_end),
            text_rules=json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
            has_word_rules=steps == _WORD_RULES,
            has_decoder=config["decoder"] is not None,
        )


class Transducer:
    """Tokenizes a batch of word byte streams, processing one window of every word per step."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        ids = vocabulary.ids
        char_to_byte = _build_char_to_byte_map()
        chars = sorted(char_to_byte, key=char_to_byte.get)
        merges = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        self._inner_ids = np.array([ids[char] for char in chars])
        self._last_ids = np.array([ids[char + vocabulary.word_end] for char in chars])
        self._id_count = max(ids.values()) + 1
        self._pairs = pd.Index(
            [ids[left] * self._id_count + ids[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        # The stable prefix of a window fits the longest token, so every step makes progress.
        self._stable_bytes = max(vocabulary.lookahead, *map(len, ids))
        self._window_bytes = self._stable_bytes + vocabulary.lookahead

    def _merge(self, tokens: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Return the token id starting at each byte, or -1. Each pass applies every window's lowest-rank merge."""
        id_at_offset = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens))
        while len(tokens):
            bounds = np.flatnonzero(
                np.diff(window_ids.take(positions), prepend=-1, append=-1)
            )
            ranks = self._pairs.get_indexer(
                tokens * self._id_count + np.roll(tokens, -1)
            )
            ranks[bounds[1:] - 1] = -1
            # Compare as unsigned so that -1 (no merge for this pair) becomes the largest rank.
            min_ranks = (
                np.minimum.reduceat(ranks.view(np.uintp), bounds[:-1])
                .view(np.intp)
                .repeat(np.diff(bounds))
            )
            is_active = min_ranks >= 0
            id_at_offset[positions[~is_active]] = tokens[~is_active]
            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # When pairs overlap, as in "aaaa", merge every other pair starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            tokens[merge_idx], is_active[merge_idx + 1] = (
                self._merged_ids[ranks[merge_idx]],
                False,
            )
            remaining = np.flatnonzero(is_active)
            tokens = tokens.take(remaining)
            positions = positions.take(remaining)
        return id_at_offset

    def transduce(
        self, words: Sequence[BinaryIO]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and ids of the tokens that become stable at each step. Words must be non-empty."""
        buffers = dict.fromkeys(range(len(words)), b"")
        while buffers:
            windows = [
                buffer + words[i].read(self._window_bytes - len(buffer))
                for i, buffer in buffers.items()
            ]
            word_indices, bounds = np.fromiter(buffers, np.intp), offsets(
                list(map(len, windows))
            )
            byte_values = np.frombuffer(b"".join(windows), np.uint8)
            window_ids = segment_ids(bounds)
            is_exhausted, tokens = (
                np.diff(bounds) < self._window_bytes,
                self._inner_ids[byte_values],
            )
            last_byte_idx = bounds[1:][is_exhausted] - 1
            tokens[last_byte_idx] = self._last_ids[byte_values[last_byte_idx]]

            id_at_offset = self._merge(tokens, window_ids)
            starts = np.flatnonzero(id_at_offset >= 0)
            token_windows = window_ids[starts]
            ends = np.append(starts[1:], len(byte_values)) - bounds[token_windows]
            is_stable = is_exhausted[token_windows] | (ends <= self._stable_bytes)
            yield word_indices[token_windows[is_stable]], id_at_offset[
                starts[is_stable]
            ]

            consumed_bytes = np.zeros(len(windows), np.intp)
            np.maximum.at(consumed_bytes, token_windows[is_stable], ends[is_stable])
            buffers = {
                word_indices[i]: windows[i][consumed_bytes[i] :]
                for i in np.flatnonzero(~is_exhausted)
            }


class Encoder:
    """Encodes texts as token ids, buffering one chunk of words at a time."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.text_rules)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._latin_words = _latin_word_pattern() if vocabulary.has_word_rules else None
        self._transducer = Transducer(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Prefix special tokens with a byte that is invalid in UTF-8 to distinguish them from regular words.
        self._marked = {token: b"\xff" + token.encode() for token in special_tokens}
        self._special_ids = np.array(
            [vocabulary.special_ids[token] for token in special_tokens], np.int32
        )

    def _words(self, block: str) -> list[str]:
        if self._latin_words and (
            block.isascii() or not _NON_LATIN_PATTERN.search(block)
        ):
            return self._latin_words.findall(block.lower())
        normalised = self._normalise(block)
        return [normalised[start:stop] for _, (start, stop) in self._split(normalised)]

    def _ordinary_blocks(
        self, text: str, start: int, stop: int
    ) -> Iterator[tuple[int, list[str]]]:
        while start < stop:
            boundary = _CHUNK_BOUNDARY.search(text, start + _BLOCK_SIZE, stop)
            end = boundary.start() if boundary else stop
            block = text[start:end]
            yield len(block.encode()), self._words(block)
            start = end

    def _blocks(self, text: str) -> Iterator[tuple[int, list[str] | list[bytes]]]:
        """Yield the size in bytes and the words of each block of ``text``."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._ordinary_blocks(text, start, special_match.start())
            yield len(special_match[0]), [self._marked[special_match[0]]]
            start = special_match.end()
        yield from self._ordinary_blocks(text, start, len(text))

    def _encode_chunk(
        self, words: list[str | bytes], text_ends: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``words`` and ``text_ends`` as token offsets, encoding each distinct word once."""
        dict_array = pa.array(
            [*self._marked.values(), *words], pa.binary()
        ).dictionary_encode()
        num_special = len(self._marked)
        streams = list(
            map(
                BytesIO,
                dict_array.dictionary[num_special:].to_numpy(zero_copy_only=False),
            )
        )
        steps = [
            (np.arange(-num_special, 0), self._special_ids),
            *self._transducer.transduce(streams),
        ]
        word_idx, ids = map(np.concatenate, zip(*steps))
        lookup = to_list_array(
            ids[np.argsort(word_idx, kind="stable")],
            offsets(np.bincount(word_idx + num_special)),
        )
        id_lists = lookup.take(dict_array.indices[num_special:])
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[text_ends]

    def _chunks(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, text_ends, chunk_bytes = [], [], 0
        for text in texts:
            for block_bytes, block_words in self._blocks(text):
                if chunk_bytes >= _CHUNK_BYTES:
                    yield self._encode_chunk(words, text_ends)
                    words, text_ends, chunk_bytes = [], [], 0
                words += block_words
                chunk_bytes += block_bytes
            text_ends.append(len(words))
        yield self._encode_chunk(words, text_ends)

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the token ids of ``text`` as int32 buffers. Special tokens in the text map to their own ids."""
        return (ids.tobytes() for ids, _ in self._chunks([text]))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        ids, ends = zip(
            *self._chunks(text.as_py().decode(errors="replace") for text in texts)
        )
        global_ends = map(np.add, ends, offsets(list(map(len, ids))))
        return to_list_array(np.concatenate(ids), np.concatenate([[0], *global_ends]))


class Decoder:
    """Decodes blocks of token ids to text, buffering only an incomplete UTF-8 sequence between blocks.

    If ``readable`` is true, tokens are decoded to their bytes and end-of-word suffixes become spaces.
    Otherwise the raw vocabulary strings are joined with spaces. As in the ``tokenizers`` library,
    the output is readable by default if the tokenizer file defines a decoder.
    """

    def __init__(self, vocabulary: BpeVocabulary, readable: bool | None = None) -> None:
        readable = vocabulary.has_decoder if readable is None else readable
        char_to_byte = _build_char_to_byte_map()
        word_end = vocabulary.word_end

        def decode_token(token: str) -> bytes:
            chars = token.removesuffix(word_end)
            return bytes(map(char_to_byte.__getitem__, chars)) + b" " * (chars != token)

        def format_raw(token: str) -> bytes:
            return (token + self._gap).encode()

        self._gap = " " if word_end or not readable else ""
        id_to_bytes = {
            id_: (decode_token if readable else format_raw)(token)
            for token, id_ in vocabulary.ids.items()
        }
        id_to_bytes |= {
            id_: format_raw(token) for token, id_ in vocabulary.special_ids.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self._unknown + 1)], pa.binary()
        )

    def _bytes_of(self, ids: Sequence[int]) -> bytes:
        # Compare as unsigned so that negative ids are also treated as out of vocabulary.
        tokens = self._tokens.take(
            np.minimum(np.asarray(ids, np.int64).view(np.uint64), self._unknown)
        )
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def stream(self, blocks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode blocks incrementally. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield utf8_decoder.decode(self._bytes_of(ids))
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to a single string, dropping the separator after the last token."""
        blocks = (
            ids[start : start + _BLOCK_SIZE]
            for start in range(0, len(ids), _BLOCK_SIZE)
        )
        return "".join(self.stream(blocks)).removesuffix(self._gap)

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            (self.decode(ids[start:stop]) for start, stop in pairwise(bounds)),
            pa.string(),
        )


def encode_texts(docs_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding each text, without extra tokens or truncation.

    Null texts produce no tokens, duplicate rows are each encoded, and an existing ``token_ids`` is replaced.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(vocabulary).encode_all, batches)

    return docs_df.withColumn("token_ids", arrow_udf(encode, "array<int>")(to_utf8()))


def decode_tokens(
    encoded_df: DataFrame, vocabulary: BpeVocabulary, readable: bool | None = None
) -> DataFrame:
    """Add or replace the ``decoded`` column by applying a :class:`Decoder` to ``token_ids``.

    Null and unknown ids are skipped, and a null array is treated as empty.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(vocabulary, readable).decode_all, batches)

    limit_arrow_batch_size()
    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(
    docs_df: DataFrame, vocabulary: BpeVocabulary, readable: bool | None = None
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF to avoid transferring ids between workers."""

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary, readable)
        for ids in map(Encoder(vocabulary).encode_all, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode_all(ids)], ["token_ids", "decoded"]
            )
        release_memory()

    return with_fields(
        docs_df,
        arrow_udf(round_trip, "token_ids array<int>, decoded string")(to_utf8()),
    )
