"""Word shingling and circulant MinHash signatures (Li and Li, 2022)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clonoseek.llm.texts import (
    gram_keys,
    splitmix64,
    tokenize_on_whitespace,
    ngram_columns,
)

_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    words = tokenize_on_whitespace(texts)
    shingles = splitmix64(
        gram_keys(ngram_columns(words.hashes, words.bounds, width, 0))
    )
    for start, stop in pairwise(words.bounds.tolist()):
        hashes = np.sort(shingles[max(min(start + width, stop) - 1, start) : stop])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set."""
    return hashlib.sha256(shingles).digest()[:16]


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of length ``bands * rows`` using only two permutations.

    The first permutes a set's elements. Signature value ``k`` is their minimum under the second,
    circularly shifted by ``k`` positions. Two sets with Jaccard similarity ``s`` share no LSH band with probability
    about ``(1 - s ** rows) ** bands``: by default 2 in a million at 0.75, and 5 in a billion at 0.8.
    """

    bands: int = 48
    rows: int = 5
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations, seeded so that every task generates the same pair."""
        rng = np.random.RandomState(self.seed)
        return rng.permutation(_UNIVERSE_SIZE), rng.permutation(_UNIVERSE_SIZE).astype(
            np.int32
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A sliding window view of the circulant permutation, where row ``i`` holds element ``i`` under every shift."""
        num_hashes = self.bands * self.rows
        permutation = self.permutations[1]
        return sliding_window_view(
            np.concatenate([permutation, permutation[: num_hashes - 1]]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        indices = self.permutations[0][shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self.bands * self.rows, _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per set and band, hashed from the band's index and signature values."""
        band_values = np.stack([self.signature(shingles) for shingles in sets]).reshape(
            -1, self.rows
        )
        return gram_keys(
            [np.tile(np.arange(self.bands), len(sets)), *band_values.T]
        ).reshape(len(sets), self.bands)
