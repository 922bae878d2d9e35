"""Language-model scoring with prediction by partial matching (PPM) and an add-one unigram baseline.

Each byte is predicted from its longest context seen in training. If the byte never followed that
context, the model escapes to the next shorter one, excluding the bytes already ruled out by the
longer one. Escape probabilities use method D (Howard, 1993). A text's code length is the sum over
its bytes and an end-of-text marker. ASCII letters are lowercased throughout.

Contexts form a trie, read backwards from the predicted byte. Its top two levels are small and shared
by all tasks. Each subtree below them is a shard, built by a single task from the corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clonoseek.llm.lookups import WeightTable, sum_weights
from clonoseek.llm.texts import (
    offsets,
    tokenize_on_whitespace,
    text_chunks,
    to_utf8,
    with_passthrough_columns,
    ngram_columns,
)
from clonoseek.workspace import materialise

# Limits each shard to 256**3 leaves, regardless of corpus size.
MAX_ORDER = 4

_SHARD_DEPTH = 2
# This byte never occurs in UTF-8. It marks the end of each text and left-pads its initial context.
_BOUNDARY_BYTE = 0xFF
_END_OF_TEXT_KEY = 0
# Odd, so multiplying by it maps packed n-grams to well-mixed keys without collisions.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
# Number of partial counts a task buffers before pre-aggregating them for the shuffle.
_COUNTS_PER_FLUSH = 1_000_000


def _byte_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with its ``order`` preceding bytes, so that a bit mask selects a shorter context."""
    symbols = np.frombuffer(
        bytes([_BOUNDARY_BYTE]).join([*texts, b""]).lower(), np.uint8
    )
    bounds = offsets([len(text) + 1 for text in texts])
    first, *rest = ngram_columns(symbols, bounds, order + 1, _BOUNDARY_BYTE)
    ngrams = first.astype(np.int64)
    for column in rest:
        ngrams <<= 8
        ngrams |= column
    return ngrams, bounds


def _ngram_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams, bounds = _byte_ngrams(texts, order)
    return ngrams * _HASH_MULTIPLIER, bounds


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_on_whitespace(texts)
    return np.insert(
        words.hashes, words.bounds[1:], _END_OF_TEXT_KEY
    ), words.bounds + np.arange(len(words.bounds))


def _count_keys(docs: DataFrame, key_fn: Callable) -> DataFrame:
    """Count the occurrences of each key across all texts, returning ``(key, n)`` rows."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        return (
            table.group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for _, texts in text_chunks(batches):
            pending.append(pc.value_counts(key_fn(texts)[0]))
            if sum(map(len, pending)) >= _COUNTS_PER_FLUSH:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    counts = (
        docs.select(to_utf8())
        .mapInArrow(count_partition, "values bigint, counts_sum bigint")
        .toDF("key", "n")
    )
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _last_bytes(packed: np.ndarray, count: int) -> np.ndarray:
    return packed & (256**count - 1)


class _TrieLevel(NamedTuple):
    """Next-byte counts for the trie nodes at one depth."""

    counts: pd.Series
    totals: pd.Series
    kinds: pd.Series

    @classmethod
    def of(cls, counts: pd.Series, depth: int) -> _TrieLevel:
        """Build the level at ``depth`` by aggregating the counts of longer n-grams."""
        counts = counts.groupby(_last_bytes(counts.index.to_numpy(), depth + 1)).sum()
        nodes = counts.groupby(counts.index.to_numpy() >> 8)
        return cls(counts, nodes.sum(), nodes.size())


def _at(values: pd.Series, keys: np.ndarray) -> np.ndarray:
    return values.reindex(keys, fill_value=0).to_numpy()


def _log_probabilities(levels: Sequence[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Compute log10 P(last byte | context) for packed n-grams, backing off from the deepest node to the root."""
    log_probs = np.zeros(len(ngrams))
    unresolved = np.arange(len(ngrams))
    excluded_total = excluded_distinct = np.zeros(len(ngrams), np.int64)
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        suffixes = _last_bytes(ngrams[unresolved], depth + 1)
        count = _at(level.counts, suffixes)
        n_distinct = _at(level.kinds, suffixes >> 8)
        total = _at(level.totals, suffixes >> 8) - excluded_total
        # Each candidate byte contributes half a count to the escape. A node with no candidates adds no cost.
        adjusted_count = np.where(
            count > 0, count - 0.5, (n_distinct - excluded_distinct) / 2
        )
        log_probs[unresolved] += np.log10(
            np.divide(
                adjusted_count, total, out=np.ones(len(adjusted_count)), where=total > 0
            )
        )
        unresolved = unresolved[count == 0]
        excluded_distinct = n_distinct[count == 0]
        if depth:
            # Any byte that follows a node also follows its parent, so this covers all exclusions so far.
            seen_ngrams = level.counts.index.to_numpy()
            parent_counts = pd.Series(
                _at(levels[depth - 1].counts, _last_bytes(seen_ngrams, depth))
            )
            excluded_total = _at(
                parent_counts.groupby(seen_ngrams >> 8).sum(), suffixes[count == 0] >> 8
            )
    log_probs[unresolved] -= np.log10(256 - excluded_distinct)
    return log_probs


@dataclass(frozen=True)
class PpmModel:
    """Materialised ``(key, n)`` corpus counts for packed byte n-grams, and for word hashes and end-of-text markers."""

    order: int
    grams: DataFrame
    words: DataFrame


def train_ppm_model(docs: DataFrame, order: int = MAX_ORDER) -> PpmModel:
    """Train on the full text of every row, including duplicates. Null text is treated as empty.

    If there are no rows, every byte has probability 1/256.
    """
    if not _SHARD_DEPTH <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from {_SHARD_DEPTH} to {MAX_ORDER}.")
    ngram_counts = materialise(_count_keys(docs, partial(_byte_ngrams, order=order)))
    return PpmModel(order, ngram_counts, materialise(_count_keys(docs, _word_keys)))


def _build_code_length_table(model: PpmModel, docs: DataFrame) -> WeightTable:
    """Build a log10 probability table for the distinct n-grams in ``docs``, so each is scored only once."""
    order = model.order
    top_counts = (
        model.grams.groupBy(expr(f"key % {256**_SHARD_DEPTH} AS key"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    shared_levels = [
        _TrieLevel.of(
            pd.Series(top_counts["n"].to_numpy(), top_counts["key"].to_numpy()), depth
        )
        for depth in range(_SHARD_DEPTH)
    ]

    def score_shards(table: pa.Table) -> pa.RecordBatch:
        ngrams, train_counts, query_counts = (
            table[name].to_numpy() for name in ("key", "n", "uses")
        )
        counts = pd.Series(train_counts, ngrams)[train_counts > 0]
        levels = [
            *shared_levels,
            *(_TrieLevel.of(counts, depth) for depth in range(_SHARD_DEPTH, order + 1)),
        ]
        query_ngrams = ngrams[query_counts > 0]
        columns = [
            query_ngrams * _HASH_MULTIPLIER,
            _log_probabilities(levels, query_ngrams),
            query_counts[query_counts > 0],
        ]
        return pa.record_batch(columns, ["key", "weight", "uses"])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            shards = batch["shard"].to_numpy()
            last_shard_start = np.searchsorted(shards, shards[-1])
            if last_shard_start:
                yield score_shards(
                    pa.Table.from_batches([*pending_batches, batch[:last_shard_start]])
                )
                pending_batches = []
            pending_batches.append(batch[last_shard_start:])
        if pending_batches:
            yield score_shards(pa.Table.from_batches(pending_batches))

    query_ngrams = _count_keys(docs, partial(_byte_ngrams, order=order)).selectExpr(
        "key", "0L AS n", "n AS uses"
    )
    combined = query_ngrams.union(model.grams.selectExpr("key", "n", "0L"))
    sharded = combined.selectExpr("*", f"key DIV 256 % {256**_SHARD_DEPTH} AS shard")
    sorted_by_shard = sharded.repartition("shard").sortWithinPartitions("shard")
    scored = sorted_by_shard.mapInArrow(
        score_partition, "key bigint, weight double, uses bigint"
    )
    return WeightTable(materialise(scored), partial(_ngram_keys, order=order))


def score_documents(
    docs: DataFrame, model: PpmModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score the full text of every row, including duplicates. For null text, only the end-of-text marker is scored.

    Returns ``doc_id``, any ``keep`` columns not overwritten by a result column, and:

    - ``score``: the text's log10 probability under PPM, and ``bits_per_byte``, including the end-of-text marker;
    - ``n_tokens``: the number of words split on ASCII whitespace, plus the end-of-text marker;
      ``n_known`` of them occur among the ``train_tokens`` tokens of the training corpus;
    - ``base_score``: the text's log10 probability under an add-one smoothed unigram model of that corpus.
    """
    train_tokens, vocab_size = model.words.selectExpr(
        "zeroifnull(sum(n))", "count(*)"
    ).first()
    words = WeightTable(
        model.words.selectExpr("key", "log10(n + 1) AS weight", "n AS uses"), _word_keys
    )
    return with_passthrough_columns(
        sum_weights(
            docs,
            ["doc_id", *keep],
            words=words,
            bytes=_build_code_length_table(model, docs),
        ),
        col("words.keys").alias("n_tokens"),
        col("words.found").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("words.total")
            - col("words.keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        col("bytes.total").alias("score"),
        (-col("bytes.total") * math.log2(10) / col("bytes.keys")).alias(
            "bits_per_byte"
        ),
    )
