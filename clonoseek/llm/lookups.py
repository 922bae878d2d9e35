"""Look up each document's hashed n-grams in tables too large to fit in a task's memory.

A bounded number of each table's most frequent keys are shipped to every task. They serve most lookups
and are the hot keys that would skew a join. The rest of the table stays partitioned and is joined,
with a Bloom filter pruning absent keys before the shuffle. Document text is never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from clonoseek.llm.texts import (
    to_list_array,
    carried,
    segment_sums,
    text_chunks,
    to_utf8,
)
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise

# 16 bytes per entry, so 8 MB per table.
MAX_FREQUENT_KEYS = 2**19
# 8 bytes per word, so 32 MB. Beyond its capacity, a filter has more false positives but no false negatives.
_MAX_FILTER_WORD_BITS = 22
_FILTER_BIT_SHIFTS = (24, 30, 36)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter that sets three bits per key in one 64-bit word, indexed by the key's high bits."""

    words: np.ndarray
    word_bits: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership, with no false negatives and a false positive rate of about 1 in 500."""
        keys, one = keys.view(np.uint64), np.uint64(1)
        words = self.words[(keys >> np.uint64(64 - self.word_bits)).view(np.int64)]
        bits = (
            words >> (keys >> np.uint64(shift) & np.uint64(63))
            for shift in _FILTER_BIT_SHIFTS
        )
        return (reduce(operator.and_, bits) & one) == one


def build_bloom_filter(keys: DataFrame, count: int) -> BloomFilter:
    """Build a Bloom filter sized for about ``count`` keys from a single column of well-mixed 64-bit hashes."""
    word_bits = min(max(count // 2, 2**12).bit_length(), _MAX_FILTER_WORD_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    by_word = keys.toDF("key").groupBy(
        shiftrightunsigned("key", 64 - word_bits).alias("word")
    )
    nonzero_words = by_word.agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    words = np.zeros(2**word_bits, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), word_bits)


def might_contain(key: Column, keys: DataFrame, count: int) -> Column:
    """Test the non-null hash ``key`` against a Bloom filter of ``keys`` (see :func:`build_bloom_filter`)."""
    bloom_filter = build_bloom_filter(keys, count)

    @arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(hashes.to_numpy()))

    return might_contain_udf(key)


@dataclass(frozen=True)
class WeightTable:
    """A materialised ``(key, weight, uses)`` table and a function that extracts keys and per-text offsets.

    ``uses`` is a key's expected lookup frequency. It determines where the lookup runs but never affects results.
    """

    weights: DataFrame
    keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class _TaskLocalTable(NamedTuple):
    """The in-memory part of a weight table: its frequent entries and a Bloom filter of its rare keys."""

    keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    frequent: pd.Index
    weights: np.ndarray
    rare: BloomFilter

    def look_up(self, texts: list[bytes]) -> pa.StructArray:
        keys, bounds = self.keys_of(texts)
        indices = self.frequent.get_indexer(keys)
        miss_positions = np.flatnonzero(indices < 0)
        candidate_positions = miss_positions[self.rare.may_hold(keys[miss_positions])]
        return pa.record_batch(
            {
                "keys": np.diff(bounds),
                "found": np.diff(bounds - np.searchsorted(miss_positions, bounds)),
                "total": segment_sums(self.weights.take(indices), bounds),
                "asked": to_list_array(
                    keys[candidate_positions],
                    np.searchsorted(candidate_positions, bounds),
                ),
            }
        ).to_struct_array()


def split_by_frequency(keys: DataFrame) -> tuple[DataFrame, DataFrame, BloomFilter]:
    """Split a materialised table with ``key`` and ``uses`` into frequent rows, rare rows and a rare-key Bloom filter."""
    tier = expr("floor(4 * log2(greatest(uses, 1)))")
    tier_counts = sorted(keys.groupBy(tier).count().collect())
    capacity = MAX_FREQUENT_KEYS
    while tier_counts and tier_counts[-1][1] <= capacity:
        capacity -= tier_counts.pop()[1]
    is_rare = tier <= (tier_counts[-1][0] if tier_counts else -1)
    rare = keys.where(is_rare)
    return (
        keys.where(~is_rare),
        rare,
        build_bloom_filter(rare.select("key"), sum(count for _, count in tier_counts)),
    )


def _split(table: WeightTable) -> tuple[_TaskLocalTable, DataFrame]:
    """Split a weight table into a task-local lookup table and a DataFrame of rare keys."""
    frequent, rare, rare_filter = split_by_frequency(table.weights)
    frequent = frequent.select("key", "weight").toArrow()
    rare = rare.select("key", "weight")
    # Missing keys get index -1, which maps to the appended weight of 0.
    weights = np.append(frequent["weight"].to_numpy(), 0.0)
    return (
        _TaskLocalTable(
            table.keys_of, pd.Index(frequent["key"].to_numpy()), weights, rare_filter
        ),
        rare,
    )


def sum_weights(
    docs: DataFrame, keep: Sequence[str], **tables: WeightTable
) -> DataFrame:
    """Return one row per row of ``docs``, with the ``keep`` columns in ``carried`` and one struct per table.

    Each struct holds the text's key count (``keys``), the number of matches (``found``) and the sum of
    their weights (``total``). The texts are scanned once.
    """
    local_tables, rare_tables = zip(*map(_split, tables.values()))
    column_names = ["carried", *tables]

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            yield pa.record_batch(
                [rows["carried"], *(table.look_up(texts) for table in local_tables)],
                column_names,
            )

    source = docs.select(carried(*keep), to_utf8())
    null_struct = lit(None).cast(
        "struct<keys: bigint, found: bigint, total: double, asked: array<bigint>>"
    )
    schema = source.select("carried", *map(null_struct.alias, tables)).schema
    local_sums = result = materialise(
        source.mapInArrow(look_up_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    for name, rare_table in zip(tables, rare_tables):
        candidate_keys = local_sums.selectExpr("row", f"explode({name}.asked) AS key")
        matches_by_row = salted_join(
            candidate_keys, rare_table, ["key"], distinct_by=["row"]
        ).groupBy("row")
        merged_fields = f"{name}.keys keys, {name}.found + zeroifnull(found) found, {name}.total + zeroifnull(total) total"
        result = (
            result.join(
                matches_by_row.agg(
                    expr("count(*) AS found"), expr("sum(weight) AS total")
                ),
                "row",
                "left",
            )
            .withColumn(name, expr(f"struct({merged_fields})"))
            .drop("found", "total")
        )
    return result.drop("row")
