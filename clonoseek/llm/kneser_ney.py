"""A sharded word-level language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A text's log probability is the unknown-word log probability per token, plus one weight per n-gram.
That weight combines the n-gram's log gain over backing off with its log backoff weight as the next
word's context. Lookups are therefore independent, and model shards can serve them in any order.

N-grams are sharded by their last two words, so one lookup per token covers every order above
unigrams. A fixed number of the most frequent words are encoded by rank and broadcast with their
weights. All other words are identified by hash and are also looked up in the shards. The texts
being scored are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, exp, expr, lit, monotonically_increasing_id

from clonoseek.llm import shards
from clonoseek.llm.lookups import BloomFilter, split_by_frequency
from clonoseek.llm.shards import (
    BLOCK_SCHEMA,
    Rows,
    rebatch_rows,
    keys_of,
    opened,
    partition_into_blocks,
    iter_shard_blocks,
    map_shards,
    read_shard_rows,
    take_rows,
)
from clonoseek.llm.texts import (
    Characters,
    carried,
    segment_sums,
    text_chunks,
    to_utf8,
    with_passthrough_columns,
    ngram_columns,
    tokenize_with_punctuation,
)
from clonoseek.operators.ordering import union_all
from clonoseek.session import short_lived_broadcast
from clonoseek.workspace import (
    ScratchPartition,
    materialise,
    short_lived,
    short_lived_piles,
)

# Minimum input bytes per scoring pass. Only one pass's lookup requests are on disk at a time.
MIN_BYTES_PER_TURN = 2**24
_MAX_SCORING_PASSES = 6

# To mitigate skew, a shard with more than this many lookups per row is replicated across tasks.
_LOOKUPS_PER_ROW = 4
_LOOKUP_BATCH_SIZE = 2**21
_COUNT_BATCH_SIZE = 2**20

# Arbitrary hashes for the start-of-text and end-of-text markers.
_START = 0x2545F4914F6CDD1D
_END = 0x5851F42D4C957F2D
_UNKNOWN_ID = -1
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def _words(width: int) -> list[str]:
    """Return the word column names of an n-gram, numbered backwards so that ``w0`` is the last word."""
    return [f"w{position}" for position in reversed(range(width))]


def _marked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes with start and end markers around each text, and the text offsets."""
    tokens = tokenize_with_punctuation(Characters(texts))
    padded = np.insert(
        tokens.hashes,
        np.repeat(tokens.bounds, 2)[1:-1],
        np.tile([_START, _END], len(texts)),
    )
    return padded, tokens.bounds + 2 * np.arange(len(tokens.bounds))


class _Vocabulary(NamedTuple):
    """Hashes of the frequent words in descending frequency order, and a Bloom filter of the remaining words."""

    frequent: pd.Index
    rare: BloomFilter

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to word IDs: the rank if frequent, the hash if rare, otherwise ``_UNKNOWN_ID``."""
        ids = self.frequent.get_indexer(hashes)
        unranked = hashes[ids < 0]
        ids[ids < 0] = np.where(self.rare.may_hold(unranked), unranked, _UNKNOWN_ID)
        return ids

    def is_rank(self, ids: np.ndarray) -> np.ndarray:
        return (ids >= 0) & (ids < len(self.frequent))

    def grams(self, texts: list[bytes], order: int) -> tuple[Rows, np.ndarray]:
        """Return the n-gram ending at each token, including both markers, and the text offsets."""
        hashes, bounds = _marked(texts)
        ids = self.ids(hashes)
        return (
            dict(zip(_words(order), ngram_columns(ids, bounds, order, ids[0]))),
            bounds,
        )


def _build_vocabulary(texts: DataFrame) -> tuple[_Vocabulary, int]:
    """Return the corpus vocabulary and the total token count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in text_chunks(batches):
            yield pa.record_batch(
                list(np.unique(_marked(chunk)[0], return_counts=True)), ["key", "uses"]
            )

    counts = (
        texts.mapInArrow(count_tokens, "key bigint, uses bigint")
        .groupBy("key")
        .agg(expr("sum(uses) AS uses"))
    )
    with short_lived(counts) as word_counts:
        frequent, _, rare = split_by_frequency(word_counts)
        ranked = frequent.toArrow().sort_by(
            [("uses", "descending"), ("key", "ascending")]
        )
        token_count = word_counts.selectExpr("zeroifnull(sum(uses))").first()[0]
    return _Vocabulary(pd.Index(ranked["key"].to_numpy()), rare), token_count


def _total_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("zeroifnull(sum(length(text)))").first()[0]


def _factorise_rows(rows: Rows, names: Sequence[str]) -> tuple[Rows, np.ndarray]:
    """Return the distinct combinations of the named columns, and each row's group ID."""
    group_ids, keys = pd.factorize(keys_of(rows, names))
    unique_indices = np.empty(len(keys), np.intp)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return {name: rows[name][unique_indices] for name in names}, group_ids


def _count_by_suffix(grams: Rows, width: int) -> Rows:
    """Group n-grams by their last ``width`` words, summing ``n`` if present and counting rows otherwise."""
    suffixes, group_ids = _factorise_rows(grams, _words(width))
    suffixes["n"] = np.bincount(group_ids, grams.get("n")).astype(np.int64)
    # Sorting creates runs of the same word, which compress much better in a block.
    return take_rows(
        suffixes, np.argsort(suffixes["w1"].astype(np.uint16), kind="stable")
    )


def _count_levels(home: pa.Table, order: int, count: int) -> Iterator[pa.RecordBatch]:
    """Count a shard's n-grams at each width. Repartition bigrams by last word and longer n-grams by context."""
    grams = {}
    # Common n-grams arrive from every task, so aggregate incrementally as blocks are deserialised.
    for batch in rebatch_rows(iter_shard_blocks(home, order), _COUNT_BATCH_SIZE):
        grams = _count_by_suffix(
            shards.concat_rows([grams, batch]) if grams else batch, order
        )
        batch.clear()
    for width in range(order, 2, -1):
        yield from partition_into_blocks(grams, _words(width)[:-1], count, width)
        # Lower orders use continuation counts: the number of distinct preceding words.
        del grams["n"]
        grams = _count_by_suffix(grams, width - 1)
    yield from partition_into_blocks(grams, _words(1), count, 2)


def _count_words(shard: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """Compute unigram continuation counts, attach them to the bigrams and repartition the bigrams by context."""
    bigrams = read_shard_rows(shard, 2)
    unigrams, group_ids = _factorise_rows(bigrams, _words(1))
    unigrams["n"] = np.bincount(group_ids)
    yield from partition_into_blocks(unigrams, _words(1), count, 1)
    yield from partition_into_blocks(
        bigrams | {"last_n": unigrams["n"][group_ids]}, _words(2)[:-1], count, 2
    )


def _counts_of_counts(ngram_counts: DataFrame, order: int) -> np.ndarray:
    """Return a histogram of n-gram counts for each width. The last bucket holds counts of 5 or more."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, block in zip(batch["part"].to_pylist(), batch["parcel"]):
                freqs = np.bincount(np.minimum(opened(block)["n"], 5))
                yield pa.record_batch(
                    {
                        "width": np.full(len(freqs), width),
                        "n": np.arange(len(freqs)),
                        "grams": freqs,
                    }
                )

    totals = (
        ngram_counts.mapInArrow(
            build_histograms, "width bigint, n bigint, grams bigint"
        )
        .groupBy("width", "n")
        .sum("grams")
    )
    histogram = np.zeros((order + 1, 6), np.int64)
    for width, n, frequency in totals.collect():
        histogram[width, n] = frequency
    return histogram


def _compute_discounts(counts: np.ndarray, having: np.ndarray) -> np.ndarray:
    """Return the discount for each of ``counts``, given the counts of counts ``having`` for that width."""
    discounts = _DEFAULT_DISCOUNTS
    if having[1:5].all():
        base = having[1] / (having[1] + 2 * having[2])
        estimates = [n - (n + 1) * base * having[n + 1] / having[n] for n in (1, 2, 3)]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.take(discounts, np.minimum(counts, 3) - 1)


def _unknown_probability(having: np.ndarray) -> float:
    """Return the mass reserved by unigram discounting, split evenly over the vocabulary plus one unknown word."""
    vocab_size = having[1].sum()
    total = having[2].sum()
    return (
        having[1, 1:]
        @ _compute_discounts(np.arange(1, 6), having[1])
        / total
        / (vocab_size + 1)
        if vocab_size
        else 1.0
    )


def _apply_discounts(
    shard: pa.Table, having: np.ndarray, min_longest_count: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Discount a shard's n-gram counts per context, then route the n-grams and contexts to their model shards.

    An n-gram's ``part`` is its width, and its probability is ``(kept + freed * below) / total``, where
    ``below`` is its suffix's probability. Unigrams and contexts carry a ``weight``, with the negated width as ``part``.
    """
    order = len(having) - 1
    unknown_prob = _unknown_probability(having)

    def discounted_prob(counts: np.ndarray) -> np.ndarray:
        return (counts - _compute_discounts(counts, having[1])) / having[2].sum()

    if unigrams := read_shard_rows(shard, 1):
        yield from partition_into_blocks(
            {
                "w0": unigrams["w0"],
                "weight": np.log1p(discounted_prob(unigrams["n"]) / unknown_prob),
            },
            ["w0"],
            count,
            -1,
        )
    for width in range(2, order + 1):
        if not (grams := read_shard_rows(shard, width)):
            continue
        # Sort by context for much better compression.
        grams = take_rows(
            grams, np.lexsort([grams[name] for name in _words(width)[:-1]])
        )
        contexts, context_ids = _factorise_rows(grams, _words(width)[:-1])
        counts = grams.pop("n")
        discounts = _compute_discounts(counts, having[width])
        if width == order:
            discounts = np.where(counts < min_longest_count, counts, discounts)
        backoff_mass = np.bincount(context_ids, discounts)
        total = np.bincount(context_ids, counts)
        contexts = dict(
            zip(_words(width - 1), contexts.values()),
            weight=np.log(backoff_mass / total),
        )
        yield from partition_into_blocks(
            contexts, _words(width - 1)[-2:], count, 1 - width
        )

        grams |= {"kept": counts - discounts, "freed": backoff_mass[context_ids]}
        if width < order:
            grams["total"] = total[context_ids]
        if width == 2:
            grams["below"] = discounted_prob(grams.pop("last_n")) + unknown_prob
        grams = take_rows(grams, counts > discounts)
        yield from partition_into_blocks(grams, _words(2), count, width)


def _with_contexts(home: pa.Table, width: int) -> Rows:
    """Outer-join a shard's n-grams of one width with their backoff ``weight``. Context-only rows get ``kept`` = 0."""
    if not (
        sides := [
            rows for part in (width, -width) if (rows := read_shard_rows(home, part))
        ]
    ):
        return {}
    join_keys = _words(width)
    left_size = len(sides[0]["w0"])
    grams, group_ids = _factorise_rows(
        shards.concat_rows(
            [{name: side.pop(name) for name in join_keys} for side in sides]
        ),
        join_keys,
    )
    defaults = {"weight": 0.0, "kept": 0.0, "freed": 1.0, "total": 1.0} | (
        {"below": 1.0} if width == 2 else {}
    )
    grams |= {
        name: np.full(len(grams["w0"]), value) for name, value in defaults.items()
    }
    for side, indices in zip(sides, np.split(group_ids, [left_size])):
        for name, column in side.items():
            grams[name][indices] = column
    return grams


def _compact_shard(home: pa.Table, order: int) -> Iterator[pa.RecordBatch]:
    """Compact a model shard into one block per width.

    Each row stores one word and a parent ID for the rest: a bigram's first word, or the index of a longer
    n-gram's suffix in the previous block. Rows are sorted by parent ID, which is delta-encoded as ``step``.
    """
    shard = home["shard"][0].as_py()
    suffix_index = None
    if unigram_weights := read_shard_rows(home, -1):
        unigrams, group_ids = _factorise_rows(unigram_weights, _words(1))
        yield from shards.to_block_batches(
            [
                (
                    shard,
                    unigrams
                    | {"weight": np.bincount(group_ids, unigram_weights["weight"])},
                )
            ],
            1,
        )
    for width in range(2, order + 1):
        if not (
            grams := (
                _with_contexts(home, width)
                if width < order
                else read_shard_rows(home, width)
            )
        ):
            return
        keys, suffix_cols = keys_of(grams, _words(width)), _words(width - 1)
        if width == 2:
            parent_ids = grams.pop("w1")
        else:
            parent_ids = suffix_index.get_indexer(
                keys_of({name: grams.pop(name) for name in suffix_cols}, suffix_cols)
            )
        sort_indices = np.argsort(parent_ids, kind="stable")
        suffix_index, grams = pd.Index(keys[sort_indices]), take_rows(
            grams, sort_indices
        )
        yield from shards.to_block_batches(
            [(shard, grams | {"step": np.diff(parent_ids[sort_indices], prepend=0)})],
            width,
        )
        grams.clear()


def _frequent_weights(table: DataFrame, frequent_count: int) -> np.ndarray:
    """Collect the weights of the frequent words in rank order, followed by a sentinel 0."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(opened(block))
            for batch in batches
            for block in batch["parcel"]
        )

    unigrams = table.where("part = 1").mapInArrow(unpack, "w0 bigint, weight double")
    ranked = unigrams.where(f"w0 >= 0 AND w0 < {frequent_count}").toArrow()
    return np.bincount(
        ranked["w0"].to_numpy(), ranked["weight"].to_numpy(), frequent_count + 1
    ).astype(np.float64)


@dataclass(frozen=True)
class KneserNeyModel:
    """Materialised blocks of all n-grams up to ``order``, plus the vocabulary and unigram weights to broadcast.

    Blocks are partitioned by ``pile`` (shard modulo ``pass_count``). Each partition is stored and read separately.
    """

    order: int
    table: DataFrame
    shard_count: int
    pass_count: int
    vocabulary: _Vocabulary
    frequent_weights: np.ndarray
    unknown_log_probability: float
    training_bytes: int


def train_kneser_ney(
    texts: DataFrame, order: int = 3, min_longest_count: int = 1
) -> KneserNeyModel:
    """Train a model on all rows of ``texts``. Tokens are case-sensitive words and runs of punctuation.

    Nothing is pruned by default. Highest-order n-grams with fewer than ``min_longest_count`` occurrences are
    pruned and their counts go to the backoff mass. With empty input, every token is unknown and has probability 1.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = texts.sparkSession
    rows_per_shard = shards.ROWS_PER_SHARD

    with shards.eager_shuffle_cleanup(spark), ExitStack() as stack:

        def write_partitions(
            table: DataFrame, partition_expr: str, partition_count: int
        ) -> list[ScratchPartition]:
            return stack.enter_context(
                short_lived_piles(
                    table,
                    expr(partition_expr),
                    partition_count,
                    **shards.PARQUET_OPTIONS,
                )
            )

        with short_lived(texts.select(to_utf8())) as corpus:
            (vocabulary, token_count), training_bytes = _build_vocabulary(
                corpus
            ), _total_bytes(corpus)
            vocab_broadcast = stack.enter_context(
                short_lived_broadcast(spark, vocabulary)
            )
            shard_count = max(
                math.ceil(token_count / rows_per_shard),
                spark.sparkContext.defaultParallelism,
            )
            pass_count = shards.pass_count(spark, shard_count)
            pass_expr = f"shard % {pass_count}"

            def extract_ngrams(chunk: list[bytes]) -> Rows:
                grams, bounds = vocab_broadcast.value.grams(chunk, order)
                return {
                    name: np.delete(column, bounds[:-1])
                    for name, column in grams.items()
                }

            def count_highest_order(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for grams in rebatch_rows(
                    (extract_ngrams(chunk) for _, chunk in text_chunks(batches)),
                    rows_per_shard,
                ):
                    yield from partition_into_blocks(
                        _count_by_suffix(grams, order), _words(2), shard_count, order
                    )
                    grams.clear()

            partial_counts = corpus.mapInArrow(count_highest_order, BLOCK_SCHEMA)
            ngram_counts = map_shards(
                partial_counts, partial(_count_levels, order=order, count=shard_count)
            )
            *higher_orders, bigrams = write_partitions(
                ngram_counts, f"if(part > 2, {pass_expr}, {pass_count})", pass_count + 1
            )
        lower_orders = write_partitions(
            map_shards(bigrams.rows, partial(_count_words, count=shard_count)),
            pass_expr,
            pass_count,
        )
        bigrams.remove()
        counts_of_counts = _counts_of_counts(
            union_all([partition.rows for partition in higher_orders + lower_orders]),
            order,
        )
        discount = partial(
            _apply_discounts,
            having=counts_of_counts,
            min_longest_count=min_longest_count,
            count=shard_count,
        )
        discounted = [
            write_partitions(map_shards(blocks, discount), pass_expr, pass_count)
            for blocks in shards.consume_partitions(higher_orders, lower_orders)
        ]
        compact = partial(_compact_shard, order=order)
        compacted = [
            materialise(map_shards(blocks, compact), **shards.PARQUET_OPTIONS)
            for blocks in shards.consume_partitions(*discounted)
        ]
    table = union_all(
        [
            blocks.withColumn("pile", lit(pass_index))
            for pass_index, blocks in enumerate(compacted)
        ]
    )
    weights = _frequent_weights(table, len(vocabulary.frequent))
    unknown_log_prob = math.log(_unknown_probability(counts_of_counts))
    return KneserNeyModel(
        order,
        table,
        shard_count,
        pass_count,
        vocabulary,
        weights,
        unknown_log_prob,
        training_bytes,
    )


def _iter_shard_weights(
    home: pa.Table, order: int
) -> Iterator[tuple[int, pd.Index, np.ndarray]]:
    """Yield ``(width, keys, weights)`` for each part of a shard. Weights end with a sentinel 0 for missing keys."""
    if unigrams := read_shard_rows(home, 1):
        yield 1, pd.Index(keys_of(unigrams, _words(1))), np.append(
            unigrams["weight"], 0.0
        )
    suffixes = {}
    for width in range(2, order + 1):
        if not (grams := read_shard_rows(home, width)):
            return
        parent_ids = np.cumsum(grams.pop("step"))
        grams |= {"w1": parent_ids} if width == 2 else take_rows(suffixes, parent_ids)
        discounted = grams.pop("kept")
        backoff = grams.pop("freed") * grams.pop("below")
        weights = np.append(
            np.log1p(discounted / backoff) + grams.pop("weight", 0.0), 0.0
        )
        if width < order:
            grams["below"], suffixes = (discounted + backoff) / grams.pop(
                "total"
            ), grams
        del parent_ids, discounted, backoff
        yield width, pd.Index(keys_of(grams, _words(width))), weights


def _scan_documents(
    docs: DataFrame, model: KneserNeyModel, vocab_broadcast: Broadcast
) -> DataFrame:
    """In one scan, emit per-document sums of frequent-word weights (``text``) and lookup request blocks (``asked``)."""
    order = model.order
    shard_count = model.shard_count
    rows_per_shard = shards.ROWS_PER_SHARD

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, weights), doc_stats = vocab_broadcast.value, []

        def process_chunk(rows: pa.RecordBatch, chunk: list[bytes]) -> Rows:
            grams, bounds = vocabulary.grams(chunk, order)
            totals = segment_sums(
                weights[np.where(vocabulary.is_rank(grams["w0"]), grams["w0"], -1)],
                bounds,
            )
            columns = [*rows.columns, np.diff(bounds) - 1, totals]
            doc_stats.append(
                pa.record_batch(
                    columns, ["carried", "row", "n_tokens", "total"]
                ).to_struct_array()
            )
            return grams | {"row": np.repeat(rows["row"].to_numpy(), np.diff(bounds))}

        for grams in rebatch_rows(
            (process_chunk(*chunk) for chunk in text_chunks(batches)), rows_per_shard
        ):
            is_known = grams["w0"] != _UNKNOWN_ID
            rare = take_rows(
                {name: grams[name] for name in ("w0", "row")},
                is_known & ~vocabulary.is_rank(grams["w0"]),
            )
            is_known &= grams["w1"] != _UNKNOWN_ID
            grams = {name: grams.pop(name)[is_known] for name in list(grams)}
            for stats in doc_stats:
                yield pa.record_batch(
                    [stats, pa.nulls(len(stats), shards.BLOCK_ARROW_TYPE)],
                    ["text", "asked"],
                )
            for requests in chain(
                partition_into_blocks(rare, _words(1), shard_count, 1),
                partition_into_blocks(grams, _words(2), shard_count, order),
            ):
                yield pa.record_batch(
                    [
                        pa.nulls(len(requests), doc_stats[0].type),
                        requests.to_struct_array(),
                    ],
                    ["text", "asked"],
                )
            doc_stats.clear()
            grams.clear()

    indexed_docs = docs.select(
        "carried", monotonically_increasing_id().alias("row"), "text"
    )
    output_exprs = (
        "struct(carried, row, 0L AS n_tokens, 0D AS total) AS text",
        f"CAST(NULL AS struct<{BLOCK_SCHEMA}>) AS asked",
    )
    return indexed_docs.mapInArrow(
        scan, indexed_docs.selectExpr(*output_exprs).schema.toNullable()
    )


def _sum_per_text(results: Rows) -> Rows:
    group_ids, row_ids = pd.factorize(results["row"])
    return {"row": row_ids, "total": np.bincount(group_ids, results["total"])}


def _sum_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum blocks of lookup results into one ``(row, answered)`` record per text."""
    sums = {"row": np.zeros(0, np.int64), "total": np.zeros(0)}
    for results in rebatch_rows(
        (opened(block) for batch in batches for block in batch["parcel"]),
        _LOOKUP_BATCH_SIZE,
    ):
        sums = _sum_per_text(
            {name: np.append(column, results[name]) for name, column in sums.items()}
        )
    yield pa.record_batch(list(sums.values()), ["row", "answered"])


def _lookup_weights(asked: DataFrame, model_shards: DataFrame, order: int) -> DataFrame:
    """Look up the requested n-grams and return each shard's ``total`` weight per text, in blocks sharded by ``row``."""
    rows_per_shard = shards.ROWS_PER_SHARD
    parallelism = asked.sparkSession.sparkContext.defaultParallelism

    def lookup_shard(requests: pa.Table, home: pa.Table) -> pa.Table:
        weight_tables = list(_iter_shard_weights(home, order))
        sums = []
        for part, widths in ((1, [1]), (order, range(2, order + 1))):
            for grams in rebatch_rows(
                iter_shard_blocks(requests, part), rows_per_shard // 8
            ):
                keys = {width: keys_of(grams, _words(width)) for width in widths}
                totals = np.zeros(len(grams["row"]))
                for width, key_index, weights in weight_tables:
                    if width in keys:
                        totals += weights[key_index.get_indexer(keys[width])]
                sums.append(_sum_per_text({"row": grams["row"], "total": totals}))
        result_batches = [
            batch
            for rows in rebatch_rows(sums, rows_per_shard)
            for batch in partition_into_blocks(rows, ["row"], parallelism, 0)
        ]
        return pa.Table.from_batches(
            result_batches, pa.schema(list(shards.BLOCK_ARROW_TYPE))
        )

    salt_count_expr = expr(
        f"ceil(sum(size) / {_LOOKUPS_PER_ROW * rows_per_shard}) AS slices"
    )
    salt_counts = broadcast(asked.groupBy("shard").agg(salt_count_expr))
    salted_requests = asked.join(salt_counts, "shard").selectExpr(
        "shard", "pmod(xxhash64(parcel), slices) slice", "part", "parcel"
    )
    replicated_shards = model_shards.join(salt_counts, "shard").selectExpr(
        "shard", "explode(sequence(0, slices - 1)) slice", "part", "parcel"
    )
    cogrouped = salted_requests.groupBy("shard", "slice").cogroup(
        replicated_shards.groupBy("shard", "slice")
    )
    return cogrouped.applyInArrow(lookup_shard, BLOCK_SCHEMA)


def _score_texts(
    docs: DataFrame, model: KneserNeyModel, vocab_broadcast: Broadcast
) -> DataFrame:
    """Score ``docs`` and materialise their ``carried``, ``n_tokens`` and ``perplexity`` columns."""
    with short_lived(
        _scan_documents(docs, model, vocab_broadcast), **shards.PARQUET_OPTIONS
    ) as scanned, ExitStack() as stack:
        doc_stats = scanned.select("text.*").dropna(subset="row")
        requests = scanned.select("asked.*")
        results = []
        for pass_index in range(model.pass_count):
            pass_requests, model_shards = requests.where(
                f"shard % {model.pass_count} = {pass_index}"
            ), model.table.where(f"pile = {pass_index}")
            results.append(
                stack.enter_context(
                    short_lived(
                        _lookup_weights(pass_requests, model_shards, model.order),
                        **shards.PARQUET_OPTIONS,
                    )
                )
            )
        lookup_totals = (
            union_all(results)
            .groupBy("shard")
            .applyInArrow(_sum_lookup_results, "row bigint, answered double")
        )
        perplexity = exp(
            expr("-(total + zeroifnull(answered)) / n_tokens")
            - model.unknown_log_probability
        )
        joined = doc_stats.join(lookup_totals.hint("merge"), "row", "left")
        return materialise(
            joined.select("carried", "n_tokens", perplexity.alias("perplexity"))
        )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each row's full text and return ``doc_id``, the ``keep`` columns, ``n_tokens`` and ``perplexity``.

    The end-of-text marker counts as a token, so a null or empty text has one token. ``docs`` is scanned
    once per scoring pass and must be deterministic.
    """
    source = docs.select(carried("doc_id", *keep), to_utf8())
    # Each pass scans the whole model, which is not worthwhile for less text than it was trained on.
    scoring_passes = min(
        _total_bytes(source) // max(MIN_BYTES_PER_TURN, model.training_bytes) + 1,
        _MAX_SCORING_PASSES,
    )
    spark = docs.sparkSession
    vocab_and_weights = (model.vocabulary, model.frequent_weights)
    with shards.eager_shuffle_cleanup(spark), short_lived_broadcast(
        spark, vocab_and_weights
    ) as vocab_broadcast:
        pass_inputs = (
            source.where(f"pmod(xxhash64(text), {scoring_passes}) = {pass_index}")
            for pass_index in range(scoring_passes)
        )
        scored = [_score_texts(texts, model, vocab_broadcast) for texts in pass_inputs]
    return with_passthrough_columns(union_all(scored), "n_tokens", "perplexity")
