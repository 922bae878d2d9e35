"""Find test items that have leaked into training text, verbatim or edited.

An item's seeds are its word n-grams that are unlikely to occur by chance. Passages around seed matches
are joined to items on the seed, and each candidate pair is scored by local alignment, which tolerates
word substitutions, insertions and deletions. Case and punctuation are ignored.

Rarity is estimated from corpus unigram counts. Counting the n-grams directly would be misleading,
because a heavily leaked item would have no rare n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    nth_value,
    when,
    zeroifnull,
)

from clonoseek.llm.alignment import GAP, MATCH, align
from clonoseek.llm.lookups import BloomFilter, build_bloom_filter
from clonoseek.llm.texts import (
    Characters,
    to_list_array,
    carried,
    gram_keys,
    map_texts,
    tokenize_words,
    text_chunks,
    to_utf8,
    with_passthrough_columns,
    with_fields,
    ngram_columns,
)
from clonoseek.operators.skew import salted_join, repartition_for_fanout
from clonoseek.workspace import materialise, materialise_and_count

# Smoothing term added to the corpus size, so that words in a tiny corpus are not all treated as frequent.
_PRIOR_WORDS = 100_000


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words that is in the rarer half of its item's n-grams or has
    an expected rate below ``max_seed_rate`` per word, regardless of how many items share it. A passage
    is aligned with an item if it contains ``min_seeds`` of the item's seeds, or all of them if fewer.

    A matched word scores 1; a substitution, insertion or deletion costs 0.5. A leak must score
    ``min_share`` of the item's word count, and at least ``min_words`` (or the full length of a shorter
    item). The threshold is capped at ``enough_words``, so long excerpts of longer items also count.

    An item's frame is boilerplate, such as an instruction or reading passage, shared by at least
    ``min_frame_items`` distinct items and accompanied by at least ``min_words`` less widely shared words.
    Template variants differ by fewer words, so their shared text is not a frame. The rarer half of the
    n-grams is selected separately for frame and non-frame text. An alignment supported only by frame
    seeds must score ``min_frame_share`` of the item or ``enough_frame_words``, so a short instruction
    alone does not count as a leak, but a reading passage does.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    min_seeds: int = 2
    min_share: float = 0.4
    min_words: int = 7
    enough_words: int = 13
    min_frame_items: int = 9
    min_frame_share: float = 2 / 3
    enough_frame_words: int = 26

    def min_score(self, item_length: int, frame_only: bool = False) -> float:
        """Return the minimum alignment score for a leak of an item with ``item_length`` words."""
        threshold = min(
            max(self.min_share * item_length, self.min_words),
            self.enough_words,
            item_length,
        )
        if frame_only:
            threshold = max(
                threshold,
                min(self.min_frame_share * item_length, self.enough_frame_words),
            )
        return MATCH * threshold


DEFAULT_RULE = LeakRule()


def _count_words(
    docs_df: DataFrame, word_filter: BloomFilter
) -> tuple[DataFrame, float]:
    """Return ``(word, n)`` corpus counts for words that pass ``word_filter``, and the log of the corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            hashes = tokenize_words(Characters(texts)).hashes
            words, counts = pc.value_counts(
                hashes[word_filter.may_hold(hashes)]
            ).flatten()
            yield pa.record_batch({"word": words, "n": counts})
            yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(hashes)]})

    partial_counts_df = docs_df.select(to_utf8()).mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    counts_df = materialise(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    return counts_df, math.log(
        counts_df.filter("word IS NULL").selectExpr("zeroifnull(sum(n))").first()[0]
        + _PRIOR_WORDS
    )


def _select_seeds(
    docs_df: DataFrame, unique_items_df: DataFrame, word_count: int, rule: LeakRule
) -> DataFrame:
    """Return ``(seed, wording, in_frame, needed)``: each distinct item text's seeds and required match count."""
    counts_df, log_size = _count_words(
        docs_df,
        build_bloom_filter(unique_items_df.select(explode("words")), word_count),
    )
    words_df = unique_items_df.selectExpr(
        "wording", "posexplode(arrays_zip(words, grams)) AS (place, at)"
    )
    words_df = words_df.selectExpr(
        "wording", "place", "at.words AS word", "at.grams AS seed"
    )
    item_window = Window.partitionBy("wording")
    ngram_window = item_window.orderBy("place").rowsBetween(1 - rule.seed_words, 0)
    log_rate = F.sum(log1p(zeroifnull("n")) - log_size).over(ngram_window)
    ngrams_df = materialise(
        salted_join(words_df, counts_df, ["word"], "left").select(
            "wording", "place", "seed", log_rate.alias("log_rate")
        )
    )
    item_freq_df = ngrams_df.groupBy("seed").agg(
        count_distinct("wording").alias("count")
    )
    is_full_ngram = col("place") >= rule.seed_words - 1
    # A word's item frequency is the maximum over the n-grams that cover it.
    word_item_freq = F.max(when(is_full_ngram, col("count"))).over(
        ngram_window.rowsBetween(0, rule.seed_words - 1)
    )
    freq_window = item_window.orderBy("word_sharing").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baseline_freq = nth_value("word_sharing", max(rule.min_words, 1)).over(freq_window)
    in_frame = (col("count") >= rule.min_frame_items) & (
        col("count") > baseline_freq
    ).eqNullSafe(True)
    required_seeds = least(
        count_if(~col("in_frame")).over(item_window), lit(rule.min_seeds)
    )
    return (
        salted_join(ngrams_df, item_freq_df, ["seed"], row_counts=item_freq_df)
        .withColumn("word_sharing", word_item_freq)
        .withColumn("in_frame", in_frame)
        .filter(is_full_ngram)
        .groupBy("wording", "seed", "in_frame")
        .agg(expr("min(log_rate) AS log_rate"))
        .withColumn(
            "commoner_than",
            expr(
                "percent_rank() OVER (PARTITION BY wording, in_frame ORDER BY log_rate)"
            ),
        )
        .filter(
            (col("commoner_than") <= 0.5)
            | (col("log_rate") < math.log(rule.max_seed_rate))
        )
        .select("seed", "wording", "in_frame", required_seeds.alias("needed"))
    )


def _extract_passages(
    source_df: DataFrame, seed_filter: BloomFilter, seed_words: int, context_words: int
) -> DataFrame:
    """Return ``(carried, offset, text, seeds)`` for text spans within ``context_words`` words of a seed match."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            characters = Characters(texts)
            words = tokenize_words(characters)
            ngrams = gram_keys(ngram_columns(words.hashes, words.bounds, seed_words, 0))
            hits = np.flatnonzero(seed_filter.may_hold(ngrams))
            if not len(hits):
                continue
            hit_doc_idx = np.searchsorted(words.bounds, hits, "right") - 1
            is_new_passage = (np.diff(hit_doc_idx) > 0) | (
                np.diff(hits) > 2 * context_words
            )
            bounds = np.concatenate(
                [[0], np.flatnonzero(is_new_passage) + 1, [len(hits)]]
            )
            doc_idx = hit_doc_idx[bounds[:-1]]
            starts = words.starts[
                np.maximum(hits[bounds[:-1]] - context_words, words.bounds[doc_idx])
            ]
            ends = words.ends[
                np.minimum(
                    hits[bounds[1:] - 1] + context_words, words.bounds[doc_idx + 1] - 1
                )
            ]
            yield pa.record_batch(
                {
                    "carried": batch["carried"].take(doc_idx),
                    "offset": starts - characters.bounds[doc_idx],
                    "text": [
                        characters.text[start:end].encode()
                        for start, end in zip(starts, ends)
                    ],
                    "seeds": to_list_array(ngrams[hits], bounds),
                }
            )

    schema_df = source_df.selectExpr(
        "carried", "bigint(NULL) offset", "text", "CAST(NULL AS array<bigint>) seeds"
    )
    return source_df.mapInArrow(extract_partition, schema_df.schema)


def _align_pairs(pairs_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Align passage-item pairs and return ``(carried, wording, score, start, end)`` for those that are leaks."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            characters = Characters(texts)
            words = tokenize_words(characters)
            frame_only = batch["frame_only"].to_pylist()
            leaks = []
            for row, (item, (first, stop)) in enumerate(
                zip(batch["words"].to_numpy(False), pairwise(words.bounds))
            ):
                if alignment := align(
                    item,
                    words.hashes[first:stop],
                    rule.min_score(len(item), frame_only[row]),
                ):
                    raw_score, start, end = alignment
                    leaks.append(
                        (
                            row,
                            raw_score / MATCH / len(item),
                            first + start,
                            first + end - 1,
                        )
                    )
            if leaks:
                row_indices, scores, first_words, last_words = map(
                    np.array, zip(*leaks)
                )
                char_shift = (
                    batch["offset"].to_numpy()[row_indices]
                    - characters.bounds[row_indices]
                )
                yield pa.record_batch(
                    {
                        "carried": batch["carried"].take(row_indices),
                        "wording": batch["wording"].take(row_indices),
                        "score": scores,
                        "start": words.starts[first_words] + char_shift,
                        "end": words.ends[last_words] + char_shift,
                    }
                )

    schema_df = pairs_df.selectExpr(
        "carried",
        "wording",
        "double(NULL) score",
        "bigint(NULL) start",
        "bigint(NULL) end",
    )
    return pairs_df.select(
        "carried", "wording", "words", "frame_only", "offset", "text"
    ).mapInArrow(score_partition, schema_df.schema)


def _find_best_alignments(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule, keep: Sequence[str]
) -> DataFrame:
    """Return ``(carried, item_id, score, start, end)`` for the best alignment of each passage-item pair."""

    def extract_features(texts: list[bytes]) -> dict:
        words = tokenize_words(Characters(texts))
        ngrams = gram_keys(
            ngram_columns(words.hashes, words.bounds, rule.seed_words, 0)
        )
        return {
            "words": to_list_array(words.hashes, words.bounds),
            "grams": to_list_array(ngrams, words.bounds),
        }

    item_stats = Observation()
    metrics = expr("zeroifnull(sum(size(words))) AS words"), expr(
        "zeroifnull(max(size(words))) AS longest"
    )
    items_df = materialise(
        with_fields(
            items_df.select("item_id", "text"),
            map_texts(extract_features, "words array<bigint>, grams array<bigint>"),
        )
        .selectExpr("item_id", "words", "grams", "xxhash64(words) AS wording")
        .observe(item_stats, *metrics)
    )
    unique_items_df = items_df.drop("item_id").distinct()
    seeds_df, seed_count = materialise_and_count(
        _select_seeds(docs_df, unique_items_df, item_stats.get["words"], rule)
    )

    # Upper bound on the length, in words, of an alignment with a positive score.
    max_span = item_stats.get["longest"] * (1 - MATCH // GAP)
    source_df = docs_df.select(carried("doc_id", *keep), to_utf8())
    passages_df = _extract_passages(
        source_df,
        build_bloom_filter(seeds_df.select("seed"), 16 * seed_count),
        rule.seed_words,
        max_span,
    )
    passages_df = materialise(
        passages_df.withColumn("passage", monotonically_increasing_id())
    )
    passage_seeds_df = passages_df.selectExpr(
        "passage", "explode(array_distinct(seeds)) AS seed"
    )
    candidates_df = materialise(
        salted_join(passage_seeds_df, seeds_df, ["seed"], many_to_many=True)
        .groupBy("passage", "wording", "needed")
        .agg(
            expr("count(*) AS count"),
            expr("count_if(NOT in_frame) < needed AS frame_only"),
        )
        .filter("count >= needed")
        .select("passage", "wording", "frame_only")
    )
    pairs_df = salted_join(candidates_df, unique_items_df.drop("grams"), ["wording"])
    leaks_df = materialise(
        _align_pairs(
            repartition_for_fanout(pairs_df.join(passages_df.drop("seeds"), "passage")),
            rule,
        )
    )
    return salted_join(
        leaks_df, items_df.select("wording", "item_id").distinct(), ["wording"]
    ).drop("wording")


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = DEFAULT_RULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find occurrences of the ``(item_id, text)`` test items in the full text of each document.

    Returns ``doc_id``, the ``keep`` columns not overwritten by result columns, ``item_id``, ``score``
    (1 for a verbatim copy), and the 0-based character span ``start:end``. For nearby copies of an item,
    only the best is reported, with ties going to the first. Null or empty texts and items shorter than
    a seed never match. Items with identical words are all reported, duplicate rows are counted once,
    and null ids are treated as regular values.
    """
    return with_passthrough_columns(
        _find_best_alignments(docs_df, items_df, rule, keep).distinct(),
        "item_id",
        "score",
        "start",
        "end",
    )


def mark_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = DEFAULT_RULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``keep`` columns with a ``contaminated`` flag and its best match.

    The best match is the highest-scoring ``find_leaks`` row, with ties broken by lowest item id, then
    start. Clean documents get a score of 0 and nulls in the other match columns. Rows with the same
    ``doc_id`` and ``keep`` values get the same result.
    """
    best_match = expr(
        "min(struct(-score AS order, item_id, start, end, score)) AS best"
    )
    best_matches_df = (
        _find_best_alignments(docs_df, items_df, rule, keep)
        .groupBy("carried")
        .agg(best_match)
    )
    return with_passthrough_columns(
        docs_df.select(carried("doc_id", *keep)).join(
            best_matches_df, "carried", "left"
        ),
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("best.score").alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )
