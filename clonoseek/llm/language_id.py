"""Language identification using one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. The prediction is
rejected if the text fits that language worse than nearly all held-out calibration texts fit theirs.
Case, digits and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from clonoseek.llm.sampling import sample_per_class
from clonoseek.llm.texts import (
    Characters,
    to_list_array,
    gram_keys,
    is_letter,
    offsets,
    map_texts,
    segment_ids,
    segment_sums,
    text_chunks,
    to_utf8,
    with_fields,
    ngram_columns,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_UNSEEN_CHARACTER_PROBABILITY = 2.0**-16
_CALIBRATION_SHARE = 0.25
# Text length, in characters, at which sampling noise affects entropy as much as topic and style do.
_NOISY_LENGTH = 64
# A text within this many bits per character of its language's baseline entropy is never rejected.
_MIN_MISFIT_LIMIT = 1.0


class _SortedHashIndex(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class _NgramLevel(NamedTuple):
    """One order of a model: P(c | context) = discounted(context c) + left_over(context) P(c | shorter context)."""

    discounted: _SortedHashIndex
    left_over: _SortedHashIndex


def _char_ngrams(
    characters: Characters, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return character n-grams and text offsets, after lowercasing and normalising to one space after each word."""
    normalised = characters.translate(
        lambda char: ord(char.lower()[0]) if is_letter(char) else _SPACE
    )
    letter_mask = normalised != _SPACE
    indices = np.flatnonzero(letter_mask | np.roll(letter_mask, 1))
    bounds = np.searchsorted(indices, characters.bounds)
    return ngram_columns(normalised[indices], bounds, order, _SPACE), bounds


def _context_keys(grams: list[np.ndarray]) -> np.ndarray:
    return gram_keys([np.zeros_like(grams[0]), *grams[:-1]])


def _fit_kneser_ney(grams: list[np.ndarray], counts: np.ndarray) -> list[_NgramLevel]:
    """Fit a model from the counts of its distinct highest-order n-grams and return its levels, lowest order first."""
    levels = []
    while grams:
        singletons = np.sum(counts == 1)
        doubletons = np.sum(counts == 2)
        discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
        contexts, context_ids = np.unique(_context_keys(grams), return_inverse=True)
        totals = np.bincount(context_ids, counts)
        keys, sort_indices = np.unique(gram_keys(grams), return_index=True)
        discounted = _SortedHashIndex(
            keys, ((counts - discount) / totals[context_ids])[sort_indices]
        )
        levels.insert(
            0,
            _NgramLevel(
                discounted,
                _SortedHashIndex(
                    contexts, discount * np.bincount(context_ids) / totals
                ),
            ),
        )
        grams = grams[1:]
        if grams:
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first_indices, counts = np.unique(
                gram_keys(grams), return_index=True, return_counts=True
            )
            grams = [column[first_indices] for column in grams]
    return levels


def _misfit(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess_bits * np.sqrt(lengths / (lengths + _NOISY_LENGTH))


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inv_temperature: float
) -> np.ndarray:
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * inv_temperature
        * np.sqrt(lengths)[:, None]
    )
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models, with calibration parameters for scoring and rejection."""

    languages: list[str]
    models: list[list[_NgramLevel]]
    order: int
    usual_entropies: np.ndarray
    misfit_limit: float = np.inf
    sharpness: float = 1.0

    def cross_entropies(self, characters: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's character count."""
        grams, bounds = _char_ngrams(characters, self.order)
        gram_ids, unique_keys = pd.factorize(gram_keys(grams), size_hint=2**16)
        unique_indices = np.empty(len(unique_keys), np.intp)
        unique_indices[gram_ids] = np.arange(len(gram_ids))
        grams = [column[unique_indices] for column in grams]
        lookup_keys = [
            [
                np.unique(key_fn(grams[-width:]), return_inverse=True)
                for key_fn in (gram_keys, _context_keys)
            ]
            for width in range(1, self.order + 1)
        ]
        lengths = np.diff(bounds)
        bits = np.empty((len(lengths), len(self.models)))
        for language_index, levels in enumerate(self.models):
            probabilities = _UNSEEN_CHARACTER_PROBABILITY
            for level, ((keys, key_ids), (contexts, context_ids)) in zip(
                levels, lookup_keys
            ):
                backoff = (
                    level.left_over.get(contexts, 1.0)[context_ids] * probabilities
                )
                probabilities = level.discounted.get(keys, 0.0)[key_ids] + backoff
            bits[:, language_index] = -segment_sums(
                np.log2(probabilities).take(gram_ids), bounds
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def predict(self, texts: list[bytes]) -> dict:
        """Compute the ``predict_language`` fields for a batch of texts."""
        labels = np.full(len(texts), UNDETERMINED, object)
        entropy = np.full(len(texts), np.nan)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            characters = Characters(texts)
            has_letters = (
                segment_sums(characters.translate(str.isalpha), characters.bounds) > 0
            )
            entropies, lengths = (
                array[has_letters] for array in self.cross_entropies(characters)
            )
            best = entropies.argmin(axis=1)
            labels[has_letters], entropy[has_letters] = np.array(
                self.languages, object
            )[best], entropies.min(axis=1)
            score[has_letters] = _posteriors(entropies, lengths, self.sharpness).max(
                axis=1
            )
            rejected[has_letters] = (
                _misfit(entropy[has_letters] - self.usual_entropies[best], lengths)
                > self.misfit_limit
            )
        return {
            "lang_pred": pa.array(labels, pa.string()),
            "score": score,
            "cross_entropy": pa.array(entropy, from_pandas=True),
            "rejected": rejected,
        }


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count character n-grams per language, returning ``(lang, c0, c1, ..., n)``."""
    char_cols = [f"c{position}" for position in range(order)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            grams, bounds = _char_ngrams(Characters(texts), order)
            occurrences = pa.table(
                [rows["lang"].take(segment_ids(bounds)), *grams], ["lang", *char_cols]
            )
            partial_counts = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from partial_counts.to_batches()

    schema = ", ".join(
        ["lang string", *(f"{name} int" for name in char_cols), "count_all bigint"]
    )
    counts = sample.select("lang", to_utf8()).mapInArrow(count_partition, schema)
    return counts.groupBy("lang", *char_cols).agg(F.sum("count_all").alias("n"))


def _calibrate(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit the baseline entropies, rejection threshold and softmax temperature on a bounded holdout set."""

    def compute_entropies(texts: list[bytes]) -> dict:
        entropies, lengths = models.cross_entropies(Characters(texts))
        bounds = offsets([len(models.languages)] * len(texts))
        return {
            "entropies": to_list_array(entropies.ravel(), bounds),
            "length": lengths,
        }

    scored = with_fields(
        holdout, map_texts(compute_entropies, "entropies array<double>, length bigint")
    )
    table = scored.where("length > 0").select("lang", "entropies", "length").toArrow()
    if not len(table):
        return models
    entropies = np.stack(table["entropies"].to_numpy())
    lengths = table["length"].to_numpy()
    label_ids = pd.Index(models.languages).get_indexer(table["lang"].to_pylist())
    true_class_index = np.arange(len(label_ids)), label_ids
    medians = pd.Series(entropies[true_class_index]).groupby(label_ids).median()
    baselines = medians.reindex(
        range(len(models.languages)), fill_value=medians.max()
    ).to_numpy()
    threshold = np.quantile(
        _misfit(entropies[true_class_index] - baselines[label_ids], lengths),
        1 - false_rejection_rate,
        method="higher",
    )

    def log_loss(inv_temperature: float) -> float:
        return -np.log(
            np.sort(
                _posteriors(entropies, lengths, inv_temperature)[true_class_index]
            ).clip(1e-9, 1 - 1e-4)
        ).sum()

    inv_temperature = min(np.geomspace(1 / 16, 16, 17), key=log_loss)
    return replace(
        models,
        usual_entropies=baselines,
        misfit_limit=max(threshold, _MIN_MISFIT_LIMIT),
        sharpness=inv_temperature,
    )


def train_language_models(
    labelled: DataFrame,
    order: int = 4,
    max_bytes_per_language: int = 8_000_000,
    max_ngrams: int = 4_000_000,
    max_calibration_texts: int = 20_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Train and calibrate one character model per language from ``(text, lang)`` rows.

    Rows with a null ``lang`` or no letters are ignored, and texts are deduplicated.
    With no usable training data, every prediction is undetermined. With too few texts for a
    holdout set, only undetermined texts are rejected.

    Args:
        max_bytes_per_language: Byte budget for each language's sample of whole texts. A quarter of the
            sample is held out for calibration, capped at about ``max_calibration_texts`` overall.
        max_ngrams: Number of most frequent n-grams to keep across all languages. This bounds the
            size of the models, which every task holds in memory.
        false_rejection_rate: Acceptable fraction of texts in a trained language that are rejected.
    """
    labelled_texts = labelled.select(col("lang").cast("string"), "text")
    sample = sample_per_class(labelled_texts, "lang", max_bytes_per_language)
    lang_stats = (
        sample.groupBy("lang")
        .agg(count("*").alias("texts"), F.max("draw").alias("last"))
        .collect()
    )
    holdout_fraction = min(
        _CALIBRATION_SHARE,
        max_calibration_texts / max(sum(row.texts for row in lang_stats), 1),
    )
    # Keep at least one training text per language.
    is_holdout = (col("draw") < holdout_fraction) & ~col("draw").isin(
        [row.last for row in lang_stats]
    )
    counts = _count_ngrams(sample.where(~is_holdout), order)
    top_ngrams = counts.orderBy(desc("n"), *counts.columns).limit(max_ngrams)
    by_language = {
        language: _fit_kneser_ney(
            [rows[f"c{position}"].to_numpy() for position in range(order)],
            rows["n"].to_numpy(),
        )
        for language, rows in top_ngrams.toArrow().to_pandas().groupby("lang")
    }
    models = LanguageModels(
        list(by_language), list(by_language.values()), order, np.zeros(len(by_language))
    )
    return _calibrate(
        models,
        sample.where(is_holdout & col("lang").isin(models.languages)),
        false_rejection_rate,
    )


def predict_language(models: LanguageModels, text: Column | str = "text") -> Column:
    """Predict the language of the full text, returning a struct column.

    ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its posterior
    probability over the trained languages. ``cross_entropy`` is in bits per character. ``rejected`` flags
    texts that are probably in none of the trained languages. A text that is null or has no letters is
    labelled ``und`` and rejected, with score 0 and a null entropy.
    """
    return map_texts(
        models.predict,
        "lang_pred string, score double, cross_entropy double, rejected boolean",
        text,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the ``predict_language`` fields to every row, including duplicates, overwriting columns of the same name."""
    return with_fields(docs, predict_language(models))
