"""Toxicity classification by multiple-instance learning, with documents as bags and sentences as instances.

Each sentence gets a logistic score from its words and word stems, rescaled to 0 when it has no
toxic features, so that length alone never makes a text toxic. A document is toxic if any of its
sentences is, so the scores are combined by noisy-OR. Training uses only document labels, and the fitted
sentence scores then locate the toxic spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from clonoseek.llm.sampling import sample_per_class
from clonoseek.llm.texts import (
    Characters,
    to_list_array,
    offsets,
    map_texts,
    segment_ids,
    tokenize_words,
    segment_sums,
    text_chunks,
    to_utf8,
    with_fields,
)
from clonoseek.workspace import materialise

_STEM_LENGTHS = (3, 5, 7)
# Likelihood-ratio (G-test) threshold, exceeded by chance for about 1 in 1,000 features.
_MIN_ASSOCIATION = 10.0
# Logit of a sentence with no toxic features, set low enough that weak signals do not accumulate.
_BIAS = -9.0
_INITIAL_LEAK = -5.0
_LEARNING_RATE = 0.2


class _SentenceFeatures:
    """Sentence spans and hashed features for a chunk of texts. Sentences without words are skipped."""

    def __init__(self, texts: list[bytes]) -> None:
        characters = Characters(texts)
        words = tokenize_words(characters)
        before_space = np.roll(characters.translate(str.isspace, bool), -1)
        is_boundary = (
            characters.translate(lambda character: character in ".!?…", bool)
            & before_space
        )
        is_boundary |= characters.translate(
            lambda character: character in "\n\r。！？", bool
        )
        first_words = np.flatnonzero(
            np.diff(
                np.searchsorted(np.flatnonzero(is_boundary), words.starts), prepend=-1
            )
        )
        word_bounds = np.append(first_words, len(words.starts))

        self.bounds = np.searchsorted(first_words, words.bounds)
        self.text_of = segment_ids(self.bounds)
        self.starts = words.starts[first_words] - characters.bounds[self.text_of]
        self.ends = words.ends[word_bounds[1:] - 1] - characters.bounds[self.text_of]
        self.features = np.column_stack(
            [words.hashes, *map(words.stem_hashes, _STEM_LENGTHS)]
        ).ravel()
        self.sentence_of = segment_ids((1 + len(_STEM_LENGTHS)) * word_bounds)

    def among(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, vocabulary index) pairs for features found in ``vocabulary``."""
        indices = vocabulary.get_indexer(self.features)
        hits = np.flatnonzero(indices >= 0)
        return np.divmod(
            np.unique(self.sentence_of[hits] * len(vocabulary) + indices[hits]),
            max(len(vocabulary), 1),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to -log(1 - p), which is additive under noisy-OR."""
    return np.logaddexp(0, logits)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level weights keyed by feature hash. ``leak`` is the baseline logit of a toxic document label."""

    vocabulary: pd.Index
    weights: np.ndarray
    leak: float

    def predict(self, texts: list[bytes], sentence_threshold: float) -> dict:
        """Compute the ``predict_toxicity`` fields for each text."""
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.among(self.vocabulary)
        logits = _BIAS + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.starts)
        )
        hazards = _hazard(logits) - _hazard(_BIAS)
        score = -np.expm1(-_hazard(self.leak) - segment_sums(hazards, sentences.bounds))
        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero(probs >= sentence_threshold)
        spans = pa.StructArray.from_arrays(
            [sentences.starts[flagged], sentences.ends[flagged], probs[flagged]],
            ["start", "end", "score"],
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "offending": to_list_array(
                spans, np.searchsorted(flagged, sentences.bounds)
            ),
        }


def _select_toxic_features(sample: DataFrame, max_features: int) -> pd.Series:
    """Return the features most significantly overrepresented in toxic documents, with their G-test statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            sentences = _SentenceFeatures(texts)
            pairs = pd.DataFrame(
                {
                    "text": sentences.text_of[sentences.sentence_of],
                    "feature": sentences.features,
                }
            )
            pairs = pairs.drop_duplicates()
            grouped = pd.Series(rows["toxic"].to_numpy()[pairs["text"]]).groupby(
                pairs["feature"].to_numpy()
            )
            toxic, total = grouped.sum(), grouped.size()
            yield pa.record_batch(
                [total.index.to_numpy(), toxic, total - toxic],
                ["feature", "toxic", "clean"],
            )

    partial = sample.select("toxic", to_utf8()).mapInArrow(
        count_features, "feature bigint, toxic bigint, clean bigint"
    )
    counts = materialise(
        partial.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    base_rate = counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)"
    ).first()[0]
    toxic, clean = col("toxic"), col("clean")
    association = 2 * (
        toxic * log(toxic / (toxic + clean) / base_rate)
        + coalesce(clean * log(clean / (toxic + clean) / (1 - base_rate)), lit(0.0))
    )
    candidates = counts.where(
        (toxic > base_rate * (toxic + clean)) & (association >= _MIN_ASSOCIATION)
    )
    ranked = candidates.select("feature", association.alias("association")).orderBy(
        desc("association"), "feature"
    )
    return (
        ranked.limit(max_features)
        .toArrow()
        .to_pandas()
        .set_index("feature")["association"]
    )


class _Bags(NamedTuple):
    """Training documents, reduced to the sentences that contain a selected feature."""

    toxic: np.ndarray
    weight: np.ndarray
    document_of: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def _collect_bags(sample: DataFrame, vocabulary: pd.Index) -> _Bags:
    def featurise(texts: list[bytes]) -> dict:
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.among(vocabulary)
        bounds = np.searchsorted(sentence_idx, sentences.bounds)
        return {
            "sentences": np.diff(sentences.bounds),
            "sentence": to_list_array(
                (
                    sentence_idx - sentences.bounds[sentences.text_of[sentence_idx]]
                ).astype(np.int32),
                bounds,
            ),
            "feature": to_list_array(feature_idx.astype(np.int32), bounds),
        }

    features = with_fields(
        sample,
        map_texts(
            featurise, "sentences bigint, sentence array<int>, feature array<int>"
        ),
    )
    table = (
        features.drop("text")
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    sentence_counts = table["sentences"].to_numpy()
    doc_idx = segment_ids(offsets(pc.list_value_length(table["sentence"]).to_numpy()))
    global_sentence_idx = (
        offsets(sentence_counts)[doc_idx]
        + pc.list_flatten(table["sentence"]).to_numpy()
    )
    _, first_idx, sentence_idx = np.unique(
        global_sentence_idx, return_index=True, return_inverse=True
    )
    weight = table["weight"].to_numpy()
    return _Bags(
        toxic=table["toxic"].to_numpy() == 1,
        weight=weight / weight.min(initial=np.inf),
        document_of=doc_idx[first_idx],
        sentence=sentence_idx,
        feature=pc.list_flatten(table["feature"]).to_numpy(),
    )


def _gradient(parameters: np.ndarray, bags: _Bags, penalties: np.ndarray) -> np.ndarray:
    """Return the gradient of the labels' penalised negative log-likelihood with respect to ``(*weights, leak)``."""
    weights, leak = parameters[:-1], parameters[-1]
    logits = _BIAS + np.bincount(
        bags.sentence, weights[bags.feature], len(bags.document_of)
    )
    hazards = _hazard(leak) + np.bincount(
        bags.document_of, _hazard(logits) - _hazard(_BIAS), len(bags.toxic)
    )
    grad_hazards = bags.weight * np.where(
        bags.toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
    )
    grad_logits = grad_hazards[bags.document_of] * _sigmoid(logits)
    grad_weights = (
        np.bincount(bags.feature, grad_logits[bags.sentence], len(weights)) + penalties
    )
    return np.append(grad_weights, grad_hazards.sum() * _sigmoid(leak))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes_per_class: int = 32_000_000,
    max_features: int = 8_192,
    penalty: float = 0.5,
    steps: int = 400,
) -> ToxicityModel:
    """Train a sentence-level model from document-level ``(doc_id, toxic)`` labels, where ``toxic`` is 0 or 1.

    Rows with a null id or label are dropped, null text is treated as empty, and rows are deduplicated.
    A model trained without toxic examples never predicts a text as toxic.

    Args:
        max_bytes_per_class: Target size of the sample of whole texts for each label. Only the
            sample's selected features are collected to the driver for fitting.
        max_features: Maximum number of word and stem features.
        penalty: L1 penalty for a feature at the selection threshold. It decays steeply as the
            association grows. Weights are non-negative, so benign words cannot offset toxic ones.
        steps: Number of full-batch Adam steps.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("bigint").alias("toxic")
    )
    sample = sample_per_class(docs, "toxic", max_bytes_per_class, binary_labels)
    associations = _select_toxic_features(sample, max_features)
    vocabulary = associations.index
    penalties = penalty * (_MIN_ASSOCIATION / associations.to_numpy()) ** 4
    bags = _collect_bags(sample, vocabulary)

    parameters = np.append(np.zeros(len(vocabulary)), _INITIAL_LEAK)
    moment1 = moment2 = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = _gradient(parameters, bags, penalties)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return ToxicityModel(vocabulary, parameters[:-1], parameters[-1])


def predict_toxicity(
    model: ToxicityModel, text: Column | str = "text", sentence_threshold: float = 0.25
) -> Column:
    """Return a struct column with the toxicity prediction for each text.

    ``score`` is the probability of label 1, and ``predicted`` is 1 when ``score >= 0.5``. ``offending``
    lists the sentences scoring at least ``sentence_threshold`` as ``(start, end, score)``, with zero-based
    character offsets from the start of the first word to the end of the last. A text that is null or has
    no words has no sentences, so its score comes from the model's leak term alone.
    """
    schema = "score double, predicted int, offending array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(
        lambda texts: model.predict(texts, sentence_threshold), schema, text
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Add the ``predict_toxicity`` fields to every row, including duplicates, replacing columns with the same names."""
    return with_fields(docs, predict_toxicity(model, "text", sentence_threshold))
