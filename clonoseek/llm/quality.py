"""Filter out documents with high perplexity under a language model trained on trusted text.

Perplexity varies by language, so each language has its own threshold, derived from a quantile of
its held-out trusted documents. The false rejection rate is therefore known, and does not depend
on how much low-quality text the corpus contains.

All trusted texts are used, with no size cap: 75% train the model and the rest calibrate the thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit, sqrt, when

from clonoseek.llm.kneser_ney import compute_perplexities, train_kneser_ney
from clonoseek.llm.lookups import might_contain
from clonoseek.llm.sampling import draw, text_hash
from clonoseek.llm.texts import carried, with_passthrough_columns
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise, materialise_and_count

MIN_CONTROL_DOCUMENTS = 5

_TRAINING_SHARE = 0.75
# Quantiles are computed from a histogram of all log perplexities, with this many bins per unit.
_STEPS = 100


def _select_training_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the distinct trusted texts in the training split. A Bloom filter prunes other texts before the shuffle."""
    trusted_hashes = (
        docs.select("doc_id", text_hash())
        .join(trusted_ids, "doc_id")
        .select("text_hash")
    )
    train_hashes, count = materialise_and_count(
        trusted_hashes.filter(draw("split") < _TRAINING_SHARE).distinct()
    )
    is_candidate = might_contain(col("text_hash"), train_hashes, count)
    texts = docs.select(coalesce("text", lit("")).alias("text"), text_hash()).filter(
        is_candidate
    )
    return (
        texts.dropDuplicates(["text_hash"])
        .join(train_hashes.hint("merge"), "text_hash")
        .select("text")
    )


def _language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return ``(language, typical, count)``: the perplexity quantile of held-out trusted documents, or of all if too few."""
    histogram = scored.groupBy(
        "language", expr(f"ceil(ln(perplexity) * {_STEPS}) AS step")
    ).agg(expr("count(*) AS documents"), expr("count_if(is_control) AS controls"))
    language_window = Window.partitionBy("language")
    has_enough_controls = (
        F.sum("controls").over(language_window) >= MIN_CONTROL_DOCUMENTS
    )
    weighted = histogram.withColumn(
        "weight", when(has_enough_controls, col("controls")).otherwise(col("documents"))
    )
    cumulative_share = F.sum("weight").over(language_window.orderBy("step")) / F.sum(
        "weight"
    ).over(language_window)
    perplexity_quantile = exp(
        F.min(when(col("share") >= quantile, col("step"))) / _STEPS
    )
    by_language = weighted.withColumn("share", cumulative_share).groupBy("language")
    return by_language.agg(
        perplexity_quantile.alias("typical"), expr("sum(documents) AS count")
    )


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.9,
    token_spread: float = 6.0,
    order: int = 3,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each ``(doc_id, text, lang)`` row with a model trained on documents whose ``doc_id`` is in ``trusted``.

    Returns ``doc_id``, the ``keep`` columns not overwritten by an output column, ``n_tokens``, ``perplexity``,
    ``max_perplexity`` and ``kept``, which is true at or below that threshold. Duplicate rows are
    preserved. A null language is treated as a separate language. Null or whitespace-only text is
    rejected. A language with fewer than ``MIN_CONTROL_DOCUMENTS`` held-out trusted documents falls back to
    the quantile of all its documents. With no trusted documents, every text with at least one token is kept.

    Args:
        quantile: The fraction of held-out trusted documents with perplexity at or below the language's threshold.
        token_spread: Perplexity has higher variance on short texts, so the threshold for ``n`` tokens
            is multiplied by ``exp(token_spread / sqrt(n))``.
    """
    trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    model = train_kneser_ney(_select_training_texts(docs, trusted_ids), order)

    language = coalesce(col("lang").cast("string"), lit("")).alias("language")
    source = docs.select(
        "doc_id", "text", language, text_hash(), carried("doc_id", *keep)
    )
    is_control = col("trusted") & (draw("split") >= _TRAINING_SHARE)
    scored = materialise(
        compute_perplexities(source, model, ["language", "text_hash", "carried"])
        .join(trusted_ids, "doc_id", "left")
        .select(
            "carried",
            "language",
            "n_tokens",
            "perplexity",
            is_control.alias("is_control"),
        )
    )
    quantiles = materialise(
        _language_quantiles(scored.filter("n_tokens > 1"), quantile)
    )
    max_perplexity = col("typical") * exp(token_spread / sqrt("n_tokens"))
    return with_passthrough_columns(
        salted_join(scored, quantiles, ["language"], "left", row_counts=quantiles),
        "n_tokens",
        "perplexity",
        max_perplexity.alias("max_perplexity"),
        ((col("n_tokens") > 1) & (col("perplexity") <= max_perplexity)).alias("kept"),
    )
