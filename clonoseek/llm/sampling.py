"""Deterministic folds and size-limited samples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from clonoseek.workspace import materialise

MAX_CLASSES = 2_000
# Cap the expected number of sampled texts, regardless of their length, because their hashes are broadcast.
MAX_SAMPLED_TEXTS = 1_000_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def text_hash() -> Column:
    """Return a 64-bit hash of ``text``, treating null as an empty string."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def draw(salt: str) -> Column:
    """Return a uniform value in [0, 1) determined only by ``text_hash`` and ``salt``."""
    return shiftrightunsigned(xxhash64(lit(salt), "text_hash"), 11) / 2.0**53


def sample_per_class(
    docs: DataFrame, label_col: str, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Materialise a stratified sample of whole texts: ``max_bytes`` per class on average, or all of a smaller class.

    The class is read from ``label_col`` in ``docs``, or in ``labels`` joined on ``doc_id``. Unlabelled
    rows are dropped, null text is treated as empty, and texts are deduplicated. Sampling is
    hash-based, so it is deterministic and only the sampled texts are shuffled.

    The result has ``label_col``, ``text``, ``text_hash``, a ``weight`` that is the inverse of the
    class's sampling rate, and a uniform ``draw`` from [0, 1) for splitting the sample further.
    """
    sizes = docs.select(
        label_col if labels is None else "doc_id",
        text_hash(),
        octet_length("text").alias("bytes"),
    )
    if labels is not None:
        sizes = sizes.join(labels.select("doc_id", label_col), "doc_id")
    hashes = materialise(
        sizes.select(label_col, "text_hash", zeroifnull("bytes").alias("bytes"))
        .dropna()
        .distinct()
    )
    classes = (
        hashes.groupBy(label_col)
        .agg(F.sum("bytes") + 1, count("*"))
        .orderBy(label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, which is too many classes."
        )
    rates = {
        name: min(1.0, max_bytes / size, MAX_SAMPLED_TEXTS / len(classes) / n)
        for name, size, n in classes
    }
    rate = (
        map_from_arrays(lit(list(rates)), lit(list(rates.values())))[col(label_col)]
        if rates
        else lit(1.0)
    )
    sampled = hashes.filter(draw("sample") < rate).select(
        label_col, "text_hash", (1 / rate).alias("weight")
    )
    texts = docs.select(coalesce("text", lit("")).alias("text"), text_hash())
    return materialise(
        texts.join(broadcast(sampled), "text_hash")
        .distinct()
        .withColumn("draw", draw("split"))
    )
