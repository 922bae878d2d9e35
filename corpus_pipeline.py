"""Convert raw documents to token ids: filter by quality and language, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)`` and derives any corpus statistics it needs from its input
documents. ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. The filtering stages preserve
the input schema, including any extra columns, and return no rows for empty input. A row with a null id
is evaluated like any other, except that it is never flagged as a near duplicate.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from clonoseek.llm.bpe import encode_and_decode
from clonoseek.llm.decontamination import find_leaks
from clonoseek.llm.language_id import predict_language, train_language_models
from clonoseek.llm.lookups import might_contain
from clonoseek.llm.near_duplicates import find_near_duplicates
from clonoseek.llm.quality import evaluate_quality
from clonoseek.llm.queries import default_vocabulary, trusted_documents
from clonoseek.sources.tables import read_table
from clonoseek.workspace import materialise, materialise_with_cleanup


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame], once: bool = False
) -> DataFrame:
    """Drop the rows returned by ``find_rejected`` from ``docs``, and deduplicate the rest if ``once`` is set.

    Ids may be null, so rows are keyed by id and a ``content`` hash. These keys are the only intermediate data kept
    on disk. A membership filter on them lets documents that are neither rejected nor duplicated bypass the shuffle.
    """
    key = f"_{uuid.uuid4().hex}"
    content_hash = xxhash64("text", "lang").alias("content")
    input_df = docs.select("doc_id", "text", "lang", content_hash)
    keyed_df = docs.withColumn(key, struct("doc_id", content_hash))
    affected_keys = rejected_keys = materialise_with_cleanup(
        docs.sparkSession,
        lambda: find_rejected(input_df).select(struct("doc_id", "content").alias(key)),
    )
    if once:
        affected_keys = rejected_keys.union(
            materialise(keyed_df.groupBy(key).count().filter("count > 1").select(key))
        )
    maybe_affected = might_contain(
        xxhash64(key), affected_keys.select(xxhash64(key)), affected_keys.count()
    )
    accepted_df = keyed_df.filter(maybe_affected).join(rejected_keys, key, "left_anti")
    accepted_df = accepted_df.dropDuplicates([key]) if once else accepted_df
    return keyed_df.filter(~maybe_affected).drop(key).union(accepted_df.drop(key))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that exceed their language's perplexity threshold or have null or blank text."""
    trusted_df = trusted_documents(spark, sf_dir)
    return _drop_rejected(
        docs,
        lambda df: evaluate_quality(df, trusted_df, keep=["content"]).filter(
            "NOT kept"
        ),
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages or contain no letters. A null ``lang`` is allowed."""
    return docs.filter(~predict_language(train_language_models(docs)).rejected)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and drop duplicate rows."""
    return _drop_rejected(
        docs,
        lambda df: find_near_duplicates(df, keep=["content"]).filter("NOT kept"),
        once=True,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null or empty text never matches."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs, lambda df: find_leaks(df, benchmark_df, keep=["content"])
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, token ids and ``decoded`` text. Null text has no tokens."""
    encoded_df = encode_and_decode(docs, default_vocabulary(), readable=True)
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising the output as Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
