"""Queries that run each operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from clonoseek.llm.bpe import BpeVocabulary, encode_and_decode
from clonoseek.llm.capture_index import build_capture_histories
from clonoseek.llm.decontamination import mark_contaminated
from clonoseek.llm.language_id import identify_languages, train_language_models
from clonoseek.llm.near_duplicates import find_near_duplicates
from clonoseek.llm.ppm import score_documents, train_ppm_model
from clonoseek.llm.quality import evaluate_quality
from clonoseek.llm.sampling import in_fold
from clonoseek.llm.top_k import quantise, top_k_inner_products
from clonoseek.llm.toxicity import score_toxicity, train_toxicity_model
from clonoseek.llm.warc import extract_capture_id, read_warc, write_warc
from clonoseek.sources.tables import read_table
from clonoseek.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def default_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the end-of-word BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeVocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One of five folds is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    predictions = identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's toxicity score and toxic sentences. One of five folds is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(5, 0).alias("held_out")
    )
    model = train_toxicity_model(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted", "offending"
    )


def document_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's PPM and word-baseline scores. One of seven folds is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(7, 2)
    )
    return score_documents(
        docs, train_ppm_model(docs.filter("NOT held_out")), keep=["held_out"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each quantised vector whose id is divisible by 20."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"),
        trusted_documents(spark, data_dir),
        keep=["lang"],
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document's token count, with checksums of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), default_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return the ordered index. Pages have no capture time."""
    pages = read_table(spark, data_dir, "pages")
    captures = pages.selectExpr(
        "page_id AS capture_id",
        "url",
        "timestamp(NULL) AS captured_at",
        "html AS payload",
    )
    archives = write_warc(
        captures, resolve_output_folder(spark, "archived_pages", output_dir)
    )
    return build_capture_histories(read_warc(archives, payloads=False)).select(
        extract_capture_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_capture_id("refers_to").alias("refers_to"),
        "position",
        "url_key",
        "capture_number",
        "changed",
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, reporting the matched item and its position."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
