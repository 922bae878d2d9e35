"""Tests that each pipeline stage drops the documents it rejects and that clean documents pass every stage."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clonoseek.workspace import resolve_hadoop_path, materialise, shared_folder
from tests.helpers import read_table_rows


def test_injected_documents_are_dropped_at_expected_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = read_table_rows(sample_dir, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(sample_dir, "labels")
        if label["quality"]
    }
    items = [item["text"] for item in read_table_rows(sample_dir, "benchmark")]
    english_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    lines = sorted(
        {
            line
            for text in english_texts
            if not any(item in text for item in items)
            for line in text.splitlines()
        }
    )
    text_a, text_b, text_c = ("\n".join(lines[start::60]) for start in range(3))

    # Synthetic (doc_id, text, lang) rows, keyed by the number of stages they should pass.
    rows_by_stages_passed = {
        0: [
            (-1, None, "en"),
            (-2, "", "en"),
            (-3, "zq$$ xj## " * 50, "en"),
            (None, " ", None),
        ],
        1: [(-4, "совсем другой язык и другие буквы", None), (-5, "12 34", None)],
        2: [(-6, f"{text_a} the end", "en")],
        3: [(-7, f"{text_b} {items[0]}", "en")],
        4: [
            (-9, text_a, "en"),
            (None, text_c, "en"),
            (-10, "\n".join(lines * 4), "en"),
        ],
    }
    injected = [
        (n_passed, *row)
        for n_passed, group in rows_by_stages_passed.items()
        for row in group
    ]
    rows = [row | {"rejected": None, "content": "mine"} for row in rows]
    rows += [
        {"doc_id": n, "text": text, "lang": lang, "rejected": n_passed}
        for n_passed, n, text, lang in injected
    ]
    rows.append(rows[-1])
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)

    materialised_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stage_dfs = [df for df in materialised_dfs if df.columns == list(rows[0])]
    assert len(stage_dfs) == len(corpus_pipeline.STAGES) - 1
    for stage, stage_df in enumerate(stage_dfs, 1):
        retained = sorted(
            row.rejected for row in stage_df.select("rejected").dropna().collect()
        )
        duplicates = [4] if stage < 3 else []
        assert (
            retained
            == [n_passed for n_passed, *_ in injected if n_passed >= stage] + duplicates
        )
    assert len(encoded) == stage_dfs[-1].count() and all(
        row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )
    assert len(high_quality_ids & {row.doc_id for row in encoded}) > 0.8 * len(
        high_quality_ids
    )


def make_incompressible_docs(spark):
    """Return a DataFrame with 4 MB of synthetic text that compresses poorly."""
    text_expr = (
        "array_join(transform(sequence(1, 32), n -> sha2(id || ' ' || n, 256)), ' ')"
    )
    return materialise(
        spark.range(2_000).selectExpr(
            "nullif(id, 1) doc_id", f"{text_expr} text", "'aa' lang"
        )
    )


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_filter_cleans_up_intermediate_tables(spark):
    docs_df, (file_system, work_dir) = make_incompressible_docs(
        spark
    ), resolve_hadoop_path(spark, shared_folder(spark))
    bytes_before = file_system.getContentSummary(work_dir).getLength()
    filtered_df = corpus_pipeline._drop_rejected(
        docs_df, lambda df: materialise(df).filter("doc_id % 50 = 0")
    )
    assert file_system.getContentSummary(work_dir).getLength() - bytes_before < 100_000
    assert filtered_df.count() == 1_960


@pytest.mark.parametrize("once", [False, True])
def test_filter_does_not_shuffle_retained_texts(spark, at_scale, once):
    docs_df = make_incompressible_docs(spark)
    docs_df, bytes_before = materialise(
        docs_df.union(docs_df.filter("doc_id IS NULL OR doc_id < 3"))
    ), get_shuffle_write_bytes(spark)
    actual = corpus_pipeline._drop_rejected(
        docs_df, lambda df: df.filter("doc_id % 50 = 0"), once
    ).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 500_000
    expected = [
        row for row in docs_df.collect() if row.doc_id is None or row.doc_id % 50
    ]
    assert Counter(actual) == Counter(set(expected) if once else expected)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_table(spark, small_dir, stage):
    empty_df = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert (
        dict(corpus_pipeline.STAGES)[stage](spark, empty_df, small_dir).collect() == []
    )
