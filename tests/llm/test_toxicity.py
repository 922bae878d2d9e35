"""Tests for sentence-level toxicity detection trained only on document labels. The toxic words are synthetic."""

import math

import numpy as np
import pytest

from clonoseek.llm.queries import document_toxicity
from clonoseek.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

TOXIC_WORDS = ("gruxfub", "zwibbet")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_prose(n, 30)} {TOXIC_WORDS[n % 2] * (n % 5 == 0)} {generate_prose(-n, 30)}"
        for n in range(300)
    ]
    texts += [None, "", (None, "x")]
    labels_df = spark.range(302).selectExpr(
        "id AS doc_id", "if(id = 11, NULL, int(id % 5 = 0 AND id < 300)) AS toxic"
    )
    return train_toxicity_model(
        documents(spark, texts, toxic="1", weight="0"), labels_df.union(labels_df)
    )


def test_reports_toxic_sentence_spans(spark, model):
    text = "Kalo é mine. Ta Zwibbet su!\nRipo dal? Gruxfub"
    row = score_toxicity(
        documents(spark, [generate_prose(1, 50), text]), model
    ).collect()[1]
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.offending] == [
        "Ta Zwibbet su",
        "Gruxfub",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    for row in score_toxicity(
        documents(spark, [generate_prose(7, 90), "ka gruxfub. lo", None]), model, 0.0
    ).collect():
        non_toxic_prob = math.prod(1 - span.score for span in row.offending) / (
            1 + math.exp(model.leak)
        )
        assert row.score == pytest.approx(1 - non_toxic_prob)


def test_edge_case_rows_and_toxic_word_at_end_of_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[(None, f"{EDGE_CASE_TEXTS[-1]}. gruxfub")] * 2]
    result_df = score_toxicity(documents(spark, texts, predicted="'mine'"), model)
    assert result_df.columns == ["doc_id", "text", "predicted", "score", "offending"]
    assert [row.predicted for row in result_df.collect()] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]


def test_empty_tables(spark):
    empty_df = documents(spark, [], toxic="1")
    empty_model = train_toxicity_model(empty_df, empty_df)
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert (
        score_toxicity(documents(spark, ["gruxfub. " * 20_000]), empty_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_accuracy(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = document_toxicity(spark, large_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01
