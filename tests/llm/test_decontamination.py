"""Tests that seeded alignment flags verbatim and edited copies of synthetic benchmark items, but not clean texts."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clonoseek.llm.alignment import align, best_local_score
from clonoseek.llm.decontamination import find_leaks, mark_contaminated
from clonoseek.llm.queries import document_leaks
from tests.helpers import assert_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

ITEM_WORDS = [f"quiz{n}" for n in range(40)]
SEQUENCES = st.lists(st.integers(0, 3), max_size=14).map(np.array)


def make_items_df(spark, texts):
    return documents(spark, texts, words="1").withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, x in enumerate(item):
        for j, y in enumerate(passage):
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + (2 if x == y else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score = reference_alignment_score(item, passage)
    assert (
        best_local_score(item, passage)[0] == score
        and align(item, passage, score + 1) is None
    )
    if score:
        _, start, end = align(item, passage, score)
        assert reference_alignment_score(item, passage[start:end]) == score


def test_reports_scores_and_offsets_for_edited_copies(spark, at_scale):
    score_by_copy = {
        " ".join(ITEM_WORDS): 1.0,
        ",\n".join(ITEM_WORDS).upper(): 1.0,
        " ".join(
            "other" if n % 5 == 3 else word for n, word in enumerate(ITEM_WORDS)
        ): (32 - 8 / 2)
        / 40,
        " ".join(
            [*ITEM_WORDS[:10], "été", "so", *ITEM_WORDS[10:20], *ITEM_WORDS[23:]]
        ): (37 - 5 / 2)
        / 40,
        " ".join(ITEM_WORDS[20:34]): 14 / 40,
    }
    prefixes = [f"Ça {generate_prose(n, 900)} " for n in range(4)] + [
        f"{EDGE_CASE_TEXTS[-1]} "
    ]
    contaminated = [
        f"{prefix}{copy}. {generate_prose(9, 50)}"
        for prefix, copy in zip(prefixes, score_by_copy)
    ]
    clean = [" ".join(ITEM_WORDS[:6]), " ".join(ITEM_WORDS[::-1]), *EDGE_CASE_TEXTS]
    docs_df = documents(
        spark,
        [*contaminated, *clean, (0, contaminated[0])],
        passage="'mine'",
        score="0",
    )
    items_df = make_items_df(
        spark,
        [
            " ".join(ITEM_WORDS),
            (None, " ".join(ITEM_WORDS)),
            (0, " ".join(ITEM_WORDS)),
            None,
            "",
            "quiz1 quiz2",
        ],
    )
    expected = [
        (doc_id, "mine", item_id, score, len(prefix), len(prefix) + len(copy))
        for doc_id, (prefix, (copy, score)) in enumerate(
            zip(prefixes, score_by_copy.items())
        )
        for item_id in (0, None)
    ]
    assert_rows(find_leaks(docs_df, items_df, keep=["passage", "score"]), expected)


def test_flags_widely_copied_item_and_ignores_shared_instruction(spark):
    instruction = " ".join(f"rule{n}" for n in range(20))
    questions = [
        " ".join(f"ask{item_id}x{n}" for n in range(15)) for item_id in range(12)
    ]
    texts = [
        f"{generate_prose(n, 20)} {questions[4] if n % 3 == 0 else instruction}"
        for n in range(600)
    ]
    items_df = make_items_df(
        spark, [f"{instruction} {question}" for question in questions]
    )
    result_df = mark_contaminated(
        documents(spark, [*texts, (None, questions[7])]), items_df
    )
    expected = [(n, n % 3 == 0, None if n % 3 else 4) for n in range(600)]
    assert_rows(
        result_df.select("doc_id", "contaminated", "item_id"),
        [*expected, (None, True, 7)],
    )


def make_item_variant(word):
    return " ".join([*ITEM_WORDS[:20], word, *ITEM_WORDS[21:]])


@pytest.mark.parametrize("variants", [8, 9, 60])
def test_edited_copies_match_all_template_variants(spark, at_scale, variants):
    # The template and its copies are synthetic test data.
    score_by_copy = {
        make_item_variant("other"): (39 - 1 / 2) / 40,
        " ".join(ITEM_WORDS[:14]): 14 / 40,
    }
    items_df = make_items_df(
        spark, [make_item_variant(f"name{n}") for n in range(variants)]
    )
    result_df = find_leaks(
        documents(spark, [*score_by_copy, " ".join(ITEM_WORDS[:6])]), items_df
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, score in enumerate(score_by_copy.values())
        for item_id in range(variants)
    ]
    assert_rows(result_df.select("doc_id", "item_id", "score"), expected)


def test_flags_shared_passages_and_templates_but_not_shared_instruction(spark):
    # The instruction, passage and questions are synthetic test data.
    instruction = " ".join(f"rule{n}" for n in range(20))
    passage = " ".join(f"story{n}" for n in range(60))
    questions = [
        f"{passage} {' '.join(f'ask{item_id}x{n}' for n in range(15))}"
        for item_id in range(10)
    ]
    variants = [make_item_variant(f"name{n}") for n in range(10)]
    items_df = make_items_df(
        spark, [f"{instruction} {text}" for text in questions + variants]
    )
    result_df = find_leaks(
        documents(spark, [passage, make_item_variant("other"), instruction]), items_df
    )
    assert_rows(
        result_df.select("doc_id", "item_id"),
        [(item_id // 10, item_id) for item_id in range(20)],
    )


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows(
        document_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )


def test_empty_tables(spark):
    assert (
        mark_contaminated(
            documents(spark, []), make_items_df(spark, [" ".join(ITEM_WORDS)])
        ).collect()
        == []
    )
    assert_rows(
        mark_contaminated(documents(spark, ["a b c"]), make_items_df(spark, [])),
        [(0, False, 0.0, None, None, None)],
    )
