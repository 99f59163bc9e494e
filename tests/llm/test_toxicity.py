"""Tests for compression-based toxicity scoring. The insults are nonsense words invented for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.llm.toxicity import fit_toxicity, hash_words
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_prose,
    add_conflicting_columns,
)

INSULTS = ["grump", "snerk", "blörf", "zagnut", "крак"]
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(rng: random.Random) -> str:
    words = generate_prose(rng).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return 600 texts, every fifth one toxic, followed by 200 duplicates of one toxic text."""
    rng = random.Random(0)
    return [
        generate_prose(rng) if i % 5 else generate_toxic_text(rng) for i in range(600)
    ] + [generate_toxic_text(rng)] * 200


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 600)) for doc_id in range(200, 800)
    ]
    edge_case_labels = [(None, 1), (1, None), (200, 1), (9000, 0), (9001, 1), (9999, 1)]
    docs_df = create_docs_df(
        spark, [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 9000), (None, texts[0])]
    )
    return fit_toxicity(
        add_conflicting_columns(docs_df),
        make_dataframe(spark, LABELS, labels + edge_case_labels),
    )


def test_classifies_held_out_texts_accurately(spark, model, texts):
    scores = values(
        model.score(create_docs_df(spark, enumerate(texts[:200]))), "doc_id", "score"
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores])
        >= 0.99
    )


def test_only_window_with_insult_has_high_compression_gain(model, texts):
    words = texts[1].split()[:80]
    doc_indices, gains = model.dictionaries.window_gains(
        hash_words(pa.array([None, " ".join([*words, "GRUMP!!"])]))
    )
    assert doc_indices.tolist() == [1, 1, 1] and (gains >= 2).tolist() == [
        False,
        False,
        True,
    ]


def test_does_not_overfit_to_benign_words_in_duplicated_text(spark, model, texts):
    benign_text = " ".join(word for word in texts[-1].split(" ") if word not in INSULTS)
    assert model.score(create_docs_df(spark, [(1, benign_text)])).first().score < 0.1


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_prose(random.Random(1), 2000)
    benign_row, toxic_row = collect_sorted_rows(
        model.score(
            create_docs_df(
                spark,
                [(1, long_text), (2, f"{long_text} {' and '.join(INSULTS * 80)}")],
            )
        )
    )
    assert benign_row[-1] < 0.5 <= toxic_row[-1]


def test_scores_edge_case_rows(spark, model, texts):
    docs_df = create_docs_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, texts[0]), (50, texts[0]), (50, texts[0])],
    )
    scored_df = model.score(add_conflicting_columns(docs_df, "score"))
    assert_conflicting_columns_preserved(scored_df)
    null_id_score, *edge_case_scores, first_dup_score, second_dup_score = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert (
        null_id_score == pytest.approx(first_dup_score) == second_dup_score
        and first_dup_score > 0.5
    )
    assert edge_case_scores[:3] == [0, 0, 0] and max(edge_case_scores) < 0.5


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_toxicity(create_docs_df(spark, []), make_dataframe(spark, LABELS, []))
    assert collect_sorted_rows(model.score(create_docs_df(spark, []))) == []
    assert model.score(create_docs_df(spark, [(1, "grump")])).first().score == 0.5
