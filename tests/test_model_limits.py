"""Test that ML jobs do not leak held-out data and can handle little or no training data."""

import copy
import random
from datetime import date, datetime

import numpy as np
import pytest

from stallwatch.learning.supervised import train_topic_model
from stallwatch.learning.themes import discover_themes
from stallwatch.learning.word_vectors import train_term_vectors
from stallwatch.queries import models, sql
from stallwatch.queries.catalog import QUERIES
from tests.builders import make_document, make_dataframe, review, write_archive
from tests.comparing import assert_results_equal, collect_sorted_rows, values
from tests.planted_archive import SyntheticRowGenerator

EARLY = "2022-01-01T00:00:00Z"
LATE = "2022-09-01T00:00:00Z"


@pytest.fixture(scope="module")
def tampered(spark, tmp_path_factory) -> str:
    """Write a copy of the `planted` archive with altered values in the held-out synthetic rows."""
    tables = copy.deepcopy(SyntheticRowGenerator(0).tables())
    for label in tables["topic_labels"]:
        if label["review_id"].startswith("N") and label["labelled_at"] >= datetime(
            2022, 11, 24
        ):
            label["topic"] = "price"
    for document in tables["place_docs"]:
        if (
            document["crawl_id"] >= 1000
            and document["reviews"][0]["published_at_date"] >= "2022-08"
        ):
            document["place_id"], document["reviews"][0]["stars"] = "D0-0", 3
    for poll in tables["trend_polls"]:
        for point in poll["points"] if poll["poll_id"] >= 1000 else []:
            if point["trend_date"] >= date(2022, 8, 3):
                point["interest"] = 100
    return write_archive(tmp_path_factory.mktemp("tampered"), **tables)


@pytest.fixture(scope="module")
def meagre(spark, tmp_path_factory) -> str:
    """Write a minimal archive with one manual label and four places, two of which have text with an embedding."""
    documents = [
        make_document(
            1,
            "P1",
            review("R1", "cheap", stars=4, reviewer_id="U1", published_at_date=EARLY),
        ),
        make_document(
            2,
            "P2",
            review(
                "R2", "cheap slow", stars=0, reviewer_id="U1", published_at_date=EARLY
            ),
        ),
        make_document(
            3, "P3", review("R3", None, reviewer_id="U1", published_at_date=EARLY)
        ),
        make_document(
            4, "P4", review("R4", "None", reviewer_id="U2", published_at_date=EARLY)
        ),
        make_document(5, "P4", review("R5", "", stars=10, published_at_date=LATE)),
    ]
    return write_archive(
        tmp_path_factory.mktemp("meagre"),
        place_docs=documents,
        topic_labels=[
            {"review_id": "R1", "topic": "taste", "labelled_at": datetime(2022, 11, 1)}
        ],
        term_vectors=[
            {"term": "cheap", "embedding": [1.0, 0.0]},
            {"term": "slow", "embedding": [0.0, 1.0]},
        ],
    )


@pytest.mark.parametrize(
    ("name", "held_out"),
    [
        ("topic_classifier", ["hand_topic"]),
        ("stars_from_text", ["stars"]),
        ("place_recommendations", []),
        ("interest_forecast", ["interest"]),
    ],
)
def test_held_out_values_do_not_affect_predictions(
    spark, planted, tampered, name, held_out
):
    assert_results_equal(
        QUERIES[name](spark, planted).drop(*held_out),
        QUERIES[name](spark, tampered).drop(*held_out),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not sql.has_statement(name)]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty)) == []


def test_predictions_are_null_without_training_data(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        place_docs=[
            make_document(1, "P1", review("R1", "cheap", published_at_date=LATE))
        ],
    )
    assert collect_sorted_rows(models.topic_classifier(spark, archive)) == [
        ("R1", "unlabelled", None, None, None)
    ]
    assert collect_sorted_rows(models.stars_from_text(spark, archive)) == [
        ("R1", None, None)
    ]


def test_single_training_example_yields_constant_predictions(spark, meagre):
    assert set(
        values(models.topic_classifier(spark, meagre), "predicted_topic", "confidence")
    ) == {("taste", 1.0)}
    assert collect_sorted_rows(models.stars_from_text(spark, meagre)) == [
        ("R5", 10, 4.0)
    ]


def test_models_handle_fewer_than_k_candidates(spark, meagre):
    similarity = pytest.approx(0.5**0.5)
    assert collect_sorted_rows(models.approx_similar_places(spark, meagre)) == [
        ("P1", 1, "P2", similarity),
        ("P2", 1, "P1", similarity),
    ]
    assert values(
        models.place_recommendations(spark, meagre), "reviewer_id", "rank", "place_id"
    ) == [("U1", 1, "P4")]
    assert values(models.review_clusters(spark, meagre), "review_id", "distance") == [
        ("R1", 0.0),
        ("R2", 0.0),
    ]


def test_rare_word_theme_is_discovered_in_large_vocabulary(spark):
    texts = dict.fromkeys(
        ["C1", "C2", "C3"], " ".join(f"common{i}" for i in range(21_000))
    )
    texts |= dict.fromkeys(
        ["R1", "R2"], " ".join(f"rare{i}" for i in range(20_000))
    ) | {"single": "hapax"}
    texts_df = make_dataframe(
        spark, "review_id string, processed string", list(texts.items())
    )
    weights_df = discover_themes(
        texts_df,
        make_dataframe(spark, "stop_words", []),
        make_dataframe(spark, "lemma_forms", []),
        2,
        3,
        6,
    )
    [(leading_words,)] = values(
        weights_df.filter("review_id = 'R1' AND weight > 0.9"), "leading_words"
    )
    assert leading_words.count("rare") == 3
    assert dict(
        collect_sorted_rows(weights_df.groupBy("review_id").sum("weight"))
    ) == pytest.approx(dict.fromkeys(texts, 1))


def test_vectors_are_learned_for_slang_cooccurring_only_with_rare_words(spark):
    rng = random.Random(0)
    common_texts = [
        " ".join(f"common{rng.randrange(600)}" for _ in range(30)) for _ in range(600)
    ]
    slang_texts = ["shiok sedap lah", "power sedap lah", "jialat sian leh"] * 5
    texts_df = make_dataframe(
        spark, "processed string", [(text,) for text in common_texts + slang_texts]
    )
    vectors = dict(
        values(
            train_term_vectors(texts_df, make_dataframe(spark, "stop_words", [])),
            "term",
            "embedding",
        )
    )
    assert (
        np.dot(vectors["shiok"], vectors["power"])
        > 0.99
        > np.dot(vectors["shiok"], vectors["jialat"])
    )


def test_feature_count_scales_with_training_vocabulary(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    model = train_topic_model(
        make_dataframe(
            spark,
            "hand_topic string, processed string",
            [("price", text), ("taste", "good")],
        )
    )
    assert model.stages[0].getNumFeatures() > 8 * 20_000
