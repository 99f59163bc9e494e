"""Bag-of-words models incur no overhead for empty hash slots. All texts are synthetic."""

from datetime import datetime

import pytest

from stallwatch.learning.supervised import (
    SLOTS_PER_WORD,
    predict_stars,
    train_topic_model,
)
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, traffic

REVIEWS_SCHEMA = (
    "review_id string, published_date timestamp_ntz, stars bigint, processed string"
)
EARLY = datetime(2022, 1, 1)
LATE = datetime(2022, 9, 1)
WORD_COUNT = 20_000
LONG_TEXT = " ".join(f"word{i}" for i in range(WORD_COUNT))


def test_predict_stars_does_not_collect_empty_hash_slots(spark):
    reviews = [
        ("R1", EARLY, 1, LONG_TEXT),
        ("R2", EARLY, 5, "good"),
        ("R3", LATE, 3, LONG_TEXT),
    ]
    with traffic(spark) as metrics:
        predictions = collect_sorted_rows(
            predict_stars(make_dataframe(spark, REVIEWS_SCHEMA, reviews))
        )
    assert predictions == [("R3", 3, pytest.approx(1, abs=0.01))]
    dense_vector_bytes = 8 * SLOTS_PER_WORD * WORD_COUNT
    assert 0 < metrics["returned"] < 4 * dense_vector_bytes


def test_topic_model_has_no_weights_for_empty_hash_slots(spark):
    labelled_df = make_dataframe(
        spark,
        "hand_topic string, processed string",
        [("price", LONG_TEXT), ("taste", "good")],
    )
    assert (
        0.9 * WORD_COUNT
        < train_topic_model(labelled_df).stages[-2].numFeatures
        < WORD_COUNT
    )


def test_predicts_mean_when_training_texts_have_no_words(spark):
    reviews = [("R1", EARLY, 1, "!"), ("R2", EARLY, 4, ""), ("R3", LATE, 3, "good")]
    assert collect_sorted_rows(
        predict_stars(make_dataframe(spark, REVIEWS_SCHEMA, reviews))
    ) == [("R3", 3, pytest.approx(2.5))]
