"""Test pretrained model inference on reviews, using tiny stub models in place of real ones."""

import math
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from stallwatch.learning import pretrained, serving
from stallwatch.plans.text_models import build_topic_scorer
from stallwatch.queries.texts import review_keywords, review_topics
from stallwatch.reviews.topics import main_topics
from stallwatch.settings import ModelSettings, Settings
from stallwatch.sources.archive import Archive
from tests import tiny_models
from tests.builders import make_document, make_dataframe, review, write_archive
from tests.comparing import collect_sorted_rows, values

LONG_TEXT = "filler " * 2000 + "service"


@pytest.fixture(scope="module")
def entailment_model(tmp_path_factory) -> str:
    return tiny_models.write_entailment_model(tmp_path_factory.mktemp("entailment"))


@pytest.fixture(scope="module")
def encoder(tmp_path_factory) -> str:
    return tiny_models.write_encoder(tmp_path_factory.mktemp("encoder"))


@pytest.fixture
def archive(spark, tmp_path) -> str:
    reviews = [
        review("R1", "Taste, taste and price"),
        review("R2", LONG_TEXT),
        review("R3", "None"),
        review(None, ""),
    ]
    return write_archive(
        tmp_path,
        place_docs=[make_document(1, "P1", *reviews)],
        stop_words=[{"term": "price"}],
    )


def test_entailment_classifier_scores_every_window_of_long_text(entailment_model):
    classify = pretrained.onnx_entailment_classifier(
        entailment_model, window=32, batch_size=3
    )
    assert classify([LONG_TEXT, "", "price price"], ["price", "service"]).tolist() == [
        [0, 1],
        [0, 0],
        [2, 0],
    ]


def test_embedding_ignores_padding_and_covers_full_text(encoder):
    encode = pretrained.onnx_sentence_encoder(encoder, window=32)
    short_embedding, long_embedding = encode(["price and taste", LONG_TEXT])
    assert short_embedding.tolist() == [0.25, 0, 0.25, 0]
    assert long_embedding[3] > 0 and not long_embedding[:3].any()


def test_zero_shot_topic_scores_are_softmax_of_entailment_logits(
    spark, archive, entailment_model
):
    load_classifier = partial(pretrained.onnx_entailment_classifier, entailment_model)
    top_topics_df = (
        review_topics(spark, archive, serving.make_model_scorer(load_classifier))
        .filter("rank = 1")
        .drop("rank")
    )
    assert collect_sorted_rows(top_topics_df) == [
        (None, "price", 0.25),
        ("R1", "taste", pytest.approx(math.e**2 / (math.e**2 + math.e + 2))),
        ("R2", "service", pytest.approx(math.e / (math.e + 3))),
    ]


def test_neural_keyword_extraction_uses_encoder_and_lemmatiser(spark, archive, encoder):
    def load_lemmatiser():
        return lambda words: [word.upper() for word in words]

    loaders = serving.KeywordModels(
        partial(pretrained.onnx_sentence_encoder, encoder), load_lemmatiser
    )
    extractor = serving.make_model_extractor(
        loaders, Archive(spark, archive).table("stop_words")
    )
    keywords_df = review_keywords(spark, archive, extractor)
    assert collect_sorted_rows(keywords_df) == [
        (None, None),
        ("R1", "TASTE"),
        ("R2", "SERVICE"),
    ]


def test_inference_deduplicates_texts_and_uses_small_partitions(spark):
    texts_df = spark.range(90).select(
        "id", greatest("id", lit(60)).cast("string").alias("processed")
    )

    def add_partition_id(distinct_df):
        assert distinct_df.count() == 30
        return distinct_df.withColumn("task", spark_partition_id()).withColumnRenamed(
            "processed", "seen"
        )

    result_df = serving.infer_on_distinct_texts(
        texts_df, add_partition_id, texts_per_task=15
    )
    assert values(result_df, "id", "seen") == collect_sorted_rows(texts_df)
    assert len(set(values(result_df, "task"))) == 6


def test_topic_scorer_uses_configured_entailment_model(
    spark, archive, entailment_model
):
    scorer = build_topic_scorer(
        Archive(spark, archive), Settings(models=ModelSettings(entailment_model))
    )
    assert values(
        main_topics(make_dataframe(spark, "processed string", [("portion",)]), scorer),
        "topic",
    ) == [("portion",)]


def test_spacy_lemmatiser_rejoins_multi_token_words(monkeypatch):
    lemmas_by_word = {"Prices": ["Price"], "cannot": ["can", "not"]}
    stub_nlp = SimpleNamespace(
        pipe=lambda words: (
            [SimpleNamespace(lemma_=lemma) for lemma in lemmas_by_word[word]]
            for word in words
        )
    )
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=lambda name, disable: stub_nlp)
    )
    assert pretrained.spacy_lemmatiser("any")(list(lemmas_by_word)) == [
        "price",
        "cannot",
    ]
