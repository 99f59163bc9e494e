"""Check topic scores and keywords against hand-computed values or a per-text reference implementation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import keywords, topics
from stallwatch.reviews.search import find_similar_reviews
from stallwatch.reviews.vocabulary import Vocabulary
from stallwatch.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.comparing import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    values,
)

TEXTS_SCHEMA = "review_id string, processed string"


def build_vocabulary(
    spark, vectors: dict, stop_words=(), lemmas=None, **options
) -> Vocabulary:
    return Vocabulary(
        make_dataframe(
            spark,
            "term_vectors",
            [(term, list(map(float, vector))) for term, vector in vectors.items()],
        ),
        make_dataframe(spark, "stop_words", [(word,) for word in stop_words]),
        make_dataframe(spark, "lemma_forms", list((lemmas or {}).items())),
        **options,
    )


def cosine_similarity(a, b) -> float:
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return a @ b / norm_product if norm_product else 0.0


def select_expected_keywords(vectors: dict, top_n: int, diversity: float) -> list[str]:
    centroid = sum(vectors.values()) / max(len(vectors), 1)
    selected = []

    def mmr_score(term: str) -> float:
        relevance = cosine_similarity(vectors[term], centroid)
        if not selected:
            return relevance
        return (1 - diversity) * relevance - diversity * max(
            cosine_similarity(vectors[term], vectors[keyword]) for keyword in selected
        )

    while len(selected) < min(top_n, len(vectors)):
        selected.append(
            min(
                set(vectors) - set(selected),
                key=lambda term: (-round(mmr_score(term), 9), term),
            )
        )
    return selected


@pytest.fixture
def lexicon(spark):
    entries = [
        ("price", "cheap", 1.0),
        ("taste", "cheap", -0.5),
        ("service", "slow", 2.0),
        ("parking", "car", 9.0),
    ]
    return topics.lexicon_scorer(make_dataframe(spark, "topic_lexicon", entries))


def test_scores_are_softmax_of_summed_weights(spark, lexicon):
    ranked_df = topics.rank_topics(
        make_dataframe(spark, TEXTS_SCHEMA, [("R1", "Cheap, cheap but slow by car")]),
        lexicon,
    )
    denominator = 2 * math.e**2 + 1 + 1 / math.e
    assert values(ranked_df, "rank", "label", "score") == [
        (1, "price", pytest.approx(math.e**2 / denominator)),
        (2, "service", pytest.approx(math.e**2 / denominator)),
        (3, "portion", pytest.approx(1 / denominator)),
        (4, "taste", pytest.approx(1 / math.e / denominator)),
    ]


def test_long_text_is_scored_without_truncation(spark, lexicon):
    texts_df = make_dataframe(
        spark,
        TEXTS_SCHEMA,
        [(None, ""), ("long", "cheap cheap slow " * 20_000 + "slow")],
    )
    assert values(topics.main_topics(texts_df, lexicon), "review_id", "topic") == [
        (None, "none"),
        ("long", "service"),
    ]
    totals_df = (
        topics.rank_topics(texts_df, lexicon).groupBy("review_id").agg(F.sum("score"))
    )
    assert [total for _, total in collect_sorted_rows(totals_df)] == pytest.approx(
        [1, 1]
    )


def test_vector_scorer_supports_arbitrary_labels(spark):
    scorer = topics.vector_scorer(
        build_vocabulary(spark, {"queue": [1, 0], "wait": [2, 0], "soup": [0, 1]}),
        scale=1,
    )
    ranked_df = topics.rank_topics(
        make_dataframe(spark, TEXTS_SCHEMA, [("R1", "long wait")]),
        scorer,
        ["unknown", "soup", "queue"],
    )
    assert values(ranked_df, "rank", "label") == [
        (1, "queue"),
        (2, "unknown"),
        (3, "soup"),
    ]
    assert values(ranked_df, "score")[-1] == (pytest.approx(math.e / (math.e + 2)),)


@pytest.mark.parametrize(
    ("top_n", "diversity", "max_broadcast_bytes"),
    [(5, 0.5, 2**20), (3, 0.9, 2**20), (1, 0.0, 2**20), (5, 0.5, 0)],
)
def test_mmr_selection_matches_reference_implementation(
    spark, monkeypatch, top_n, diversity, max_broadcast_bytes
):
    monkeypatch.setattr("stallwatch.reviews.vocabulary.MAX_WORDS_PER_BLOCK", 200)
    rng = random.Random(0)
    vectors = dict(
        zip(
            (f"w{i}" for i in range(40)),
            np.random.default_rng(0).normal(size=(40, 512)),
        )
    )
    vectors |= {"zero": np.zeros(512), "twin": vectors["w1"], "é鸡": 3 * vectors["w1"]}
    tokens_by_review = {
        f"R{i}": rng.choices([*vectors, "unknown"], k=rng.randrange(30))
        for i in range(300)
    }
    vocabulary = build_vocabulary(
        spark, vectors, ["w0"], max_broadcast_bytes=max_broadcast_bytes
    )
    texts_df = make_dataframe(
        spark,
        TEXTS_SCHEMA,
        [
            (review_id, " ".join(tokens))
            for review_id, tokens in tokens_by_review.items()
        ],
    )

    selected_df = keywords.select_mmr_terms(texts_df, vocabulary, top_n, diversity)
    assert ("Join" in get_physical_plan(selected_df)) == (max_broadcast_bytes == 0)
    assert dict(values(selected_df, "review_id", "picks.term")) == {
        review_id: select_expected_keywords(
            {word: vectors[word] for word in set(tokens) - {"w0", "unknown"}},
            top_n,
            diversity,
        )
        for review_id, tokens in tokens_by_review.items()
    }


def test_keywords_are_lemmatised_once_and_texts_without_keywords_are_retained(spark):
    vectors = {"portion": [1, 0], "portions": [1, 1], "prices": [0, 1], "the": [1, 2]}
    lemmas = {"portions": "portion", "prices": "price", "price": "cost"}
    extractor = keywords.vector_extractor(
        build_vocabulary(spark, vectors, ["the"], lemmas)
    )
    texts_df = make_dataframe(
        spark,
        TEXTS_SCHEMA,
        [("R1", "Portions, the portion, prices"), ("R2", "the unknown"), (None, "")],
    )
    assert collect_sorted_rows(keywords.explode_keywords(extractor(texts_df))) == [
        (None, None),
        ("R1", "portion"),
        ("R1", "price"),
        ("R2", None),
    ]


def test_vocabulary_join_fallback_matches_broadcast_results(spark, rough, monkeypatch):
    monkeypatch.setattr("stallwatch.reviews.vocabulary.MAX_WORDS_PER_BLOCK", 3)
    inputs = QueryInputs(spark, rough)
    texts_df = materialize(inputs.cleaned_reviews("published_at_date", null_id=True))
    broadcast_vocab, join_vocab = (
        Vocabulary(
            inputs.table("term_vectors"), inputs.table("stop_words"), None, max_bytes
        )
        for max_bytes in (2**20, 0)
    )
    assert broadcast_vocab.broadcast is not None and join_vocab.broadcast is None
    assert_results_equal(
        keywords.term_relevance(texts_df, join_vocab),
        keywords.term_relevance(texts_df, broadcast_vocab),
    )
    assert_results_equal(
        *(
            topics.rank_topics(texts_df, topics.vector_scorer(vocabulary))
            for vocabulary in (join_vocab, broadcast_vocab)
        )
    )


def test_search_finds_similar_reviews_without_term_overlap(spark):
    vocabulary = build_vocabulary(
        spark, {"costly": [1, 0], "expensive": [1, 0.1], "tasty": [0, 1]}
    )
    texts_df = make_dataframe(
        spark,
        TEXTS_SCHEMA,
        [("R1", "tasty"), ("R2", "so costly"), ("R3", "costly"), ("R4", "unknown")],
    )
    matches_df = find_similar_reviews(
        texts_df.withColumn("place_id", lit("P1")),
        vocabulary,
        ["Expensive", "unknown"],
        limit=9,
    )
    assert values(matches_df, "search_text", "rank", "review_id") == [
        ("Expensive", 1, "R2"),
        ("Expensive", 2, "R3"),
        ("Expensive", 3, "R1"),
    ]
