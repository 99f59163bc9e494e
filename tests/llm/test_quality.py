"""Test text statistics, the rule-based label model and the Gaussian discriminant classifier."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwatch.llm import quality_rules
from stallwatch.llm.quality_classifier import features, fit_discriminant
from stallwatch.llm.quality_rules import (
    LabelingRule,
    fit_label_model,
    filter_by_quality,
)
from stallwatch.llm.text_statistics import measure, with_statistics
from stallwatch.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_junk_text,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

LABELS = "doc_id bigint, quality int"
TEXT_FRAGMENTS = st.sampled_from(
    [*"aB #<é\n\t\v 鸡🍚\0", "a b c ", "a long word" * 2, "abcdefgh", "\na\n"]
)


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_short_words": sum(
            len(word) <= 3 and any(map(str.isalpha, word)) for word in words
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_statistics_match_python_reference(texts):
    for text, stats in zip(
        texts[1:], measure(pa.array(texts, pa.string())[1:]).to_pylist(), strict=True
    ):
        assert compute_expected_counts(text).items() <= stats.items()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate a corpus in which every fifth text is junk."""
    rng = random.Random(0)
    return [
        generate_prose(rng, rng.randrange(9, 30)) if i % 5 else generate_junk_text(rng)
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def measured(spark, texts):
    return materialize(with_statistics(create_docs_df(spark, enumerate(texts))))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.98, 0.9, 0.8, 0.95, 0.7])
    specificity = np.array([0.6, 0.9, 0.75, 0.8, 0.65])
    is_good = rng.random((40_000, 1)) < 0.7
    positive_votes = np.where(
        is_good,
        rng.random((len(is_good), 5)) < sensitivity,
        rng.random((len(is_good), 5)) >= specificity,
    )
    ratios = np.where(rng.random(positive_votes.shape) < 0.3, 0.5, 1.0 - positive_votes)
    table = pa.table(
        {
            "one": np.ones(len(is_good)),
            **{f"r{rule}": ratios[:, rule] for rule in range(5)},
        }
    )
    model = fit_label_model(
        spark.createDataFrame(table),
        [LabelingRule("", f"r{rule}", "one", 0, 1) for rule in range(5)],
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.03
    )


def test_label_model_keeps_prose_and_drops_junk(measured):
    assert values(fit_label_model(measured).judge(measured), "doc_id", "kept") == [
        (i, i % 5 > 0) for i in range(600)
    ]


def test_rule_that_often_rejects_good_texts_is_outvoted(spark, texts):
    modified_texts = [
        text.replace(".\n", "\n").rstrip(".") if i % 5 == 1 else text
        for i, text in enumerate(texts)
    ]
    stats_df = with_statistics(create_docs_df(spark, enumerate(modified_texts)))
    predictions_df = fit_label_model(stats_df).judge(stats_df).filter("doc_id % 5 = 1")
    assert (
        values(predictions_df, "kept", "objections")
        == [(True, ["lines_end_sentences"])] * 120
    )


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark, texts):
    assert (
        filter_by_quality(create_docs_df(spark, enumerate(texts[1::5]))).count() == 120
    )


def test_quality_rules_handle_edge_cases_and_empty_input(spark, texts):
    expected_rows = [
        (None, texts[1]),
        (7, texts[2]),
        (7, texts[2]),
        (8, generate_prose(random.Random(1), 3000)),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, [*expected_rows, *enumerate(EDGE_CASE_TEXTS, 100)]),
        "kept",
        "n_words",
    )
    filtered_df = filter_by_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and values(filtered_df, "doc_id", "text") == expected_rows
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert collect_sorted_rows(filter_by_quality(create_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(docs_df, quality_rules.RULES * 2)


def test_discriminant_is_accurate_on_held_out_texts(spark, measured):
    labels_df = make_dataframe(
        spark, LABELS, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    )
    scored_df = (
        fit_discriminant(measured, labels_df).score(measured).filter("doc_id >= 300")
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == (doc_id % 5 > 0)
                for doc_id, score in values(scored_df, "doc_id", "score")
            ]
        )
        > 0.98
    )


def test_scores_match_two_class_gaussian_posterior(spark, measured):
    # Use labels nearly independent of the texts so the scores do not saturate at 0 or 1.
    labels = np.arange(600) % 3 > 0
    model = fit_discriminant(
        measured,
        make_dataframe(spark, LABELS, list(enumerate(map(int, labels)))),
        "quality",
        0.3,
        0,
    )
    feature_matrix = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(measured.select("doc_id", features()))
        ]
    )
    covariances = [
        np.cov(feature_matrix[labels == label].T, bias=True) for label in (0, 1)
    ]
    ridge = np.diag(np.maximum(feature_matrix.var(axis=0), 1e-4)) / 1000
    densities = []
    for label, class_covariance in enumerate(covariances):
        covariance = (
            0.7 * class_covariance
            + 0.3 * (covariances[0] + 2 * covariances[1]) / 3
            + ridge
        )
        centered = feature_matrix - feature_matrix[labels == label].mean(axis=0)
        squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        densities.append(
            (sum(labels == label) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    scores = [score for _, score in values(model.score(measured), "doc_id", "score")]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_discriminant_handles_edge_cases_and_empty_input(spark, measured):
    labels_df = make_dataframe(
        spark,
        LABELS,
        [(0, 0), (1, 1), (1, 0), (2, 1), (2, 1), (3, None), (4, 7), (None, 1)],
    )
    edge_case_df = with_statistics(
        add_conflicting_columns(
            create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]),
            "score",
        )
    )
    scored_df = fit_discriminant(measured, labels_df).score(edge_case_df)
    assert_conflicting_columns_preserved(scored_df)
    scores = values(scored_df, "n_words", "score")
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= min(num_words, 1) for num_words, score in scores
    )

    single_class_model = fit_discriminant(measured, labels_df.filter("quality = 1"))
    assert values(single_class_model.score(measured.limit(1)), "score") == [
        (pytest.approx(3 / 4),)
    ]
    assert (
        collect_sorted_rows(
            fit_discriminant(measured.limit(0), labels_df).score(measured.limit(0))
        )
        == []
    )
