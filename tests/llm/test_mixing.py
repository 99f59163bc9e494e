"""Test raking (iterative proportional fitting) against a NumPy reference, and sampling against target marginals."""

import numpy as np
import pandas as pd
import pytest

from stallwatch.llm.mixing import (
    TargetMarginal,
    calibrate_mixture,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    add_conflicting_columns,
    split_words,
)

TARGET_PROPORTIONS = {
    "source": [0.2, 0.3, 0.5],
    "lang": [0.6, 0.4],
    "topic": [0.25] * 4,
}
PROFILES_SCHEMA = "doc_id bigint, source string, n_tokens bigint"


@pytest.fixture(scope="module")
def mixed(spark) -> pd.DataFrame:
    """Calibrate a corpus skewed toward one source, with language and topic correlated with source."""
    rng = np.random.default_rng(0)
    source = rng.choice(3, 40_000, p=[0.6, 0.2, 0.2])
    columns = {
        "doc_id": np.arange(40_000),
        "source": source,
        "lang": (rng.random(40_000) < 0.2 + 0.2 * source).astype(int),
        "topic": rng.binomial(3, 0.35 + 0.1 * source),
        "n_tokens": rng.integers(1, 100 * (source + 1)),
    }
    marginals = [
        TargetMarginal(column, dict(enumerate(proportions)))
        for column, proportions in TARGET_PROPORTIONS.items()
    ]
    return calibrate_mixture(
        spark.createDataFrame(pd.DataFrame(columns)), marginals, token_share=0.15
    ).toPandas()


def test_probabilities_match_numpy_reference(mixed):
    strata = mixed.groupby(list(TARGET_PROPORTIONS))
    fitted = token_counts = strata.n_tokens.sum().to_numpy().reshape(3, 2, 4)
    for axis, proportions in list(enumerate(TARGET_PROPORTIONS.values())) * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted = fitted * np.expand_dims(
            0.15
            * token_counts.sum()
            * np.array(proportions)
            / fitted.sum(axis=other_axes),
            other_axes,
        )
    assert strata.probability.max().to_numpy() == pytest.approx(
        (fitted / token_counts).ravel(), rel=2e-3
    )


@pytest.mark.parametrize("column", TARGET_PROPORTIONS)
def test_sample_matches_target_marginals(mixed, column):
    sampled_tokens = mixed[mixed.selected].groupby(column).n_tokens.sum()
    assert list(sampled_tokens / (0.15 * mixed.n_tokens.sum())) == pytest.approx(
        TARGET_PROPORTIONS[column], rel=0.08
    )


def test_fully_samples_undersized_source_and_excludes_unlisted_source(spark):
    docs = [
        (None, "big", 450),
        (1, "big", 225),
        (1, "big", 225),
        (2, "big", None),
        (3, "big", -5),
    ]
    docs += [(4, None, 10), (5, "unlisted", 90)]
    marginals = [TargetMarginal("source", {"big": 1, None: 1, "absent": 5})]
    result_df = calibrate_mixture(
        add_conflicting_columns(
            make_dataframe(spark, PROFILES_SCHEMA, docs), "probability", "weight"
        ),
        marginals,
        0.9,
    )
    assert [
        probability for _, probability in values(result_df, "doc_id", "probability")
    ] == pytest.approx([0.5] * 5 + [1, 0])
    assert len(set(values(result_df.where("doc_id = 1"), "selected"))) == 1
    assert values(result_df.where("doc_id > 3"), "doc_id", "selected") == [
        (4, True),
        (5, False),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert (
        collect_sorted_rows(
            calibrate_mixture(make_dataframe(spark, PROFILES_SCHEMA, []), marginals)
        )
        == []
    )


def test_counts_words_as_tokens_and_assigns_topics_by_vocabulary(spark):
    texts = [*EDGE_CASE_TEXTS, "chicken with ginger", "ginger or chicken chicken"]
    profiles = values(
        with_tokens_and_topic(create_docs_df(spark, enumerate(texts))),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert [num_tokens for _, num_tokens, _ in profiles] == [
        len(split_words(text)) for text in texts
    ]
    assert profiles[0][2] is None and profiles[-1][2] == profiles[-2][2] in range(8)


def test_sampling_preserves_columns_and_is_independent_of_partitioning(spark):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, enumerate(EDGE_CASE_TEXTS[:-1] * 20)),
        "source",
        "lang",
        "topic",
        "selected",
    )
    sample_df = sample_mixture(docs_df)
    assert (
        sample_df.columns == docs_df.columns and 0 < sample_df.count() < docs_df.count()
    )
    assert collect_sorted_rows(
        sample_mixture(docs_df.repartition(7))
    ) == collect_sorted_rows(sample_df)
    assert_conflicting_columns_preserved(sample_df)
