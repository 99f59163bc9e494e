"""Tests for fitting themes on packed blocks of reviews. All texts are synthetic."""

import random

from stallwatch.learning import themes
from tests.builders import make_dataframe
from tests.comparing import assert_results_equal, traffic


def test_fit_avoids_shuffling_weights_per_term_count_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        [f"word{rng.randrange(500)}" for _ in range(rng.randint(1, 60))]
        for _ in range(4000)
    ]
    texts_df = make_dataframe(
        spark,
        "review_id string, processed string",
        [(f"R{i}", " ".join(tokens)) for i, tokens in enumerate(texts)],
    )
    inputs = (
        texts_df,
        make_dataframe(spark, "stop_words", []),
        make_dataframe(spark, "lemma_forms", []),
    )
    iterations = 3
    num_term_counts = sum(len(set(tokens)) for tokens in texts)
    with traffic(spark) as metrics:
        single_block_df = themes.discover_themes(*inputs, iterations=iterations)
    assert 0 < metrics["shuffled"] < 15 * num_term_counts * (iterations + 1)

    monkeypatch.setattr(themes, "COUNTS_PER_BLOCK", num_term_counts // 5)
    assert_results_equal(
        themes.discover_themes(*inputs, iterations=iterations), single_block_df
    )
