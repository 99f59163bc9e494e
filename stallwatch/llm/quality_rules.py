"""Classify quality with weak supervision: rules vote or abstain, and votes are weighted by estimated accuracy.

Requiring every rule to pass would reject a good document on a single failed check. Instead, true quality is a
latent class. Expectation-maximization estimates each rule's accuracy from the rules' agreement over the whole
corpus, without labels (Dawid and Skene, 1979), and documents are filtered by their posterior probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    lit,
    struct,
    try_divide,
    when,
)

from stallwatch.llm.frames import get_unused_column_name, with_fields
from stallwatch.llm.text_statistics import with_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one count per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Priors, with a pseudo-count of this many documents: most documents are good, a rule rarely rejects a good one,
# and it detects only about half of the bad ones. The priors also make the two latent classes identifiable.
PRIOR_DOCUMENTS = 20
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.4


@dataclass(frozen=True)
class LabelingRule:
    """Threshold rule on `part` / `whole`: votes good at or beyond `good`, bad at or beyond `bad`, else abstains."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return `GOOD`, `BAD` or `ABSTAIN`. The rule also abstains if the ratio is undefined."""
        scaled_ratio = (try_divide(self.part, self.whole) - self.good) / (
            self.bad - self.good
        )
        return (
            when(scaled_ratio <= 0, GOOD)
            .when(scaled_ratio >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("few_symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    LabelingRule("few_capitals", "n_capitals", "n_letters", good=0.15, bad=0.5),
    LabelingRule("few_exclamations", "n_exclamations", "n_words", good=0.02, bad=0.2),
    LabelingRule("mostly_letters", "n_letters", "word_chars", good=0.9, bad=0.8),
    LabelingRule("words_have_letters", "n_letter_words", "n_words", good=0.9, bad=0.8),
    LabelingRule("has_function_words", "n_short_words", "n_words", good=0.2, bad=0.1),
    LabelingRule(
        "lines_end_sentences", "n_closed_lines", "n_lines", good=0.6, bad=0.12
    ),
    LabelingRule("few_repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3),
    LabelingRule(
        "few_repeated_phrases", "n_repeat_words", "n_words", good=0.2, bad=0.4
    ),
    LabelingRule("no_dominant_word", "n_top_word", "n_words", good=0.15, bad=0.25),
    LabelingRule("varied_vocabulary", "n_distinct_words", "n_words", good=0.3, bad=0.1),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good, and the log-likelihood ratios of each rule's good and bad votes.

        A rule that performs worse than chance is ignored rather than inverted.
        """
        good_weights = np.log(self.on_good / (1 - self.on_bad))
        bad_weights = np.log((1 - self.on_good) / self.on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.maximum(good_weights, 0),
            np.minimum(bad_weights, 0),
        )

    def judge(self, doc_stats: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add `base_failed`, `kept`, `quality_probability` and `objections` to the output of `with_statistics`.

        A text with fewer than 50 words, or more than half of them in repeated phrases, is flagged `base_failed` and
        never kept; this includes null and empty texts. Any other text is kept if its posterior is at least
        `min_probability`. `objections` lists the rules that voted `BAD`. Document ids are not used.
        """
        prior_log_odds, good_weights, bad_weights = self.evidence()
        log_odds = lit(prior_log_odds)
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            log_odds += lit([bad_weight, 0.0, good_weight])[rule.vote() - BAD]
        probability = 1 / (1 + exp(-log_odds))
        word_count = col("n_words")
        base_failed = (word_count < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
        )
        failed_rules = array(
            *(when(rule.vote() == BAD, rule.name) for rule in self.rules)
        )
        prediction = struct(
            base_failed.alias("base_failed"),
            (~base_failed & (probability >= min_probability)).alias("kept"),
            probability.alias("quality_probability"),
            array_compact(failed_rules).alias("objections"),
        )
        return with_fields(doc_stats, prediction)


def fit_label_model(
    doc_stats: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate rule accuracies from all `with_statistics` rows. Falls back to the priors if the input is empty."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(
        doc_stats.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    counts = np.array([count for _, count in pattern_counts], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN

    def compute_smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + PRIOR_DOCUMENTS * prior_rate) / (trials + PRIOR_DOCUMENTS)

    good_counts = bad_counts = np.zeros(len(counts))
    for _ in range(max_iterations):
        model = LabelModel(
            tuple(rules),
            good_share=float(
                compute_smoothed_rate(
                    good_counts.sum(),
                    good_counts.sum() + bad_counts.sum(),
                    PRIOR_GOOD_SHARE,
                )
            ),
            on_good=compute_smoothed_rate(
                good_counts @ voted_good, good_counts @ voted, PRIOR_ON_GOOD
            ),
            on_bad=compute_smoothed_rate(
                bad_counts @ voted_bad, bad_counts @ voted, PRIOR_ON_BAD
            ),
        )
        prior_log_odds, good_weights, bad_weights = model.evidence()
        expected_good = counts / (
            1
            + np.exp(
                -(prior_log_odds + voted_good @ good_weights + voted_bad @ bad_weights)
            )
        )
        if np.abs(expected_good - good_counts).sum() <= tolerance * counts.sum():
            break
        good_counts = expected_good
        bad_counts = counts - expected_good
    return model


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on `docs` and return the rows that `LabelModel.judge` keeps, with the input schema.

    Text statistics are computed twice, once for fitting and once for scoring, to avoid shuffling the texts.
    """
    model = fit_label_model(with_statistics(docs.select("text")), rules)
    row_col = get_unused_column_name(docs, "row")
    scored = model.judge(
        with_statistics(docs.select(struct("*").alias(row_col), "text")),
        min_probability,
    )
    return scored.filter("kept").select(f"{row_col}.*")
