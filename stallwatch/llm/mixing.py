"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

The marginals are correlated, so reweighting one independently would distort the others. Iterative
proportional fitting (Deming and Stephan, 1940) rescales the weights to each marginal in turn until they
converge. It runs on a contingency table with one cell per combination of values. The table stays in
Spark because cardinality can be high: a source may be a host name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stallwatch.llm.frames import get_unused_column_name, with_fields, with_lookup
from stallwatch.operators.joins import broadcast_if_small
from stallwatch.sources.scratch import materialize, scratch_scope

MIN_TOPIC_WORD_CHARS = 6
# Without a cap, the weight of a value with too few tokens to meet its target would grow on every iteration.
MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class TargetMarginal:
    """Target distribution of tokens over the values of one column.

    Shares are proportional to `weights`, where unlisted values get 0 and the key None matches null. Without weights,
    they are proportional to each value's token count raised to `exponent`: 1 preserves them and 0 makes them uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.weights is not None and min(self.weights.values(), default=-1) < 0:
            raise ValueError(
                f"the weights of {self.column} must be given and not negative"
            )

    def wanted(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalized target share of a value with the given token count."""
        if self.weights is None:
            share = F.pow(token_count, self.exponent)
        else:
            share = coalesce(
                *(
                    when(value.eqNullSafe(category), float(weight))
                    for category, weight in self.weights.items()
                )
            )
        return coalesce(when(token_count > 0, share), lit(0.0))


MARGINS = (
    TargetMarginal("source", exponent=0.5),
    TargetMarginal("lang", exponent=0.7),
    TargetMarginal("topic", exponent=0.7),
)


def with_tokens_and_topic(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` (the word count of `text`) and a `topic` id, for corpora that have neither.

    The topic is a MinHash of the long words, so texts with more vocabulary in common are more likely
    to share a topic. A text without long words has a null topic, and a null text has 0 tokens.
    """
    long_words = regexp_extract_all("text", lit(rf"\S{{{MIN_TOPIC_WORD_CHARS},}}+"), 0)
    topic = pmod(
        array_min(transform(long_words, lambda word: F.hash(word))), lit(num_topics)
    )
    token_count = coalesce(regexp_count("text", lit(r"\S++")), lit(0)).cast("long")
    return with_fields(
        docs, struct(token_count.alias("n_tokens"), topic.alias("topic"))
    )


def calibrate_mixture(
    docs: DataFrame,
    marginals: Sequence[TargetMarginal] = MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling `probability` and a `selected` flag. The input must have an `n_tokens` column.

    In expectation the selected rows hold `token_share` of all tokens, distributed according to `marginals`. Sampling
    is without replacement, so a value with too few tokens is fully selected. If marginals conflict, the first takes priority.

    Null is treated as its own category. Null or negative token counts are treated as 0, and those rows are sampled
    with their cell's probability. Sampling uses a hash of `doc_id` and `seed`, so it is deterministic across retries,
    and rows with the same id, or with null ids, get the same random value.
    """
    cells = broadcast_if_small(fit_sampling_probabilities(docs, marginals, token_share))
    random_value = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53

    def build_sampling_fields(probability: Column) -> Column:
        return struct(
            probability.alias("probability"),
            (random_value < probability).alias("selected"),
        )

    return with_lookup(docs, _cell_key(marginals), cells, build_sampling_fields)


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[TargetMarginal] = MARGINS,
    token_share: float = 0.5,
) -> DataFrame:
    """Return the rows `calibrate_mixture` selects, with the input schema. Token counts and topics come from `text`."""
    row_col = get_unused_column_name(docs, "row")
    required_cols = {"doc_id", "text", *(marginal.column for marginal in marginals)} - {
        "topic"
    }
    enriched = with_tokens_and_topic(
        docs.select(struct("*").alias(row_col), *sorted(required_cols))
    )
    return (
        calibrate_mixture(enriched, marginals, token_share)
        .filter("selected")
        .select(f"{row_col}.*")
    )


def fit_sampling_probabilities(
    docs: DataFrame,
    marginals: Sequence[TargetMarginal],
    token_share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Return (`cell`, `probability`), iterating until no probability's relative change exceeds `tolerance`."""
    if not marginals or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one margin, and a token_share above 0 and at most 1"
        )
    with scratch_scope(docs.sparkSession) as persist_result:
        token_count = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
        cells = materialize(
            docs.groupBy(_cell_key(marginals).alias("cell")).agg(
                token_count, lit(token_share).alias("weight")
            )
        )
        tokens_per_share = _compute_tokens_per_share(cells, marginals, token_share)
        for _ in range(max_iterations):
            cells = cells.withColumn("before", _sampling_probability())
            for marginal in reversed(marginals):
                cells = materialize(
                    _fit_marginal(cells, marginal, tokens_per_share[marginal.column])
                )
            if cells.filter(
                F.abs(_sampling_probability() - col("before"))
                > tolerance * col("before")
            ).isEmpty():
                break
        return persist_result(
            cells.select("cell", _sampling_probability().alias("probability"))
        )


def _compute_tokens_per_share(
    cells: DataFrame, marginals: Sequence[TargetMarginal], token_share: float
) -> dict[str, float]:
    """Map each marginal's column to the factor that converts its unnormalized shares into target token counts."""
    factors = []
    for marginal in marginals:
        tokens_by_value = cells.groupBy(
            col("cell")[marginal.column].alias("value")
        ).agg(F.sum("tokens").alias("tokens"))
        factor = try_divide(
            token_share * F.sum("tokens"),
            F.sum(marginal.wanted(col("value"), col("tokens"))),
        )
        factors.append(
            tokens_by_value.agg(lit(marginal.column), coalesce(factor, lit(0.0)))
        )
    return dict(reduce(DataFrame.union, factors).collect())


def _fit_marginal(
    cells: DataFrame, marginal: TargetMarginal, tokens_per_share: float
) -> DataFrame:
    value = col("cell")[marginal.column]
    token_sums = F.sum("tokens").alias("available"), F.sum(
        col("tokens") * _sampling_probability()
    ).alias("expected")
    target_tokens = tokens_per_share * marginal.wanted(col("value"), col("available"))
    factor = coalesce(try_divide(target_tokens, col("expected")), lit(1.0))
    factors = (
        cells.groupBy(value.alias("value"))
        .agg(*token_sums)
        .select("value", factor.alias("factor"))
    )
    scaled_weight = least(col("weight") * col("factor"), lit(MAX_WEIGHT))
    return (
        cells.join(factors, value.eqNullSafe(col("value")))
        .withColumn("weight", scaled_weight)
        .drop("value", "factor")
    )


def _cell_key(marginals: Sequence[TargetMarginal]) -> Column:
    return struct(*(marginal.column for marginal in marginals))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))
