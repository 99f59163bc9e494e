"""Score reviews against a small set of topic labels.

A scorer takes texts and labels, and replaces the `processed` column with `logits`, an array with one
value per label. Scores, ranks and main topics are derived from the logits the same way for every scorer.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    col,
    element_at,
    exp,
    explode_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from stallwatch.functions.scores import comparable
from stallwatch.functions.text import tokens
from stallwatch.operators.joins import fits_broadcast, salted_join
from stallwatch.operators.matrices import (
    from_matrix,
    list_parent_indices,
    normalize_rows,
)
from stallwatch.reviews.vocabulary import TermBags, Vocabulary
from stallwatch.settings import TOPIC_LABELS
from stallwatch.sources.scratch import materialize

Scorer = Callable[[DataFrame, Sequence[str]], DataFrame]

NO_TOPIC = "none"


def lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """Build a scorer that sums each label's weights from a (`topic`, `term`, `weight`) lexicon over a text's tokens.

    The lexicon's size is checked first. A small lexicon is broadcast, so scoring needs no shuffle. A larger one
    is joined to the exploded tokens, which requires rows to be unique on the columns other than the text.
    """
    lexicon = lexicon.select("term", "topic", "weight")
    if not fits_broadcast(lexicon):
        return partial(_compute_logits_by_join, lexicon)
    broadcast_lexicon = lexicon.sparkSession.sparkContext.broadcast(lexicon.toArrow())

    def score(texts: DataFrame, labels: Sequence[str]) -> DataFrame:
        @arrow_udf("array<double>")
        def compute_logits(words: pa.Array) -> pa.Array:
            return from_matrix(
                _sum_lexicon_weights(words, broadcast_lexicon.value, labels)
            )

        return texts.withColumn("logits", compute_logits(tokens("processed"))).drop(
            "processed"
        )

    return score


def vector_scorer(vocabulary: Vocabulary, scale: float = 10.0) -> Scorer:
    """Build a scorer whose logits are `scale` times the cosine similarity of the label and mean text embeddings."""

    def score(texts: DataFrame, labels: Sequence[str]) -> DataFrame:
        label_vectors = normalize_rows(vocabulary.embeddings_of(labels)).T

        def compute_logits(bags: TermBags) -> list[pa.Array]:
            return [
                from_matrix(scale * (normalize_rows(bags.text_vectors) @ label_vectors))
            ]

        return vocabulary.map_texts(texts, compute_logits, "logits array<double>")

    return score


def score_labels(
    texts: DataFrame, scorer: Scorer, labels: Sequence[str] = TOPIC_LABELS
) -> DataFrame:
    """Replace `processed` with `logits` and their softmax `scores`, both in label order.

    The maximum logit is subtracted first, so the large logits of a long text cannot cause overflow.
    """
    exp_logits = [
        exp(logit - col("_largest")) for logit in _label_columns("logits", labels)
    ]
    scores = [
        exp_logit / col("_total") for exp_logit in _label_columns("_powers", labels)
    ]
    return (
        scorer(texts, labels)
        .withColumn("_largest", array_max("logits"))
        .withColumn("_powers", array(*exp_logits))
        .withColumn("_total", reduce(add, _label_columns("_powers", labels)))
        .withColumn("scores", array(*scores))
        .drop("_largest", "_powers", "_total")
    )


def rank_topics(
    texts: DataFrame, scorer: Scorer, labels: Sequence[str] = TOPIC_LABELS
) -> DataFrame:
    """Return one row per review and label, with its `score` and `rank`. Ties are broken by label order.

    Labels are sorted in an array within each row, which avoids a window function.
    """
    label_structs = [
        struct(
            (-comparable(col("logits")[index])).alias("sort_key"),
            lit(index).alias("index"),
            lit(label).alias("label"),
            col("scores")[index].alias("score"),
        )
        for index, label in enumerate(labels)
    ]
    ranked = score_labels(texts, scorer, labels).select(
        "review_id", posexplode(sort_array(array(*label_structs)))
    )
    return ranked.select(
        "review_id", "col.label", "col.score", (col("pos") + 1).alias("rank")
    )


def main_topics(
    texts: DataFrame, scorer: Scorer, labels: Sequence[str] = TOPIC_LABELS
) -> DataFrame:
    """Apply `score_labels` and add `topic`, the top-scoring label or `NO_TOPIC` if all labels tie."""
    sort_keys = array(*map(comparable, _label_columns("logits", labels)))
    top_label = element_at(
        lit(list(labels)), array_position(sort_keys, array_max(sort_keys)).cast("int")
    )
    topic = when(array_max(sort_keys) == array_min(sort_keys), NO_TOPIC).otherwise(
        top_label
    )
    return score_labels(texts, scorer, labels).withColumn("topic", topic)


def _sum_lexicon_weights(
    words: pa.ListArray, lexicon: pa.Table, labels: Sequence[str]
) -> np.ndarray:
    terms = lexicon["term"].combine_chunks().dictionary_encode()
    term_ids = (
        pc.index_in(words.flatten(), value_set=terms.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    row_ids = list_parent_indices(words)[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    sums = np.zeros((len(words), len(labels)))
    for label_index, label in enumerate(labels):
        label_weights = (
            lexicon["weight"].to_numpy() * pc.equal(lexicon["topic"], label).to_numpy()
        )
        sums[:, label_index] = np.bincount(
            row_ids,
            np.bincount(terms.indices.to_numpy(), label_weights)[term_ids],
            len(words),
        )
    return sums


def _compute_logits_by_join(
    lexicon: DataFrame, texts: DataFrame, labels: Sequence[str]
) -> DataFrame:
    group_columns = [name for name in texts.columns if name != "processed"]
    words = materialize(texts).select(
        *group_columns, explode_outer(tokens("processed")).alias("_term")
    )
    weighted_terms = salted_join(
        words, lexicon.toDF("_term", "_topic", "_weight"), ["_term"], "left"
    )
    sums = (
        F.sum(when(col("_topic") == label, col("_weight")).otherwise(0.0))
        for label in labels
    )
    return weighted_terms.groupBy(*group_columns).agg(array(*sums).alias("logits"))


def _label_columns(array_column: str, labels: Sequence[str]) -> list[Column]:
    return [col(array_column)[index] for index in range(len(labels))]
