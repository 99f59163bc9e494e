"""Extract relevant, diverse keywords from each text.

Functions take a DataFrame with the text in `processed`, drop that column and pass the others through.
An extractor replaces it with `keywords`, a sorted array of distinct values.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    explode_outer,
    inline,
    sort_array,
)

from stallwatch.functions.text import tokens
from stallwatch.operators.joins import broadcast_if_small
from stallwatch.operators.matrices import row_dot_products, to_list_array
from stallwatch.reviews.vocabulary import TermBags, Vocabulary

Extractor = Callable[[DataFrame], DataFrame]


def content_words(
    texts: DataFrame, stop_words: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return one row per `term` occurrence, excluding stop words. With `distinct`, deduplicate within each text."""
    words = array_distinct(tokens("processed")) if distinct else tokens("processed")
    occurrences = texts.withColumn("term", explode(words)).drop("processed")
    return occurrences.join(broadcast_if_small(stop_words), "term", "anti").select(
        *occurrences.columns
    )


def candidate_terms(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `term` per text, excluding stop words."""
    words = content_words(texts, stop_words)
    return words.groupBy(*words.columns).agg(count("*").alias("occurrences"))


def term_relevance(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per text and in-vocabulary `term`, with their cosine similarity as `relevance`."""

    def score_terms(bags: TermBags) -> list[pa.Array]:
        return [
            to_list_array(
                pa.StructArray.from_arrays(
                    [bags.terms, bags.relevance], ["term", "relevance"]
                ),
                bags.sizes,
            )
        ]

    scored = vocabulary.map_texts(
        texts, score_terms, "scored array<struct<term: string, relevance: double>>"
    )
    return scored.select("*", inline("scored")).drop("scored")


def select_mmr_terms(
    texts: DataFrame, vocabulary: Vocabulary, top_n: int = 5, diversity: float = 0.5
) -> DataFrame:
    """Add `picks`, each text's `top_n` terms by maximal marginal relevance (MMR), in selection order.

    The most relevant term is selected first. Each later step trades off relevance against similarity to the
    terms already selected (Carbonell and Goldstein, SIGIR 1998). Ties are broken lexicographically.
    """

    def select_terms(bags: TermBags) -> list[pa.Array]:
        indices = _select_mmr_indices(bags, top_n, diversity)
        fields = [
            bags.terms.take(indices),
            bags.lemmas.take(indices),
            bags.relevance[indices],
        ]
        selected = pa.StructArray.from_arrays(fields, ["term", "lemma", "relevance"])
        return [to_list_array(selected, np.minimum(bags.sizes, top_n))]

    return vocabulary.map_texts(
        texts,
        select_terms,
        "picks array<struct<term: string, lemma: string, relevance: double>>",
    )


def vector_extractor(
    vocabulary: Vocabulary, top_n: int = 5, diversity: float = 0.5
) -> Extractor:
    """Build an extractor that returns the distinct lemmas of each text's MMR-selected terms."""

    def extract(texts: DataFrame) -> DataFrame:
        selected = select_mmr_terms(texts, vocabulary, top_n, diversity)
        return selected.withColumn(
            "keywords", sort_array(array_distinct("picks.lemma"))
        ).drop("picks")

    return extract


def explode_keywords(keyword_sets: DataFrame) -> DataFrame:
    """Return one row per review and `keyword`. A review with no keywords yields one row with a null keyword."""
    return keyword_sets.select("review_id", explode_outer("keywords").alias("keyword"))


def _select_mmr_indices(bags: TermBags, top_n: int, diversity: float) -> np.ndarray:
    """Return the indices of the MMR-selected terms. Each selection step is vectorized across all texts."""
    sizes = bags.sizes[bags.sizes > 0]
    offsets = np.cumsum(sizes) - sizes
    term_indices = np.arange(len(bags.terms))
    selected = np.empty((len(sizes), top_n), dtype=np.int64)
    max_similarity = np.full(len(term_indices), -np.inf)
    mmr_scores = bags.relevance
    for step in range(top_n):
        rounded_scores = np.rint(mmr_scores * 1e9)
        rounded_scores[selected[:, :step]] = -np.inf
        is_best = rounded_scores == np.repeat(
            np.maximum.reduceat(rounded_scores, offsets), sizes
        )
        selected[:, step] = np.minimum.reduceat(
            np.where(is_best, term_indices, len(term_indices)), offsets
        )
        last_selected_vectors = np.repeat(
            bags.directions[selected[:, step]], sizes, axis=0
        )
        max_similarity = np.maximum(
            max_similarity, row_dot_products(bags.directions, last_selected_vectors)
        )
        mmr_scores = (1 - diversity) * bags.relevance - diversity * max_similarity
    return selected[np.arange(top_n) < sizes[:, None]]
