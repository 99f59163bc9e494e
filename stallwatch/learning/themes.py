"""Unsupervised discovery of overlapping themes by probabilistic latent semantic analysis (Hofmann, UAI 1999).

Word counts are packed once into blocks of whole reviews. Word-theme weights are stored in a table with one row
per lemma, and each iteration joins every block to the rows for its lemmas. Training therefore uses all reviews
and all lemmas, while each iteration collects only one total per theme to the driver.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    log,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from stallwatch.operators.blocks import serialize_rows, deserialize_rows
from stallwatch.operators.joins import SaltedRows, broadcast_if_small
from stallwatch.operators.matrices import (
    from_matrix,
    list_sizes,
    to_list_array,
    to_matrix,
    vector_sum,
)
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.reviews.keywords import content_words
from stallwatch.sources.scratch import materialize, scratch_scope

COMMON_WORD_PENALTY = 0.6
COUNTS_PER_BLOCK = 200_000
# Reviews are fitted in batches small enough to stay in the CPU cache across all iterations.
COUNTS_PER_SLICE = 8_192
# Iterations for fitting each review's theme mixture, and the pseudocounts added per theme to each review and word.
MIX_STEPS = 20
REVIEW_SMOOTHING = 0.02
WORD_SMOOTHING = 0.01

BlockStep = Callable[[pa.Table, pa.ChunkedArray, np.ndarray], pa.Table]


def discover_themes(
    texts: DataFrame,
    stop_words: DataFrame,
    lemma_forms: DataFrame,
    num_themes: int = 8,
    num_top_words: int = 8,
    iterations: int = 12,
) -> DataFrame:
    """Return one row per review and `theme`, with the theme's `weight` in that review and its top words.

    Reviews without content words are excluded. Each review's weights sum to 1. Term frequencies are
    log-scaled so that a single long, repetitive review cannot dominate several themes.
    """
    spark = texts.sparkSession
    lemmas = broadcast_if_small(lemma_forms.withColumnRenamed("form", "term"))
    words = content_words(texts, stop_words).join(lemmas, "term", "left")
    with scratch_scope(spark) as materialize_result:
        occurrences = words.groupBy(
            "review_id", coalesce("lemma", "term").alias("word")
        )
        counts = materialize(occurrences.agg((1 + log(F.count("*"))).alias("count")))
        num_blocks = max(1, math.ceil(counts.count() / COUNTS_PER_BLOCK))
        by_block = counts.withColumn(
            "block", pmod(xxhash64("review_id"), lit(num_blocks))
        ).groupBy("block")
        blocks = materialize(
            by_block.applyInArrow(
                _pack_block, "block long, words array<string>, reviews binary"
            )
        )
        block_words = materialize(
            blocks.select("block", posexplode("words").alias("position", "word"))
        )
        by_word = SaltedRows(block_words, ["word"])
        # Blocks are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        num_tasks = min(
            2 * num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        def map_blocks(
            weights: DataFrame, block_fn: BlockStep, schema: str
        ) -> DataFrame:
            """Apply `block_fn` to each block's reviews, words and per-theme word probabilities."""
            totals = np.array(
                weights.agg(vector_sum(col("weights"), num_themes)).first()[0]
            )

            def process_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
                block_weights = block_weights.sort_by("position")
                return block_fn(
                    deserialize_rows(block["reviews"][0]),
                    block_weights["word"],
                    to_matrix(block_weights["weights"]) / totals,
                )

            # Force a sort-merge join: either table can look small as Parquet and be broadcast on every iteration.
            inputs = blocks.drop("words"), by_word.join(weights.hint("merge"))
            grouped_reviews, grouped_weights = (
                df.repartition(num_tasks, "block").groupBy("block") for df in inputs
            )
            return grouped_reviews.cogroup(grouped_weights).applyInArrow(
                process_block, schema
            )

        initial_weights = (
            F.sum("count") * (1 + xxhash64("word", lit(theme)) / 2.0**64)
            for theme in range(num_themes)
        )
        weights = materialize(
            counts.groupBy("word").agg(array(*initial_weights).alias("weights"))
        )
        smoothed = transform(
            vector_sum(col("weights"), num_themes), lambda total: total + WORD_SMOOTHING
        )
        for _ in range(iterations):
            expected_counts = map_blocks(
                weights, _compute_expected_counts, "word string, weights array<double>"
            )
            weights = materialize(
                expected_counts.groupBy("word").agg(smoothed.alias("weights"))
            )
        mixtures = materialize_result(
            map_blocks(
                weights, _infer_review_mixtures, "review_id string, mix array<double>"
            )
        )
        top_words = lit(_get_top_words(weights, num_themes, num_top_words))
    review_themes = mixtures.select(
        "review_id", posexplode("mix").alias("theme", "weight")
    )
    return review_themes.withColumn("leading_words", top_words[col("theme")])


def _pack_block(counts: pa.Table) -> pa.Table:
    """Pack a block into one row: its distinct words, and its reviews' `positions` and `counts`, shortest first."""
    reviews = (
        counts["review_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words = pc.unique(counts["word"]).sort()
    review_indices = reviews.indices.to_numpy()
    positions = pc.index_in(counts["word"], words).to_numpy()
    order = np.argsort(review_indices.astype(np.int64) * len(words) + positions)
    sizes = np.bincount(review_indices)
    list_arrays = (
        to_list_array(values[order], sizes)
        for values in (positions, counts["count"].to_numpy())
    )
    rows = pa.table(
        [reviews.dictionary, *list_arrays], ["review_id", "positions", "counts"]
    ).take(np.argsort(sizes))
    word_list = to_list_array(words, np.array([len(words)]))
    return pa.table(
        {
            "block": counts["block"][:1],
            "words": word_list,
            "reviews": serialize_rows(rows),
        }
    )


def _fit_theme_mixtures(
    reviews: pa.Table, chances: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the theme mixtures, word positions and per-theme expected word counts for each batch of reviews.

    Reviews in a batch have equal length, so the arrays are dense over theme (t), word (w) and review (r).
    """
    theme_word_probs = np.ascontiguousarray(chances.T)
    for batch in _batch_by_length(reviews):
        positions, counts = (
            np.ascontiguousarray(to_matrix(batch[name]).T)
            for name in ("positions", "counts")
        )
        word_probs = theme_word_probs.take(positions, axis=1)
        mixtures = np.ones((len(theme_word_probs), len(batch)))
        for _ in range(MIX_STEPS):
            prev_mixtures = mixtures
            ratios = counts / np.einsum("twr,tr->wr", word_probs, mixtures)
            mixtures = (
                prev_mixtures * np.einsum("twr,wr->tr", word_probs, ratios)
                + REVIEW_SMOOTHING
            )
        expected_counts = word_probs * prev_mixtures[:, None] * ratios
        yield (
            mixtures / mixtures.sum(axis=0)
        ).T, positions.ravel(), expected_counts.reshape(len(theme_word_probs), -1)


def _batch_by_length(reviews: pa.Table) -> Iterator[pa.Table]:
    sizes = list_sizes(reviews["positions"].combine_chunks())
    for size, offset, count in zip(
        *np.unique(sizes, return_index=True, return_counts=True)
    ):
        length_group = reviews.slice(offset, count)
        batch_size = math.ceil(COUNTS_PER_SLICE / size)
        for start in range(0, count, batch_size):
            yield length_group.slice(start, batch_size)


def _compute_expected_counts(
    reviews: pa.Table, words: pa.ChunkedArray, chances: np.ndarray
) -> pa.Table:
    _, positions, expected_counts = zip(*_fit_theme_mixtures(reviews, chances))
    positions = np.concatenate(positions, dtype=np.int64)
    sums = np.column_stack(
        [
            np.bincount(positions, theme_counts)
            for theme_counts in np.hstack(expected_counts)
        ]
    )
    return pa.table({"word": words, "weights": from_matrix(sums)})


def _infer_review_mixtures(
    reviews: pa.Table, words: pa.ChunkedArray, chances: np.ndarray
) -> pa.Table:
    mixtures = np.concatenate(
        [
            batch_mixtures
            for batch_mixtures, _, _ in _fit_theme_mixtures(reviews, chances)
        ]
    )
    return pa.table({"review_id": reviews["review_id"], "mix": from_matrix(mixtures)})


def _get_top_words(weights: DataFrame, num_themes: int, limit: int) -> list[str]:
    """Return each theme's most relevant words, penalizing those common to all themes (Sievert and Shirley, 2014)."""
    total = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight).alias(
        "total"
    )
    exploded = weights.select(
        "word", total, posexplode("weights").alias("theme", "weight")
    )
    relevance = log("weight") - COMMON_WORD_PENALTY * log("total")
    top_words = (
        top_n_per_key(exploded, ["theme"], [relevance.desc(), "word"], limit)
        .select("theme", "rank", "word")
        .collect()
    )
    return [
        ",".join(
            word for word_theme, _, word in sorted(top_words) if word_theme == theme
        )
        for theme in range(num_themes)
    ]
