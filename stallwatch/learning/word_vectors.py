"""Word embeddings trained on the review corpus.

Builds a sparse positive pointwise mutual information (PPMI) matrix from word co-occurrences and factorises
it with a truncated SVD (Levy and Goldberg, NIPS 2014). The SVD is randomised (Halko, Martinsson and Tropp,
2011): matrix products run as joins and aggregations, and the driver only collects Gram matrices about as
wide as the embeddings, regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    xxhash64,
)

from stallwatch.functions.text import tokens
from stallwatch.operators.joins import SaltedRows, salted_join
from stallwatch.operators.matrices import (
    from_matrix,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from stallwatch.sources.scratch import materialize, scratch_scope

CONTEXT_SMOOTHING = 0.75
OVERSAMPLING = 16


def train_term_vectors(
    texts: DataFrame,
    stop_words: DataFrame,
    embedding_dim: int = 32,
    min_occurrences: int = 5,
    window_size: int = 4,
    power_iterations: int = 2,
) -> DataFrame:
    """Return materialized (`term`, `occurrences`, `embedding`) rows for frequent terms, excluding stop words.

    Words co-occur if they are at most `window_size` positions apart in a text. Every word is used as a context,
    regardless of frequency. A term gets a zero vector only if it has no context with positive PMI.
    """
    with scratch_scope(texts.sparkSession) as keep:
        sentences = materialize(texts.select(tokens("processed").alias("words")))
        token_positions = sentences.select(
            "words", posexplode("words").alias("position", "term")
        )
        term_counts = token_positions.groupBy("term").agg(
            count("*").alias("occurrences")
        )
        terms = materialize(
            term_counts.filter(col("occurrences") >= min_occurrences).join(
                stop_words, "term", "anti"
            )
        )
        ppmi = _compute_ppmi(token_positions, terms, window_size)
        sketch_dim = embedding_dim + OVERSAMPLING
        by_context = SaltedRows(ppmi, ["context"])
        by_term = SaltedRows(ppmi, ["term"])
        weighted_sum = vector_sum(col("vector"), sketch_dim, col("value")).alias(
            "vector"
        )

        def sum_weighted_vectors(entries: DataFrame, key: str) -> DataFrame:
            return materialize(entries.groupBy(key).agg(weighted_sum))

        random_vector = array(
            *(xxhash64("context", lit(axis)) / 2.0**63 for axis in range(sketch_dim))
        )
        sketch = sum_weighted_vectors(ppmi.withColumn("vector", random_vector), "term")
        for _ in range(power_iterations):
            contexts = sum_weighted_vectors(by_term.join(sketch), "context")
            sigma, basis = _compute_svd(contexts, sketch_dim)
            orthonormal = contexts.withColumn(
                "vector",
                _multiply_by_matrix(basis / np.where(sigma > 0, sigma, np.inf)),
            )
            sketch = sum_weighted_vectors(by_context.join(orthonormal), "term")
        embedding = _multiply_by_matrix(
            _compute_svd(sketch, sketch_dim)[1][:, :embedding_dim], at_unit_length=True
        )
        embedded = terms.join(
            sketch.select("term", embedding.alias("embedding")), "term", "left"
        )
        return keep(
            embedded.withColumn(
                "embedding",
                coalesce("embedding", array_repeat(lit(0.0), embedding_dim)),
            )
        )


def _compute_ppmi(
    token_positions: DataFrame, terms: DataFrame, window_size: int
) -> DataFrame:
    """Return the PPMI matrix as (`term`, `context`, `value`) entries, L2-normalised per term."""
    position = col("position")
    start = greatest(position - window_size, lit(0))
    context_words = concat(
        F.slice("words", start + 1, position - start),
        F.slice("words", position + 2, window_size),
    )
    counts = materialize(
        token_positions.select("term", explode(context_words).alias("context"))
        .groupBy("term", "context")
        .count()
    )
    totals = materialize(counts.groupBy("term").agg(F.sum("count").alias("total")))
    smoothed = F.pow("total", CONTEXT_SMOOTHING)
    context_probs = totals.select(
        "term", smoothed / totals.agg(F.sum(smoothed)).first()[0]
    ).toDF("context", "chance")
    entries = salted_join(counts, totals.join(terms, "term", "semi"), ["term"])
    entries = SaltedRows(entries, ["context"], same_keys=counts).join(context_probs)
    pmi = log(col("count") / col("total") / col("chance"))
    ppmi = materialize(
        entries.select("term", "context", pmi.alias("value")).filter("value > 0")
    )
    norms = ppmi.groupBy("term").agg(sqrt(F.sum(col("value") ** 2)).alias("length"))
    normalized = salted_join(ppmi, norms, ["term"]).withColumn(
        "value", col("value") / col("length")
    )
    return materialize(normalized.drop("length"))


def _compute_svd(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values (descending, 0 if negligible) and right singular vectors of the `vector` rows."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            rows = to_matrix(batch["vector"], dim)
            gram += rows.T @ rows
        yield pa.record_batch({"row": np.arange(dim), "values": from_matrix(gram)})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "row bigint, values array<double>"
    )
    gram = np.zeros((dim, dim))
    for row, values in (
        partial_grams.groupBy("row").agg(vector_sum(col("values"), dim)).collect()
    ):
        gram[row] = values
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        np.sqrt(np.where(eigenvalues > 1e-14 * eigenvalues.max(), eigenvalues, 0))[
            ::-1
        ],
        eigenvectors[:, ::-1],
    )


def _multiply_by_matrix(matrix: np.ndarray, at_unit_length: bool = False) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        rows = to_matrix(vectors, len(matrix)) @ matrix
        return from_matrix(normalize_rows(rows) if at_unit_length else rows)

    return multiply("vector")
