"""Score quality by regularized quadratic discriminant analysis of text statistics (Friedman, JASA 1989).

High-quality text forms a tight cluster in feature space, with low-quality text spread widely around it. A linear
decision boundary cannot enclose that cluster, but two Gaussians with separate covariances can.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    asin,
    col,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from stallwatch.llm.frames import get_binary_labels
from stallwatch.operators.matrices import row_dot_products, to_matrix

RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_letter_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
)
FEATURE_COUNT = len(RATIO_FEATURES) + 1
MIN_SPREAD = 0.01
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitening` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.whitening.T
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - row_dot_products(whitened, whitened) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA classifier, with one Gaussian for label 0 (`bad`) and one for label 1 (`good`)."""

    bad: Gaussian
    good: Gaussian

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, to the output of `with_statistics`.

        The score depends only on the text. Null texts and texts without words score 0.
        """

        @arrow_udf("double")
        def predict_probability(feature_vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(feature_vectors, FEATURE_COUNT)
            return pa.array(
                (
                    1
                    + np.tanh(
                        (self.good.log_density(matrix) - self.bad.log_density(matrix))
                        / 2
                    )
                )
                / 2
            )

        return doc_stats.withColumn(
            "score",
            when(col("n_words") > 0, predict_probability(features())).otherwise(0.0),
        )


def features() -> Column:
    """Build the feature vector: the log word count, and each ratio's arcsine square root to stabilize its variance."""
    ratios = (
        asin(sqrt(col(numerator) / greatest(denominator, numerator, lit(1))))
        for numerator, denominator in RATIO_FEATURES
    )
    return array(log1p("n_words"), *ratios)


def fit_discriminant(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> Discriminant:
    """Fit the classifier on all `with_statistics` rows that have words and a 0 or 1 in `labels`, joined on `doc_id`.

    Each class covariance is shrunk by `pooling` toward the pooled covariance, then by `shrinkage` toward a
    spherical covariance in standardized features. Only the per-class moments are collected to the driver. If
    either class is missing, every text with words scores the smoothed prior of label 1.
    """
    feature_rows = doc_stats.filter("n_words > 0").select(
        "doc_id", array_prepend(features(), 1.0).alias("x")
    )
    upper_indices = np.triu_indices(FEATURE_COUNT + 1)
    product_sums = array(
        *(expr(f"sum(x[{row}] * x[{column}])") for row, column in zip(*upper_indices))
    )
    moments = np.zeros((2, FEATURE_COUNT + 1, FEATURE_COUNT + 1))
    for label, class_sums in (
        feature_rows.join(get_binary_labels(labels, label_col), "doc_id")
        .groupBy("label")
        .agg(product_sums)
        .collect()
    ):
        moments[label][upper_indices] = moments[label].T[upper_indices] = class_sums
    return Discriminant(*_fit_class_gaussians(moments, pooling, shrinkage))


def _fit_class_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> list[Gaussian]:
    """Fit each class's Gaussian from its sum of outer products x x^T, where x is a 1 followed by the features."""
    counts = moments[:, 0, 0]
    identity = np.eye(FEATURE_COUNT)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return [
            Gaussian(np.zeros(FEATURE_COUNT), identity, log_prior)
            for log_prior in log_priors
        ]

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    variances = np.maximum(
        np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]), MIN_SPREAD**2
    )
    gaussians = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended_covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        diagonal_scale = (
            shrinkage * np.mean(np.diag(blended_covariance) / variances) + MIN_VARIANCE
        )
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_covariance + diagonal_scale * np.diag(variances)
        )
        gaussians.append(
            Gaussian(mean, np.linalg.solve(cholesky_factor, identity), log_prior)
        )
    return gaussians
