"""Batch inference with pretrained language models for topic scoring and keyword extraction.

Models are passed as loader functions. Each task loads the model once and runs it on batches of
texts. See `stallwatch.learning.pretrained` for the built-in loaders.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exists

from stallwatch.functions.text import digest
from stallwatch.operators.joins import salted_join
from stallwatch.operators.matrices import from_matrix
from stallwatch.reviews.keywords import Extractor, content_words, vector_extractor
from stallwatch.reviews.topics import Scorer
from stallwatch.reviews.vocabulary import Vocabulary
from stallwatch.sources.scratch import materialize

Classifier = Callable[[list[str], Sequence[str]], np.ndarray]
Encoder = Callable[[list[str]], np.ndarray]
Lemmatiser = Callable[[list[str]], list[str]]

TEXTS_PER_TASK = 10_000


class KeywordModels(NamedTuple):
    """Loaders for the two models used in keyword extraction."""

    load_encoder: Callable[[], Encoder]
    load_lemmatiser: Callable[[], Lemmatiser]


def make_model_scorer(load_classifier: Callable[[], Classifier]) -> Scorer:
    """Build a topic scorer from a classifier that returns one logit per text and label."""

    def score(texts: DataFrame, labels: Sequence[str]) -> DataFrame:
        logits_udf = _make_inference_udf(
            load_classifier,
            lambda model, batch: _to_arrow_vectors(model(batch, labels)),
            "array<double>",
        )
        return infer_on_distinct_texts(
            texts,
            lambda df: df.withColumn("logits", logits_udf("processed")).drop(
                "processed"
            ),
        )

    return score


def make_model_extractor(
    models: KeywordModels, stop_words: DataFrame, top_n: int = 5, diversity: float = 0.5
) -> Extractor:
    """Build a keyword extractor that compares each text's embedding with the embeddings of its words.

    Each distinct word is encoded and lemmatised once across all texts. Words with an all-zero
    embedding are excluded from the candidates.
    """
    encode = _make_inference_udf(
        models.load_encoder,
        lambda model, batch: _to_arrow_vectors(model(batch)),
        "array<double>",
    )
    lemmatise = _make_inference_udf(
        models.load_lemmatiser,
        lambda model, batch: pa.array(model(batch), pa.string()),
        "string",
    )

    def extract(texts: DataFrame) -> DataFrame:
        words = materialize(
            content_words(
                texts.select("processed"), stop_words, distinct=True
            ).distinct()
        )
        words = words.repartition(_task_count(words, TEXTS_PER_TASK), "term")
        annotated = materialize(
            words.withColumns({"embedding": encode("term"), "lemma": lemmatise("term")})
        )
        term_vectors = annotated.filter(exists("embedding", lambda x: x != 0)).drop(
            "lemma"
        )
        vocabulary = Vocabulary(
            term_vectors, stop_words, annotated.selectExpr("term AS form", "lemma")
        )
        extractor = vector_extractor(vocabulary, top_n, diversity)
        return infer_on_distinct_texts(
            texts,
            lambda df: extractor(df.withColumn("text_vector", encode("processed"))),
        )

    return extract


def infer_on_distinct_texts(
    texts: DataFrame,
    infer: Callable[[DataFrame], DataFrame],
    texts_per_task: int = TEXTS_PER_TASK,
) -> DataFrame:
    """Run an expensive `infer` on the distinct texts and replace `processed` with its output columns.

    Neural inference costs far more per text than a shuffle, so texts are deduplicated and partitions
    are sized by row count instead of bytes. Results are materialized so that a lost executor costs
    minutes of recomputation rather than hours.
    """
    keyed = materialize(texts.withColumn("_digest", digest("processed")))
    num_tasks = _task_count(keyed, texts_per_task)
    results = materialize(
        infer(
            keyed.select("_digest", "processed")
            .distinct()
            .repartition(num_tasks, "_digest")
        )
    )
    return salted_join(keyed.drop("processed"), results, ["_digest"]).drop("_digest")


def _task_count(materialized_df: DataFrame, rows_per_task: int) -> int:
    return max(1, math.ceil(materialized_df.count() / rows_per_task))


def _make_inference_udf(
    load_model: Callable[[], Callable],
    predict_batch: Callable[[Callable, list[str]], pa.Array],
    return_type: str,
) -> Callable[[str], Column]:
    """Build an Arrow UDF that loads the model once per task and calls `predict_batch` on each batch of texts."""

    @arrow_udf(return_type)
    def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield predict_batch(model, batch.to_pylist())

    # Mark the UDF nondeterministic so Spark does not inline the call into every expression that uses its result.
    return run_inference.asNondeterministic()


def _to_arrow_vectors(matrix: np.ndarray) -> pa.Array:
    return from_matrix(np.asarray(matrix, dtype=np.float64))
