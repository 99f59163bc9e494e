"""Score toxicity by comparing how well two Zstandard dictionaries compress each window of a text.

One dictionary is trained on toxic text and one on ordinary text. Two design choices make a few insults
in a long text detectable:

- Words are encoded as eight-byte hashes before compression. Every dictionary match then saves about the
  same number of bytes, and substrings of harmless words save nothing.
- Each dictionary holds the common words plus the discriminative words for its class. Zstandard's trainer
  selects only frequent content, which is the same in both classes.

A window's gain is its compressed size with the ordinary dictionary minus its size with the toxic one.
Logistic calibration converts the counts of windows above several gain thresholds into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from stallwatch.llm.frames import get_binary_labels, with_fields
from stallwatch.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    batched_text_udf,
)
from stallwatch.operators.matrices import (
    from_matrix,
    list_sizes,
    to_list_array,
    to_matrix,
)
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.sources.scratch import materialize, scratch_scope

CODE_BYTES = 8
WINDOW_WORDS = 32
# Approximate gain in bytes from one, two and three toxic words in a window.
GAIN_THRESHOLDS = (2, 7, 12)
COMMON_WORD_COUNT = 256
# Minimum frequency ratio between classes and G statistic (p = 0.0001) for a word to be discriminative.
MIN_FREQUENCY_RATIO, MIN_G_STATISTIC = 8, 15
NUM_FOLDS = 4
RIDGE_PENALTY = 0.3
FEATURE_COUNT = 2 * (len(GAIN_THRESHOLDS) + 1) + 2
# Zstandard only compresses a block if that saves several bytes, and does not search for matches near its end.
PADDING = bytes(24)


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the ordinary and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build one compressor per dictionary, in the order (ordinary, toxic)."""
        params = zstandard.ZstdCompressionParameters(
            window_log=20,
            hash_log=17,
            chain_log=16,
            search_log=3,
            min_match=6,
            strategy=zstandard.STRATEGY_GREEDY,
        )
        compressors = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(
                PADDING + content + PADDING, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def window_gains(self, codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and compression gain in bytes for each window of the encoded texts."""
        data = codes.flatten().to_numpy().tobytes()
        window_bytes = WINDOW_WORDS * CODE_BYTES
        sizes = list_sizes(codes) * CODE_BYTES
        windows = [
            PADDING + data[offset : min(offset + window_bytes, end)] + PADDING
            for start, end in pairwise([0, *np.cumsum(sizes).tolist()])
            for offset in range(start, end, window_bytes)
        ]
        ordinary, toxic = (
            np.fromiter(map(len, map(comp.compress, windows)), np.int64)
            for comp in self.compressors()
        )
        return (
            np.repeat(np.arange(len(codes)), -(-sizes // window_bytes)),
            ordinary - toxic,
        )

    def features(self, codes: pa.ListArray) -> np.ndarray:
        """Compute per-text features: intercept, log length, and the total and density of gains per threshold."""
        text_indices, gains = self.window_gains(codes)
        weights = [gains >= threshold for threshold in GAIN_THRESHOLDS] + [
            (gains >= GAIN_THRESHOLDS[0]) * gains / 4
        ]
        totals = np.column_stack(
            [np.bincount(text_indices, weight, len(codes)) for weight in weights]
        )
        lengths = list_sizes(codes)[:, None] + WINDOW_WORDS / 4
        return np.hstack(
            [
                np.ones_like(lengths),
                np.log(lengths),
                np.log1p(totals),
                np.sqrt(100 * totals / lengths),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights that calibrate their features."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that `text` is toxic, computed over all its windows.

        The score depends only on the text. Null texts and texts without letters or digits score 0.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            codes = hash_words(texts)
            return pa.array(
                _sigmoid(self.dictionaries.features(codes) @ self.weights)
                * (list_sizes(codes) > 0)
            )

        return with_fields(
            docs,
            struct(batched_text_udf(predict_proba, "double")("text").alias("score")),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_words: int = 8_192,
) -> ToxicityModel:
    """Train a model on up to `max_examples` documents labelled 0 or 1 in `labels`, sampled by `doc_id` hash.

    Each dictionary holds up to `max_words` class-specific words. Duplicate and near-duplicate examples
    count once; otherwise every word of a heavily duplicated text would look discriminative. Calibration
    is cross-fitted: each example's features come from dictionaries trained without it. If there are no
    examples, every text that contains words scores 0.5.
    """
    sampled_labels = (
        get_binary_labels(labels, label).orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        encoded = labelled.select(
            "label",
            batched_text_udf(_encode_examples, "family long, codes array<long>")(
                "text"
            ).alias("example"),
        )
        examples = (
            encoded.select("label", "example.*")
            .groupBy("label", "family")
            .agg(F.min("codes").alias("codes"))
        )
        examples = materialize(
            examples.select(
                "label", pmod("family", lit(NUM_FOLDS)).alias("fold"), "codes"
            )
        )
        dictionaries = _train_dictionaries(examples, max_words)
        out_of_fold = _compute_out_of_fold_features(examples, dictionaries).toArrow()
    features = to_matrix(out_of_fold["features"], FEATURE_COUNT)
    return ToxicityModel(
        dictionaries[NUM_FOLDS],
        _fit_logistic_regression(features, out_of_fold["label"].to_numpy()),
    )


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Return the hashes of each text's lower-cased alphanumeric tokens."""
    words = _tokenize(texts)
    return to_list_array(words.hashes().view(np.int64), words.counts)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _encode_examples(texts: pa.Array) -> pa.StructArray:
    """Return each text's word hashes (`codes`) and trigram MinHash (`family`), which near-duplicates tend to share."""
    words = _tokenize(texts)
    hashes = words.hashes()
    min_hashes = np.full(len(texts), 2**64 - 1, np.uint64)
    np.add.at(min_hashes, words.owners, hashes * (words.counts < 3)[words.owners])
    shingle_starts, shingles = words.windows(hashes, 3)
    np.minimum.at(min_hashes, words.owners[shingle_starts], shingles)
    columns = [
        pa.array(min_hashes.view(np.int64)),
        to_list_array(hashes.view(np.int64), words.counts),
    ]
    return pa.StructArray.from_arrays(columns, ["family", "codes"])


def _train_dictionaries(examples: DataFrame, max_words: int) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all folds."""
    occurrences = examples.select(
        "label", "fold", explode(array_distinct("codes")).alias("code")
    )

    def count_by_class(held_out: int) -> Column:
        ordinary, toxic = (
            count_if((col("label") == value) & (col("fold") != held_out))
            for value in (0, 1)
        )
        return struct(
            lit(held_out).alias("left_out"),
            ordinary.alias("ordinary"),
            toxic.alias("toxic"),
        )

    doc_freqs = materialize(
        occurrences.groupBy("code").agg(
            array(*map(count_by_class, range(NUM_FOLDS + 1))).alias("tallies")
        )
    )
    counts = doc_freqs.select("code", inline("tallies"))
    priors = counts.groupBy("left_out").agg(
        (F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("ordinary") + 2)
    )
    toxic_priors = dict(priors.collect())
    toxic_prior = lit(
        [toxic_priors.get(held_out, 0.5) for held_out in range(NUM_FOLDS + 1)]
    )[col("left_out")]

    total = col("ordinary") + col("toxic")
    lifts = {
        "ordinary": col("ordinary") / (total * (1 - toxic_prior)),
        "toxic": col("toxic") / (total * toxic_prior),
    }
    g_statistic = 2 * sum(
        coalesce(col(name) * log(lift), lit(0.0)) for name, lift in lifts.items()
    )
    category = (
        when(g_statistic < MIN_G_STATISTIC, "everyday")
        .when(lifts["toxic"] >= MIN_FREQUENCY_RATIO * lifts["ordinary"], "toxic")
        .when(lifts["ordinary"] >= MIN_FREQUENCY_RATIO * lifts["toxic"], "ordinary")
        .otherwise("everyday")
    )
    categorized = counts.filter(total > 1).withColumn("shelf", category)
    is_common = col("shelf") == "everyday"
    rank_score = when(is_common, total).otherwise(g_statistic)
    vocab = top_n_per_key(
        categorized, ["left_out", "shelf"], [rank_score.desc(), "code"], max_words
    )
    vocab = (
        vocab.filter(~is_common | (col("rank") <= COMMON_WORD_COUNT))
        .select("left_out", "shelf", "code")
        .collect()
    )

    def serialize(held_out: int, name: str) -> bytes:
        return np.array(
            sorted(code for *key, code in vocab if key == [held_out, name]), np.int64
        ).tobytes()

    # Match offsets are relative to the end of a dictionary, so common words go last to cost the same in both.
    return [
        Dictionaries(
            *(
                serialize(held_out, name) + serialize(held_out, "everyday")
                for name in ("ordinary", "toxic")
            )
        )
        for held_out in range(NUM_FOLDS + 1)
    ]


def _compute_out_of_fold_features(
    examples: DataFrame, dictionaries: list[Dictionaries]
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in range(NUM_FOLDS):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in iter_chunks(
                    fold_batch["codes"].value_lengths(), CHUNK_BYTES // CODE_BYTES
                ):
                    features = from_matrix(
                        dictionaries[fold].features(fold_batch["codes"][chunk])
                    )
                    yield pa.record_batch(
                        {"label": fold_batch["label"][chunk], "features": features}
                    )

    return examples.filter(size("codes") > 0).mapInArrow(
        featurize, "label int, features array<double>"
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, max_iter: int = 50
) -> np.ndarray:
    """Fit ridge logistic regression with Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(FEATURE_COUNT)
    for _ in range(max_iter):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + RIDGE_PENALTY * np.eye(FEATURE_COUNT)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
