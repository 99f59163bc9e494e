"""Queries that run each corpus operator on a directory with the `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from stallwatch.llm import pieces
from stallwatch.llm.embedding_dedup import group_similar_vectors
from stallwatch.llm.line_dedup import dedup_lines
from stallwatch.llm.minhash import group_near_duplicates
from stallwatch.llm.mixing import calibrate_mixture, with_tokens_and_topic
from stallwatch.llm.quality_classifier import fit_discriminant
from stallwatch.llm.quality_rules import fit_label_model
from stallwatch.llm.substring_dedup import remove_repeated_spans
from stallwatch.llm.surrogates import replace_personal_data
from stallwatch.llm.text_statistics import with_statistics
from stallwatch.llm.toxicity import fit_toxicity
from stallwatch.sources.scratch import materialize

SURROGATE_KEY_SETTING = "spark.stallwatch.surrogates.secret"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out 20% of the labels for evaluation."""
    stats = _load_text_statistics(spark, data_dir)
    model = fit_discriminant(
        stats, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _to_predictions(model.score(stats), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the weighted quality rules and report whether each document is kept and which rules it fails."""
    stats = _load_text_statistics(spark, data_dir)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = fit_label_model(stats).judge(stats)
    return verdicts.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out 20% of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(
        docs, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def repeated_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document and hash the remaining text."""
    deduped = remove_repeated_spans(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogate values.

    The key comes from the session config `spark.stallwatch.surrogates.secret`. It defaults to a hash of all
    original texts, which keeps reruns deterministic without making the key recoverable from the output.
    """
    docs = _read_texts(spark, data_dir)
    hash_sums = (
        F.sum(xxhash64(lit(seed), "text").cast("decimal(28)")) for seed in range(2)
    )
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or ":".join(
        map(str, docs.agg(*hash_sums).first())
    )
    replaced = replace_personal_data(docs, key)
    return replaced.select(
        "doc_id", "text", size("replaced_kinds").alias("n_replaced"), "replaced_kinds"
    )


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on four-word shingles and mark one per group to keep."""
    return group_near_duplicates(_read_texts(spark, data_dir), shingle_words=4)


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with cosine similarity >= 0.9 and mark one per group to keep."""
    return group_similar_vectors(_read_table(spark, data_dir, "embeddings"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each text and report whether it decodes back to the original."""
    return pieces.encode_sampled(
        _read_texts(spark, data_dir), pieces.load_vocabulary()
    ).drop("text")


def mixture_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents totaling half the tokens, with a more balanced mix of sources, languages and topics."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    return calibrate_mixture(materialize(with_tokens_and_topic(docs).drop("text")))


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def _load_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(with_statistics(_read_texts(spark, data_dir)).drop("text"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
