"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve their input columns. Null, empty and duplicate rows are handled as documented by each
operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stallwatch.llm import line_dedup, minhash, mixing, pieces, quality_rules
from stallwatch.llm.frames import get_unused_column_name
from stallwatch.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute `n_chars`. Documents that become blank as a result are dropped."""
    removed_count_col = get_unused_column_name(docs, "removed")
    deduped = line_dedup.dedup_lines(docs, count_as=removed_count_col)
    filtered = deduped.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    ).drop(removed_count_col)
    return filtered.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with a more uniform mix of sources, languages and topics. Null is its own category."""
    return mixing.sample_mixture(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece ids and a round-trip decoding check."""
    return pieces.encode_sampled(docs, pieces.load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage writes Parquet under `spark.checkpoint.dir` for the next stage to read. Only the final output is kept.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_scope(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
