"""Reports for maintaining the vocabulary tables and manual labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, try_divide

from stallwatch.functions.scores import comparable
from stallwatch.operators.joins import salted_join
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.reviews.keywords import content_words
from stallwatch.sources.scratch import materialize


def find_out_of_vocabulary_terms(
    texts: DataFrame,
    stop_words: DataFrame,
    term_vectors: DataFrame,
    min_reviews: int = 5,
) -> DataFrame:
    """Find terms that occur in at least `min_reviews` texts but have no vector, and so cannot be keywords."""
    terms = content_words(
        texts.select("place_id", "processed"), stop_words, distinct=True
    )
    counts = terms.groupBy("term").agg(
        count("*").alias("reviews"), count_distinct("place_id").alias("places")
    )
    return counts.filter(col("reviews") >= min_reviews).join(
        term_vectors, "term", "anti"
    )


def suggest_lexicon_terms(
    labelled_texts: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    limit: int = 20,
    prior_reviews: int = 10,
) -> DataFrame:
    """Return the most predictive terms for each `hand_topic` that are not yet in that topic's lexicon.

    `reliability` is the topic's share of the labelled reviews containing the term, smoothed by adding
    `prior_reviews` to the denominator. A term must therefore be both specific and frequent to rank high.
    """
    terms = content_words(
        labelled_texts.select("hand_topic", "processed"), stop_words, distinct=True
    )
    counts = terms.groupBy(col("hand_topic").alias("topic"), "term").agg(
        count("*").alias("topic_reviews")
    )
    totals = counts.withColumn(
        "reviews", F.sum("topic_reviews").over(Window.partitionBy("term"))
    )
    candidates = totals.join(lexicon, ["topic", "term"], "anti")
    scored_terms = candidates.withColumn(
        "reliability", col("topic_reviews") / (col("reviews") + prior_reviews)
    )
    top_terms = top_n_per_key(
        scored_terms, ["topic"], [comparable("reliability").desc(), "term"], limit
    )
    return top_terms.select(
        "topic", "rank", "term", "topic_reviews", "reviews", "reliability"
    )


def compute_inter_rater_agreement(manual_labels: DataFrame) -> DataFrame:
    """Compute, per `rater`, how often other raters assigned the same `hand_topic` to the same review.

    `manual_labels` must have one row per review and rater. Each row is joined to its review's topic
    counts, which avoids a pairwise self-join of raters.
    """
    manual_labels = materialize(
        manual_labels.filter(isnotnull("rater")).select(
            "review_id", "rater", "hand_topic"
        )
    )
    topic_counts = manual_labels.groupBy("review_id", "hand_topic").agg(
        count("*").alias("alike")
    )
    topic_counts = topic_counts.withColumn(
        "raters", F.sum("alike").over(Window.partitionBy("review_id"))
    )
    by_rater = (
        salted_join(manual_labels, topic_counts, ["review_id", "hand_topic"])
        .groupBy("rater")
        .agg(
            count("*").alias("reviews"),
            F.sum(col("raters") - 1).alias("comparisons"),
            F.sum(col("alike") - 1).alias("agreements"),
        )
    )
    return by_rater.withColumn("agreement", try_divide("agreements", "comparisons"))
