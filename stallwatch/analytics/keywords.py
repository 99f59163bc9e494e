"""Keyword frequency, ranking and co-occurrence. `reviews` must have the `keywords` array added by an extractor."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    posexplode,
)

from stallwatch.analytics.impact import periods
from stallwatch.functions.scores import comparable, is_rated, rating_sentiment
from stallwatch.operators.joins import SaltedRows, salted_join
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.settings import EVENT_START
from stallwatch.sources.scratch import materialize


def build_topic_word_clouds(
    places: DataFrame, reviews: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most frequent keywords at matched places per main `topic` and rating sentiment."""
    rated_reviews = _join_matched_places(
        reviews.filter(is_rated()), places, "topic", "stars"
    )
    occurrences = rated_reviews.select(
        "topic", rating_sentiment().alias("mood"), explode("keywords").alias("keyword")
    )
    counts = occurrences.groupBy("topic", "mood", "keyword").agg(
        count("*").alias("reviews")
    )
    top_keywords = top_n_per_key(
        counts, ["topic", "mood"], [desc("reviews"), "keyword"], limit
    )
    return top_keywords.select("topic", "mood", "rank", "keyword", "reviews")


def rank_keywords_by_tfidf(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return each place's top keywords by TF-IDF, treating its reviews as one document."""
    occurrences = reviews.filter(isnotnull("place_id")).select(
        "place_id", explode("keywords").alias("keyword")
    )
    term_freqs = materialize(
        occurrences.groupBy("place_id", "keyword").agg(count("*").alias("reviews"))
    )
    doc_freqs = term_freqs.groupBy("keyword").agg(count("*").alias("places"))
    total_places = term_freqs.agg(count_distinct("place_id")).scalar()
    score = col("reviews") * log(1 + total_places / col("places"))
    scored = salted_join(term_freqs, doc_freqs, ["keyword"]).withColumn("score", score)
    top_keywords = top_n_per_key(
        scored, ["place_id"], [comparable("score").desc(), "keyword"], limit
    )
    return top_keywords.select(
        "place_id", "rank", "keyword", "reviews", "places", "score"
    )


def compute_pair_lift(reviews: DataFrame, min_cooccurrences: int = 5) -> DataFrame:
    """Compute the lift of keyword pairs that co-occur in reviews.

    Pairs are generated from each review's small keyword array to avoid a self-join. The same pass
    counts single keywords (`keyword_b` null) and reviews (both null).
    """
    keywords = col("keywords")
    null_sentinel = array(lit(None).cast("string"))
    exploded = reviews.filter(array_size(keywords) > 0).select(
        keywords,
        posexplode(concat(keywords, null_sentinel)).alias("position", "keyword_a"),
    )
    remaining_keywords = F.slice(keywords, col("position") + 2, array_size(keywords))
    itemsets = exploded.select(
        "keyword_a",
        explode(concat(remaining_keywords, null_sentinel)).alias("keyword_b"),
    )
    counts = materialize(
        itemsets.groupBy("keyword_a", "keyword_b")
        .count()
        .filter(col("count") >= min_cooccurrences)
    )

    total_reviews = (
        counts.filter("keyword_a IS NULL").agg(F.max("count").cast("double")).scalar()
    )
    keyword_counts = counts.filter("keyword_a IS NOT NULL AND keyword_b IS NULL").drop(
        "keyword_b"
    )
    pair_counts = counts.filter("keyword_b IS NOT NULL").withColumnRenamed(
        "count", "together"
    )
    with_count_a = salted_join(
        pair_counts, keyword_counts.toDF("keyword_a", "reviews_a"), ["keyword_a"]
    )
    with_counts = SaltedRows(with_count_a, ["keyword_b"], same_keys=pair_counts).join(
        keyword_counts.toDF("keyword_b", "reviews_b")
    )
    lift = (
        col("together")
        * total_reviews
        / (col("reviews_a").cast("double") * col("reviews_b"))
    )
    return with_counts.select(
        "keyword_a",
        "keyword_b",
        "together",
        "reviews_a",
        "reviews_b",
        lift.alias("lift"),
    )


def compute_keyword_shift(
    places: DataFrame,
    reviews: DataFrame,
    event_date: date = EVENT_START,
    min_reviews: int = 5,
) -> DataFrame:
    """Compare each keyword's share of reviews at matched places before and after the event.

    Both shares use Laplace smoothing, so `ratio` is finite even if a keyword appears in only one period.
    """
    dated_reviews = _join_matched_places(
        reviews.filter(isnotnull("published_date")), places, "published_date"
    )
    occurrences = dated_reviews.select(
        "published_date", posexplode("keywords").alias("position", "keyword")
    )
    # Count only the first keyword towards the totals, so each review is counted once.
    is_first = col("position") == 0
    counts = materialize(
        occurrences.groupBy("keyword").agg(
            *(
                count_if(in_period).alias(f"reviews_{period}")
                for period, in_period in periods(event_date).items()
            ),
            *(
                count_if(in_period & is_first).alias(f"all_{period}")
                for period, in_period in periods(event_date).items()
            ),
        )
    )

    def smoothed_share(period: str) -> Column:
        return (col(f"reviews_{period}") + 1) / (
            counts.agg(F.sum(f"all_{period}")).scalar() + 2
        )

    ratio = smoothed_share("after") / smoothed_share("before")
    frequent_keywords = counts.filter(
        col("reviews_before") + col("reviews_after") >= min_reviews
    )
    return frequent_keywords.select(
        "keyword", "reviews_before", "reviews_after", ratio.alias("ratio")
    )


def _join_matched_places(
    reviews: DataFrame, places: DataFrame, *columns: str
) -> DataFrame:
    """Semi-join reviews to matched places before exploding, so keywords can be aggregated map-side."""
    projected = materialize(
        reviews.select("review_id", "place_id", "keywords", *columns)
    )
    return salted_join(
        projected, places.filter("matched").select("place_id"), ["place_id"], "semi"
    )
