"""Reviewer profiles and segment comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    length,
    try_divide,
    when,
)

from stallwatch.functions.scores import mean_rating_from_sums, rating_sums
from stallwatch.functions.text import has_text
from stallwatch.operators.joins import salted_join
from stallwatch.sources.scratch import materialize


def mark_length(reviews: DataFrame) -> DataFrame:
    """Add `length`: the number of code points in `processed`, or null if the review has no text."""
    return reviews.withColumn(
        "length", when(has_text("processed"), length("processed").cast("bigint"))
    )


def build_reviewer_profiles(
    places: DataFrame, reviews: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Summarise each reviewer's activity and mean rating, and other reviewers' mean rating of the same places."""
    place_reviewer_stats = materialize(
        reviews.filter(isnotnull("place_id"))
        .groupBy("place_id", "reviewer_id")
        .agg(
            count("*").alias("reviews"),
            *rating_sums(),
            F.max("published_date").alias("last_review"),
        )
    )
    place_totals = place_reviewer_stats.groupBy("place_id").agg(
        F.sum("ratings").alias("all_ratings"), F.sum("star_sum").alias("all_stars")
    )
    place_stats = place_totals.join(
        places.select("place_id", "matched"), "place_id", "left"
    )
    # Leave-one-out mean: subtract the reviewer's own ratings from the place totals to avoid a self-join.
    others_mean = try_divide(
        col("all_stars") - col("star_sum"), col("all_ratings") - col("ratings")
    )
    reviewer_stats = (
        salted_join(place_reviewer_stats, place_stats, ["place_id"])
        .groupBy("reviewer_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            count("*").alias("places"),
            count_if("matched").alias("matched_places"),
            mean_rating_from_sums(),
            avg(when(col("ratings") > 0, others_mean)).alias("others_mean_stars"),
            F.max("last_review").alias("last_review"),
        )
    )
    valid_reviewers = reviewers.filter(isnotnull("reviewer_id")).select(
        "reviewer_id", "is_local_guide"
    )
    return valid_reviewers.join(reviewer_stats, "reviewer_id", "left").fillna(
        0, ["reviews", "places", "matched_places"]
    )


def compare_local_guides(
    reviews_with_length: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Compare local guides with other reviewers by experience level. Expects the output of `mark_length`."""
    reviewer_stats = reviews_with_length.groupBy("reviewer_id").agg(
        count("*").alias("written"),
        *rating_sums(),
        count_if(col("length") > 0).alias("texts"),
        F.sum("length").alias("length"),
        count_if(col("likes_count") > 0).alias("liked"),
    )
    review_count = col("reviewer_number_of_reviews")
    experience = (
        when(review_count.isNull(), "unknown")
        .when(review_count < 10, "low")
        .when(review_count < 100, "medium")
        .otherwise("high")
    )
    return (
        reviewer_stats.join(reviewers, "reviewer_id")
        .groupBy("is_local_guide", experience.alias("experience"))
        .agg(
            F.sum("written").alias("reviews"),
            count("*").alias("reviewers"),
            mean_rating_from_sums(),
            (F.sum("texts") / F.sum("written")).alias("text_share"),
            try_divide(F.sum("length"), F.sum("texts")).alias("mean_length"),
            (F.sum("liked") / F.sum("written")).alias("liked_share"),
        )
    )
