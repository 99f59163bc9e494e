"""Denormalized review and place views built by joining the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    sort_array,
)

from stallwatch.operators.joins import salted_join


def build_review_overview(
    processed_reviews: DataFrame,
    places: DataFrame,
    reviewers: DataFrame,
    topics: DataFrame,
    keywords: DataFrame,
) -> DataFrame:
    """Enrich cleaned reviews that have an id with the `matched` flag, reviewer's review count, top topic and keywords.

    Places and reviewers are joined to the id columns only, so the review text is shuffled just once.
    """
    reviews = processed_reviews.filter(isnotnull("review_id"))
    review_keys = reviews.select("review_id", "place_id", "reviewer_id")
    place_flags = salted_join(
        review_keys, places.select("place_id", "matched"), ["place_id"]
    )
    reviewer_stats = salted_join(review_keys, reviewers, ["reviewer_id"])
    keyword_list = array_join(sort_array(collect_list("keyword")), ",")
    enrichment_dfs = (
        place_flags.select("review_id", "matched"),
        reviewer_stats.select("review_id", "reviewer_number_of_reviews"),
        topics.filter("rank = 1").selectExpr(
            "review_id", "label AS top_label", "score AS top_score"
        ),
        keywords.dropna().groupBy("review_id").agg(keyword_list.alias("keywords")),
    )
    overview = reviews.select(
        "review_id", "place_id", "reviewer_id", "published_date", "processed"
    )
    for enrichment_df in enrichment_dfs:
        overview = overview.join(enrichment_df, "review_id", "left")
    return overview


def build_place_overview(
    places: DataFrame, reviews: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Add counts of all reviews, dated reviews and local guide reviews to each place.

    The join is null-safe, so reviews with a null place id count towards the place with a null id.
    """
    projected = reviews.select("review_id", "place_id", "reviewer_id", "published_date")
    review_counts = (
        salted_join(
            projected, reviewers.filter("is_local_guide"), ["reviewer_id"], "left"
        )
        .groupBy(col("place_id").alias("reviewed_place"))
        .agg(
            count("*").alias("stored_reviews"),
            count("published_date").alias("dated_reviews"),
            count_if("is_local_guide").alias("guide_reviews"),
        )
    )
    with_counts = places.join(
        review_counts, col("place_id").eqNullSafe(col("reviewed_place")), "left"
    )
    return with_counts.drop("reviewed_place").fillna(
        0, ["stored_reviews", "dated_reviews", "guide_reviews"]
    )
