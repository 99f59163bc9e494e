"""Queries over places and their reviewers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallwatch.analytics import audience, estimates, geography, impact, network, places
from stallwatch.queries.inputs import QueryInputs
from stallwatch.reviews import matching

# Common hawker dishes to compare with chicken rice.
DISHES = ("chicken rice", "duck rice", "fish soup", "prawn noodles", "laksa", "satay")


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each chicken rice place is flagged and whether the evidence is weak.

    Substring matching can produce false positives, so weak matches should be reviewed manually before publishing.
    """
    inputs = QueryInputs(spark, data_dir)
    return matching.explain_flags(
        inputs.places(),
        inputs.reviews("text", mark=matching.mark_mentions, null_id=True),
    )


def multi_dish_match(
    spark: SparkSession, data_dir: str, dishes: Sequence[str] = DISHES
) -> DataFrame:
    """Identify the places that serve each of the given dishes.

    One row per place and dish. Applies the same matching rule as for chicken rice, in one pass over the reviews.
    """
    inputs = QueryInputs(spark, data_dir)
    annotated_reviews = inputs.reviews(
        "text", mark=lambda entries: matching.tag_dishes(entries, dishes), null_id=True
    )
    return matching.match_dishes(inputs.places(), annotated_reviews, dishes)


def place_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reviews, ratings and reviewers of each chicken rice place.

    One row per place, including places without reviews, to populate the dashboard cards.
    """
    inputs = QueryInputs(spark, data_dir)
    flagged_places, reviews = inputs.places_with_reviews(
        "published_at_date", "stars", "likes_count", "reviewer_id"
    )
    return places.build_scorecard(flagged_places, reviews, inputs.reviewers())


def neighborhood_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chicken rice places in each neighborhood.

    Mean ratings are shrunk towards the global mean, so a place needs many good ratings to rank highly.
    """
    inputs = QueryInputs(spark, data_dir)
    return places.rank_places_by_neighborhood(
        inputs.flagged_places(), inputs.reviews("stars")
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up places, chicken rice places and their ratings by neighborhood, city and country, with a grand total.

    Means and distinct reviewer counts are non-additive, so each drill-down `level` has its own rows.
    """
    inputs = QueryInputs(spark, data_dir)
    return places.compute_area_totals(
        inputs.flagged_places(), inputs.reviews("stars", "reviewer_id")
    )


def place_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's trailing 90-day and cumulative mean ratings.

    One row per place and day with ratings. A gap between the two means indicates a recent change.
    """
    return places.compute_rolling_rating(
        QueryInputs(spark, data_dir).reviews("published_at_date", "stars")
    )


def quoted_price_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prices quoted in reviews of chicken rice places by country and month.

    Menus are not crawled, so dollar amounts in reviews are the only source of price data.
    """
    inputs = QueryInputs(spark, data_dir)
    annotated_reviews = inputs.reviews(
        "text", "published_at_date", mark=places.mark_prices
    )
    return places.compute_monthly_prices(inputs.flagged_places(), annotated_reviews)


def place_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices quoted in reviews of each chicken rice place before and after the export ban.

    One row per place with quoted prices in both periods.
    """
    inputs = QueryInputs(spark, data_dir)
    annotated_reviews = inputs.reviews(
        "text", "published_at_date", mark=places.mark_prices
    )
    return impact.compute_price_changes(inputs.flagged_places(), annotated_reviews)


def ban_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the export ban's effect on chicken rice place ratings per country (difference-in-differences).

    Other places serve as the control group for unrelated changes over the same period.
    """
    inputs = QueryInputs(spark, data_dir)
    return impact.estimate_rating_effect(
        inputs.flagged_places(), inputs.reviews("published_at_date", "stars")
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chicken rice place, count the others within 300 metres and find the nearest of them.

    Shows how easily a diner can switch to a competitor when prices rise.
    """
    return geography.competitors(QueryInputs(spark, data_dir).flagged_places())


def place_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense geographic clusters of chicken rice places.

    One row per place with coordinates, including its hotspot and the hotspot's size if it belongs to one.
    """
    return geography.find_hotspots(QueryInputs(spark, data_dir).flagged_places())


def duplicate_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that belong to the same business.

    One row per place, with its group. Prevents double-counting relisted stalls and chains.
    """
    return network.group_places_by_business(QueryInputs(spark, data_dir).places())


def adjusted_place_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each place's rating for reviewer bias, based on how its reviewers rate other places.

    Otherwise, a place with lenient reviewers would outrank a better one with strict reviewers.
    """
    return network.compute_adjusted_ratings(
        QueryInputs(spark, data_dir).reviews("stars", "reviewer_id")
    )


def dish_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places by their affinity with chicken rice places, based on shared reviewers.

    One row per reviewed place. Unmatched places with a high score are likely substitutes for those diners.
    """
    inputs = QueryInputs(spark, data_dir)
    return network.compute_dish_affinity(
        inputs.flagged_places(), inputs.reviews("reviewer_id")
    )


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity and ratings, along with how others rate the same places.

    One row per reviewer. Comparing the two mean ratings shows whether a reviewer is strict or lenient.
    """
    inputs = QueryInputs(spark, data_dir)
    flagged_places, reviews = inputs.places_with_reviews(
        "published_at_date", "stars", "reviewer_id"
    )
    return audience.build_reviewer_profiles(flagged_places, reviews, inputs.reviewers())


def local_guide_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings, texts and likes of local guides and other reviewers by experience level.

    Guides write more reviews, so they are compared only with reviewers who have a similar review count.
    """
    inputs = QueryInputs(spark, data_dir)
    annotated_reviews = inputs.reviews(
        "text", "stars", "likes_count", "reviewer_id", mark=audience.mark_length
    )
    return audience.compare_local_guides(annotated_reviews, inputs.reviewers())


def approx_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer counts per city and month, per city, and overall.

    Measures how many reviewers the reports are based on, in a single pass and to within a few percent.
    """
    return estimates.estimate_distinct_reviewers(
        QueryInputs(spark, data_dir).documents(["reviewer_id", "published_at_date"])
    )


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length and likes per place category.

    Outliers would skew a mean. Each estimate is an observed value close to the target rank.
    """
    inputs = QueryInputs(spark, data_dir)
    return estimates.estimate_review_quantiles(
        inputs.places(),
        inputs.reviews("text", "likes_count", mark=audience.mark_length),
    )
