"""Rating and price metrics by place and by area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    percentile,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from stallwatch.functions.scores import (
    comparable,
    is_rated,
    mean_rating_from_sums,
    rating_sums,
)
from stallwatch.functions.text import dollar_amounts
from stallwatch.functions.times import day_of, month_of
from stallwatch.operators.joins import salted_join
from stallwatch.operators.ranking import top_n_per_key
from stallwatch.sources.scratch import materialize

AREA_COLUMNS = ("country_code", "city", "neighborhood")


def build_scorecard(
    places: DataFrame, reviews: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Aggregate review, rating and reviewer metrics per matched place, including places without reviews."""
    sum_columns = ["reviews", "ratings", "star_sum", "five_stars", "likes"]
    by_reviewer = reviews.groupBy("place_id", "reviewer_id").agg(
        count("*").alias("reviews"),
        *rating_sums(),
        count_if(col("stars") == 5).alias("five_stars"),
        F.sum(greatest("likes_count", lit(0))).alias("likes"),
        F.min("published_date").alias("first_review"),
        F.max("published_date").alias("last_review"),
    )
    local_guides = reviewers.filter("is_local_guide").select(
        "reviewer_id", "is_local_guide"
    )
    by_place = (
        salted_join(materialize(by_reviewer), local_guides, ["reviewer_id"], "left")
        .groupBy("place_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count("reviewer_id").alias("reviewers"),
            F.sum(when(col("is_local_guide"), col("reviews"))).alias("guide_reviews"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
        )
    )
    scorecards = (
        places.filter("matched")
        .select("place_id", "title")
        .join(by_place, "place_id", "left")
        .fillna(0)
    )
    return scorecards.select(
        "place_id",
        "title",
        "reviews",
        col("ratings").alias("rated_reviews"),
        try_divide("star_sum", "ratings").alias("mean_stars"),
        try_divide("five_stars", "ratings").alias("five_star_share"),
        "likes",
        "reviewers",
        "guide_reviews",
        "first_review",
        "last_review",
    )


def rank_places_by_neighborhood(
    places: DataFrame, reviews: DataFrame, limit: int = 5, prior_ratings: int = 10
) -> DataFrame:
    """Return the top `limit` matched places per neighborhood, ranked by Bayesian average rating.

    Each place's `score` is smoothed with `prior_ratings` pseudo-ratings at the global mean, so a
    single five-star review is not enough to rank first.
    """
    rating_totals = reviews.filter(is_rated()).groupBy("place_id").agg(*rating_sums())
    matched_places = places.filter("matched").select(
        "place_id", "title", "city", "neighborhood"
    )
    rated_places = materialize(matched_places.join(rating_totals, "place_id"))
    global_mean = rated_places.agg(mean_rating_from_sums()).scalar()
    score = (col("star_sum") + prior_ratings * global_mean) / (
        col("ratings") + prior_ratings
    )
    scored_places = rated_places.dropna(subset=["city", "neighborhood"]).withColumn(
        "score", score
    )
    order_by = [comparable("score").desc(), desc("ratings"), "place_id"]
    top_places = top_n_per_key(scored_places, ["city", "neighborhood"], order_by, limit)
    mean_stars = (col("star_sum") / col("ratings")).alias("mean_stars")
    return top_places.select(
        "city",
        "neighborhood",
        "rank",
        "place_id",
        "title",
        "ratings",
        mean_stars,
        "score",
    )


def compute_area_totals(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up place counts and matched-place ratings by neighborhood (`level` 3), city, country and overall (0)."""
    by_reviewer = materialize(
        reviews.filter(is_rated())
        .groupBy("place_id", "reviewer_id")
        .agg(*rating_sums())
    )
    place_areas = materialize(places.select("place_id", "matched", *AREA_COLUMNS))
    ratings = salted_join(
        by_reviewer, place_areas.filter("matched").drop("matched"), ["place_id"]
    )
    # Union places and ratings so one rollup covers both. `matched` is null on rating rows.
    facts = place_areas.unionByName(ratings, allowMissingColumns=True)
    measures = {
        "places": count("matched"),
        "matched_places": count_if("matched"),
        "ratings": coalesce(F.sum("ratings"), lit(0)),
        "reviewers": count_distinct("reviewer_id"),
        "mean_stars": mean_rating_from_sums(),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    if place_areas.isEmpty():
        # On empty input, Spark's rollup returns no rows, not even the grand total.
        return facts.agg(
            lit(0).alias("level"),
            *(F.max(name).alias(name) for name in AREA_COLUMNS),
            *agg_exprs,
        )
    level = len(AREA_COLUMNS) - bit_count(grouping_id())
    return (
        facts.rollup(*AREA_COLUMNS)
        .agg(level.alias("level"), *agg_exprs)
        .select("level", *AREA_COLUMNS, *measures)
    )


def compute_rolling_rating(reviews: DataFrame) -> DataFrame:
    """Compute each place's rolling 90-day and cumulative mean rating for every day it was rated.

    Ratings are pre-aggregated to one row per day, so window size is bounded by the number of days.
    """
    ratings = reviews.filter(is_rated()).dropna(subset=["place_id", "published_date"])
    daily_totals = ratings.groupBy(
        "place_id", day_of("published_date").alias("review_date")
    ).agg(*rating_sums())
    cumulative_window = Window.partitionBy("place_id").orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(-89, 0)
    return daily_totals.withColumn("day_number", unix_date("review_date")).select(
        "place_id",
        "review_date",
        col("ratings").alias("day_ratings"),
        F.sum("ratings").over(rolling_window).alias("ratings_90d"),
        (
            F.sum("star_sum").over(rolling_window)
            / F.sum("ratings").over(rolling_window)
        ).alias("mean_90d"),
        (
            F.sum("star_sum").over(cumulative_window)
            / F.sum("ratings").over(cumulative_window)
        ).alias("mean_to_date"),
    )


def mark_prices(
    reviews: DataFrame, lowest: float = 1, highest: float = 50
) -> DataFrame:
    """Add a `prices` column with the dollar amounts in `processed` that are plausible meal prices."""
    plausible_prices = F.filter(
        dollar_amounts("processed"), lambda price: price.between(lowest, highest)
    )
    return reviews.withColumn("prices", plausible_prices)


def compute_monthly_prices(
    places: DataFrame, reviews_with_prices: DataFrame
) -> DataFrame:
    """Aggregate price mentions at matched places by country and month. Expects the output of `mark_prices`.

    The median is exact, which requires one counter per distinct price. Cardinality stays low
    because prices are whole cents in a narrow range.
    """
    price_mentions = reviews_with_prices.filter(isnotnull("published_date")).select(
        "place_id",
        month_of("published_date").alias("month"),
        posexplode("prices").alias("position", "price"),
    )
    by_place = price_mentions.groupBy("place_id", "month", "price").agg(
        count("*").alias("quotes"), count_if(col("position") == 0).alias("reviews")
    )
    place_countries = places.filter("matched").select("place_id", "country_code")
    prices_with_country = salted_join(
        materialize(by_place), place_countries, ["place_id"]
    )
    return prices_with_country.groupBy("country_code", "month").agg(
        F.sum("quotes").alias("mentions"),
        F.sum("reviews").alias("reviews"),
        (F.sum(col("price") * col("quotes")) / F.sum("quotes")).alias("mean_price"),
        percentile("price", 0.5, col("quotes")).alias("median_price"),
    )
