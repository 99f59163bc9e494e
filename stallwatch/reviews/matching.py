"""Identify the places that serve a dish.

A place matches if its title contains every word of the dish name, or any of its reviews contains the full
name. Both checks are case-insensitive substring matches, and reviews are checked before translation cleanup.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from stallwatch.functions.text import (
    contains_all_words,
    contains_phrase,
    strip_translation,
    tokens,
)
from stallwatch.settings import DISH

MIN_STRONG_MATCH_MENTIONS = 2


def mark_mentions(reviews: DataFrame, dish: str = DISH) -> DataFrame:
    """Add `mentions_dish` for the raw text and `cleaned_mentions_dish` for the text after translation cleanup.

    Tagging entries before deduplication keeps the text column out of that shuffle.
    """
    return reviews.withColumns(
        {
            "mentions_dish": contains_phrase("text", dish),
            "cleaned_mentions_dish": contains_phrase(strip_translation("text"), dish),
        }
    )


def serves_dish(review_hits: Column, dish: str = DISH) -> Column:
    """Return whether a place serves the dish, based on its `title` and the number of reviews mentioning the dish."""
    return contains_all_words("title", dish) | (coalesce(review_hits, lit(0)) > 0)


def count_mentions(tagged_reviews: DataFrame) -> DataFrame:
    """Count reviews that mention the dish before and after cleanup, for each place with at least one mention."""
    grouped = tagged_reviews.filter("mentions_dish").groupBy("place_id")
    return grouped.agg(
        count("*").alias("review_hits"),
        count_if("cleaned_mentions_dish").alias("processed_hits"),
    )


def flag_places(
    places: DataFrame, tagged_reviews: DataFrame, dish: str = DISH
) -> DataFrame:
    """Add or recompute the `matched` flag, dropping places with a null id."""
    with_counts = _add_mention_counts(places, tagged_reviews)
    return with_counts.withColumn(
        "matched", serves_dish(col("review_hits"), dish)
    ).drop("review_hits", "processed_hits")


def explain_flags(
    places: DataFrame, tagged_reviews: DataFrame, dish: str = DISH
) -> DataFrame:
    """Return the match evidence for each flagged place.

    A match is `weak` if the title lacks a whole-word match for the dish ('price' contains 'rice') and fewer
    than `MIN_STRONG_MATCH_MENTIONS` reviews mention the dish after untranslated originals are stripped.
    """
    flagged = _add_mention_counts(places, tagged_reviews).filter(
        serves_dish(col("review_hits"), dish)
    )
    title_hit = contains_all_words("title", dish)
    missing_words = array_except(lit(dish.lower().split()), tokens("title"))
    whole_word_hit = array_size(missing_words).eqNullSafe(0)
    return flagged.select(
        "place_id",
        "title",
        title_hit.alias("title_hit"),
        whole_word_hit.alias("title_words"),
        "review_hits",
        "processed_hits",
        when(~title_hit, "reviews")
        .when(col("review_hits") > 0, "both")
        .otherwise("title")
        .alias("evidence"),
        (~whole_word_hit & (col("processed_hits") < MIN_STRONG_MATCH_MENTIONS)).alias(
            "weak"
        ),
    )


def tag_dishes(reviews: DataFrame, dishes: Sequence[str]) -> DataFrame:
    """Add a `dishes` column listing which of the given dishes each review mentions."""
    return reviews.withColumn(
        "dishes", _filter_dishes(dishes, lambda dish: contains_phrase("text", dish))
    )


def match_dishes(
    places: DataFrame, tagged_reviews: DataFrame, dishes: Sequence[str]
) -> DataFrame:
    """Return one row per place and dish it serves. Expects reviews tagged by `tag_dishes`."""
    title_dishes = _filter_dishes(
        dishes, lambda dish: contains_all_words("title", dish)
    )
    title_matches = places.select(
        "place_id", explode(title_dishes).alias("dish"), lit(True).alias("in_title")
    )
    review_matches = tagged_reviews.select(
        "place_id", explode("dishes").alias("dish"), lit(False).alias("in_title")
    )
    evidence = title_matches.unionByName(review_matches).filter(isnotnull("place_id"))
    return evidence.groupBy("place_id", "dish").agg(
        bool_or("in_title").alias("title_hit"),
        count_if(~col("in_title")).alias("review_hits"),
    )


def _add_mention_counts(places: DataFrame, tagged_reviews: DataFrame) -> DataFrame:
    # Aggregate before joining so both sides have one row per place, regardless of review volume.
    joined = places.filter(isnotnull("place_id")).join(
        count_mentions(tagged_reviews), "place_id", "left"
    )
    return joined.fillna(0, ["review_hits", "processed_hits"])


def _filter_dishes(dishes: Sequence[str], predicate: Callable[[str], Column]) -> Column:
    return array_compact(
        array(*(when(predicate(dish), dish) for dish in dict.fromkeys(dishes)))
    )
