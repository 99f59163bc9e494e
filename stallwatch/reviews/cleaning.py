"""Clean review text and localize timestamps for analysis."""

from pyspark.sql import DataFrame

from stallwatch.functions.text import has_text, strip_translation
from stallwatch.functions.times import localize
from stallwatch.settings import LOCAL_ZONE


def clean_text(reviews: DataFrame, keep_tail: bool = False) -> DataFrame:
    """Add a `processed` column containing the text without its machine-translation wrapper."""
    return reviews.withColumn("processed", strip_translation("text", keep_tail))


def process_reviews(
    reviews: DataFrame, zone: str = LOCAL_ZONE, keep_tail: bool = False
) -> DataFrame:
    """Add `processed` and localize `published_date` to `zone`. No rows are dropped.

    Source timestamps are in UTC, but the published tables have always reinterpreted the wall-clock value
    as local time instead of converting it. Pass 'UTC' as the zone to preserve the true instant.
    """
    return clean_text(reviews, keep_tail).withColumn(
        "published_date", localize("published_date", zone)
    )


def review_texts(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select `review_id`, the given columns and `processed` from the cleaned reviews that have text."""
    return reviews.filter(has_text("processed")).select(
        "review_id", *columns, "processed"
    )
