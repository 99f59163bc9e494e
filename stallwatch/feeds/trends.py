"""Daily search interest. Each response is normalized to its own peak, so a series never mixes responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)

from stallwatch.feeds import newest_poll_first
from stallwatch.functions.times import format_date, day_of
from stallwatch.operators.ranking import first_per_key
from stallwatch.settings import EVENT_START, FeedSettings

SERIES_KEY = ("keyword", "geo")


def newest_responses(polls: DataFrame) -> DataFrame:
    """Return the latest non-empty response for each keyword and region."""
    return first_per_key(
        polls.filter(array_size("points") > 0), SERIES_KEY, newest_poll_first()
    )


def explode_response_points(responses: DataFrame) -> DataFrame:
    """Explode to one row per response and date, keeping the last point for duplicate dates without a shuffle."""
    indexed_points = transform(
        "points",
        lambda point, index: struct(
            point["trend_date"].alias("day"), index, point.alias("point")
        ),
    )
    by_day = col("by_day")
    last_per_day = F.filter(
        by_day,
        lambda item, index: ~item["day"].eqNullSafe(get(by_day, index + 1)["day"]),
    )
    points = responses.withColumn("by_day", sort_array(indexed_points)).select(
        "*", inline(last_per_day["point"])
    )
    return points.drop("points", "by_day").filter(isnotnull("trend_date"))


def build_daily_series(
    responses: DataFrame, start_date: date = EVENT_START
) -> DataFrame:
    """Return each response's daily points from `start_date` through its poll date, inclusive."""
    points = explode_response_points(responses).filter(
        col("trend_date").between(lit(start_date), day_of("polled_at"))
    )
    return points.select(*SERIES_KEY, "trend_date", "interest", "is_partial", "poll_id")


def filter_finalized_points(points: DataFrame) -> DataFrame:
    """Drop points that have a null interest value or cover a day that was incomplete at poll time."""
    return points.filter("interest IS NOT NULL AND is_partial IS NOT TRUE")


def get_interest_by_country(
    polls: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return the tracked keyword's latest series for every tracked region in a single DataFrame."""
    tracked_polls = polls.filter(
        (col("keyword") == settings.keyword) & col("geo").isin(*settings.regions)
    )
    return build_daily_series(newest_responses(tracked_polls), settings.start).select(
        format_date("trend_date").alias("trend_date"),
        "interest",
        "is_partial",
        col("geo").alias("country"),
    )
