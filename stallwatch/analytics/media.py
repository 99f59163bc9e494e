"""Coverage of the subject in news and videos, and how it relates to search interest and reviews."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from stallwatch.functions.scores import mean_rating_from_sums, rating_sums
from stallwatch.functions.text import normalize_name
from stallwatch.functions.times import day_of, parse_reading, seconds_between, week_of
from stallwatch.operators.joins import broadcast_if_small, salted_join
from stallwatch.settings import FeedSettings
from stallwatch.sources.scratch import materialize


def news_mentions(articles: DataFrame) -> DataFrame:
    """Convert articles with a valid timestamp to the mention schema."""
    return _to_mentions(articles, "news", outlet="source", ref="url")


def videos_to_mentions(videos: DataFrame) -> DataFrame:
    """Convert videos with a valid timestamp to the mention schema."""
    return _to_mentions(videos, "video", outlet="channel_id", ref="video_id")


def build_daily_timeline(
    interest: DataFrame,
    mentions: DataFrame,
    places: DataFrame,
    reviews: DataFrame,
    end_date: date | None,
    settings: FeedSettings = FeedSettings(),
) -> DataFrame:
    """Aggregate search interest, mentions and matched-place reviews for each day from `settings.start` to `end_date`.

    Each input is first aggregated to one row per day, so the joins and the running total are bounded
    by the number of days.
    """
    num_days = (
        max(0, end_date.toordinal() - settings.start.toordinal() + 1) if end_date else 0
    )
    date_spine = interest.sparkSession.range(num_days, numPartitions=1).select(
        date_add(lit(settings.start), col("id").cast("int")).alias("day")
    )
    daily_interest = interest.groupBy(day_of("trend_date").alias("day")).agg(
        *(
            F.max(when(col("country") == geo, col("interest"))).alias(
                f"interest_{geo.lower()}"
            )
            for geo in settings.regions
        )
    )
    daily_mentions = mentions.groupBy(day_of("published").alias("day")).agg(
        count_if(col("medium") == "news").alias("articles"),
        count_if(col("medium") == "video").alias("videos"),
    )
    daily_reviews = (
        reviews.groupBy("place_id", day_of("published_date").alias("day"))
        .agg(count("*").alias("reviews"), *rating_sums())
        .join(places.filter("matched").select("place_id"), "place_id")
        .groupBy("day")
        .agg(F.sum("reviews").alias("reviews"), mean_rating_from_sums())
    )
    timeline = reduce(
        lambda left, right: left.join(right, "day", "left"),
        [date_spine, daily_interest, daily_mentions, daily_reviews],
    )
    running_total = F.sum(col("articles") + col("videos")).over(Window.orderBy("day"))
    return timeline.fillna(0, ["articles", "videos", "reviews"]).withColumn(
        "mentions_to_date", running_total
    )


def compute_lag_correlation(
    points: DataFrame, mentions: DataFrame, max_lag: int = 7, min_points: int = 14
) -> DataFrame:
    """Correlate each series with the daily mention count at every lag from `-max_lag` to `max_lag` days.

    A positive lag means searches follow the coverage. Lags are applied to the daily counts, which are
    bounded by the date range, so the points are joined only once and aggregated map-side.
    """
    exploded_lags = explode(lit(list(range(-max_lag, max_lag + 1))))
    daily_counts = mentions.groupBy(day_of("published").alias("day")).count()
    lagged_counts = daily_counts.withColumn("lag", exploded_lags)
    coverage_by_lag = materialize(
        lagged_counts.groupBy(date_add("day", col("lag")).alias("trend_date")).agg(
            map_from_entries(collect_list(struct("lag", "count"))).alias("coverage_at")
        )
    )
    pairs = points.join(
        broadcast_if_small(coverage_by_lag), "trend_date", "left"
    ).withColumn("lag_days", exploded_lags)
    interest = col("interest")
    coverage = coalesce(try_element_at("coverage_at", "lag_days"), lit(0))
    has_variance = (F.min(interest) < F.max(interest)) & (
        F.min(coverage) < F.max(coverage)
    )
    pearson = try_divide(
        covar_pop(interest, coverage), stddev_pop(interest) * stddev_pop(coverage)
    )
    correlations = pairs.groupBy("keyword", "geo", "lag_days").agg(
        count("*").alias("pairs"),
        when(has_variance, F.round(pearson, 9)).alias("correlation"),
    )
    return correlations.filter(col("pairs") >= min_points)


def compute_weekly_outlet_shares(mentions: DataFrame) -> DataFrame:
    """Compute each outlet's weekly share of mentions in its medium, its rank and its previous week's count.

    A rank depends only on how many outlets have more mentions, so it is derived from a histogram of
    the counts. This avoids sorting all of a week's outlets in a single task.
    """
    outlet_mentions = mentions.filter(col("outlet") != "").withColumn(
        "week_start", week_of("published")
    )
    counts = outlet_mentions.groupBy("medium", "week_start", "outlet").agg(
        count("*").alias("mentions")
    )
    previous_week_window = (
        Window.partitionBy("medium", "outlet")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_mentions = coalesce(F.sum("mentions").over(previous_week_window), lit(0))
    weekly_counts = materialize(
        counts.withColumn("previous_mentions", previous_mentions)
    )

    week_window = Window.partitionBy("medium", "week_start")
    histogram = (
        weekly_counts.groupBy("medium", "week_start", "mentions")
        .count()
        .withColumn(
            "share",
            col("mentions") / F.sum(col("mentions") * col("count")).over(week_window),
        )
        .withColumn(
            "rank",
            (
                F.sum("count").over(week_window.orderBy(desc("mentions")))
                - col("count")
                + 1
            ).cast("int"),
        )
    )
    ranked = salted_join(weekly_counts, histogram, ["medium", "week_start", "mentions"])
    return ranked.select(
        "medium",
        "week_start",
        "outlet",
        "mentions",
        "share",
        "rank",
        "previous_mentions",
    )


def find_syndicated_headlines(mentions: DataFrame) -> DataFrame:
    """Find headlines published by multiple outlets, with the first outlet and the time from first to last mention."""
    stories = mentions.filter(col("outlet") != "").select(
        normalize_name("title").alias("headline"), "outlet", "published"
    )
    outlet_stats = (
        stories.filter(isnotnull("headline"))
        .groupBy("headline", "outlet")
        .agg(
            count("*").alias("articles"),
            F.min("published").alias("first"),
            F.max("published").alias("last"),
        )
    )
    headlines = outlet_stats.groupBy("headline").agg(
        F.sum("articles").alias("articles"),
        count("*").alias("sources"),
        F.min(struct("first", "outlet"))["outlet"].alias("first_source"),
        F.min("first").alias("first_published"),
        seconds_between(F.min("first"), F.max("last")).alias("spread_seconds"),
    )
    return headlines.filter(col("sources") > 1)


def compute_arrival_delays(
    polled_articles: DataFrame, late_threshold: timedelta = timedelta(days=1)
) -> DataFrame:
    """Summarise the delay from publication to first poll per source, showing how long daily counts keep growing.

    Articles are keyed by source and URL. An article dated after its first poll has a delay of zero.
    """
    valid_articles = polled_articles.withColumn(
        "published", parse_reading("published_at")
    ).dropna(subset=["url", "published"])
    delay = greatest(seconds_between(F.min("published"), F.min("polled_at")), lit(0))
    article_delays = valid_articles.groupBy("source", "url").agg(delay.alias("delay"))
    return article_delays.groupBy("source").agg(
        count("*").alias("articles"),
        count_if(col("delay") > late_threshold.total_seconds()).alias("late_articles"),
        avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("longest_delay_seconds"),
    )


def _to_mentions(df: DataFrame, medium: str, outlet: str, ref: str) -> DataFrame:
    mentions = df.select(
        lit(medium).alias("medium"),
        col(outlet).alias("outlet"),
        col(ref).alias("ref"),
        "title",
        "description",
        parse_reading("published_at").alias("published"),
    )
    return mentions.filter(isnotnull("published"))
