"""Queries over search interest, news and videos."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.analytics import interest, media, quality
from stallwatch.feeds import news, trends
from stallwatch.queries.inputs import QueryInputs
from stallwatch.sources import schemas
from stallwatch.sources.polls import FEEDS, NEWS, TRENDS, VIDEOS
from stallwatch.sources.scratch import new_scratch_path
from stallwatch.sources.sheets import Sheet


def feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three feed sheets and the refresh timestamp as of the latest poll.

    This is the dashboard's scheduled job. Returns one row per feed sheet with its size and latest date.
    """
    inputs = QueryInputs(spark, data_dir)
    dashboard = inputs.new_dashboard()
    dashboard.news.replace(inputs.table("news_sheet"))
    dashboard.refresh(inputs.land_polls(*FEEDS), inputs.last_poll_time())
    return dashboard.status()


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current daily search interest in chicken rice for Singapore and Malaysia.

    One row per day and country. Uses only each country's latest response, since responses are scaled independently.
    """
    inputs = QueryInputs(spark, data_dir)
    dashboard = inputs.new_dashboard()
    dashboard.publish_trends(inputs.land_polls(TRENDS))
    return dashboard.trends.read()


def news_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert polled articles about the export ban into the news sheet, sorted newest first.

    Polls return only recent articles, so the sheet is the only complete history. Articles are deduplicated,
    with polled records taking precedence over stored ones.
    """
    inputs = QueryInputs(spark, data_dir)
    dashboard = inputs.new_dashboard()
    dashboard.news.replace(inputs.table("news_sheet"))
    dashboard.publish_news(inputs.land_polls(NEWS))
    return dashboard.news.read()


def video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tracked channel's 50 latest videos about the ban, exports or prices.

    Videos are filtered on the title and description from their latest poll.
    """
    inputs = QueryInputs(spark, data_dir)
    dashboard = inputs.new_dashboard()
    dashboard.publish_videos(inputs.land_polls(VIDEOS))
    return dashboard.videos.read()


def sheet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived news sheet as CSV and read it back with all values unchanged.

    The sheet is the input to the next refresh, so a lossy round trip would duplicate articles.
    """
    sheet = Sheet(spark, new_scratch_path(spark, "sheet"), schemas.NEWS_SHEET_SCHEMA)
    sheet.replace(QueryInputs(spark, data_dir).table("news_sheet"))
    return sheet.read()


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, failed and empty poll counts and the longest gap per feed and day.

    Distinguishes days with little news from fetcher outages.
    """
    return quality.compute_feed_health(QueryInputs(spark, data_dir).poll_log())


def media_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of dated articles and videos about the export ban.

    Includes all sources and channels, tracked or not, and is the input to the coverage reports.
    """
    return QueryInputs(spark, data_dir).mentions()


def daily_attention_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily timeline of search interest, articles, videos and chicken rice reviews since the export ban.

    One row per calendar day with no gaps, so all series can be plotted on the same axis.
    """
    inputs = QueryInputs(spark, data_dir)
    return media.build_daily_timeline(
        trends.get_interest_by_country(inputs.table("trend_polls")),
        inputs.mentions(),
        inputs.flagged_places(),
        inputs.reviews("published_at_date", "stars"),
        inputs.last_poll_time(),
    )


def interest_news_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between each keyword's search interest and news coverage.

    One row per keyword, region and lag from -7 to 7 days. A positive lag means searches follow the news.
    """
    inputs = QueryInputs(spark, data_dir)
    return media.compute_lag_correlation(
        inputs.settled_points(), inputs.news_mentions()
    )


def trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a keyword's search interest reached at least twice its baseline.

    The baseline is the mean of the previous 28 days. Very low interest never counts as a spike.
    """
    return interest.detect_spikes(QueryInputs(spark, data_dir).settled_points())


def trend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the search interest for past days was revised between polls.

    Each response is normalized to its own peak. This shows how much a previously reported value may have changed.
    """
    return interest.find_revisions(QueryInputs(spark, data_dir).table("trend_polls"))


def outlet_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank news sources and video channels by their share of each week's coverage.

    Shows whether a peak in coverage is widespread or driven by a single outlet.
    """
    return media.compute_weekly_outlet_shares(QueryInputs(spark, data_dir).mentions())


def news_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines published by multiple sources, with the first source and the time span.

    Syndication inflates article counts by counting the same story several times.
    """
    return media.find_syndicated_headlines(QueryInputs(spark, data_dir).news_mentions())


def news_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from an article's publication to its first appearance in a poll, per source.

    Shows how long late-arriving articles can keep increasing a recent day's count.
    """
    return media.compute_arrival_delays(
        news.article_copies(QueryInputs(spark, data_dir).table("news_polls"))
    )
