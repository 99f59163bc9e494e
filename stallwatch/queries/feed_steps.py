"""Intermediate steps between the polls and the sheets, for tracing why a record is or is not published."""

from pyspark.sql import DataFrame, SparkSession

from stallwatch.feeds import news, trends, videos
from stallwatch.functions.times import format_date, format_datetime
from stallwatch.queries.inputs import QueryInputs
from stallwatch.settings import FeedSettings
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS
from stallwatch.sources.sheets import read_exported_sheet


def landed_trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data points of every distinct search-interest response from landed files."""
    responses = TRENDS.read(spark, QueryInputs(spark, data_dir).land_polls(TRENDS))
    return trends.explode_response_points(responses.dropDuplicates(["poll_id"]))


def landed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles of every news response from landed files."""
    return news.article_copies(
        NEWS.read(spark, QueryInputs(spark, data_dir).land_polls(NEWS))
    )


def landed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the videos of every video response from landed files."""
    return videos.video_copies(
        VIDEOS.read(spark, QueryInputs(spark, data_dir).land_polls(VIDEOS))
    )


def exported_news_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the news sheet and read it back, inferring its columns from the header alone."""
    inputs = QueryInputs(spark, data_dir)
    sheet = inputs.new_dashboard().news
    sheet.replace(inputs.table("news_sheet"))
    return read_exported_sheet(spark, *sheet.folders())


def subject_video_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sheet of the videos from all channels that match the search, and read it back."""
    inputs = QueryInputs(spark, data_dir)
    sheet = inputs.new_dashboard().videos
    matching_videos = videos.filter_by_search(
        videos.get_latest_videos(inputs.table("video_polls"))
    )
    sheet.replace(matching_videos.select("video_id", *videos.SNIPPET_COLUMNS))
    return sheet.read()


def refresh_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time of the latest poll as the dashboard's refresh timestamp."""
    inputs = QueryInputs(spark, data_dir)
    dashboard = inputs.new_dashboard()
    dashboard.publish_stamp(inputs.last_poll_time())
    return dashboard.last_stamp()


def poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls of all three feeds as one log, including duplicates."""
    return QueryInputs(spark, data_dir).poll_log()


def poll_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each poll's time as the date and datetime strings used in sheets."""
    formatted_cols = format_date("polled_at").alias("poll_date"), format_datetime(
        "polled_at"
    ).alias("poll_time")
    return poll_log(spark, data_dir).select("feed", "poll_id", *formatted_cols)


def points_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct response's data points from the start date through its poll date."""
    return trends.build_daily_series(
        QueryInputs(spark, data_dir).table("trend_polls").dropDuplicates(["poll_id"])
    )


def article_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source name of every article record."""
    return news.article_copies(QueryInputs(spark, data_dir).table("news_polls")).select(
        "poll_id", "position", "source"
    )


def matching_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article records that match the news search."""
    articles = news.extract_matching_articles(
        QueryInputs(spark, data_dir).table("news_polls")
    )
    return articles.select("poll_id", "position", "title", "description")


def articles_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matching article records with the rows of the news sheet."""
    combined_df = _union_articles_with_history(spark, data_dir)
    return combined_df.select(
        *(
            f"{name}.*" if name == news.ORIGIN_STRUCT_COLUMN else name
            for name in combined_df.columns
        )
    )


def article_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll and position, or the sheet row, that each article comes from."""
    articles = news.newest_copies(_union_articles_with_history(spark, data_dir))
    return articles.select(
        *news.ARTICLE_KEY,
        f"{news.ORIGIN_STRUCT_COLUMN}.poll_id",
        f"{news.ORIGIN_STRUCT_COLUMN}.position",
    )


def article_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's row number in the news sheet."""
    articles = news.newest_copies(_union_articles_with_history(spark, data_dir))
    return news.to_sheet_rows(articles.select("published_at", *news.ARTICLE_KEY))


def tagged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated articles, tagged with their media type so that they can be unioned with videos."""
    return QueryInputs(spark, data_dir).news_mentions()


def video_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video id and title at each position of each response."""
    video_records = videos.video_copies(
        QueryInputs(spark, data_dir).table("video_polls")
    )
    return video_records.select("poll_id", "position", "video_id", "title")


def video_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snippet of every video record, flattened to one column per field."""
    return videos.video_copies(
        QueryInputs(spark, data_dir).table("video_polls")
    ).select("video_id", *videos.SNIPPET_COLUMNS)


def video_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each video, without thumbnails or poll metadata."""
    latest_videos = videos.get_latest_videos(
        QueryInputs(spark, data_dir).table("video_polls")
    )
    return latest_videos.drop("polled_channel", "poll_id", "polled_at", "position")


def watched_channel_videos(
    spark: SparkSession, data_dir: str, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return the current videos of the watched channels, without applying the search filter."""
    return videos.filter_by_channels(
        video_catalogue(spark, data_dir), settings.channels
    )


def newest_channel_videos(
    spark: SparkSession, data_dir: str, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return the latest videos that match the search for every channel, watched or not."""
    return videos.get_latest_per_channel(video_catalogue(spark, data_dir), settings)


def _union_articles_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    return news.union_with_history(
        news.extract_matching_articles(inputs.table("news_polls")),
        inputs.table("news_sheet"),
    )
