"""The media dashboard: three feed sheets and the timestamp of their last refresh."""

from collections.abc import Sequence
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stallwatch.feeds import newest_poll_first, news, trends, videos
from stallwatch.operators.ranking import first_per_key
from stallwatch.settings import FeedSettings
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS, Feed
from stallwatch.sources.scratch import scratch_scope
from stallwatch.sources.sheets import Sheet, read_exported_sheet
from stallwatch.streaming.feeds import LatestFeedRecords, Transform

TRENDS_SCHEMA = "trend_date string, interest int, is_partial boolean, country string"


class Dashboard:
    """The four sheets under one folder, and the jobs that publish them from a landing folder.

    An `incremental` dashboard, intended for scheduled runs, stores the latest record of every series, article and
    video as Parquet alongside its sheets. Each refresh then parses only the files landed since the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: FeedSettings = FeedSettings(),
        incremental: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.incremental = incremental
        self.settings = settings
        trend_headers = ("DATE", settings.keyword.upper(), "ISPARTIAL", "COUNTRY")
        self.trends = Sheet(spark, f"{root}/trends", TRENDS_SCHEMA, trend_headers)
        self.news = Sheet(spark, f"{root}/news")
        self.videos = Sheet(spark, f"{root}/videos")
        self.stamp = Sheet(spark, f"{root}/stamp")

    def refresh(self, landing_dir: str, run_time: datetime | None) -> None:
        """Publish trends, news and videos in that order, then the refresh timestamp.

        A failure aborts the remaining steps, so the timestamp is only updated once every sheet is up to date.
        """
        self.publish_trends(landing_dir)
        self.publish_news(landing_dir)
        self.publish_videos(landing_dir)
        self.publish_stamp(run_time)

    def publish_trends(self, landing_dir: str) -> None:
        """Overwrite the trend sheet with the current series, sorted by region and date."""
        polls = self._landed(
            landing_dir,
            TRENDS,
            trends.SERIES_KEY,
            trends.newest_responses,
            lambda responses: responses,
        )
        interest_df = trends.get_interest_by_country(polls, self.settings)
        self.trends.replace(interest_df.sortWithinPartitions("country", "trend_date"))

    def import_news(self, csv_path: str) -> None:
        """Initialize the news history from a CSV file with a header. Extra columns are allowed."""
        if self.news.exists():
            raise FileExistsError(f"{self.news.path} already holds a news history")
        self.news.replace(read_exported_sheet(self.spark, csv_path))

    def publish_news(self, landing_dir: str) -> None:
        """Merge the landed articles into the news sheet, which also serves as the article history."""
        history = self.news.read() if self.news.exists() else None
        article_records = self._landed(
            landing_dir,
            NEWS,
            news.ARTICLE_KEY,
            _deduplicate_articles,
            news.article_copies,
        )
        merged = news.merge_into_history(
            news.filter_by_search(article_records, self.settings.news_search), history
        )
        with scratch_scope(self.spark):
            self.news.replace(news.to_sheet_rows(merged))

    def publish_videos(self, landing_dir: str) -> None:
        """Overwrite the video sheet with each watched channel's latest videos that match the search."""
        video_records = self._landed(
            landing_dir, VIDEOS, ["video_id"], videos.newest_copies, videos.video_copies
        )
        sheet_df = videos.sheet_rows(videos.newest_copies(video_records), self.settings)
        self.videos.replace(sheet_df.sortWithinPartitions("channel_id", "channel_rank"))

    def publish_stamp(self, run_time: datetime | None) -> None:
        """Set the refresh timestamp to `run_time` in the dashboard's time zone. Naive datetimes are treated as UTC."""
        formatted_time = None
        if run_time is not None:
            aware_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
            formatted_time = aware_time.astimezone(
                ZoneInfo(self.settings.stamp_zone)
            ).strftime(self.settings.stamp_format)
        self.stamp.replace(
            self.spark.range(1, numPartitions=1).select(
                lit(formatted_time).cast("string").alias("stamp")
            )
        )

    def status(self) -> DataFrame:
        """Return one row per published feed sheet with its row count, latest date and the refresh timestamp."""
        sheets = (
            ("trends", self.trends, "trend_date"),
            ("news", self.news, "published_at"),
            ("videos", self.videos, "published_at"),
        )
        trend_status, news_status, video_status = (
            sheet.read().agg(
                lit(index).alias("sheet_index"),
                lit(name).alias("sheet_name"),
                count("*").alias("data_rows"),
                F.max(date_col).alias("greatest_date"),
            )
            for index, (name, sheet, date_col) in enumerate(sheets)
        )
        return (
            trend_status.union(news_status)
            .union(video_status)
            .withColumn("stamp", self.last_stamp().scalar())
        )

    def last_stamp(self) -> DataFrame:
        """Return one row with the published `stamp`, which is null if the refresh had no run time."""
        return self.stamp.read().agg(F.max("stamp").alias("stamp"))

    def _landed(
        self,
        landing_dir: str,
        feed: Feed,
        keys: Sequence[str],
        deduplicate: Transform,
        extract_records: Transform,
    ) -> DataFrame:
        """Read all of a feed's landed records or, in incremental mode, at least the latest per key."""
        if self.incremental:
            return LatestFeedRecords(
                self.spark, self.root, feed, keys, deduplicate, extract_records
            ).catch_up(landing_dir)
        return extract_records(feed.read(self.spark, landing_dir))


def _deduplicate_articles(copies: DataFrame) -> DataFrame:
    return first_per_key(copies, news.ARTICLE_KEY, [*newest_poll_first(), "position"])
