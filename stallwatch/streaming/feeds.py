"""Streaming jobs over the search-interest, news and video polls."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    to_json,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stallwatch.feeds import news, trends, videos
from stallwatch.functions.text import digest, normalize_name
from stallwatch.functions.times import parse_reading, seconds_between, time_bucket
from stallwatch.operators.joins import grid_join
from stallwatch.settings import FeedSettings
from stallwatch.sources.files import make_folder
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS, Feed
from stallwatch.sources.scratch import materialize
from stallwatch.sources.tables import MicroBatch
from stallwatch.streaming.job import StreamJob, merge_batch_once
from stallwatch.streaming.state import deduplicate_stream

Transform = Callable[[DataFrame], DataFrame]


class LatestFeedRecords(StreamJob):
    """Maintain a feed's latest record per key, as chosen by `select_latest`.

    `extract_items` turns responses into records. If omitted, each response is one record.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        keys: Sequence[str],
        select_latest: Transform,
        extract_items: Transform | None = None,
    ):
        super().__init__(spark, root)
        self.feed = feed
        self.newest = select_latest
        self.items = extract_items or (lambda responses: responses)
        self.winners = self.table("winners", *keys)

    @property
    def name(self) -> str:
        return f"{self.feed.name}_winners"

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        return self.items(self.feed.stream(self.spark, landing_dir, files_per_batch))

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        merge_batch_once(self.winners, batch_df, self.newest, batch)

    def result(self) -> DataFrame:
        """Return one row per key, or an empty DataFrame before the first response."""
        return (
            self.winners.read()
            if self.winners.exists()
            else self.items(self.feed.no_responses(self.spark))
        )


class NewsUpsert(StreamJob):
    """Upsert articles into the news history, keeping the latest version of each. Records never expire.

    The `history` sheet seeds the table on the first start and is not needed afterwards.
    """

    name = "news_upsert"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: FeedSettings = FeedSettings(),
        history: DataFrame | None = None,
    ):
        super().__init__(spark, root)
        self.settings = settings
        self.history = history
        self.articles = self.table("articles", *news.ARTICLE_KEY)

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        if not self.articles.exists():
            empty_articles = news.article_copies(NEWS.no_responses(self.spark))
            self.articles.replace(
                news.newest_copies(
                    news.union_with_history(empty_articles, self.history)
                )
            )
        make_folder(self.spark, NEWS.folder(landing_dir))
        return super().start(landing_dir, files_per_batch, every)

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        polls = NEWS.stream(self.spark, landing_dir, files_per_batch)
        return news.with_origin(
            news.extract_matching_articles(polls, self.settings.news_search)
        )

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        merge_batch_once(self.articles, batch_df, news.newest_copies, batch)

    def result(self) -> DataFrame:
        """Return one row per article with its source poll, which is null for articles found only in `history`."""
        poll_columns = {
            name: col(news.ORIGIN_STRUCT_COLUMN)[name]
            for name in ("poll_id", "polled_at")
        }
        return (
            self.articles.read()
            .withColumns(poll_columns)
            .drop(news.ORIGIN_STRUCT_COLUMN)
        )


class TrendSnapshot(LatestFeedRecords):
    """Maintain the latest series per keyword and region. Each series is one row, so it is replaced in full."""

    name = "trend_snapshot"

    def __init__(
        self, spark: SparkSession, root: str, settings: FeedSettings = FeedSettings()
    ):
        super().__init__(
            spark, root, TRENDS, trends.SERIES_KEY, trends.newest_responses
        )
        self.settings = settings

    def result(self) -> DataFrame:
        """Return one row per keyword, region and day."""
        return trends.build_daily_series(super().result(), self.settings.start)


class VideoSnapshot(LatestFeedRecords):
    """Maintain the latest video list per channel. Each list is one row, so it is replaced in full."""

    name = "video_snapshot"

    def __init__(
        self, spark: SparkSession, root: str, settings: FeedSettings = FeedSettings()
    ):
        super().__init__(spark, root, VIDEOS, ["channel_id"], videos.newest_responses)
        self.settings = settings

    def result(self) -> DataFrame:
        """Return each channel's latest videos that match the configured subject."""
        return videos.build_channel_video_lists(super().result(), self.settings)


class NewsVolume(StreamJob):
    """Count matching articles per source and sliding window, deduplicated across polls."""

    name = "news_volume"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: FeedSettings = FeedSettings(),
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        super().__init__(spark, root)
        self.settings = settings
        self.periods = window("published", window_duration, slide_duration)
        self.counts = self.table("counts", "period_start")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        matching = news.extract_matching_articles(
            NEWS.stream(self.spark, landing_dir, files_per_batch),
            self.settings.news_search,
        )
        content_hash = digest(to_json(struct("title", "description"))).alias("wording")
        articles = matching.select(
            "source", content_hash, parse_reading("published_at").alias("published")
        )
        return deduplicate_stream(articles.filter(isnotnull("published")))

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        increments = batch_df.select(self.periods, "source").selectExpr(
            "window.start AS period_start",
            "window.end AS period_end",
            "source",
            "1 AS articles",
        )
        merge_batch_once(self.counts, increments, self._sum_counts, batch)

    def result(self) -> DataFrame:
        """Return one row per window and source with at least one article."""
        return self.counts.read()

    @staticmethod
    def _sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("period_start", "period_end", "source").agg(
            F.sum("articles").alias("articles")
        )


class StoryFollowups(StreamJob):
    """Link articles to videos published soon after with the same headline, regardless of arrival order.

    Event time is bucketed into slots that span the maximum lag. An article only joins videos in its own
    slot and the next, which limits the join fan-out for headlines that recur over months.
    """

    name = "story_followups"

    def __init__(
        self, spark: SparkSession, root: str, max_lag: timedelta = timedelta(hours=48)
    ):
        super().__init__(spark, root)
        self.within = max_lag
        self.slot_seconds = int(max_lag.total_seconds()) + 1
        self.stories = self.table("stories", "slot")
        self.links = self.table("links", "url", "video_id")

    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        def build_story_columns(is_video: bool, id_column: str) -> list[Column]:
            return [
                lit(is_video).alias("is_video"),
                col(id_column).alias("ref"),
                normalize_name("title").alias("headline"),
                parse_reading("published_at").alias("published"),
            ]

        articles_df = news.article_copies(
            NEWS.stream(self.spark, landing_dir, files_per_batch)
        )
        videos_df = videos.video_copies(
            VIDEOS.stream(self.spark, landing_dir, files_per_batch)
        )
        stories = articles_df.select(build_story_columns(False, "url")).union(
            videos_df.select(build_story_columns(True, "video_id"))
        )
        return deduplicate_stream(stories.dropna())

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Merge new links. `stories` is committed last so that a replay joins against the same stored rows."""
        incoming = materialize(
            batch_df.withColumn("slot", time_bucket("published", self.slot_seconds))
        )
        candidate_slots = incoming.select(
            explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")
        )
        stored = (
            self.stories.read_buckets(candidate_slots)
            if self.stories.exists()
            else incoming.limit(0)
        )
        merge_batch_once(
            self.links, self.new_links(incoming, stored), self._shortest_lags, batch
        )
        merge_batch_once(self.stories, incoming, lambda stories: stories, batch)

    def result(self) -> DataFrame:
        """Return one row per article URL and video ID, with the minimum lag across their versions."""
        return self.links.read()

    def new_links(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """Join new articles to all videos, and stored articles to new videos, so that no pair is produced twice."""
        stories = incoming.withColumn("is_new", lit(True)).unionByName(
            stored.withColumn("is_new", lit(False))
        )
        slots = explode(array("slot", col("slot") + 1)).alias("slot")
        articles_df = stories.filter("NOT is_video").select(
            "headline",
            slots,
            col("is_new").alias("new_article"),
            col("ref").alias("url"),
            "published",
        )
        new_article_flags = explode(
            when(col("is_new"), lit([True, False])).otherwise(lit([True]))
        )
        videos_df = stories.filter("is_video").withColumnsRenamed(
            {"ref": "video_id", "published": "shown"}
        )
        videos_df = videos_df.select(
            "headline",
            "slot",
            new_article_flags.alias("new_article"),
            "video_id",
            "shown",
        )
        pairs = grid_join(articles_df, videos_df, ["headline", "slot", "new_article"])
        is_within_max_lag = (col("shown") - col("published")).between(
            timedelta(0), self.within
        )
        lag = seconds_between("published", "shown").alias("lag_seconds")
        return pairs.filter(is_within_max_lag).select("url", "video_id", lag)

    @staticmethod
    def _shortest_lags(links: DataFrame) -> DataFrame:
        return links.groupBy("url", "video_id").agg(
            F.min("lag_seconds").alias("lag_seconds")
        )
