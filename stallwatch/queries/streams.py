"""Queries that replay the archive through a streaming job and return its output table once all input is processed.

Files arrive in arbitrary order and are processed in approximately `batches` micro-batches.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from stallwatch.queries.inputs import QueryInputs
from stallwatch.session import preferred_settings
from stallwatch.sources.files import count_files, total_bytes
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS, Feed
from stallwatch.sources.scratch import new_scratch_path
from stallwatch.streaming import feeds, reviews
from stallwatch.streaming.crawl import CrawlLoad
from stallwatch.streaming.job import StreamJob

BATCHES = 2
BYTES_PER_PARTITION = 128 * 2**20


def stream_news_upsert(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert each poll into the news history as it arrives.

    One row per article, with its source poll. A late-arriving poll can insert rows but never overwrites newer ones.
    """
    job = feeds.NewsUpsert(
        spark,
        new_scratch_path(spark, "stream"),
        history=QueryInputs(spark, data_dir).table("news_sheet"),
    )
    return _run_on_polls(job, data_dir, batches, NEWS)


def stream_trend_snapshot(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain the current search interest series for each keyword and region.

    A newer response replaces the entire series, because values from different responses are not comparable.
    """
    return _run_on_polls(
        feeds.TrendSnapshot(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
        TRENDS,
    )


def stream_video_snapshot(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain each channel's current list of videos that match the search.

    A newer response replaces the channel's entire list, so videos that were taken down are removed.
    """
    return _run_on_polls(
        feeds.VideoSnapshot(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
        VIDEOS,
    )


def stream_news_volume(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Count articles about the export ban per source in 24-hour windows that slide every 6 hours.

    Polls overlap, so each article is counted only when first seen. Spikes become visible within hours.
    """
    return _run_on_polls(
        feeds.NewsVolume(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
        NEWS,
    )


def stream_story_followups(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Join articles to videos that use their headline within two days.

    One row per URL and video, with the delay. Shows which news stories are also covered on video.
    """
    return _run_on_polls(
        feeds.StoryFollowups(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
        NEWS,
        VIDEOS,
    )


def stream_crawl_load(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Append crawl files to the raw table as they arrive and return each file's load status.

    The status (loaded, skipped or ignored) identifies files to request from the crawler again.
    """
    landing = QueryInputs(spark, data_dir).land_crawl()
    job = CrawlLoad(spark, new_scratch_path(spark, "stream"))
    return _process_landed_files(
        job, landing, count_files(spark, landing), batches
    ).drop("reason")


def stream_review_upsert(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert into the cleaned review table as documents arrive.

    Incrementally produces the same rows as a full rebuild.
    """
    return _run_on_documents(
        reviews.ReviewUpsert(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
    )


def stream_place_match(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update each place's chicken rice flag as documents arrive.

    A flag is cleared when the last match is lost to a renamed place, an edited review or a reassigned review.
    """
    return _run_on_documents(
        reviews.PlaceMatch(spark, new_scratch_path(spark, "stream")), data_dir, batches
    )


def stream_topic_daily(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update daily topic and complaint counts as documents arrive.

    Only the current version of each review is counted, so an edit can move it from one count to another.
    """
    job = reviews.TopicDaily(
        spark, new_scratch_path(spark, "stream"), QueryInputs(spark, data_dir).scorer()
    )
    return _run_on_documents(job, data_dir, batches)


def stream_review_bursts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Detect reviewers who post three or more reviews in quick succession.

    One row per qualifying session. Ratings submitted in bulk are less reliable.
    """
    return _run_on_documents(
        reviews.ReviewBursts(spark, new_scratch_path(spark, "stream")),
        data_dir,
        batches,
    )


def _run_on_polls(
    job: StreamJob, data_dir: str, batches: int, *input_feeds: Feed
) -> DataFrame:
    landing = QueryInputs(job.spark, data_dir).land_polls(*input_feeds)
    return _process_landed_files(
        job,
        landing,
        max(count_files(job.spark, feed.folder(landing)) for feed in input_feeds),
        batches,
    )


def _run_on_documents(
    job: reviews.DocumentJob, data_dir: str, batches: int
) -> DataFrame:
    landing = QueryInputs(job.spark, data_dir).land_documents(job.REVIEW_FIELDS)
    return _process_landed_files(job, landing, count_files(job.spark, landing), batches)


def _process_landed_files(
    job: StreamJob, landing: str, num_files: int, batches: int
) -> DataFrame:
    # A replay is never resumed, so size the state partitions for the current input with no headroom for growth.
    min_partitions = math.ceil(total_bytes(job.spark, landing) / BYTES_PER_PARTITION)
    num_partitions = max(min_partitions, job.spark.sparkContext.defaultParallelism)
    with preferred_settings(
        job.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return job.catch_up(landing, math.ceil(num_files / batches))
