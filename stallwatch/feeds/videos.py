"""Extract videos that match the configured search and select the latest per channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode

from stallwatch.feeds import newest_poll_first
from stallwatch.functions.text import concat_texts, matches_search
from stallwatch.functions.times import parse_reading, timestamp_ntz_literal
from stallwatch.operators.ranking import first_per_key, top_n_per_key
from stallwatch.settings import FeedSettings, Search

SNIPPET_COLUMNS = (
    "published_at",
    "channel_id",
    "title",
    "description",
    "channel_title",
)


def video_copies(polls: DataFrame) -> DataFrame:
    """Explode each response into one row per video item that has an ID and a snippet, omitting thumbnails."""
    polled_channel = col("channel_id").alias("polled_channel")
    items = polls.select(
        "poll_id",
        "polled_at",
        polled_channel,
        posexplode("result_items").alias("position", "item"),
    )
    videos = items.filter(
        "item.id.kind = 'video' AND item.id.video_id IS NOT NULL AND item.snippet IS NOT NULL"
    )
    snippet_fields = (f"item.snippet.{name}" for name in SNIPPET_COLUMNS)
    return videos.select(
        "item.id.video_id",
        *snippet_fields,
        "polled_channel",
        "poll_id",
        "polled_at",
        "position",
    )


def newest_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate videos, keeping the most recently polled row. Apply filters afterwards, since titles can change."""
    return first_per_key(copies, ["video_id"], [*newest_poll_first(), "position"])


def get_latest_videos(polls: DataFrame) -> DataFrame:
    """Return the latest record for each video in the poll responses."""
    return newest_copies(video_copies(polls))


def filter_by_search(
    videos: DataFrame, search: Search = FeedSettings.video_search
) -> DataFrame:
    """Return the videos whose concatenated title and description match `search`."""
    return videos.filter(matches_search(concat_texts("title", "description"), search))


def filter_by_channels(videos: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return the videos published by any of `channels`."""
    return videos.filter(col("channel_id").isin(*channels))


def get_latest_per_channel(
    videos: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return each channel's latest matching videos since the start date, with their `channel_rank`."""
    published_at = parse_reading("published_at")
    recent_videos = filter_by_search(videos, settings.video_search).filter(
        published_at >= timestamp_ntz_literal(settings.start)
    )
    order_by = [published_at.desc(), "video_id"]
    return top_n_per_key(
        recent_videos,
        ["channel_id"],
        order_by,
        settings.videos_per_channel,
        "channel_rank",
    )


def get_tracked_videos(
    polls: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return the latest matching videos for each tracked channel across all polls."""
    return sheet_rows(get_latest_videos(polls), settings)


def sheet_rows(videos: DataFrame, settings: FeedSettings = FeedSettings()) -> DataFrame:
    """Build sheet rows from deduplicated videos, keeping the latest matches for each tracked channel."""
    tracked_videos = filter_by_channels(videos, settings.channels)
    return get_latest_per_channel(tracked_videos, settings).select(
        "video_id", *SNIPPET_COLUMNS, "channel_rank"
    )


def newest_responses(polls: DataFrame) -> DataFrame:
    """Return the latest successful response for each polled channel. Empty responses count as successful."""
    return first_per_key(
        polls.filter(isnotnull("result_items")), ["channel_id"], newest_poll_first()
    )


def build_channel_video_lists(
    responses: DataFrame, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """Return the latest matching videos for each polled channel. Expects one response per channel."""
    videos = video_copies(responses).withColumn("channel_id", col("polled_channel"))
    ranked = get_latest_per_channel(
        first_per_key(videos, ["channel_id", "video_id"], ["position"]), settings
    )
    return ranked.select(
        "channel_id",
        "video_id",
        "published_at",
        "title",
        "description",
        "channel_rank",
        "poll_id",
    )
