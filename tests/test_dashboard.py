"""Tests for the job that publishes the feed sheets, using a few synthetic polls."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from stallwatch.feeds import trends, videos
from stallwatch.plans.dashboard import Dashboard
from stallwatch.settings import FeedSettings
from stallwatch.sources.polls import NEWS, TRENDS, VIDEOS
from tests.builders import (
    SUBJECT,
    article,
    make_dataframe,
    news_poll,
    trend_poll,
    make_video,
    video_poll,
)
from tests.comparing import collect_sorted_rows, values
from tests.stops import Stop, stop_before_publishing

RUN_TIME = datetime(2022, 7, 1, 20, 30)


@pytest.fixture
def land(spark, tmp_path):
    def write_polls(feed, *polls) -> str:
        feed.land(
            make_dataframe(spark, feed.table, list(polls)), str(tmp_path / "landing")
        )
        return str(tmp_path / "landing")

    return write_polls


@pytest.fixture
def landing(land):
    land(
        TRENDS,
        trend_poll(1, 50, 100),
        trend_poll(2, 70, geo="MY"),
        trend_poll(3, 10, geo="TH"),
    )
    land(
        NEWS,
        news_poll(
            1,
            article("A", "a/1"),
            article("B", "b/1", published_at="2022-06-03T00:00:00Z"),
        ),
    )
    return land(
        VIDEOS,
        video_poll(1, make_video("V1")),
        video_poll(2),
        {**video_poll(3), "result_items": None},
    )


@pytest.fixture
def dashboard(spark, tmp_path):
    return Dashboard(spark, str(tmp_path / "sheets"))


def lines(sheet) -> list[list[str]]:
    part_files = sorted(Path(*sheet.folders()).glob("*.csv"))
    return [
        line
        for part_file in part_files
        for line in csv.reader(part_file.read_text().splitlines())
    ]


def test_refresh_publishes_sheets_with_headers_and_is_idempotent(dashboard, landing):
    sheets = (dashboard.trends, dashboard.news, dashboard.videos, dashboard.stamp)
    dashboard.refresh(landing, RUN_TIME)
    published = trend_lines, news_lines, video_lines, timestamp_lines = list(
        map(lines, sheets)
    )
    assert trend_lines == [
        ["DATE", "CHICKEN RICE", "ISPARTIAL", "COUNTRY"],
        ["2022-06-01", "70", "false", "MY"],
        ["2022-06-01", "50", "false", "SG"],
        ["2022-06-02", "100", "false", "SG"],
    ]
    assert [line[:2] for line in news_lines] == [
        ["sheet_row", "source"],
        ["1", "B"],
        ["2", "A"],
    ]
    assert [line[0] for line in video_lines] == ["video_id", "V1"]
    assert timestamp_lines == [["stamp"], ["2022-07-02 04:30:00"]]

    dashboard.refresh(landing, RUN_TIME)
    assert list(map(lines, sheets)) == published


def test_feed_failure_aborts_later_feeds_and_preserves_history(
    dashboard, landing, land
):
    dashboard.refresh(landing, RUN_TIME)
    status_before = collect_sorted_rows(dashboard.status())
    land(NEWS, news_poll(2, article("C", "c/1")))
    land(VIDEOS, video_poll(4, make_video("V2")))
    with stop_before_publishing("news"), pytest.raises(Stop):
        dashboard.refresh(landing, datetime(2022, 7, 9))
    assert collect_sorted_rows(dashboard.status()) == status_before

    dashboard.refresh(landing, datetime(2022, 7, 9))
    assert values(dashboard.status(), "sheet_index", "data_rows") == [
        (0, 3),
        (1, 3),
        (2, 2),
    ]


def test_history_keeps_custom_columns_and_upserts_new_articles(
    dashboard, land, tmp_path
):
    export_path = tmp_path / "news.csv"
    export_path.write_text(
        f"title,source,checked by\n{SUBJECT},A,Kim\nOff the subject,Z,first\nOff the subject,Z,second\n"
    )
    dashboard.import_news(str(export_path))
    dashboard.publish_news(land(NEWS))
    assert values(dashboard.news.read(), "source", "url", "checked by") == [
        ("A", None, "Kim"),
        ("Z", None, "first"),
    ]

    dashboard.publish_news(
        land(
            NEWS,
            news_poll(1, article("A", "a/1"), article("Y", "y/1", "Off the subject")),
        )
    )
    assert values(dashboard.news.read(), "source", "url", "checked by") == [
        ("A", "a/1", None),
        ("Z", None, "first"),
    ]
    with pytest.raises(FileExistsError):
        dashboard.import_news(str(export_path))


def test_history_keeps_conflicting_custom_columns_and_sorts_by_camel_case_published_at(
    dashboard, landing, tmp_path
):
    export_path = tmp_path / "news.csv"
    export_path.write_text(
        "source,publishedAt,position,poll_id,polled_at\nZ,2022-06-02T00:00:00Z,top,reader poll,Monday\n"
    )
    dashboard.import_news(str(export_path))
    for _ in range(2):
        dashboard.publish_news(landing)
    assert values(
        dashboard.news.read(), "sheet_row", "source", "position", "poll_id", "polled_at"
    ) == [
        (1, "B", None, None, None),
        (2, "Z", "top", "reader poll", "Monday"),
        (3, "A", None, None, None),
    ]


def test_incremental_refresh_parses_only_new_files(
    spark, dashboard, landing, land, tmp_path
):
    incremental_dashboard = Dashboard(
        spark, str(tmp_path / "incremental"), incremental=True
    )
    incremental_dashboard.refresh(landing, RUN_TIME)
    processed_files = list(Path(landing).rglob("*.json"))
    land(TRENDS, trend_poll(4, 1, 2, 3, day=2))
    land(NEWS, news_poll(2, article("A", "a/2"), day=2))
    land(VIDEOS, video_poll(4, make_video("V2")))
    dashboard.refresh(landing, RUN_TIME)
    for file in processed_files:
        # Corrupt the file so that the job fails if it reads it again.
        file.write_text("{")
    incremental_dashboard.refresh(landing, RUN_TIME)
    for sheet in ("trends", "news", "videos"):
        assert lines(getattr(incremental_dashboard, sheet)) == lines(
            getattr(dashboard, sheet)
        )


def test_import_accepts_empty_history_file(dashboard, landing, tmp_path):
    (tmp_path / "news.csv").touch()
    dashboard.import_news(str(tmp_path / "news.csv"))
    dashboard.publish_news(landing)
    assert values(dashboard.news.read(), "url") == [("a/1",), ("b/1",)]


def test_refresh_timestamp_supports_date_only_format(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path), FeedSettings(stamp_format="%Y-%m-%d"))
    dashboard.publish_stamp(RUN_TIME)
    assert collect_sorted_rows(dashboard.last_stamp()) == [("2022-07-02",)]


def test_trend_series_uses_only_latest_non_empty_response(spark):
    polls = [
        trend_poll(9, 1, 2, 3, day=1),
        trend_poll(1, 40, 50, day=2),
        trend_poll(2, day=3),
    ]
    polls[1]["points"] += [None, {**polls[1]["points"][0], "interest": None}]
    series_df = trends.get_interest_by_country(
        make_dataframe(spark, "trend_polls", polls)
    )
    assert values(series_df, "trend_date", "interest") == [
        ("2022-06-01", None),
        ("2022-06-02", 50),
    ]


def test_video_filters_apply_to_latest_record_only(spark):
    polls = [
        video_poll(
            1,
            make_video("renamed"),
            make_video("old", published_at="2022-05-31T23:59:59Z"),
            make_video("b"),
            make_video("c"),
        ),
        video_poll(
            2,
            make_video("renamed", "Duck recipe"),
            make_video("a"),
            make_video("new", published_at="2022-06-09T00:00:00Z"),
        ),
    ]
    tracked_df = videos.get_tracked_videos(
        make_dataframe(spark, "video_polls", polls), FeedSettings(videos_per_channel=3)
    )
    assert values(tracked_df, "channel_rank", "video_id") == [
        (1, "new"),
        (2, "a"),
        (3, "b"),
    ]
